"""Fingerprints, BK-trees, components and de-duplication against plain loops."""

import random

import xxhash
from pyspark.sql import functions as F

from strideline.llm import simhash
from strideline.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    tokens = text.encode().lower().split()
    parts = [tokens[k : k + 3] for k in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(part), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {node: node for link in links for node in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COUNTED", 7)
    for text in ["", " \n", "One", "one TWO", "a b c d e f a b c\x0bÀ " * 9, "x\u00a0y z w", "\x1c a"]:
        assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_spark_hashes_a_shingle_alike(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b é")).alias("h")).first()
    assert row["h"] % (1 << 64) == xxhash.xxh64_intdigest("a b é".encode(), 42)


def test_components_of_paths_stars_and_loops(spark):
    mixed = random.Random(1)
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(20, 60)] + [(3, 3), (300, 299), (299, 300)]
    links += [(mixed.randrange(1000, 1200), mixed.randrange(1000, 1200)) for _ in range(120)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["node"]: row["root"] for row in found} == {n: r for n, r in plain_components(links).items() if n != r}
    assert len(found) == len({row["node"] for row in found})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_what_all_pairs_join(spark):
    mixed = random.Random(2)
    centres = [mixed.getrandbits(64) for _ in range(5)] + [0, (1 << 64) - 1]
    values = set(centres)
    for centre in centres:
        for _ in range(40):
            value = mixed.choice([centre, *values])
            for bit in mixed.sample(range(64), mixed.randrange(5)):
                value ^= 1 << bit
            values.add(value)
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    close = [(a, b) for a in signed for b in signed if a <= b and ((a ^ b) & simhash.ALL_BITS).bit_count() <= 2]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), 2).collect()
    got = plain_components([(row["a"], row["b"]) for row in links] + [(v, v) for v in signed])
    assert got == plain_components(close)


def test_components_and_kept_rows(spark):
    base = " ".join(f"word{k}" for k in range(400))
    rows = [
        (5, base, "a"), (3, base.upper(), "b"), (9, base, "c"), (9, base, "c"), (None, base, "d"),
        (1, "quite another text here", "e"), (2, None, "f"), (4, "", "g"), (None, "unnamed text of its own", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    found = simhash.near_duplicate_components(docs).collect()
    assert len(found) == len(rows)
    assert {(row["doc_id"], row["component_id"]) for row in found} == {(5, 3), (3, 3), (9, 3), (None, 3), (1, 1), (2, 2), (4, 2), (None, None)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row["print"] for row in kept.collect()) == ["b", "e", "f", "h"]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0
