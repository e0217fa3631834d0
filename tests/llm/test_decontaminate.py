"""Benchmark leaks against a loop over all windows."""

import random
import re
from collections import Counter

from strideline.llm import decontaminate


def tokens(text):
    return [word for word in re.split(r"[\W_]+", (text or "").lower()) if word]


def plain_similarity(left, right):
    size = min(5, len(right)) or 1
    a, b = (Counter(tuple(words[k : k + size]) for k in range(len(words) - size + 1)) for words in (left, right))
    return (a & b).total() / ((a | b).total() or 1)


def plain_leaks(docs, items):
    found = set()
    for doc_id, text in docs:
        words = tokens(text)
        for item_id, item in items:
            size = len(tokens(item))
            windows = [words[k : k + size] for k in range(max(1, len(words) - size + 1))]
            if max(plain_similarity(window, tokens(item)) for window in windows) >= 0.8:
                found.add((doc_id, item_id))
    return found


def test_exact_and_near_copies_are_found_and_clean_texts_are_not(spark):
    mixed = random.Random(3)
    names = ["".join(mixed.choice("abcdefgh") for _ in range(6)) for _ in range(500)]
    prose = lambda n: [mixed.choice(names) for _ in range(n)]
    items = [(k, " ".join(prose(n))) for k, n in enumerate([8, 9, 15, 22, 38, 50, 59, 120, 300])] + [(20, "one two three"), (21, None), (22, "")]
    docs = []
    for item_id, item in items[:9]:
        words = item.split()
        changed, cut, half = words.copy(), words[1:], words[: len(words) // 2]
        changed[len(words) // 2] = "changed"
        for part in (words, changed, cut, half, [*words[:20], "added", *words[20:]]):
            docs.append((len(docs), ", ".join([*prose(mixed.randrange(60)), *part, *prose(mixed.randrange(60))]).upper()))
        docs.append((len(docs), item))
    docs += [(900, None), (901, ""), (902, "one two three"), (903, " ".join(prose(4000))), (None, items[4][1]), (None, items[4][1])]
    df = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, row_key string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(df, benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == plain_leaks(docs, items)
    assert len(found) == len({(row["doc_id"], row["item_id"]) for row in found})
    leaking = {row["doc_id"] for row in found}
    left = decontaminate.drop_leaking(df, benchmark)
    assert left.columns == df.columns
    assert sorted(row["doc_id"] for row in left.collect()) == sorted(k for k, _ in docs if k not in leaking)


def test_copies_cut_at_either_end_are_found(spark):
    mixed = random.Random(8)
    names = ["".join(mixed.choice("abcdefgh") for _ in range(6)) for _ in range(2000)]
    prose = lambda n: [mixed.choice(names) for _ in range(n)]
    items, docs = [], []
    for item_id in range(300):
        words = prose(mixed.randrange(15, 60))
        lost = (len(words) - 4) // 9  # shingles, which leaves a similarity of 0.8 or more
        items.append((item_id, " ".join(words)))
        docs.append((2 * item_id, " ".join([*prose(9), *words[lost:], *prose(9)])))
        docs.append((2 * item_id + 1, " ".join([*prose(9), *words[: len(words) - lost], *prose(9)])))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(doc_id, doc_id // 2) for doc_id, _ in docs}


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Kyoto, Japan"), (2, "日本の首都は東京です。"), (3, "水"), (4, "one two three four"), (5, "!")]
    docs = [(1, "He left kyoto japan early"), (2, "質問：日本の首都は東京です、はい"), (3, "japan kyoto one two three"), (4, "飲む水だ"), (5, "One two, three four"), (6, "!")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(row)[1:] for row in found.collect()} == {(1, 1, 1.0, 2), (2, 2, 1.0, 2), (4, 3, 1.0, 2), (5, 4, 1.0, 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text of more than five words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text of more than five words")], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items).first()["similarity"] == 1
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_blocks_find_every_print_within_the_radius(spark):
    mixed = random.Random(5)
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    items = [mixed.getrandbits(64) for _ in range(20)]
    prints = []
    for _ in range(300):
        value = mixed.choice(items)
        for bit in mixed.sample(range(64), mixed.randrange(24)):
            value ^= 1 << bit
        prints.append(value)
    found = decontaminate.near_prints(
        spark.createDataFrame([(signed(p), k) for p in prints for k in range(len(items))], "print long, item long"),
        spark.createDataFrame([(k, signed(p)) for k, p in enumerate(items)], "item long, print long"),
    )
    close = {(signed(p), k) for p in prints for k, i in enumerate(items) if (p ^ i).bit_count() <= decontaminate.RADIUS}
    assert {(row["print"], row["item"]) for row in found.collect()} == close


def test_reordered_copies_are_found(spark):
    mixed = random.Random(8)
    prose = lambda n: ["".join(mixed.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    items = [(k, " ".join(prose(n))) for k, n in enumerate([60, 100, 100, 240])]
    docs = []
    for _, item in items:
        words = item.split()
        half, third = len(words) // 2, len(words) // 3
        for part in ([*words[half:], *words[:half]], [*words[2 * third :], *words[third : 2 * third], *words[:third]]):
            for before, after in ((0, 0), (0, 90), (90, 0), (300, 300)):
                docs.append((len(docs), " ".join([*prose(before), *part, *prose(after)])))
        docs.append((len(docs), " ".join(mixed.sample(words, len(words)))))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == plain_leaks(docs, items) != set()
