"""Shards hold the mixture, whatever the sources."""

from collections import Counter

from strideline.llm import shards


def test_even_shards_with_every_source_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_ROWS", 50)
    sources = ["big"] * 1500 + ["small"] * 240 + [None] * 480 + ["one"] + [""] * 3
    rows = [(k if k % 9 else None, source, "place") for k, source in enumerate(sources)]
    df = spark.createDataFrame(rows, "doc_id long, source string, place string")
    found = shards.interleave(df, "source", ["doc_id"], 24, seed=1).collect()
    assert Counter((row["doc_id"], row["source"]) for row in found) == Counter(row[:2] for row in rows)
    size = Counter(row["shard"] for row in found)
    assert set(size) == set(range(24)) and max(size.values()) - min(size.values()) <= 1
    assert sorted((row["shard"], row["slot"]) for row in found) == [(shard, slot) for shard in range(24) for slot in range(size[shard])]
    mixture = Counter((row["shard"], row["source"]) for row in found)
    for source, n in Counter(sources).items():
        assert all(abs(mixture[shard, source] - n / 24) < 2 for shard in range(24))

    def places(rows, seed):
        return {row["doc_id"]: (row["shard"], row["slot"]) for row in shards.interleave(rows, "source", ["doc_id"], 24, seed).collect()}

    named = df.where("doc_id IS NOT NULL")
    assert places(named, 1) == places(named.repartition(5), 1) != places(named, 2)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, source string")
    found = shards.interleave(df, "source", ["doc_id"], 24).collect()
    assert len({row["shard"] for row in found}) == 3 and {row["slot"] for row in found} == {0}
    assert shards.interleave(df.limit(0), "source", ["doc_id"], 24).count() == 0


def test_many_small_sources_leave_room_for_a_large_one(spark):
    rows = [(k, "large" if k < 2400 else f"small{k}") for k in range(4800)]
    found = shards.interleave(spark.createDataFrame(rows, "doc_id long, source string"), "source", ["doc_id"], 24).collect()
    large = Counter(row["shard"] for row in found if row["source"] == "large")
    assert len(large) == 24 and min(large.values()) > 60 and max(large.values()) < 140
