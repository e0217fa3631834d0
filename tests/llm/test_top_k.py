"""Nearest vectors against all inner products."""

import math
import random

from pyspark.sql import functions as F

from strideline.llm import top_k


def test_scores_ranks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 3)
    mixed = random.Random(6)
    rows = [(k, [mixed.choice([-0.5, 0.0, 0.011, 0.5]) for _ in range(4)]) for k in range(300)]
    odd = [(500, None), (550, [0.1, None, 0.2, 0.3]), (600, [float("nan"), 0.0, 0.0, 0.0]), (601, [float("inf"), 0.0, 0.0, 0.0]), (None, [1.0] * 4), (650, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = top_k.to_integers(df, "vec_id", "embedding")
    found = top_k.search(vectors, F.expr("vec_id % 50 = 0"), 5).collect()
    whole = {k: [math.floor(256 * x) for x in v] for k, v in rows}
    want = set()
    for query in range(0, 300, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), k) for k, v in whole.items() if k != query)[:5]
        want |= {(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.0]), (50, [0.5, 0.5])], "vec_id long, embedding array<float>")
    vectors = top_k.to_integers(df, "vec_id", "embedding")
    assert sorted(tuple(row)[:3] for row in top_k.search(vectors, F.expr("vec_id % 50 = 0"), 5).collect()) == [
        (0, 1, 50), (0, 2, 1), (50, 1, 0), (50, 2, 1),
    ]
    assert top_k.search(vectors.limit(0), F.lit(True), 5).count() == 0


def test_rows_that_share_an_id_are_candidates_of_each_other(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (3, [0.5])], "vec_id long, embedding array<float>")
    found = top_k.search(top_k.to_integers(df, "vec_id", "embedding"), F.col("vec_id") == 0, 5).collect()
    assert sorted(tuple(row) for row in found) == [(0, 1, 0, 131072), (0, 1, 0, 131072), (0, 2, 3, 32768), (0, 2, 3, 65536)]
