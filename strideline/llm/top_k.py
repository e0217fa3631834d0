"""Exact search for the highest inner products, term at a time.

Vectors are dealt out in blocks. For a block of queries and a block of candidates,
the postings of each term (a component of all candidates of the block) are
multiplied by the weights of the queries that have the term, and added to dense
arrays of scores. Each block gives its best few; these are merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.store import stored

#: Vectors in a block, on average; two blocks and their scores are what a task holds.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
#: Queries scored together, which bounds the score array.
SCORED = 128


def to_integers(df: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(vec_id, terms): each component times ``scale``, rounded down. Vectors that are null, or hold null or not finite ones, are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return df.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("terms")
    )


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query; of equal scores the smaller ids."""
    found = []
    for size, group in queries.groupby(queries["terms"].str.len()):  # vectors of other lengths don't compare
        rows = candidates[candidates["terms"].str.len() == size]
        if rows.empty:
            continue
        ids, places = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
        postings = np.stack(rows["terms"].to_numpy()).T.copy() if size else np.zeros((0, len(ids)), np.int64)
        for start in range(0, len(group), SCORED):
            asked = group.iloc[start : start + SCORED]
            weights = np.stack(asked["terms"].to_numpy())
            scores = np.zeros((len(asked), len(ids)), dtype=np.int64)
            for term, posting in enumerate(postings):
                for query in np.flatnonzero(weights[:, term]):
                    scores[query] += weights[query, term] * posting
            for row, own, number in zip(scores, asked["vec_id"], asked["query"], strict=True):
                others = np.flatnonzero(places != number)
                if len(others) > k:
                    row_scores = row[others]
                    least = np.partition(row_scores, len(others) - k)[len(others) - k]
                    others = others[row_scores >= least]
                    order = np.lexsort((ids[others], -row[others]))[:k]
                    others = others[order]
                found.append(pd.DataFrame({"query": number, "query_id": own, "vec_id": ids[others], "score": row[others]}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})


def search(vectors: DataFrame, asked: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``asked`` holds for, the ``k`` others with the highest inner product.

    ``vectors`` has (vec_id, terms); rows with a null id take no part. Ties go to the
    smaller vec_id. A row is never its own candidate; another row with the same id is.
    Scores must fit a long.
    """
    vectors = stored(vectors.where("vec_id IS NOT NULL").withColumn("row", F.monotonically_increasing_id()), "numbered-vectors")
    queries = vectors.where(asked).withColumnRenamed("row", "query")
    of_queries = max(1, -(-queries.count() // QUERY_BLOCK))
    of_candidates = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    asked = queries.withColumns({
        "query_block": F.pmod(F.xxhash64("query"), F.lit(of_queries)).cast("int"),
        "block": F.explode(F.sequence(F.lit(0), F.lit(of_candidates - 1))),
    })
    offered = vectors.withColumns({
        "block": F.pmod(F.xxhash64("row"), F.lit(of_candidates)).cast("int"),
        "query_block": F.explode(F.sequence(F.lit(0), F.lit(of_queries - 1))),
    })
    keys = ["query_block", "block"]
    best = asked.groupBy(keys).cogroup(offered.groupBy(keys)).applyInPandas(
        lambda left, right: best_of_block(left, right, k), "query bigint, query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
