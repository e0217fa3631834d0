"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's rank as
a fraction of its source runs evenly from 0 to 1 in every source, so any cut of the
rows sorted by it holds each source in proportion.

No rank is counted in one task: rows fall into buckets by the value they are ranked
by, which is spread evenly, and a row's rank is the rows in earlier buckets plus its
place in its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.store import stored

#: Rows in a bucket, on average.
BUCKET_ROWS = 5_000


def ranked(rows: DataFrame, group: Column, share: Column, order: list[Column], buckets: int) -> DataFrame:
    """``rows`` with ``__place``, the rank from 0 within ``group`` by ``share`` and then ``order``, and ``__group_rows``.

    ``share`` is a double from 0 up to 1, evenly spread in each group.
    """
    names = rows.columns
    rows = rows.withColumns({"__group": group, "__share": share})
    rows = rows.withColumn("__bucket", F.least(F.floor(F.col("__share") * buckets), F.lit(buckets - 1)))
    of_group = Window.partitionBy("__group")
    before = of_group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("__group", "__bucket").agg(F.count("*").alias("__n")).select(
        F.col("__group").alias("__of"),
        F.col("__bucket").alias("__at"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(of_group).alias("__group_rows"),
    )
    own = Window.partitionBy("__group", "__bucket").orderBy("__share", *order)
    placed = rows.withColumn("__row", F.row_number().over(own)).join(
        counts, F.col("__group").eqNullSafe(F.col("__of")) & (F.col("__bucket") == F.col("__at"))
    )
    return placed.select(*names, (F.col("__before") + F.col("__row") - 1).alias("__place"), "__group_rows")


def interleave(rows: DataFrame, source_col: str, key_cols: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    Shards differ by one row at most, and so do the rows that a source has in each.
    ``key_cols`` and the seed decide the shuffle; rows that agree in all of them are
    interchangeable. Rows without a source are a source of their own. Pass narrow
    rows, as they are shuffled twice; columns called shard or slot are replaced.
    """
    rows = stored(rows.drop("shard", "slot"), "rows-to-shard")
    names, total = rows.columns, rows.count()
    buckets = max(1, -(-total // BUCKET_ROWS))
    keys = [F.col(name) for name in key_cols]
    mixed = F.xxhash64(F.lit(seed), *keys)
    shuffled = F.shiftrightunsigned(mixed, 11) / float(1 << 53)
    in_source = ranked(rows, F.col(source_col), shuffled, keys, buckets)
    # each source starts at a place of its own, or all small ones would meet in the middle
    first = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), source_col), 11) / float(1 << 53)
    fraction = ((F.col("__place") + first) / F.col("__group_rows")).alias("__fraction")
    in_source = stored(in_source.select(*names, fraction), "ranked-rows")
    tie = [F.xxhash64(F.lit(seed), source_col), F.col(source_col), *keys]
    overall = ranked(in_source, F.lit(0), F.col("__fraction"), tie, buckets)
    shard = F.expr(f"__place * {shards} div {max(1, total)}")
    before = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return overall.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("__place") - before).select(*names, "shard", "slot")
