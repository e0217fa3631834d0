"""Stored history tables: date-partitioned Parquet, and headed CSV for exchange.

Writes go to a whole target folder in overwrite mode. Partitioned writes are
rebalanced on the partition columns first: each date lands in few tasks (few
files per date), adaptive execution coalesces small partitions and splits a
hot day across several tasks, and no sampling pass over the input is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names that earlier exports left behind: pandas index columns, Spark's
# name for a blank CSV header, and scratch copies.
STRAY_NAME_PARTS = ("Unnamed", "_drop")
STRAY_EXACT = ("_c0",)


def is_stray_column(name: str) -> bool:
    return any(p in name for p in STRAY_NAME_PARTS) or name in STRAY_EXACT or name.strip() == ""


def drop_stray_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose name contains 'Unnamed' or '_drop', or equals '_c0'."""
    return df.drop(*[c for c in df.columns if is_stray_column(c)])


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ("date_id",)) -> None:
    """Overwrite ``path`` with ``df`` as Parquet partitioned by ``partition_by``."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with a headed CSV folder; infinities as inf/-inf, NULL as empty."""
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder binding columns by header name, typed by ``schema``.

    Header order does not matter. Columns with a blank header or a stray name are
    ignored; 'inf' and '-inf' read as infinities; empty fields read as NULL.
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path)
    present = header.columns
    wanted = {f.name: f for f in schema.fields}
    raw = header.select(*[F.col(f"`{c}`") for c in present if c in wanted and not is_stray_column(c)])
    out = []
    for f in schema.fields:
        if f.name in raw.columns:
            out.append(_parse_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*out)


def _parse_text(c, dtype: T.DataType):
    text = F.when(F.trim(c) != "", F.trim(c))
    if isinstance(dtype, T.DoubleType):
        low = F.lower(text)
        return (
            F.when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
            .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
            .when(low == "nan", F.lit(float("nan")))
            .otherwise(text.try_cast("double"))
        )
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return c
    return text.try_cast(dtype)
