"""Readers for the landed tables under a base folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strideline.sources.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """A pattern that only this table's path fits. A stream reads a pattern whether it fits a file or a folder of files."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base, name))


def session_stats(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "session_stats")


def activities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activities")


def roster_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "roster_payloads")


def teams(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "teams")


def parameters(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "parameters")


def tag_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_catalog")
