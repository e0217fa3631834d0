"""Exactly-once bookkeeping for foreachBatch streaming jobs.

Each micro-batch writes every output into a folder named for its batch id,
in overwrite mode. Structured Streaming replays an unfinished batch with the
same id after a restart, so a replayed batch replaces its own earlier,
partial output instead of adding to it: nothing is lost or counted twice.
State carried between batches (per-team watermarks, the current version of a
merged table) is versioned the same way: batch N reads the newest version
written by a batch below N.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, folder: str, batch_id: int, *partition_by: str) -> None:
    """Overwrite this batch's slice of an output folder."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """Every batch slice of an output folder, or None before the first batch."""
    reader = spark.read
    try:
        df = reader.parquet(folder)
    except AnalysisException:
        return None
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], BATCH_COL)
    return df


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest versioned slice of a state folder, optionally written below batch ``before``."""
    versions = read_batches(spark, folder)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col(BATCH_COL) < before)
    newest = versions.agg(F.max(BATCH_COL)).first()[0]
    if newest is None:
        return None
    return spark.read.parquet(f"{folder}/{BATCH_COL}={newest}")


def run_available(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, checkpointed, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
