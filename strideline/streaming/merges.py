"""Streams merged into current-state tables: activity listings and athlete status.

Each micro-batch reduces its own rows per key first (partial aggregation, so
a key pulled many times is pre-reduced), then merges them with the previous
version of the table and writes the next version under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.operators import ingest
from strideline.sources.tables import stream_path
from strideline.sources.schemas import ACTIVITIES, ROSTER_PAYLOADS
from strideline.streaming.batches import latest_version, run_available, write_batch

ACTIVITY_STATE = ["activity_id", "team_id", "start_time", "tag_list", "first_pulled_at", "pulled_at", "pulls"]


def _reduce_pulls(batch: DataFrame) -> DataFrame:
    """Per activity id in one batch: the latest pull's fields, first and last pull, distinct pull times."""
    latest = F.max_by(F.struct("team_id", "start_time", "tag_list"), "pulled_at")
    return batch.groupBy(F.col("id").alias("activity_id")).agg(
        latest.alias("_row"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("pulled_at"),
        F.count_distinct("pulled_at").alias("pulls"),
    ).select("activity_id", "_row.*", "first_pulled_at", "pulled_at", "pulls")


def merge_pulls(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one batch of pulls (in pulled_at order) into the current activity table.

    A later pull replaces the stored fields; pull counts add, minus one when the
    batch's first pull time equals the stored last one (the same pull seen twice).
    """
    reduced = _reduce_pulls(batch)
    if current is None:
        return reduced.select(*ACTIVITY_STATE)
    old = current.select(*ACTIVITY_STATE)
    both = old.withColumn("_src", F.lit(0)).unionByName(reduced.withColumn("_src", F.lit(1)))
    fields = F.max_by(F.struct("team_id", "start_time", "tag_list"), F.struct("pulled_at", "_src"))
    merged = both.groupBy("activity_id").agg(
        fields.alias("_row"),
        F.min("first_pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("pulled_at"),
        F.sum("pulls").alias("_pulls"),
        F.max(F.when(F.col("_src") == 0, F.col("pulled_at"))).alias("_old_last"),
        F.min(F.when(F.col("_src") == 1, F.col("first_pulled_at"))).alias("_new_first"),
    )
    shared = F.coalesce(F.col("_old_last") == F.col("_new_first"), F.lit(False))
    pulls = (F.col("_pulls") - F.when(shared, 1).otherwise(0)).cast("bigint")
    return merged.select("activity_id", "_row.*", "first_pulled_at", "pulled_at", pulls.alias("pulls")).select(
        *ACTIVITY_STATE
    )


def upsert_activities(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Merge a stream of activity pulls into the stored activity table; return the final table."""
    root = root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        current = latest_version(spark, f"{root}/table", before=batch_id)
        write_batch(merge_pulls(current, batch), f"{root}/table", batch_id)

    run_available(source, f"{root}/checkpoint", process)
    table = latest_version(spark, f"{root}/table")
    return table.select(
        "activity_id",
        "team_id",
        "start_time",
        ingest.activity_tag(F.col("tag_list")).alias("tag"),
        "first_pulled_at",
        "pulled_at",
        "pulls",
    )


STATUS_ORDER = ["start_ts", "fetched_at", "fetch_id", "_neg_seq"]
STATUS_FIELDS = ["team_id", "athlete_name", "position_name", "tag_0", "tag_1", "start_ts", "fetched_at", "fetch_id", "_neg_seq"]


def _best_status(df: DataFrame) -> DataFrame:
    order = F.struct(*STATUS_ORDER)
    best = F.max_by(F.struct(*STATUS_FIELDS), order)
    return df.groupBy("athlete_id").agg(best.alias("_row")).select("athlete_id", "_row.*")


def latest_athlete_status(spark: SparkSession, source: DataFrame, activities: DataFrame, root: str) -> DataFrame:
    """Each athlete's current position and availability from a stream of roster fetches.

    Every usable fetch counts. The current record is the one with the latest
    activity start, then the later fetch, then the larger fetch id, then the
    lower position in the body. Refused fetches and records are quarantined.
    """
    root = root.rstrip("/")
    starts = activities.select("activity_id", "start_ts")

    def process(batch: DataFrame, batch_id: int) -> None:
        fetches = ingest.parse_roster_fetches(batch)
        write_batch(fetches.where(F.col("reason").isNotNull()).drop("records"), f"{root}/fetch_quarantine", batch_id)
        usable = fetches.where(F.col("reason").isNull()).drop("reason", "body")
        records = ingest.roster_records(usable)
        write_batch(
            records.where(F.col("reason").isNotNull()).select(
                "fetch_id", "activity_id", "team_id", "seq", F.to_json("rec").alias("record"), "reason"
            ),
            f"{root}/record_quarantine",
            batch_id,
        )
        shaped = ingest.shape_roster(records.where(F.col("reason").isNull()))
        dated = shaped.join(starts, "activity_id").withColumn("_neg_seq", -F.col("seq"))
        candidates = _best_status(dated)
        current = latest_version(spark, f"{root}/table", before=batch_id)
        merged = candidates if current is None else _best_status(current.unionByName(candidates))
        write_batch(merged, f"{root}/table", batch_id)

    run_available(source, f"{root}/checkpoint", process)
    table = latest_version(spark, f"{root}/table")
    return table.select(
        "athlete_id", "team_id", "athlete_name", "position_name", "tag_0", "tag_1", F.col("start_ts").alias("as_of")
    )


def activity_stream(spark: SparkSession, base: str, table: str = "activities") -> DataFrame:
    return spark.readStream.schema(ACTIVITIES).parquet(stream_path(base, table))


def roster_stream(spark: SparkSession, base: str, table: str = "roster_payloads") -> DataFrame:
    return spark.readStream.schema(ROSTER_PAYLOADS).parquet(stream_path(base, table))
