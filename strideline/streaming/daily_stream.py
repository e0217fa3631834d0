"""The athlete daily table maintained from landed statistics read as a stream.

Per team, a row is late when its day falls more than the overlap before the
latest day among accepted rows that arrived strictly earlier. Rejected rows go
to a quarantine and all others to the session log, which keeps late ones in a
partition of their own; the daily table is the rollup of the latest version of
each athlete session that was on time.

Within a micro-batch, "arrived earlier" is resolved without putting a whole
team in one task: the latest day seen on earlier fetch days comes from a
small per-(team, fetch day) aggregate, and only rows of the same team and
fetch day are ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline import config
from strideline.functions.dates import utc_date
from strideline.operators import daily as daily_ops
from strideline.operators import ingest
from strideline.sources.tables import stream_path
from strideline.sources.schemas import SESSION_STATS
from strideline.streaming.batches import latest_version, read_batches, run_available, write_batch


def with_watermark(accepted: DataFrame, state: DataFrame | None, overlap: int = config.OVERLAP_DAYS) -> DataFrame:
    """One batch of accepted rows with the ``watermark`` of each: a row dated before it is late.

    ``state`` holds (team_id, latest_date) from earlier batches.
    """
    rows = accepted.withColumn("_fetch_day", utc_date(F.col("fetched_at"))).withColumn(
        "_micros", F.unix_micros("fetched_at")
    )
    per_day = rows.groupBy("team_id", "_fetch_day").agg(F.max("date_id").alias("_day_max"))
    before_day = Window.partitionBy("team_id").orderBy("_fetch_day").rowsBetween(Window.unboundedPreceding, -1)
    prior_days = per_day.select("team_id", "_fetch_day", F.max("_day_max").over(before_day).alias("_prior_days"))
    earlier_today = Window.partitionBy("team_id", "_fetch_day").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_earlier_today", F.max("date_id").over(earlier_today)).join(
        prior_days, ["team_id", "_fetch_day"], "left"
    )
    highs = [F.col("_prior_days"), F.col("_earlier_today")]
    if state is not None:
        rows = rows.join(state.select("team_id", F.col("latest_date").alias("_state")), "team_id", "left")
        highs.append(F.col("_state"))
    return rows.select(*accepted.columns, F.date_sub(F.greatest(*highs), overlap).alias("watermark"))


def latest_days(accepted: DataFrame, state: DataFrame | None) -> DataFrame:
    """Each team's latest day in this batch of accepted rows and in ``state``, as (team_id, latest_date)."""
    batch_max = accepted.groupBy("team_id").agg(F.max("date_id").alias("latest_date"))
    both = batch_max if state is None else state.select("team_id", "latest_date").unionByName(batch_max)
    return both.groupBy("team_id").agg(F.max("latest_date").alias("latest_date"))


def stream_daily(spark: SparkSession, source: DataFrame, root: str, overlap: int = config.OVERLAP_DAYS) -> DataFrame:
    """Run the stream over everything available in ``source`` and return the daily table.

    ``source`` is a streaming DataFrame of landed statistics. Outputs live under
    ``root``: the logs of sessions and of the quarantine, the per-team state, the checkpoint.
    """
    root = root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        reason = ingest.session_rejection(batch)
        write_batch(batch.withColumn("reason", reason).where(F.col("reason").isNotNull()), f"{root}/quarantine", batch_id)
        state = latest_version(spark, f"{root}/state", before=batch_id)
        accepted = ingest.accepted_sessions(batch)
        late = F.coalesce(F.col("date_id") < F.col("watermark"), F.lit(False))
        # one write for both kinds, as each would shuffle the whole batch
        write_batch(with_watermark(accepted, state, overlap).withColumn("late", late), f"{root}/sessions", batch_id, "late")
        write_batch(latest_days(accepted, state), f"{root}/state", batch_id)

    run_available(source, f"{root}/checkpoint", process)
    return daily_table(spark, root)


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup of the latest version of each athlete session that was on time."""
    accepted = read_batches(spark, f"{root.rstrip('/')}/sessions")
    if accepted is None:
        accepted = spark.createDataFrame([], SESSION_STATS).withColumn("date_id", F.col("date_id").cast("date"))
    else:
        accepted = accepted.where(~F.col("late").cast("boolean")).drop("batch_id", "late", "watermark")
    latest = ingest.shape_sessions(ingest.latest_sessions(accepted))
    return daily_ops.daily_rollup(latest)


def session_stream(spark: SparkSession, base: str, table: str = "session_stats") -> DataFrame:
    """Landed statistics under ``base`` as a streaming source with the declared schema."""
    return spark.readStream.schema(SESSION_STATS).parquet(stream_path(base, table))
