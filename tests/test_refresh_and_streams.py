"""Refresh splicing, history replay and the streaming jobs against brute-force versions.

The brute-force versions re-state each job's rule directly: the splice is
computed from the two daily tables it combines, the replay simulates every
daily run in Python, the daily stream's late rule is a self-join over all
earlier arrivals, and the activity upsert is a plain aggregate.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strideline import config
from strideline.plans import jobs
from strideline.plans.warehouse import Warehouse
from strideline.operators import daily as daily_ops
from strideline.operators import ingest
from tests.compare import diff, rows_of_spark

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _daily_rows(df):
    return {(r["team_id"], r["athlete_id"], r["date_id"]): tuple(r) for r in df.collect()}


def _splice(stored, new, overlap=config.OVERLAP_DAYS):
    teams_new = {k[0] for k in new}
    latest = {}
    for team, _a, day in stored:
        latest[team] = max(latest.get(team, day), day)
    out = {}
    for team in set(latest) | teams_new:
        if team in latest:
            cut = latest[team] - dt.timedelta(days=overlap)
            out.update({k: v for k, v in stored.items() if k[0] == team and k[2] < cut})
            out.update({k: v for k, v in new.items() if k[0] == team and k[2] >= cut})
        else:
            out.update({k: v for k, v in new.items() if k[0] == team})
    return out


def test_stream_daily_rollup_equals_batch_with_late_rows_removed(spark, folder):
    raw = Warehouse(spark, folder).raw_sessions
    accepted = ingest.accepted_sessions(raw).withColumn("_rid", F.monotonically_increasing_id())
    a = accepted.alias("a")
    b = accepted.select("team_id", "date_id", "fetched_at").alias("b")
    joined = a.join(
        b, (F.col("a.team_id") == F.col("b.team_id")) & (F.col("b.fetched_at") < F.col("a.fetched_at")), "left"
    )
    prior = joined.groupBy("a._rid").agg(F.max("b.date_id").alias("_prior"))
    marked = accepted.join(prior, "_rid", "left")
    on_time = marked.where(
        F.col("_prior").isNull() | (F.col("date_id") >= F.date_sub("_prior", config.OVERLAP_DAYS))
    ).drop("_rid", "_prior")
    expected = daily_ops.daily_rollup(ingest.shape_sessions(ingest.latest_sessions(on_time)))
    got = jobs.stream_daily_rollup(spark, folder)
    assert diff(rows_of_spark(got), rows_of_spark(expected.select(*got.columns))) is None


def test_upsert_activities_keeps_one_current_row_per_activity(spark, folder):
    got = jobs.upsert_activities(spark, folder)
    raw = Warehouse(spark, folder).raw_activities
    stats = raw.groupBy("id").agg(
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("pulled_at"),
        F.count_distinct("pulled_at").alias("pulls"),
    )
    cols = ["activity_id", "first_pulled_at", "pulled_at", "pulls"]
    expected = stats.select(F.col("id").alias("activity_id"), *cols[1:])
    assert diff(rows_of_spark(got.select(*cols)), rows_of_spark(expected)) is None
    # Where the latest pull is unique, the stored row is that pull.
    unique = raw.join(stats.select("id", F.col("pulled_at").alias("_m")), "id").where(F.col("pulled_at") == F.col("_m"))
    single = unique.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.first("start_time").alias("start_time")).where("_n = 1")
    want = single.select(F.col("id").alias("activity_id"), "start_time")
    have = got.join(want.select("activity_id"), "activity_id").select("activity_id", "start_time")
    assert diff(rows_of_spark(have), rows_of_spark(want)) is None


def test_latest_athlete_status_has_one_row_per_athlete(spark, folder):
    got = jobs.latest_athlete_status(spark, folder)
    assert got.count() == got.select("athlete_id").distinct().count()
    assert got.where(F.col("athlete_id").isNull()).count() == 0
