"""Stopped and repeated runs, tables in folders, and what the plans read. All rows are made up for the tests."""

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from strideline.operators import ingest
from strideline.operators import windows as win
from strideline.plans import jobs
from strideline.plans.warehouse import Warehouse
from strideline.sources.schemas import ROSTER_PAYLOADS, SESSION_STATS
from strideline.streaming import daily_stream
from tests.compare import diff, rows_of_spark

UTC = dt.timezone.utc


def landed(spark, rows):
    """Statistics rows from (activity_id, date_id, load, fetched_at), all of one athlete."""
    given = spark.createDataFrame(rows, "activity_id string, date_id string, total_player_load double, fetched_at timestamp")
    given = given.withColumns({"athlete_id": F.lit("a"), "athlete_name": F.lit("A B"), "team_id": F.lit(1), "seq": F.lit(0)})
    return given.select(*[
        (F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SESSION_STATS.fields
    ])


def loads(df):
    return {row["date_id"].day: row["total_player_load"] for row in df.collect()}


def january(day, hour=8):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def january_rows(spark):
    """A session a day, one of them corrected after a first run on the 11th."""
    rows = [(f"s{day}", f"2025-01-{day:02}", 10.0, january(day, 20)) for day in range(1, 25)]
    return landed(spark, [*rows, ("s7", "2025-01-07", 99.0, january(11))]), january


def test_streams_read_folders_and_go_on_after_a_restart(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    base = tmp_path / "landed"
    for name, time, job in (("activities", "pulled_at", jobs.upsert_activities), ("session_stats", "fetched_at", jobs.stream_daily_rollup)):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        middle = rows.agg(F.percentile_approx(F.unix_micros(time), 0.5)).first()[0]
        root, folder = str(tmp_path / name), str(base / f"{name}.parquet")
        rows.where(F.unix_micros(time) <= middle).repartition(2).write.parquet(folder)
        first = job(spark, str(base), root=root).count()
        rows.where(F.unix_micros(time) > middle).write.mode("append").parquet(folder)
        resumed = job(spark, str(base), root=root)
        assert 0 < first < resumed.count()
        assert diff(rows_of_spark(resumed), rows_of_spark(job(spark, source))) is None


def scanned(df, table):
    """Columns that the plan reads from a landed table."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(rf"{table}\.parquet\].*?ReadSchema: struct<(.*?)>(?:\n|$)", plan)
    assert found
    return plan, {column.split(":")[0] for read in found for column in read.split(",")}


def test_jobs_read_only_what_they_need(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    base = os.path.join(data_root, "sf0.001")
    keys = {"activity_id", "athlete_id", "team_id", "date_id", "fetched_at", "seq"}
    for job, metrics in ((jobs.day_tag, set()), (jobs.refresh_cutoff, set()), (jobs.lagged_ewma, {"total_player_load"})):
        plan, columns = scanned(job(spark, base), "session_stats")
        assert columns == keys | metrics
        assert "Python" not in plan


def test_a_long_span_is_exact_beside_a_short_one(spark):
    values = [(day, float(day * 37 % 101)) for day in range(0, 15 * 365, 3)]
    df = spark.createDataFrame([(1, *row) for row in values], f"k int, {win.DAY} int, x double")
    found = win.lagged_ewma(df, ["k"], {"": "x"}, (7, 365)).collect()
    for span in (7, 365):
        w, top, bottom, last = (span - 1) / (span + 1), 0.0, 0.0, None
        want = {}
        for day, x in values:
            want[day] = top / bottom if bottom else 0.0
            decay = w ** 3
            top, bottom = (top + x) * decay, (bottom + 1) * decay
        assert all(math.isclose(row[f"ewma_{span}"], want[row[win.DAY]], rel_tol=1e-9) for row in found)


def test_only_json_arrays_of_objects_are_usable_rosters(spark):
    bodies = {
        '[{"id": "1"}]': True, '\n\t [{"id": "1"}] \r\n': True, "[]": True, '[{"id": "1"}] junk': False, '[{"id": "1"}': False,
        '{"id": "1"}': False, '[{"id": "1"}, 7]': False, '[{"id": "1"}] [2]': False, "": False,
    }
    given = spark.createDataFrame([(k, body) for k, body in enumerate(bodies)], "fetch_id long, body string").withColumn("status", F.lit(200))
    rows = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ROSTER_PAYLOADS.fields])
    found = {row["body"]: row["reason"] is None for row in ingest.parse_roster_fetches(rows).collect()}
    assert found == bodies


def test_history_tables_replace_an_earlier_copy(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        counts = jobs.write_history_tables(spark, base, str(tmp_path)).collect()
    assert len(counts) == 4 and len({(row["table"], row["rows"]) for row in counts}) == 2
    stored = jobs.read_history_csv(spark, str(tmp_path / "daily_stats_csv"))
    want = spark.read.parquet(str(tmp_path / "daily_stats_parquet")).select(*stored.columns)
    assert diff(rows_of_spark(stored), rows_of_spark(want)) is None


def test_the_daily_rollup_shuffles_metrics_once(spark, data_root):
    w = Warehouse(spark, os.path.join(data_root, "sf0.001"), metrics=["total_player_load"])
    assert w.daily._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_wide_rows_stay_with_their_athlete(spark, data_root):
    """The heaviest rows of a day come from a single shuffle of the metrics."""
    w = Warehouse(spark, os.path.join(data_root, "sf0.001"), metrics=["total_player_load"], names=False)
    plan = w.heaviest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(team_id" in plan  # narrow rows, by team day
    assert not re.search(r"Exchange hashpartitioning\(team_id#\d+L, athlete_id#\d+, date_id", plan)


def test_rosters_are_parsed_in_partitions_that_stay_small(spark, data_root):
    plan = Warehouse(spark, os.path.join(data_root, "sf0.001")).rosters._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(activity_id#\d+, \d+\), (\w+)", plan) == ["REPARTITION_BY_NUM"]


def test_the_session_log_keeps_late_rows_apart(spark, tmp_path):
    rows = [("s1", "2025-01-01", 1.0, january(2)), ("s20", "2025-01-20", 2.0, january(21)), ("s3", "2025-01-03", 3.0, january(22))]
    landed(spark, rows).write.parquet(str(tmp_path / "session_stats.parquet"))
    daily = daily_stream.stream_daily(spark, daily_stream.session_stream(spark, str(tmp_path)), str(tmp_path / "stream"))
    assert loads(daily) == {1: 1, 20: 2}
    log = spark.read.parquet(str(tmp_path / "stream" / "sessions"))
    assert {(row["activity_id"], row["late"]) for row in log.collect()} == {("s1", "false"), ("s20", "false"), ("s3", "true")}
