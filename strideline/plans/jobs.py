"""Jobs: each takes a SparkSession and the folder of landed tables and returns a DataFrame.

These are the entry points a scheduler runs. Each job reads the landed tables
through ``Warehouse``, applies the operators, and, where the job publishes a
table, writes it under the session's shared folder and returns the table read
back (which also cuts the lineage for anything downstream).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline import config
from strideline.functions.columns import finite_or_null, safe_div, slug_column_form
from strideline.functions.dates import month_dates, month_start, parse_iso_date, to_datetime, utc_date, week_start
from strideline.operators import daily as daily_ops
from strideline.operators import drift, groups, ingest, scores
from strideline.operators import windows as win
from strideline.operators.daily import DAILY_KEYS
from strideline.plans import publish, refresh
from strideline.plans.warehouse import Warehouse
from strideline.sources import history
from strideline.sources.schemas import DAILY_STATS
from strideline.workspace import new_path

ATHLETE = list(config.ATHLETE_KEYS)
TEAM = list(config.TEAM_KEYS)
POSITION = ["team_id", "position_name"]
#: The metrics that load flags are made of.
FLAG_METRICS = sorted({m for g in scores.FLAG_GROUPS for m in config.METRIC_GROUPS[g]})


def _with_metrics(spark: SparkSession, base: str, metrics: Sequence[str]) -> Warehouse:
    """A warehouse that carries only ``metrics``, and the load by which an athlete-day's heaviest row is picked."""
    return Warehouse(spark, base, metrics=["total_player_load", *metrics])


def _acwr_columns(metrics: Sequence[str]) -> list[Column]:
    """Each metric's 7-day over its 28-day exponentially weighted mean."""
    return [safe_div(F.col(f"{m}_ewma_7"), F.col(f"{m}_ewma_28")).alias(f"{m}_acwr") for m in metrics]


def _publish(df: DataFrame, name: str, partition_by: Sequence[str] = ("date_id",)) -> DataFrame:
    """Write ``df`` as a fresh Parquet table and return it read back in the same column order."""
    spark = df.sparkSession
    path = new_path(spark, name)
    history.write_parquet(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


# ---------------------------------------------------------------- ingest


def ingest_session_stats(spark: SparkSession, base: str) -> DataFrame:
    """Clean session statistics: latest version per athlete session; rejects quarantined."""
    w = Warehouse(spark, base)
    result = w.session_ingest
    history.write_parquet(result.quarantine, new_path(spark, "session_stats_quarantine"), ())
    return _publish(result.rows, "sessions")


def ingest_activities(spark: SparkSession, base: str, after: str = config.BACKFILL_START) -> DataFrame:
    """One row per activity from its latest pull, with start instant, local date and tag."""
    w = Warehouse(spark, base, after)
    history.write_parquet(w.activity_ingest.quarantine, new_path(spark, "activities_quarantine"), ())
    return w.activities


def ingest_rosters(spark: SparkSession, base: str) -> DataFrame:
    """One roster row per athlete and activity from the latest usable fetch."""
    w = Warehouse(spark, base)
    rows, bad_fetches, bad_records = w.roster_ingest
    history.write_parquet(bad_fetches, new_path(spark, "roster_fetch_quarantine"), ())
    history.write_parquet(bad_records, new_path(spark, "roster_record_quarantine"), ())
    return rows


# ---------------------------------------------------------------- daily layer


def daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The daily_stats table: one row per team, athlete and day, published by date."""
    return _publish(Warehouse(spark, base).daily, "daily_stats")


def daily_availability(spark: SparkSession, base: str) -> DataFrame:
    """One availability status per athlete, day and position."""
    return Warehouse(spark, base).availability


def day_tag(spark: SparkSession, base: str) -> DataFrame:
    """The session tag and activity most athletes attended, per team day."""
    return Warehouse(spark, base, metrics=()).day_tags


def tagged_daily(spark: SparkSession, base: str) -> DataFrame:
    """The tagged_daily table: daily statistics with availability and the day tag, published by date."""
    return _publish(Warehouse(spark, base).tagged, "tagged_daily")


def keep_heaviest(spark: SparkSession, base: str) -> DataFrame:
    """One tagged row per athlete-day, the heaviest load."""
    return Warehouse(spark, base).heaviest


def attach_roster(spark: SparkSession, base: str) -> DataFrame:
    """Daily statistics with the roster's position and availability; days without a roster row drop."""
    w = Warehouse(spark, base)
    return daily_ops.attach_roster(w.daily, w.availability)


def attach_day_tag(spark: SparkSession, base: str) -> DataFrame:
    """Daily statistics with the team's day tag; days without a tag drop."""
    w = Warehouse(spark, base)
    return daily_ops.attach_day_tag(w.daily, w.day_tags)


def duration_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Average session duration per athlete-day in minutes."""
    return daily_ops.duration_minutes(Warehouse(spark, base, metrics=("average_duration_session", "total_duration")).daily)


def select_columns_like(spark: SparkSession, base: str, parts: Sequence[str] = ("tag_", "player_load")) -> DataFrame:
    """The tagged table projected to its keys plus columns whose name contains a part."""
    metrics = [m for m in config.ALL_METRICS if any(p in m for p in parts)]
    tagged = Warehouse(spark, base, metrics=metrics, names=any(p in "athlete_name" for p in parts)).tagged
    keys = [*DAILY_KEYS, "position_name"]
    picked = [c for c in tagged.columns if c not in keys and any(p in c for p in parts)]
    picked.sort(key=lambda c: (min(i for i, p in enumerate(parts) if p in c), not c.startswith("total_")))
    return tagged.select(*keys, *picked)


def duplicate_days(spark: SparkSession, base: str) -> DataFrame:
    """Athlete-days holding more than one tagged row."""
    tagged = Warehouse(spark, base, metrics=()).tagged
    return tagged.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


# ---------------------------------------------------------------- athlete windows


def _athlete_series(w: Warehouse) -> DataFrame:
    return win.with_day(w.heaviest)


def lagged_ewma(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per athlete, lagged exponentially weighted load at 7, 14, 21 and 28 day spans."""
    df = win.lagged_ewma(_athlete_series(_with_metrics(spark, base, [metric])), ATHLETE, {"": metric})
    return df.select(*DAILY_KEYS, *[f"ewma_{d}" for d in config.SPANS])


def ewma_acwr(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per athlete-day, the 7-day over the 28-day exponentially weighted load."""
    df = win.lagged_ewma(_athlete_series(_with_metrics(spark, base, [metric])), ATHLETE, {"": metric}, (7, 28))
    return win.ewma_acwr(df).select(*DAILY_KEYS, "acwr")


def acwr_band_days(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Athlete-days whose acute:chronic ratio sits outside the 0.9 to 1.2 band."""
    low, high = config.RATIO_BAND
    acwr = ewma_acwr(spark, base, metric)
    side = F.when(F.col("acwr") < low, "low").when(F.col("acwr") > high, "high")
    return acwr.select(*DAILY_KEYS, "acwr", side.alias("side")).where(F.col("side").isNotNull())


def trailing_stddev(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per athlete, population deviation of load over the previous 7 to 28 days."""
    df = win.trailing_stats(_athlete_series(_with_metrics(spark, base, [metric])), ATHLETE, {"": metric}, stats=("std",))
    return df.select(*DAILY_KEYS, *[f"std_{d}" for d in config.SPANS])


def trailing_zscore(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per athlete, today's load against the previous days' mean, in trailing deviations."""
    df = win.trailing_stats(_athlete_series(_with_metrics(spark, base, [metric])), ATHLETE, {"": metric}, stats=("z",))
    return df.select(*DAILY_KEYS, *[f"z_{d}" for d in config.SPANS])


def _tagged_series(w: Warehouse, metric: str) -> DataFrame:
    df = _athlete_series(w).where(F.col("tag").isNotNull())
    return win.tagged_stats(df, ATHLETE, {"": metric})


def tagged_mean(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per athlete and session type, mean load on same-tag days in the previous 14 to 28 days."""
    df = _tagged_series(_with_metrics(spark, base, [metric]), metric)
    return df.select(*DAILY_KEYS, "tag", *[f"tagged_mean_{d}" for d in config.TAGGED_SPANS])


def tagged_zscore(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per athlete and session type, today's load against the same-tag trailing mean."""
    df = _tagged_series(_with_metrics(spark, base, [metric]), metric)
    return df.select(*DAILY_KEYS, "tag", *[f"tagged_z_{d}" for d in config.TAGGED_SPANS])


def tagged_acwr(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per athlete and session type, today's load over the same-tag mean of 28 days."""
    df = _tagged_series(_with_metrics(spark, base, [metric]), metric)
    return df.select(*DAILY_KEYS, "tag", "tagged_acwr")


def gated_tagged_metrics(
    spark: SparkSession, base: str, metric: str = "total_player_load", standardize: bool = False
) -> DataFrame:
    """Same-tag trailing means that require enough history, and a score from each."""
    df = _athlete_series(_with_metrics(spark, base, [metric])).where(F.col("tag").isNotNull())
    df = win.gated_tagged_stats(df, ATHLETE, {"": metric}, standardize=standardize)
    return df.select(
        *DAILY_KEYS,
        "tag",
        *[f"gated_mean_{d}" for d in config.SPANS],
        *[f"gated_score_{d}" for d in config.SPANS],
    )


def fill_calendar(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Every calendar day of each athlete's span, inserted days marked."""
    return win.fill_calendar(_with_metrics(spark, base, [metric]).heaviest, ATHLETE, metric)


def l2_normalize(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Each athlete's daily load over the Euclidean norm of their whole series."""
    df = _with_metrics(spark, base, [metric]).heaviest
    return win.l2_normalize(df, ATHLETE, metric).select(*DAILY_KEYS, "x_l2")


def resample_daily(spark: SparkSession, base: str, load: str = "total_player_load") -> DataFrame:
    """Sessions bucketed into calendar days per athlete, empty days kept as rows."""
    sessions = Warehouse(spark, base, metrics=[load]).sessions
    per_day = sessions.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(load).alias("mean_load"), F.max(load).alias("max_load")
    )
    filled = win.fill_gaps(per_day, ATHLETE)
    return filled.select(
        *DAILY_KEYS, F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"), "mean_load", "max_load"
    )


# ---------------------------------------------------------------- scores over many metrics


def _flag_source(w: Warehouse, flag_input: str) -> tuple[DataFrame, dict[str, str]]:
    df = w.heaviest
    if flag_input == "raw":
        return df, {m: m for m in FLAG_METRICS}
    if flag_input != "ratio":
        raise ValueError("flag_input must be 'raw' or 'ratio'")
    df = win.lagged_ewma(win.with_day(df), ATHLETE, {m: m for m in FLAG_METRICS}, (7, 28))
    return df.select("*", *_acwr_columns(FLAG_METRICS)), {m: f"{m}_acwr" for m in FLAG_METRICS}


def load_flags(spark: SparkSession, base: str, flag_input: str = "raw") -> DataFrame:
    """High, low or neutral load flag per athlete-day for intensity, density and volume."""
    df, value_of = _flag_source(_with_metrics(spark, base, FLAG_METRICS), flag_input)
    return scores.load_flags(df, value_of, DAILY_KEYS)


def overall_flags(spark: SparkSession, base: str, flag_input: str = "raw") -> DataFrame:
    """Average flag and average absolute flag per athlete-day."""
    return scores.overall_flags(load_flags(spark, base, flag_input), DAILY_KEYS)


def monthly_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete and month, the days flagged high and low for each load group."""
    flags = load_flags(spark, base)
    counts = []
    for g in ("volume", "intensity", "density"):
        counts.append(F.count_if(F.col(f"{g}_flag") == 1).alias(f"{g}_high"))
        counts.append(F.count_if(F.col(f"{g}_flag") == -1).alias(f"{g}_low"))
    return flags.groupBy(*ATHLETE, month_start(F.col("date_id")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"), *counts
    )


def _ratios(w: Warehouse, metrics: Sequence[str]) -> DataFrame:
    df = win.lagged_ewma(_athlete_series(w), ATHLETE, {m: m for m in metrics}, (7, 28))
    return df.select(*DAILY_KEYS, *_acwr_columns(metrics))


def problem_metrics(spark: SparkSession, base: str) -> DataFrame:
    """How many of the six summary ratios sit outside the band, per athlete-day."""
    summary = config.METRIC_GROUPS["summary"]
    df = _ratios(_with_metrics(spark, base, summary), summary)
    return df.select(*DAILY_KEYS, scores.problem_count([F.col(f"{m}_acwr") for m in summary]).alias("problem_count"))


def out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Average distance of each group's ratios outside the band, per athlete-day."""
    metrics = sorted({m for ms in config.METRIC_GROUPS.values() for m in ms})
    df = _ratios(_with_metrics(spark, base, metrics), metrics)
    names = {"summary": "out_of_range_avg"}

    def group_cols(g: str):
        return [F.col(f"{m}_acwr") for m in config.METRIC_GROUPS[g]]

    return df.select(
        *DAILY_KEYS,
        *[
            scores.out_of_range(group_cols(g)).alias(names.get(g, f"{g}_out_of_range"))
            for g in ("summary", "intensity", "density", "volume")
        ],
    )


def athlete_composites(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete-day, group means of 28-day z-scores, same-tag ratios and EWMA ratios."""
    metrics = sorted({m for ms in config.METRIC_GROUPS.values() for m in ms})
    mm = {m: m for m in metrics}
    df = _athlete_series(_with_metrics(spark, base, metrics))
    df = win.measured(
        df, ATHLETE, win.trailing_measure(mm, (28,), ("z",)), win.tagged_measure(mm, spans=()), win.ewma_measure(mm, (7, 28))
    )
    df = df.select("*", *_acwr_columns(metrics))
    out = []
    for g in config.METRIC_GROUPS:
        out.append(scores.group_means({m: f"{m}_z_28" for m in metrics}, g).alias(f"{g}_z_avg"))
        out.append(scores.group_means({m: f"{m}_tagged_acwr" for m in metrics}, g).alias(f"{g}_tagged_acwr"))
        out.append(scores.group_means({m: f"{m}_acwr" for m in metrics}, g).alias(f"{g}_absolute_acwr"))
    return df.select(*DAILY_KEYS, *out)


# ---------------------------------------------------------------- team and position summaries


def full_participants(spark: SparkSession, base: str) -> DataFrame:
    """Athlete-days with full or starter availability, projected for summaries."""
    return groups.full_participants(_with_metrics(spark, base, config.ANALYSED_METRICS).heaviest)


def _team_daily(w: Warehouse) -> DataFrame:
    return groups.group_daily(groups.full_participants(w.heaviest, metrics=w.metrics), TEAM, w.metrics)


def _position_daily(w: Warehouse) -> DataFrame:
    return groups.group_daily(groups.full_participants(w.heaviest, metrics=w.metrics), POSITION, w.metrics)


def team_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean metrics of full participants per team, with the most common tags."""
    df = _team_daily(_with_metrics(spark, base, config.ANALYSED_METRICS))
    return df.select("team_id", "date_id", "tag", "tag_0", *config.ANALYSED_METRICS)


def position_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean metrics of full participants per team and position, with the most common tags."""
    df = _position_daily(_with_metrics(spark, base, config.ANALYSED_METRICS))
    return df.select("team_id", "position_name", "date_id", "tag", "tag_0", *config.ANALYSED_METRICS)


def _team_series(w: Warehouse) -> DataFrame:
    return win.with_day(win.cluster(_team_daily(w), TEAM))


def group_trailing_mean(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per team, the simple mean of daily means over the previous 7 to 28 days."""
    df = win.group_trailing(_team_series(_with_metrics(spark, base, [metric])), TEAM, {"": metric})
    return df.select("team_id", "date_id", *[f"mean_{d}" for d in config.SPANS])


def group_trailing_zscore(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per team, today's mean against the trailing mean, in whole-series deviations."""
    df = win.group_trailing(_team_series(_with_metrics(spark, base, [metric])), TEAM, {"": metric})
    return df.select("team_id", "date_id", *[f"z_{d}" for d in config.SPANS])


def absolute_acwr(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per team, today's mean over the simple mean of the previous 28 days."""
    df = win.group_trailing(_team_series(_with_metrics(spark, base, [metric])), TEAM, {"": metric})
    return df.select("team_id", "date_id", "acwr")


def series_zscore(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per team, each day's mean standardised against the whole team series."""
    df = win.series_zscore(_team_series(_with_metrics(spark, base, [metric])), TEAM, metric)
    return df.select("team_id", "date_id", "z")


def group_tagged_metrics(spark: SparkSession, base: str, metric: str = "total_player_load") -> DataFrame:
    """Per team and session type, same-tag trailing means, z-scores and ratio of daily means."""
    df = _team_series(_with_metrics(spark, base, [metric])).where(F.col("tag").isNotNull())
    df = win.tagged_stats(df, TEAM, {"": metric})
    return df.select(
        "team_id",
        "date_id",
        "tag",
        *[f"tagged_mean_{d}" for d in config.TAGGED_SPANS],
        *[f"tagged_z_{d}" for d in config.TAGGED_SPANS],
        "tagged_acwr",
    )


def tagged_composites(spark: SparkSession, base: str) -> DataFrame:
    """``group_composites`` with the team day's tag."""
    metrics = sorted({m for ms in config.METRIC_GROUPS.values() for m in ms})
    mm = {m: m for m in metrics}
    df = _team_series(_with_metrics(spark, base, metrics))
    df = win.group_trailing(df, TEAM, mm, spans=(28,))
    df = win.tagged_stats(df, TEAM, mm, spans=(28,))
    out = []
    for g in config.METRIC_GROUPS:
        out.append(scores.group_means({m: f"{m}_z_28" for m in metrics}, g).alias(f"{g}_z_avg"))
        out.append(scores.group_means({m: f"{m}_tagged_z_28" for m in metrics}, g).alias(f"{g}_tagged_z_avg"))
        out.append(scores.group_means({m: f"{m}_tagged_acwr" for m in metrics}, g).alias(f"{g}_tagged_acwr"))
        out.append(scores.group_means({m: f"{m}_acwr" for m in metrics}, g).alias(f"{g}_absolute_acwr"))
    return df.select("team_id", "date_id", "tag", *out)


def group_composites(spark: SparkSession, base: str) -> DataFrame:
    """Per team day, group means of z-scores, tagged z-scores, tagged ratios and absolute ratios."""
    return tagged_composites(spark, base).drop("tag")


def position_acwr_outliers(
    spark: SparkSession, base: str, metric: str = "total_player_load", band: tuple[float, float] = config.FLAG_BAND
) -> DataFrame:
    """Position-group days whose mean load is far from the previous four weeks' mean."""
    df = win.with_day(win.cluster(_position_daily(_with_metrics(spark, base, [metric])), POSITION))
    df = win.group_trailing(df, POSITION, {"": metric}, spans=())
    low, high = band
    return df.select("team_id", "position_name", "date_id", "acwr").where(
        (F.col("acwr") < low) | (F.col("acwr") > high)
    )


def approx_position_load_percentiles(
    spark: SparkSession, base: str, load: str = "total_player_load", accuracy: int = 10000
) -> DataFrame:
    """Per team, position and month: count, approximate median and 90th percentile of daily load."""
    df = _with_metrics(spark, base, [load]).heaviest.where(F.col(load).isNotNull())
    pct = F.percentile_approx(load, [0.5, 0.9], accuracy)
    out = df.groupBy("team_id", "position_name", month_start(F.col("date_id")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p")
    )
    return out.select("team_id", "position_name", "month", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


# ---------------------------------------------------------------- history bookkeeping


def _cutoffs(daily: DataFrame, overlap: int = config.OVERLAP_DAYS) -> DataFrame:
    latest = daily.groupBy("team_id").agg(F.max("date_id").alias("latest_date"))
    return latest.select("team_id", "latest_date", F.date_sub("latest_date", overlap).alias("cutoff"))


def refresh_cutoff(spark: SparkSession, base: str, overlap: int = config.OVERLAP_DAYS) -> DataFrame:
    """Per team, the latest stored day and the date a refresh rebuilds from."""
    return _cutoffs(Warehouse(spark, base, metrics=()).daily, overlap)


def date_slice(spark: SparkSession, base: str, lookback: int = config.ATHLETE_LOOKBACK_DAYS) -> DataFrame:
    """Daily rows after the team's cutoff minus the look-back, the slice a refresh recomputes."""
    daily = Warehouse(spark, base).daily
    cut = _cutoffs(daily).select(F.col("team_id").alias("_team"), F.date_sub("cutoff", lookback).alias("_from"))
    return daily.join(cut, F.col("team_id").eqNullSafe(F.col("_team"))).where(F.col("date_id") > F.col("_from")).select(*daily.columns)


def latest_day_counts(spark: SparkSession, base: str, days: int = 10) -> DataFrame:
    """Per team, athlete rows on each of the latest ten days."""
    counts = Warehouse(spark, base, metrics=()).daily.groupBy("team_id", "date_id").agg(F.count(F.lit(1)).alias("rows"))
    rank = F.row_number().over(Window.partitionBy("team_id").orderBy(F.col("date_id").desc()))
    return counts.select("*", rank.alias("_r")).where(F.col("_r") <= days).drop("_r")


def metric_view(spark: SparkSession, base: str, view: str = "summary", days: int = 7) -> DataFrame:
    """A named metric group for each athlete over the team's last few days."""
    metrics = list(dict.fromkeys(config.METRIC_VIEWS[view]))
    heaviest = Warehouse(spark, base, metrics=["total_player_load", *metrics], names=True).heaviest
    latest = heaviest.groupBy("team_id").agg(F.max("date_id").alias("_latest"))
    recent = heaviest.join(latest, "team_id").where(F.col("date_id") > F.date_sub("_latest", days))
    return recent.select(*DAILY_KEYS, "athlete_name", "tag", *metrics)


# ---------------------------------------------------------------- data quality reports


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per team: landed rows, distinct days, first and last valid day, missing loads, athletes."""
    raw = Warehouse(spark, base).raw_sessions
    valid = parse_iso_date(F.col("date_id"))
    load = F.col("total_player_load")
    return raw.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date_id").alias("distinct_dates"),
        F.min(valid).alias("first_date"),
        F.max(valid).alias("last_date"),
        F.count_if(load.isNull() | F.isnan(load)).alias("null_loads"),
        F.count_distinct("athlete_id").alias("athletes"),
    )


def late_row_report(spark: SparkSession, base: str, allowed_days: int = config.OVERLAP_DAYS) -> DataFrame:
    """Per team and fetch day, accepted rows that landed more than five days after their session day."""
    rows = ingest.accepted_sessions(Warehouse(spark, base).raw_sessions)
    delay = F.datediff(utc_date(F.col("fetched_at")), F.col("date_id"))
    late = rows.select("team_id", utc_date(F.col("fetched_at")).alias("fetch_date"), delay.alias("_delay")).where(
        F.col("_delay") > allowed_days
    )
    return late.groupBy("team_id", "fetch_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("_delay").cast("int").alias("max_delay_days")
    )


def unrostered_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Athlete sessions with statistics but no roster record, and the reverse."""
    w = Warehouse(spark, base, metrics=())
    keys = ["activity_id", "athlete_id"]
    stats = w.sessions.select(*keys, "team_id", F.lit("stats_only").alias("side"))
    roster = w.rosters.select(*keys, "team_id", F.lit("roster_only").alias("side"))
    both = stats.unionByName(roster).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.first("team_id").alias("team_id"), F.first("side").alias("side")
    )
    return both.where(F.col("_n") == 1).select(*keys, "team_id", "side")


def date_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Statistics rows whose day differs from their activity's local start day."""
    w = Warehouse(spark, base, metrics=())
    acts = w.activities.select("activity_id", F.col("date_id").alias("activity_date"), "start_ts")
    joined = w.sessions.join(acts, "activity_id")
    return joined.where(F.col("date_id") != F.col("activity_date")).select(
        "activity_id",
        "athlete_id",
        "team_id",
        F.col("date_id").alias("stats_date"),
        "activity_date",
        utc_date(F.col("start_ts")).alias("utc_date"),
    )


def namesake_athletes(spark: SparkSession, base: str) -> DataFrame:
    """Names that several athletes of one team share."""
    daily = Warehouse(spark, base, metrics=(), names=True).daily.where(F.col("athlete_name").isNotNull())
    pairs = daily.select("team_id", "athlete_name", "athlete_id").distinct()
    out = pairs.groupBy("team_id", "athlete_name").agg(
        F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("athlete_id")).alias("athlete_ids")
    )
    return out.where(F.col("ids") >= 2)


def error_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per team, metric and error type: reported errors and how many sit on a missing value."""
    w = Warehouse(spark, base)
    latest = ingest.latest_sessions(
        ingest.accepted_sessions(w.raw_sessions).select(*ingest.session_columns(names=False), "errors")
    )
    values = F.create_map(*[x for m in config.ALL_METRICS for x in (F.lit(m), finite_or_null(F.col(m)))])
    entries = latest.select("team_id", values.alias("_values"), F.explode("errors").alias("metric", "note"))
    value = F.try_element_at(F.col("_values"), slug_column_form(F.col("metric")))
    return entries.groupBy("team_id", "metric", F.col("note.type").alias("error_type")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(value.isNull()).alias("rows_with_null")
    )


def squad_availability(spark: SparkSession, base: str) -> DataFrame:
    """Per team day, athletes on the roster in each availability status."""
    avail = Warehouse(spark, base, metrics=()).availability
    t = F.col("tag_0")

    def athletes_where(cond):
        return F.count_distinct(F.when(cond, F.col("athlete_id")))

    named = ("Full", "Starter", "Modified", "Rehab")
    return avail.groupBy("team_id", "date_id").agg(
        F.count_distinct("athlete_id").alias("athletes"),
        *[athletes_where(t == s).alias(s.lower()) for s in named],
        athletes_where(t.isNull() | ~t.isin(*named)).alias("other"),
    )


def weekly_load_totals(spark: SparkSession, base: str, load: str = "total_player_load") -> DataFrame:
    """Per athlete and calendar week: total load, active days and the peak day's load."""
    daily = Warehouse(spark, base, metrics=[load]).daily
    return daily.groupBy(*ATHLETE, week_start(F.col("date_id")).alias("week_start")).agg(
        F.sum(load).alias("load"), F.count(F.lit(1)).alias("days"), F.max(load).alias("peak_load")
    )


def approx_active_athletes(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per team and month, an estimate of distinct athletes with any session."""
    sessions = Warehouse(spark, base, metrics=()).sessions
    return sessions.groupBy("team_id", month_start(F.col("date_id")).alias("month")).agg(
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("athletes_est")
    )


# ---------------------------------------------------------------- calendars


def month_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every date of each month holding recorded athlete days."""
    months = Warehouse(spark, base, metrics=()).daily.select(month_start(F.col("date_id")).alias("month")).distinct()
    return months.select("month", F.explode(month_dates(F.col("month"))).alias("date_id"))


def shifted_month_calendar(spark: SparkSession, base: str, shift: int = 1) -> DataFrame:
    """For each recorded day, every date of the month ``shift`` months earlier."""
    anchors = Warehouse(spark, base, metrics=()).daily.select(F.col("date_id").alias("anchor_date")).distinct()
    shifted = F.add_months(F.col("anchor_date"), -shift)
    return anchors.select("anchor_date", F.explode(month_dates(shifted)).alias("date_id"))


# ---------------------------------------------------------------- catalogues


def read_parameters(spark: SparkSession, base: str) -> DataFrame:
    """The metric catalogue as (seq, name, slug), rows without a slug dropped."""
    return Warehouse(spark, base).parameters.where(F.col("slug").isNotNull()).select("seq", "name", "slug")


def wanted_parameters(spark: SparkSession, base: str, match_column: str = "slug") -> DataFrame:
    """Catalogue entries whose column form matches one of the requested metric columns."""
    params = Warehouse(spark, base).parameters
    form = slug_column_form(F.col(match_column))
    return params.where(form.isin(*config.ALL_METRICS)).select("seq", "name", "slug")


def find_parameters(spark: SparkSession, base: str, s: str = "%") -> DataFrame:
    """Catalogue entries whose slug contains ``s`` literally (case-sensitive)."""
    params = Warehouse(spark, base).parameters
    return params.where(F.col("slug").contains(F.lit(s))).select("seq", "name", "slug")


def metric_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each slug's display name (the last catalogue entry wins) and derived report labels."""
    params = Warehouse(spark, base).parameters.where(F.col("slug").isNotNull())
    names = params.groupBy("slug").agg(F.max_by("name", "seq").alias("name"))
    return names.select(
        "slug",
        "name",
        F.concat("name", F.lit(" AC Ratio")).alias("acwr_label"),
        F.concat("name", F.lit(" 7-day Avg")).alias("ewma_label"),
    )


def missing_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Analysed metrics that the catalogue or the statistics table lacks."""
    w = Warehouse(spark, base)
    from strideline.sources.tables import table_path

    stats_columns = set(spark.read.parquet(table_path(base, "session_stats")).columns)
    catalogue = w.parameters.select(slug_column_form(F.col("slug")).alias("slug")).distinct()
    analysed = w.parameters.sparkSession.createDataFrame([(m,) for m in config.ANALYSED_METRICS], "slug string")
    from_catalogue = analysed.join(catalogue, "slug", "left_anti").select("slug", F.lit("catalogue").alias("missing_from"))
    from_stats = analysed.where(~F.col("slug").isin(*stats_columns)).select("slug", F.lit("stats").alias("missing_from"))
    return from_catalogue.unionByName(from_stats)


def read_teams(spark: SparkSession, base: str) -> DataFrame:
    """Team records: id, display name and UTC offset, as landed."""
    return Warehouse(spark, base).teams.select("team_id", "name", "time_zone")


def tag_catalog_usage(spark: SparkSession, base: str) -> DataFrame:
    """Each catalogue tag with the number of activities carrying it."""
    w = Warehouse(spark, base)
    acts = ingest.latest_activities(w.raw_activities)
    tags = acts.select("id", F.explode("tag_list").alias("t")).select(
        "id", F.col("t.tag_type_name").alias("tag_type_name"), F.col("t.tag_name").alias("tag_name")
    )
    usage = tags.groupBy("tag_type_name", "tag_name").agg(F.count_distinct("id").alias("activities"))
    cat = w.tag_catalog.select("tag_id", "tag_type_name", "tag_name")
    joined = cat.join(usage, ["tag_type_name", "tag_name"], "left")
    return joined.select(
        "tag_id", "tag_type_name", "tag_name", F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities")
    )


# ---------------------------------------------------------------- sessions with activity starts


def consolidated_tags(activities: DataFrame) -> DataFrame:
    """Per (team_id, start_ts): how many activities start then, and one settled tag.

    A lone activity keeps its tag; among several, the first by activity id whose
    tag contains 'MD'; 'na' when none does.
    """
    is_md = F.col("tag").contains(config.MATCH_DAY_MARK)
    first_md = F.min_by(F.struct(F.col("tag").alias("tag"), is_md.alias("md")), F.struct(~F.coalesce(is_md, F.lit(False)), F.col("activity_id")))
    out = activities.groupBy("team_id", "start_ts").agg(
        F.count(F.lit(1)).alias("activities"), F.max("tag").alias("_only"), first_md.alias("_md")
    )
    tag = (
        F.when(F.col("activities") == 1, F.col("_only"))
        .when(F.coalesce(F.col("_md.md"), F.lit(False)), F.col("_md.tag"))
        .otherwise(F.lit(config.NO_TAG))
    )
    return out.select("team_id", "start_ts", "activities", tag.alias("tag"))


def consolidate_tags(spark: SparkSession, base: str) -> DataFrame:
    """One session tag per team and start instant, preferring match-day tags."""
    return consolidated_tags(Warehouse(spark, base).activities)


def backfill(spark: SparkSession, base: str, after: str = config.BACKFILL_START) -> DataFrame:
    """Session-grain history since ``after``: clean sessions with start, settled tag and roster details.

    Publishes the backfilled session table and the activity start and tag table.
    """
    w = Warehouse(spark, base, after)
    acts = w.activities.select("activity_id", F.col("team_id").alias("_act_team"), "start_ts")
    starts = _publish(consolidated_tags(w.activities), "activity_starts", ())
    tags = starts.select(F.col("team_id").alias("_act_team"), "start_ts", "tag")
    rosters = w.rosters.select("activity_id", "athlete_id", "position_name", "tag_0", "tag_1")
    rows = (
        w.sessions.join(acts, "activity_id")
        .join(tags, ["_act_team", "start_ts"], "left")
        .join(rosters, ["activity_id", "athlete_id"], "left")
    )
    out = rows.select(
        "activity_id",
        "athlete_id",
        "team_id",
        "athlete_name",
        "date_id",
        "start_ts",
        "tag",
        "position_name",
        "tag_0",
        "tag_1",
        *config.ALL_METRICS,
    )
    return _publish(out, "backfill_sessions")


# ---------------------------------------------------------------- history tables


def write_history_tables(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Publish daily_stats and tagged_daily as headed CSV and as date-partitioned Parquet.

    The tables go to ``<path>/<table>_parquet`` and ``<path>/<table>_csv``, replacing what
    was there; ``path`` is a new folder by default. The CSV is written from the Parquet
    copy. Returns one row per table and format with the rows read back from what was written.
    """
    w = Warehouse(spark, base)
    path = (path or new_path(spark, "history_tables")).rstrip("/")
    counts = []
    for name, df in (("daily_stats", w.daily), ("tagged_daily", w.tagged)):
        pq, csv = f"{path}/{name}_parquet", f"{path}/{name}_csv"
        history.write_parquet(df, pq)
        history.write_csv(spark.read.parquet(pq).select(*df.columns), csv, order_by=("date_id", "athlete_name"))
        for fmt, reader in (("csv", spark.read.option("header", True).csv(csv)), ("parquet", spark.read.parquet(pq))):
            counts.append(reader.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.lit(fmt).alias("format"), "rows"
            ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored headed CSV daily table back with its declared types."""
    return history.read_csv(spark, path, DAILY_STATS)


def clean_history_table(spark: SparkSession, stored: DataFrame, name: str = "daily_stats_clean") -> DataFrame:
    """Rewrite a stored table without stray index and scratch columns, to a new path."""
    return _publish(history.drop_stray_columns(stored), name)


# ---------------------------------------------------------------- refresh


def replace_tail(spark: SparkSession, base: str, as_of: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Splice the next day's refresh into the daily table stored as of ``as_of``.

    The stored table is the daily rollup of rows landed before ``as_of``; the new
    batch is the rollup of rows landed before ``as_of`` plus one day. The run's
    per-team cutoffs are recorded first, then every stored date partition from
    the earliest cutoff onward is replaced.
    """
    first = to_datetime(as_of)
    raw = Warehouse(spark, base).raw_sessions
    root = new_path(spark, "daily_store")
    refresh.refresh_store(spark, root, raw, first)
    refresh.refresh_store(spark, root, raw, first + timedelta(days=1))
    return refresh.read_store(spark, root)


def refresh_store(
    spark: SparkSession, base: str, stored: str = "2025-09-01T00:00:00Z", run: str = "2025-10-01T00:00:00Z", root: str | None = None
) -> DataFrame:
    """Refresh the daily table stored as of ``stored`` at the instant ``run``, and report what changed per team day.

    ``root`` keeps the table, the cutoffs and the run log. Called again with the same
    root, a run that was stopped goes on, and one that ended only gives its report. A
    new folder is taken by default.
    """
    root = root or new_path(spark, "daily_store")
    raw = Warehouse(spark, base).raw_sessions
    for at in (stored, run):
        refresh.refresh_store(spark, root, raw, to_datetime(at))
    return refresh.run_changes(spark, root, to_datetime(run))


def refresh_all_tables(
    spark: SparkSession, base: str, stored: str = "2025-09-01T00:00:00Z", run: str = "2025-10-01T00:00:00Z", target: str | None = None
) -> DataFrame:
    """Refresh all six published tables, as they were at ``stored``, at the instant ``run``.

    They lie under ``target``, in folders named for the tables; earlier copies are
    replaced, and a stopped run goes on when it is called again. A new folder is taken
    by default. Returns each table's rows and mean acute:chronic ratio per team day.
    """
    target = target or new_path(spark, "published")
    for at in (stored, run):
        publish.refresh_tables(spark, base, target, to_datetime(at))
    return publish.day_report(spark, target)


def refresh_drift(spark: SparkSession, base: str, overlap: int = config.OVERLAP_DAYS) -> DataFrame:
    """Team days on which the table that daily refreshes leave behind differs from a full rebuild."""
    w = Warehouse(spark, base, names=False)
    return drift.team_day_drift(refresh.replayed_daily(w.raw_sessions, overlap, names=False), w.daily)


def refresh_replay(spark: SparkSession, base: str, overlap: int = config.OVERLAP_DAYS) -> DataFrame:
    """The daily table a refresh at 12:00 UTC every day over the whole fetch history ends with."""
    replayed = refresh.replayed_daily(Warehouse(spark, base).raw_sessions, overlap)
    return _publish(replayed, "daily_replayed")


# ---------------------------------------------------------------- streams


def stream_daily_rollup(spark: SparkSession, base: str, overlap: int = config.OVERLAP_DAYS, root: str | None = None) -> DataFrame:
    """The athlete daily table maintained from the landed statistics read as a stream.

    ``root`` keeps the stream's checkpoint and tables: a later call with the same root
    goes on where the last one ended. A new folder is taken by default.
    """
    from strideline.streaming import daily_stream

    root = root or new_path(spark, "daily_stream")
    daily = daily_stream.stream_daily(spark, daily_stream.session_stream(spark, base), root, overlap)
    return _publish(daily, "daily_streamed")


def upsert_activities(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One current row per activity from the stream of repeated activity pulls.

    ``root`` keeps the stream's checkpoint and tables: a later call with the same root
    goes on where the last one ended. A new folder is taken by default.
    """
    from strideline.streaming import merges

    root = root or new_path(spark, "activity_upserts")
    return merges.upsert_activities(spark, merges.activity_stream(spark, base), root)


def latest_athlete_status(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each athlete's current position and availability from the stream of roster fetches.

    ``root`` keeps the stream's checkpoint and tables: a later call with the same root
    goes on where the last one ended. A new folder is taken by default.
    """
    from strideline.streaming import merges

    w = Warehouse(spark, base, metrics=())
    root = root or new_path(spark, "athlete_status")
    return merges.latest_athlete_status(spark, merges.roster_stream(spark, base), w.activities, root)


# ---------------------------------------------------------------- wide reports


def athlete_metrics(spark: SparkSession, base: str, flag_input: str = "raw") -> DataFrame:
    """The athlete metrics table: every analysed metric's windows, ratios, flags and composites per calendar day."""
    from strideline.plans import reports

    return reports.athlete_metrics(Warehouse(spark, base).heaviest, ATHLETE, flag_input=flag_input)


def team_summary(spark: SparkSession, base: str, blank_is_full: bool = False) -> DataFrame:
    """The team summary table: full participants' daily means with trailing, tagged and composite measures."""
    from strideline.plans import reports

    return reports.group_summary(_with_metrics(spark, base, config.ANALYSED_METRICS).heaviest, TEAM, blank_is_full=blank_is_full)


def position_summary(spark: SparkSession, base: str, blank_is_full: bool = False) -> DataFrame:
    """The position summary table: the team summary per team and position."""
    from strideline.plans import reports

    return reports.group_summary(_with_metrics(spark, base, config.ANALYSED_METRICS).heaviest, POSITION, blank_is_full=blank_is_full)
