"""Daily layer: sessions rolled up to athlete-days, availability, day tags, the tagged table.

Statistics stay clustered by athlete, as ingestion leaves them: the rollup, the join to
availability, the choice of the heaviest row and the athletes' series all work within an
athlete, so wide rows are shuffled once. What is joined to them is narrow, and is brought
to the athletes (``by_athlete``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline import config
from strideline.operators.windows import cluster

DAILY_KEYS = ["team_id", "athlete_id", "date_id"]


def by_athlete(rows: DataFrame) -> DataFrame:
    """``rows`` clustered by athlete, as clean sessions are."""
    return cluster(rows, ["athlete_id"])


def matched(daily: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join on the athlete day.

    A join would spread the wide daily rows anew, by all its keys. Grouped, they stay
    where they are if they are clustered by athlete, and only ``details`` move.
    """
    sides = []
    for name, rows in (("_daily", daily), ("_details", by_athlete(details))):
        values = [F.col(c) for c in rows.columns if c not in DAILY_KEYS] or [F.lit(True).alias(f"{name}_given")]
        sides.append(rows.where(F.col("team_id").isNotNull()).select(*DAILY_KEYS, F.struct(*values).alias(name)))
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*DAILY_KEYS).agg(
        F.collect_list("_daily").alias("_daily"), F.collect_list("_details").alias("_details")
    )
    return both.select(*DAILY_KEYS, "_details", F.inline("_daily")).select("*", F.inline("_details")).drop("_details")


def _rollup_expr(metric: str) -> Column:
    rule = config.rollup_rule(metric)
    c = F.col(metric)
    if rule == "min":
        return F.min(c).alias(metric)
    if rule == "max":
        return F.max(c).alias(metric)
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(metric)


def athlete_names(sessions: DataFrame) -> DataFrame:
    """Each athlete_id's most frequent non-null name, ties to the smallest."""
    return sessions.where(F.col("athlete_name").isNotNull()).groupBy("athlete_id").agg(
        F.mode("athlete_name", True).alias("athlete_name")
    )


def daily_rollup(sessions: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """One row per (team_id, athlete_id, date_id) with each metric's min, max or sum.

    NULLs are skipped; an all-NULL min or max is NULL and an all-NULL sum is 0.
    The name is the athlete's most frequent name over all of their sessions.
    Names and metrics that the sessions lack are left out. ``also`` are further aggregates.
    """
    metrics = [m for m in config.ALL_METRICS if m in sessions.columns]
    if metrics or also:
        daily = sessions.groupBy(*DAILY_KEYS).agg(*[_rollup_expr(m) for m in metrics], *also)
    else:
        daily = sessions.select(*DAILY_KEYS).distinct()
    if "athlete_name" not in sessions.columns:
        return daily
    named = daily.join(athlete_names(sessions), "athlete_id", "left")
    return named.select(*DAILY_KEYS, "athlete_name", *[name for name in daily.columns if name not in DAILY_KEYS])


def dated_rosters(rosters: DataFrame, activities: DataFrame) -> DataFrame:
    """Roster rows with their activity's local date and start instant."""
    acts = activities.select("activity_id", "date_id", "start_ts")
    return rosters.join(acts, "activity_id")


def _priority_status(tag: str, order: Column) -> tuple[Column, Column]:
    c = F.col(tag)
    status = F.lit(None).cast("string")
    fell_through = F.lit(True)
    for value in reversed(config.AVAILABILITY_PRIORITY):
        has = F.coalesce(F.bool_or(c == value), F.lit(False))
        status = F.when(has, F.lit(value)).otherwise(status)
        fell_through = fell_through & ~has
    first = F.min_by(F.struct(c.alias("v")), order)["v"]
    return F.when(fell_through, first).otherwise(status), fell_through


def daily_availability(dated: DataFrame) -> DataFrame:
    """One availability status per (team_id, athlete_id, date_id, position_name).

    For tag_0 and tag_1 separately: Rehab if any row has it, else Modified, else
    Full, else the first row's value (NULL included), rows ordered by start_ts,
    activity_id, seq. ``unknown`` marks tag_0 falling through to the first row.
    """
    order = F.struct("start_ts", "activity_id", "seq")
    tag_0, unknown = _priority_status("tag_0", order)
    tag_1, _ = _priority_status("tag_1", order)
    name = F.min_by(F.struct(F.col("athlete_name").alias("v")), order)["v"].alias("athlete_name")
    # rows with the same few values pack so tightly that merged partitions would fill a task's memory
    days = cluster(dated, ["team_id", "date_id"])
    return days.groupBy("team_id", "athlete_id", "date_id", "position_name").agg(
        *[name] * ("athlete_name" in dated.columns),
        tag_0.alias("tag_0"),
        tag_1.alias("tag_1"),
        unknown.alias("unknown"),
    )


def tagged_sessions(sessions: DataFrame, activities: DataFrame) -> DataFrame:
    """Clean sessions with their activity's tag (sessions without a kept activity drop)."""
    return sessions.join(activities.select("activity_id", "tag"), "activity_id")


def day_tag(tagged: DataFrame) -> DataFrame:
    """Per (team_id, date_id): the most frequent tag and activity id over athlete sessions.

    Attendance weights the vote; ties go to the smallest value; NULL tags do not count.
    """
    return tagged.groupBy("team_id", "date_id").agg(
        F.mode("tag", True).alias("tag"),
        F.mode("activity_id", True).alias("practice_tag"),
    )


def tagged_daily(availability: DataFrame, day_tags: DataFrame, daily: DataFrame) -> DataFrame:
    """Availability rows joined (inner) to the day tag and to the daily statistics."""
    avail = availability.select("team_id", "athlete_id", "date_id", "position_name", "tag_0", "tag_1")
    with_tag = avail.join(day_tags, ["team_id", "date_id"])
    joined = matched(daily, with_tag)
    metrics = [c for c in daily.columns if c not in DAILY_KEYS and c != "athlete_name"]
    return joined.select(
        *DAILY_KEYS, "position_name", *[c for c in daily.columns if c == "athlete_name"], "tag_0", "tag_1", "tag", "practice_tag", *metrics
    )


def keep_heaviest(tagged: DataFrame, load: str = "total_player_load") -> DataFrame:
    """One row per athlete-day: the greatest load (NULL lowest), then smallest position (NULL last)."""
    order = F.struct(
        F.col(load).isNull(),
        -F.col(load),
        F.col("position_name").isNull(),
        F.col("position_name"),
    )
    values = [c for c in tagged.columns if c not in DAILY_KEYS]
    picked = tagged.groupBy(*DAILY_KEYS).agg(F.min_by(F.struct(*values), order).alias("_row"))
    return picked.select(*DAILY_KEYS, "_row.*").select(*tagged.columns)


def attach_roster(daily: DataFrame, availability: DataFrame) -> DataFrame:
    """Daily rows inner-joined to availability; the daily side wins name clashes."""
    avail = availability.select(*DAILY_KEYS, "position_name", "tag_0", "tag_1")
    return matched(daily, avail).select(*daily.columns, "position_name", "tag_0", "tag_1")


def attach_day_tag(daily: DataFrame, day_tags: DataFrame) -> DataFrame:
    """Daily rows inner-joined to the day tag, replacing any tag already there."""
    base = daily.drop("tag", "practice_tag")
    return base.join(day_tags.select("team_id", "date_id", "tag", "practice_tag"), ["team_id", "date_id"]).select(
        *base.columns, "tag", "practice_tag"
    )


def duration_minutes(daily: DataFrame) -> DataFrame:
    """Average session duration in minutes; total duration stays in seconds."""
    return daily.select(
        *DAILY_KEYS,
        (F.col("average_duration_session") / 60).alias("average_duration_min"),
        "total_duration",
    )
