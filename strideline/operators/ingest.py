"""Ingest: landed service responses into clean, typed, one-version-per-key rows.

Each ingest returns the accepted rows and a quarantine of what it refused, with
a reason, so nothing disappears silently. Activities are deduplicated by aggregates
(``max_by``): partial aggregation collapses repeated landings map-side, so a hot key
(an activity pulled many times) never lands whole in one task. Roster fetches are
clustered by activity first, as their parsed records take much memory. Sessions are
ranked by version within their athlete, so that columns nobody asks for are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strideline import config
from strideline.functions.columns import finite_or_null
from strideline.functions.dates import local_date_of_epoch, parse_iso_date
from strideline.functions.text import clean_name
from strideline.operators.windows import cluster
from strideline.sources.schemas import ROSTER_BODY


@dataclass(frozen=True)
class Ingested:
    """Accepted rows and the quarantined remainder of one ingest."""

    rows: DataFrame
    quarantine: DataFrame


def _latest(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order``."""
    return _picked(df, keys, F.max_by, order)


def _first(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    return _picked(df, keys, F.min_by, order)


def _picked(df: DataFrame, keys: list[str], by: Callable[[Column, Column], Column], order: Column) -> DataFrame:
    """The row of each key that ``by`` picks. Keys stay out of what is compared, so Spark still knows how the rows are spread."""
    rest = F.struct(*[c for c in df.columns if c not in keys])
    return df.groupBy(*keys).agg(by(rest, order).alias("_row")).select(*keys, "_row.*").select(*df.columns)


def session_rejection(raw: DataFrame) -> Column:
    """Why a landed statistics row is refused, NULL when it is accepted."""
    return (
        F.when(F.col("activity_id").isNull(), F.lit("null activity_id"))
        .when(F.col("athlete_id").isNull(), F.lit("null athlete_id"))
        .when(F.col("date_id").isNull(), F.lit("null date_id"))
        .when(parse_iso_date(F.col("date_id")).isNull(), F.lit("invalid date_id"))
    )


def accepted_sessions(raw: DataFrame) -> DataFrame:
    """Landed statistics rows that pass validation, every version kept, date typed."""
    return raw.where(session_rejection(raw).isNull()).withColumn("date_id", parse_iso_date(F.col("date_id")))


def session_columns(metrics: Sequence[str] = config.ALL_METRICS, names: bool = True) -> list[str]:
    """The landed columns that clean sessions with these metrics are made of."""
    return ["activity_id", "athlete_id", "team_id", *["athlete_name"] * names, "date_id", "fetched_at", "seq", *metrics]


def latest_sessions(accepted: DataFrame) -> DataFrame:
    """The latest landed version of each (activity, athlete): latest fetched_at, then smallest seq.

    Rows are clustered by athlete, which also serves the daily rollup and the athletes'
    names: the metrics are shuffled once for all of these.
    """
    versions = Window.partitionBy("activity_id", "athlete_id").orderBy(F.desc_nulls_last("fetched_at"), F.asc_nulls_last("seq"))
    ranked = cluster(accepted, ["athlete_id"]).withColumn("_version", F.row_number().over(versions))
    return ranked.where(F.col("_version") == 1).drop("_version")


def shape_sessions(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Output shape of clean sessions: cleaned name, non-finite metrics as NULL; names and metrics as far as given.

    ``keep`` names further columns to keep.
    """
    given = set(latest.columns)
    return latest.select(
        "activity_id",
        "athlete_id",
        "team_id",
        *[clean_name(F.col(c)).alias(c) for c in ("athlete_name",) if c in given],
        "date_id",
        "fetched_at",
        *[finite_or_null(F.col(m)).alias(m) for m in config.ALL_METRICS if m in given],
        *keep,
    )


def ingest_session_stats(
    raw: DataFrame, metrics: Sequence[str] = config.ALL_METRICS, names: bool = True
) -> Ingested:
    """Validate landed statistics, keep the latest version per athlete session.

    Rejected: null activity_id, athlete_id or date_id, or a date_id that is not a
    valid yyyy-MM-dd date. Metric NaN and infinities become NULL; names are
    NFC, trimmed and single-spaced. The rows carry only ``metrics``, and athlete
    names if ``names``.
    """
    reason = session_rejection(raw)
    quarantine = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    rows = shape_sessions(latest_sessions(accepted_sessions(raw).select(*session_columns(metrics, names))))
    return Ingested(rows, quarantine)


def activity_tag(tag_list: Column) -> Column:
    """Name of the last tag whose type is exactly 'Activity'; 'na' when none or NULL."""
    acts = F.filter(tag_list, lambda t: t["tag_type_name"] == F.lit(config.ACTIVITY_TAG_TYPE))
    last = F.try_element_at(acts, F.lit(-1))
    return F.coalesce(last["tag_name"], F.lit(config.NO_TAG))


def _epoch_seconds(after: str | datetime) -> int:
    if isinstance(after, str):
        after = datetime.fromisoformat(after.replace("Z", "+00:00"))
    if after.tzinfo is None:
        after = after.replace(tzinfo=timezone.utc)
    return int(after.timestamp())


def latest_activities(activities: DataFrame) -> DataFrame:
    """The latest pull of each activity id."""
    return _latest(activities, ["id"], F.col("pulled_at"))


def ingest_activities(
    activities: DataFrame, teams: DataFrame, after: str | datetime = config.BACKFILL_START
) -> Ingested:
    """One row per activity from its latest pull, starting at or after ``after``.

    date_id is the start's calendar date at the team's UTC offset (UTC when the
    team or its offset is unknown); tag is the session type from the tag list.
    Rows with a NULL start_time are quarantined.
    """
    latest = latest_activities(activities)
    quarantine = latest.where(F.col("start_time").isNull()).withColumn("reason", F.lit("null start_time"))
    since = _epoch_seconds(after)
    kept = latest.where(F.col("start_time").isNotNull() & (F.col("start_time") >= F.lit(since)))
    zones = teams.select("team_id", "time_zone").dropDuplicates(["team_id"])
    rows = kept.join(zones, "team_id", "left").select(
        F.col("id").alias("activity_id"),
        "team_id",
        F.timestamp_seconds("start_time").alias("start_ts"),
        local_date_of_epoch(F.col("start_time"), F.col("time_zone")).alias("date_id"),
        activity_tag(F.col("tag_list")).alias("tag"),
        "pulled_at",
    )
    return Ingested(rows, quarantine)


def parse_roster_fetches(payloads: DataFrame) -> DataFrame:
    """Each landed roster fetch with its parsed record array and a refusal reason."""
    # the parser stops at the end of a value; as the only element of a list, nothing may follow the body
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ArrayType(ROSTER_BODY))
    parsed = payloads.withColumn("records", F.when(F.size(listed) == 1, F.get(listed, 0)))
    looks_like_array = F.col("body").rlike(r"(?s)^[ \t\r\n]*\[.*\][ \t\r\n]*$")
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("null body"))
        .when(~looks_like_array | F.col("records").isNull(), F.lit("unparsable body"))
        .when(~F.forall("records", lambda r: r.isNotNull()), F.lit("array element is not an object"))
    )
    return parsed.withColumn("reason", reason)


def roster_rejection(rec: Column) -> Column:
    """Why a roster record is refused, NULL when accepted."""
    return (
        F.when(rec["id"].isNull(), F.lit("null id"))
        .when(rec["first_name"].isNull(), F.lit("null first_name"))
        .when(rec["last_name"].isNull(), F.lit("null last_name"))
        .when(rec["tag_list"].isNull(), F.lit("null tag_list"))
    )


def roster_records(usable: DataFrame) -> DataFrame:
    """Explode usable fetches into one row per record with its 0-based seq and refusal reason."""
    exploded = usable.select(
        "fetch_id", "activity_id", "team_id", "fetched_at", F.posexplode("records").alias("seq", "rec")
    )
    return exploded.withColumn("reason", roster_rejection(F.col("rec")))


def shape_roster(records: DataFrame) -> DataFrame:
    """Accepted roster records in output shape."""
    rec = F.col("rec")
    tags = rec["tag_list"]
    position = rec["position_name"]
    for old, new in config.POSITION_RECODES.items():
        position = F.when(position == old, F.lit(new)).otherwise(position)
    return records.select(
        "activity_id",
        rec["id"].alias("athlete_id"),
        "team_id",
        clean_name(F.concat(rec["first_name"], F.lit(" "), rec["last_name"])).alias("athlete_name"),
        position.alias("position_name"),
        F.when(F.size(tags) == 0, F.lit(config.EMPTY_AVAILABILITY)).otherwise(F.get(tags, 0)).alias("tag_0"),
        F.get(tags, 1).alias("tag_1"),
        F.col("seq").cast("int").alias("seq"),
        "fetched_at",
        "fetch_id",
    )


def used_fetches(usable: DataFrame) -> DataFrame:
    """The usable fetch of each activity that its roster comes from: latest fetched_at, then largest fetch_id."""
    # rosters of a team pack so tightly that merged partitions would fill a task's memory once their records are spread
    return _latest(cluster(usable, ["activity_id"]), ["activity_id"], F.struct(F.col("fetched_at"), F.col("fetch_id")))


def ingest_rosters(payloads: DataFrame, names: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Roster payloads into one row per (activity_id, athlete_id).

    Per activity the latest usable fetch (status 200, body a JSON array of
    objects) is used, latest fetched_at then largest fetch_id. Records lacking
    id, first_name, last_name or tag_list are refused; an athlete listed twice
    keeps the lowest seq. Athlete names are left out unless ``names``. Returns (rows, refused fetches, refused records).
    """
    fetches = parse_roster_fetches(payloads)
    bad_fetches = fetches.where(F.col("reason").isNotNull()).drop("records")
    usable = fetches.where(F.col("reason").isNull()).drop("reason", "body")
    records = roster_records(used_fetches(usable))
    bad_records = records.where(F.col("reason").isNotNull()).select(
        "fetch_id", "activity_id", "team_id", "seq", F.to_json("rec").alias("record"), "reason"
    )
    accepted = records.where(F.col("reason").isNull()).withColumn("athlete_id", F.col("rec.id"))
    rows = shape_roster(_first(accepted, ["activity_id", "athlete_id"], F.col("seq"))).drop("fetch_id", *["athlete_name"] * (not names))
    return rows, bad_fetches, bad_records


def all_roster_records(payloads: DataFrame) -> DataFrame:
    """Accepted roster records of every usable fetch (not only the latest per activity)."""
    fetches = parse_roster_fetches(payloads)
    usable = fetches.where(F.col("reason").isNull()).drop("reason", "body")
    records = roster_records(usable)
    return shape_roster(records.where(F.col("reason").isNull()))
