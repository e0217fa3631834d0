"""Declared schemas of the landed tables and of the stored daily tables.

Every read binds these schemas instead of inferring types, so a drifted or
partial file fails loudly or yields NULLs rather than silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

from strideline.config import ALL_METRICS

ERROR_NOTE = T.StructType([T.StructField("type", T.StringType()), T.StructField("message", T.StringType())])

SESSION_STATS = T.StructType(
    [
        T.StructField("activity_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("athlete_id", T.StringType()),
        T.StructField("athlete_name", T.StringType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("start_time_h", T.StringType()),
        T.StructField("end_time_h", T.StringType()),
        T.StructField("errors", T.MapType(T.StringType(), ERROR_NOTE)),
    ]
    + [T.StructField(m, T.DoubleType()) for m in ALL_METRICS]
    + [T.StructField("fetched_at", T.TimestampType())]
)

ACTIVITY_TAG = T.StructType(
    [T.StructField("tag_type_name", T.StringType()), T.StructField("tag_name", T.StringType())]
)

ACTIVITIES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("tag_list", T.ArrayType(ACTIVITY_TAG)),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

ROSTER_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("activity_id", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One athlete record inside a roster payload body; unknown fields are ignored.
ROSTER_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position_name", T.StringType()),
        T.StructField("jersey", T.StringType()),
        T.StructField("tag_list", T.ArrayType(T.StringType())),
    ]
)
ROSTER_BODY = T.ArrayType(ROSTER_RECORD)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PARAMETERS = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("parameter_type", T.StringType()),
    ]
)

TAG_CATALOG = T.StructType(
    [
        T.StructField("tag_id", T.StringType()),
        T.StructField("tag_type_name", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS = {
    "session_stats": SESSION_STATS,
    "activities": ACTIVITIES,
    "roster_payloads": ROSTER_PAYLOADS,
    "teams": TEAMS,
    "parameters": PARAMETERS,
    "tag_catalog": TAG_CATALOG,
}

# The stored daily table: one row per team, athlete and day.
DAILY_STATS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("athlete_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("athlete_name", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in ALL_METRICS]
)
