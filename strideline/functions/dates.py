"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp instant, whatever the session time zone."""
    return utc_date_of_epoch(F.unix_seconds(ts))


def offset_seconds(offset: Column) -> Column:
    """Seconds east of UTC for a fixed offset text such as '-06:00' or '+01:00'.

    NULL or unparsable offsets give 0, i.e. UTC."""
    m = F.regexp_extract(offset, r"^\s*([+-])(\d{1,2}):?(\d{2})\s*$", 0)
    sign = F.when(F.regexp_extract(offset, r"^\s*([+-])", 1) == "-", -1).otherwise(1)
    hours = F.regexp_extract(offset, r"^\s*[+-](\d{1,2}):?(\d{2})", 1)
    minutes = F.regexp_extract(offset, r"^\s*[+-](\d{1,2}):?(\d{2})", 2)
    secs = sign * (hours.cast("int") * 3600 + minutes.cast("int") * 60)
    return F.when(m != "", secs).otherwise(F.lit(0))


def local_date_of_epoch(seconds: Column, offset: Column) -> Column:
    """Calendar date of epoch seconds at a fixed UTC offset."""
    return utc_date_of_epoch(seconds + offset_seconds(offset))


def day_number(d: Column) -> Column:
    """Days since 1970-01-01, for RANGE frames over calendar days."""
    return F.unix_date(d)


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: Column) -> Column:
    """First day of a date's month."""
    return F.trunc(d, "month")


def month_dates(anchor: Column) -> Column:
    """Array of every date in the anchor's calendar month."""
    first = F.trunc(anchor, "month")
    return F.sequence(first, F.last_day(anchor), F.expr("INTERVAL 1 DAY"))


def parse_iso_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' text as DATE, NULL when it is not a valid date in that form."""
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(strict, F.try_to_date(text, "yyyy-MM-dd"))


def to_datetime(text: str) -> datetime:
    """An ISO 8601 instant such as 2025-07-01T00:00:00Z; UTC where no offset is given."""
    found = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def instant(value: Column | str | datetime) -> Column:
    """A timestamp column for an instant, whatever the session's time zone."""
    if isinstance(value, str):
        value = to_datetime(value)
    if isinstance(value, datetime):
        value = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return F.timestamp_micros(F.lit(round(value.timestamp() * 1_000_000)))
    return value
