"""Team and position summaries of full participants.

Athlete rows are first reduced to one row per group and day (a partial
aggregate, so a large team pre-reduces map-side); every window then runs on
that daily grain, keyed by team or by (team, position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline import config


def full_participants(
    heaviest: DataFrame,
    statuses: Sequence[str] = config.FULL_PARTICIPATION,
    metrics: Sequence[str] = config.ANALYSED_METRICS,
    blank_is_full: bool = False,
) -> DataFrame:
    """Athlete days whose tag_0 is exactly 'Full' or 'Starter', projected for summaries.

    With ``blank_is_full`` a NULL or blank tag_0 also counts as full participation.
    """
    keep = F.col("tag_0").isin(*statuses)
    if blank_is_full:
        keep = keep | F.col("tag_0").isNull() | (F.trim(F.col("tag_0")) == "")
    return heaviest.where(keep).select(
        "team_id", "athlete_id", "date_id", "position_name", "tag", "tag_0", "tag_1", *metrics
    )


def group_daily(
    participants: DataFrame,
    keys: Sequence[str] = config.TEAM_KEYS,
    metrics: Sequence[str] = config.ANALYSED_METRICS,
) -> DataFrame:
    """One row per group and day: the mean of each metric and the most common tag and tag_0.

    Means skip NULLs; the most common value skips NULLs and ties to the smallest.
    """
    return participants.groupBy(*keys, "date_id").agg(
        F.mode("tag", True).alias("tag"),
        F.mode("tag_0", True).alias("tag_0"),
        *[F.avg(m).alias(m) for m in metrics],
    )
