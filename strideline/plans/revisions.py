"""Load ratios as coaches saw them the next day, beside what they turned out to be."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline import config
from strideline.functions.columns import finite_or_null
from strideline.operators import ingest
from strideline.plans.refresh import session_versions
from strideline.plans.warehouse import Warehouse

LOAD = "total_player_load"
STILL_CURRENT = 2**31 - 1


def ratio(days: np.ndarray, loads: np.ndarray, held: np.ndarray) -> float:
    """Acute over chronic exponentially weighted mean of the days that are ``held``; NaN without any, or over zero."""
    if not held.any():
        return np.nan
    days, loads = days[held], loads[held]
    age = days[-1] - days
    acute, chronic = (np.average(loads, weights=((span - 1) / (span + 1)) ** age) for span in (config.ACUTE_SPAN, config.CHRONIC_SPAN))
    return acute / chronic if chronic else np.nan


def ratios_then_and_now(versions: DataFrame) -> DataFrame:
    """For each athlete day: the ratio by what the next day's refresh knew (``acwr_then``), and by all that landed since.

    ``versions`` has (team_id, athlete_id, date_id, run, next_run, load): a version counts
    in the runs from ``run`` to before ``next_run``. Loads before a day can change in any
    later run, so no running sum holds them. One athlete's versions are one task's
    rows, narrow ones, and as many as the athlete has had sessions and corrections.
    """

    def follow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        days, at = np.unique(rows["day"], return_inverse=True)
        load, run, next_run = (rows[name].to_numpy() for name in ("load", "run", "next_run"))

        def known(last_run: int) -> tuple[np.ndarray, np.ndarray]:
            current = (run <= last_run) & (next_run > last_run)
            return np.bincount(at, load * current, len(days)), np.bincount(at, current, len(days)) > 0

        loads, held = known(STILL_CURRENT - 1)
        found = []
        for i in np.flatnonzero(held):
            then_loads, then_held = known(days[i] + 1)
            found.append((days[i], ratio(days[:i], then_loads[:i], then_held[:i]), ratio(days[:i], loads[:i], held[:i])))
        out = pd.DataFrame(found, columns=["day", "acwr_then", "acwr_final"])
        out.insert(0, "team_id", pd.array([None if pd.isna(key[0]) else key[0]] * len(out), dtype="Int64"))
        out.insert(1, "athlete_id", key[1])
        return out

    rows = versions.select(
        *config.ATHLETE_KEYS, F.unix_date("date_id").alias("day"), "run", F.coalesce("next_run", F.lit(STILL_CURRENT)).alias("next_run"), "load"
    )
    schema = "team_id bigint, athlete_id string, day int, acwr_then double, acwr_final double"
    found = rows.groupBy(*config.ATHLETE_KEYS).applyInPandas(follow, schema)
    known = lambda name: F.when(~F.isnan(name), F.col(name)).alias(name)
    return found.select(*config.ATHLETE_KEYS, F.date_from_unix_date("day").alias("date_id"), known("acwr_then"), known("acwr_final"))


def band(acwr: Column) -> Column:
    """The side of the safe band on which a ratio lies: low, inside or high; null for none."""
    low, high = config.RATIO_BAND
    return F.when(acwr < low, "low").when(acwr > high, "high").when(acwr.isNotNull(), "inside")


def acwr_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Which load ratios coaches saw the next day were later proved wrong by late or corrected sessions.

    ``revised`` marks the days on which the ratio has changed sides of the safe band since.
    """
    accepted = ingest.accepted_sessions(Warehouse(spark, base).raw_sessions)
    load = F.coalesce(finite_or_null(F.col(LOAD)), F.lit(0.0))
    ratios = ratios_then_and_now(session_versions(accepted.withColumn("load", load), values=["load"]))
    return ratios.withColumn("revised", ~band(F.col("acwr_then")).eqNullSafe(band(F.col("acwr_final"))))
