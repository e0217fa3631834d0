"""What load has to do with rehab: who goes into it, and how athletes come back from it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline import config
from strideline.functions.columns import safe_div
from strideline.operators import windows as win
from strideline.operators.daily import DAILY_KEYS
from strideline.operators.logistic import fit_logistic
from strideline.operators.spells import SPELL, following, number_spells
from strideline.plans.dashboard import LOAD, daily_status
from strideline.plans.revisions import band
from strideline.plans.warehouse import Warehouse
from strideline.workspace import new_path

ATHLETE = list(config.ATHLETE_KEYS)
REHAB = "Rehab"


def load_ratios(w: Warehouse, metrics: Sequence[str], spans: Sequence[int] = (config.ACUTE_SPAN, config.CHRONIC_SPAN)) -> DataFrame:
    """Athlete days with ``{m}_ewma_{span}`` and ``{m}_acwr`` of each metric."""
    rows = win.lagged_ewma(win.with_day(w.heaviest), ATHLETE, {m: m for m in metrics}, spans)
    for metric in metrics:
        rows = win.ewma_acwr(rows, metric)
    return rows.drop(win.DAY)


def followed_up(statuses: DataFrame, rows: DataFrame, days: int = 7) -> DataFrame:
    """``rows`` of athletes who aren't in rehab and are on a roster again within ``days``; ``rehab`` tells whether in rehab then.

    Both hold an athlete day once at most. Days without a roster row count as not in rehab.
    """
    values = [name for name in rows.columns if name not in DAILY_KEYS]
    both = statuses.select(*DAILY_KEYS, F.struct("status").alias("_roster")).unionByName(
        rows.select(*DAILY_KEYS, F.struct(*values).alias("_row")), allowMissingColumns=True
    )
    both = win.cluster(both, ATHLETE).groupBy(*DAILY_KEYS).agg(F.first("_roster", True).alias("_roster"), F.first("_row", True).alias("_row"))
    ahead = win.series(ATHLETE).rangeBetween(1, days)
    in_rehab = F.coalesce(F.col("_roster.status") == REHAB, F.lit(False))
    both = win.with_day(both).withColumns(
        {"_now": in_rehab, "_seen": F.count("_roster").over(ahead), "rehab": F.coalesce(F.bool_or(in_rehab).over(ahead), F.lit(False))}
    )
    return both.where("_row IS NOT NULL AND NOT _now AND _seen > 0").select(*DAILY_KEYS, "rehab", "_row.*")


def rehab_risk_by_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Whether athletes whose load ratio leaves the safe band go into rehab more often in the following week.

    Per team and side of the band, with the risk relative to that inside the band.
    """
    w = Warehouse(spark, base, metrics=[LOAD], names=False)
    ratios = load_ratios(w, [LOAD]).select(*DAILY_KEYS, F.col(f"{LOAD}_acwr").alias("acwr")).where("acwr IS NOT NULL")
    sides = followed_up(daily_status(w), ratios).groupBy("team_id", band(F.col("acwr")).alias("band")).agg(
        F.count("*").alias("days"), F.count_if("rehab").alias("rehab_days")
    )
    sides = sides.withColumn("risk", F.col("rehab_days") / F.col("days"))
    inside = F.max(F.when(F.col("band") == "inside", F.col("risk"))).over(Window.partitionBy("team_id"))
    return sides.withColumn("relative_risk", safe_div(F.col("risk"), inside))


def rehab_risk_model(spark: SparkSession, base: str, metrics: Sequence[str] = config.METRIC_GROUPS["summary"], penalty: float = 0.005) -> DataFrame:
    """Which metrics' load ratios go with rehab in the following week, each adjusted for the others.

    One row per metric: its ratio's mean and deviation, and by what factor the odds of
    rehab rise with one deviation more. Empty where all athletes or none go into rehab.
    """
    w = Warehouse(spark, base, metrics=[LOAD, *metrics], names=False)
    ratios = load_ratios(w, list(dict.fromkeys([LOAD, *metrics]))).where(F.col(f"{LOAD}_acwr").isNotNull())
    ratios = ratios.select(*DAILY_KEYS, *[F.coalesce(f"{m}_acwr", F.lit(1.0)).alias(m) for m in metrics])
    path = new_path(spark, "rehab_risk")
    followed_up(daily_status(w), ratios).write.parquet(path)
    rows = spark.read.parquet(path)

    moments = [F.struct(F.avg(m).alias("mean"), F.when(F.min(m) < F.max(m), F.stddev_pop(m)).otherwise(0.0).alias("deviation")).alias(m) for m in metrics]
    of = rows.agg(F.count_distinct("rehab").alias("_outcomes"), *moments).first()
    found = []
    if of["_outcomes"] == 2:
        scaled: list[Column] = [(F.col(m) - of[m]["mean"]) / of[m]["deviation"] if of[m]["deviation"] else F.lit(0.0) for m in metrics]
        weights = fit_logistic(rows, F.col("rehab").cast("int"), scaled, penalty)[1:]
        found = [(m, of[m]["mean"], of[m]["deviation"], math.exp(weight)) for m, weight in zip(metrics, weights, strict=True)]
    return spark.createDataFrame(found, "metric string, mean_ratio double, deviation double, odds_ratio double")


def return_to_load(spark: SparkSession, base: str) -> DataFrame:
    """How each athlete came back from each stay in rehab: when they carried their earlier load again, and how steeply they got there.

    The time from a return to the next stay belongs to the earlier one, so one pass over
    an athlete's days, with the stays sorted among them, serves all stays.
    """
    w = Warehouse(spark, base, metrics=[LOAD], names=False)
    spells = number_spells(win.cluster(daily_status(w), ATHLETE), ATHLETE, "date_id", "status").groupBy(*ATHLETE, SPELL).agg(
        F.min("date_id").alias("start_date"), F.first("status").alias("status")
    )
    stays = spells.withColumn("returned_on", following(ATHLETE, "start_date")).where(F.col("status") == REHAB)
    stays = stays.withColumn("next_rehab", following(ATHLETE, "start_date"))
    stays = stays.select(*ATHLETE, F.col("start_date").alias("date_id"), F.struct("start_date", "returned_on", "next_rehab").alias("stay"))

    values = F.struct(*[F.col(f"{LOAD}_{name}").alias(name) for name in ("ewma_7", "ewma_28", "acwr")])
    days = load_ratios(w, [LOAD]).select(*DAILY_KEYS, values.alias("load"))
    timeline = win.cluster(stays.unionByName(days, allowMissingColumns=True), ATHLETE)
    # a stay sorts before the load of its first day, which is not earlier load
    in_order = Window.partitionBy(*ATHLETE).orderBy("date_id", F.col("stay").isNull())
    before = F.last("load", True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))["ewma_28"]
    timeline = timeline.withColumn("_baseline", F.when(F.col("stay").isNotNull(), F.struct(F.nullif(before, F.lit(0.0)).alias("baseline"))))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    timeline = timeline.select(
        *DAILY_KEYS, "load", F.last("stay", True).over(so_far).alias("stay"), F.last("_baseline", True).over(so_far)["baseline"].alias("baseline")
    ).where("stay IS NOT NULL")

    back = F.col("date_id") >= F.col("stay.returned_on")
    reached = back & (F.col("load.ewma_7") >= F.col("baseline") - 1e-9 * F.abs("baseline"))
    timeline = timeline.withColumns({"_back": back, "_reached": F.when(reached, F.col("date_id"))})
    recovered_on = F.min("_reached").over(Window.partitionBy(*ATHLETE, "stay"))
    rising = F.col("_back") & (F.col("recovered_on").isNull() | (F.col("date_id") <= F.col("recovered_on")))
    found = timeline.withColumn("recovered_on", recovered_on).groupBy(*ATHLETE, "stay").agg(
        F.first("baseline").alias("baseline"), F.first("recovered_on").alias("recovered_on"), F.max(F.when(rising, F.col("load.acwr"))).alias("peak_acwr")
    )
    return found.select(*ATHLETE, "stay.*", "baseline", "recovered_on", "peak_acwr")
