"""What coaches and data staff look at: the dashboard's pages, and reports on squads and on the data itself.

Like all jobs, each takes a SparkSession and the folder of landed tables. Pages are long
tables: one row for each value shown, named by its metric.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline import config
from strideline.functions.columns import safe_div
from strideline.operators import groups, ingest
from strideline.operators import windows as win
from strideline.operators.correlations import correlations
from strideline.operators.daily import DAILY_KEYS
from strideline.operators.spells import SPELL, following, number_spells
from strideline.plans.jobs import tagged_composites
from strideline.plans.warehouse import Warehouse

LOAD = "total_player_load"
ATHLETE, TEAM, POSITION = list(config.ATHLETE_KEYS), list(config.TEAM_KEYS), ["team_id", "position_name"]


def _warehouse(spark: SparkSession, base: str, metrics: Sequence[str], names: bool = False) -> Warehouse:
    """With the load as well, by which an athlete-day's heaviest row is picked."""
    return Warehouse(spark, base, metrics=[LOAD, *metrics], names=names)


def _in_minutes(df: DataFrame) -> DataFrame:
    return df.withColumn("average_duration_session", F.col("average_duration_session") / 60)


def _by_metric(df: DataFrame, keys: Sequence[str | Column], metrics: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """One row for each row and metric; ``values`` maps a result's name to the column of a metric ``m``, such as ``{m}_acwr``."""
    cells = [F.struct(F.lit(m).alias("metric"), *[F.col(source.format(m=m)).alias(name) for name, source in values.items()]) for m in metrics]
    return df.select(*keys, F.inline(F.array(*cells)))


def _latest_day(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.max("date_id").over(Window.partitionBy(*keys))


# ---------------------------------------------------------------- pages


def team_page(spark: SparkSession, base: str) -> DataFrame:
    """The team's latest values and trailing means, its recent practices of the latest type, and its load ratios over time.

    One row per view, team, day, metric and span (0 where a view has none).
    """
    m = config.TEAM_PAGE
    metrics = sorted({metric for shown in m.values() for metric in shown})
    w = _warehouse(spark, base, metrics)
    daily = groups.group_daily(groups.full_participants(w.heaviest, metrics=w.metrics), TEAM, w.metrics)
    df = win.measured(
        win.with_day(_in_minutes(daily)),
        TEAM,
        win.group_measure({f"averages_{x}": x for x in m["averages"]}),
        win.group_measure({f"ratios_{x}": x for x in m["ratios"]}, spans=()),
        win.tagged_measure({x: x for x in m["practices"]}, spans=(28,)),
    )
    last = F.max_by(F.struct("date_id", "tag"), "date_id").over(Window.partitionBy(*TEAM))
    df = df.withColumn("_last", last)
    today = F.col("date_id") == F.col("_last.date_id")
    recent = (F.col("date_id") > F.date_sub("_last.date_id", 36)) & (F.col("tag") == F.col("_last.tag"))
    views = [("latest", 0, today, "{m}"), *[("averages", span, today, f"averages_{{m}}_mean_{span}") for span in config.SPANS]]
    views += [("practices", 0, recent, "{m}_tagged_z_28"), ("ratios", 0, F.lit(True), "ratios_{m}_acwr")]
    # all views come from one pass over the team days
    cells = [
        F.struct(F.lit(view).alias("view"), F.lit(x).alias("metric"), F.lit(span).alias("span"), F.col(source.format(m=x)).alias("value"), shown.alias("_shown"))
        for view, span, shown, source in views
        for x in m[view]
    ]
    return df.select("team_id", "date_id", F.inline(F.array(*cells))).where("_shown").select("view", "team_id", "date_id", "metric", "span", "value")


def athlete_page(spark: SparkSession, base: str, metrics: Sequence[str] = config.ATHLETE_PAGE) -> DataFrame:
    """Each athlete's latest day: every metric's value, trailing means and load ratio, marked when outside the safe band."""
    low, high = config.RATIO_BAND
    df = win.with_day(_warehouse(spark, base, metrics, names=True).heaviest)
    df = win.lagged_ewma(df, ATHLETE, {m: m for m in metrics})
    df = df.withColumn("_last", _latest_day(df, ATHLETE)).where("date_id = _last")
    ewmas = {f"ewma_{span}": f"{{m}}_ewma_{span}" for span in config.SPANS}
    rows = _by_metric(df, [*DAILY_KEYS, "athlete_name"], metrics, {"value": "{m}", **ewmas})
    rows = rows.withColumn("acwr", safe_div(F.col("ewma_7"), F.col("ewma_28")))
    outside = F.coalesce((F.col("acwr") < low) | (F.col("acwr") > high), F.lit(False))
    return rows.select(*ATHLETE, "metric", "date_id", "athlete_name", "value", *ewmas, "acwr", outside.alias("outside_band"))


def position_page(spark: SparkSession, base: str, metrics: Sequence[str] = config.POSITION_PAGE) -> DataFrame:
    """Each player on the team's latest day beside the mean of their position, and that mean's load ratio."""
    w = _warehouse(spark, base, metrics)
    players = _in_minutes(groups.full_participants(w.heaviest, metrics=w.metrics))
    means = groups.group_daily(players, POSITION, metrics)
    means = win.group_trailing(win.with_day(win.cluster(means, POSITION)), POSITION, {m: m for m in metrics}, spans=())
    today = lambda df: df.withColumn("_last", _latest_day(df, TEAM)).where("date_id = _last").drop("_last")
    shown = today(means).select(
        F.col("team_id").alias("_team"), F.col("position_name").alias("_position"), *[F.col(m).alias(f"{m}_mean") for m in metrics], *[f"{m}_acwr" for m in metrics]
    )
    same = F.col("team_id").eqNullSafe(F.col("_team")) & F.col("position_name").eqNullSafe(F.col("_position"))
    keys = ["team_id", "position_name", "athlete_id", "date_id"]
    return _by_metric(today(players).join(shown, same), keys, metrics, {"value": "{m}", "position_mean": "{m}_mean", "position_acwr": "{m}_acwr"})


def calendar_page(spark: SparkSession, base: str) -> DataFrame:
    """Every day of the months in which a team practised, with the session type and load ratios of its practice days."""
    ratios = [f"{group}_{kind}_acwr" for group in ("summary", "intensity", "density", "volume") for kind in ("tagged", "absolute")]
    practised = tagged_composites(spark, base).withColumn("month", F.trunc("date_id", "month"))
    entry = F.struct("date_id", F.struct("tag", *ratios))
    # at most one entry for each day of the month
    months = practised.groupBy("team_id", "month").agg(F.map_from_entries(F.collect_list(entry)).alias("days"))
    dates = months.select("team_id", "month", "days", F.explode(F.sequence("month", F.last_day("month"))).alias("date_id"))
    day = F.element_at("days", F.col("date_id"))
    return dates.select("team_id", "month", "date_id", day.isNotNull().alias("practised"), day.alias("day")).select(
        "team_id", "month", "date_id", "practised", "day.*"
    )


def session_spread(spark: SparkSession, base: str) -> DataFrame:
    """Box plots of every practice day: how players' values spread around the median, per team and per position.

    Quartiles are exact, interpolated between neighbouring values. Days are summed up
    before metrics become rows, so the players' rows are never multiplied.
    """
    w = _warehouse(spark, base, sorted({m for shown in config.SPREAD.values() for m in shown}))
    players = groups.full_participants(w.heaviest, metrics=w.metrics)
    levels = []
    for level, metrics in config.SPREAD.items():
        keys = TEAM if level == "team" else POSITION
        box = [
            F.struct(
                F.lit(m).alias("metric"), F.count(m).alias("players"), F.min(m).alias("low"), F.percentile(m, F.lit([0.25, 0.5, 0.75])).alias("q"), F.max(m).alias("high")
            )
            for m in metrics
        ]
        days = players.groupBy(*keys, "date_id").agg(F.array(*box).alias("boxes")).select(*keys, "date_id", F.inline("boxes"))
        levels.append(days.where("players > 0").select(
            F.lit(level).alias("level"),
            "team_id",
            F.col("position_name") if level == "position" else F.lit(None).cast("string").alias("position_name"),
            "date_id", "metric", "players", "low", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "high",
        ))
    return levels[0].unionByName(levels[1])


# ---------------------------------------------------------------- squads


def metric_correlations(spark: SparkSession, base: str, metrics: Sequence[str] = config.ANALYSED_METRICS) -> DataFrame:
    """How closely each two metrics move together over a team's athlete days, to find those that repeat one another."""
    return correlations(_warehouse(spark, base, metrics).heaviest, "team_id", metrics)


def daily_status(w: Warehouse) -> DataFrame:
    """Each athlete's availability per roster day, one status whatever the positions: Rehab over Modified over Full."""
    tag = F.col("tag_0")
    status = F.min(tag)  # the smallest text, or null where there is none
    for value in reversed(config.AVAILABILITY_PRIORITY):
        status = F.when(F.coalesce(F.bool_or(tag == value), F.lit(False)), F.lit(value)).otherwise(status)
    return w.availability.groupBy(*DAILY_KEYS).agg(status.alias("status"))


def availability_spells(spark: SparkSession, base: str) -> DataFrame:
    """Each athlete's spells of equal availability, with their length, load and the status that followed.

    Days without a roster row don't break a spell.
    """
    w = Warehouse(spark, base, metrics=[LOAD], names=False)
    days = number_spells(daily_status(w), ATHLETE, "date_id", "status")
    spells = days.join(w.daily.select(*DAILY_KEYS, LOAD), DAILY_KEYS, "left").groupBy(*ATHLETE, SPELL).agg(
        F.min("date_id").alias("start_date"),
        F.max("date_id").alias("end_date"),
        F.first("status").alias("status"),
        F.count("*").alias("roster_days"),
        F.avg(LOAD).alias("mean_load"),
    )
    return spells.withColumn("next_status", following(ATHLETE, "status")).drop(SPELL)


def match_week_taper(spark: SparkSession, base: str, days: int = 6) -> DataFrame:
    """How each team's load builds up and tapers over the days before a match, also as a share of the match day's."""
    w = _warehouse(spark, base, ())
    daily = groups.group_daily(groups.full_participants(w.heaviest, metrics=[LOAD]), TEAM, [LOAD])
    is_match = F.upper(F.regexp_replace("tag", r"^\s+|\s+$", "")) == "MD"
    ahead = Window.partitionBy(*TEAM).orderBy("date_id").rowsBetween(0, Window.unboundedFollowing)
    to_match = F.datediff(F.min(F.when(is_match, F.col("date_id"))).over(ahead), F.col("date_id"))
    weeks = daily.withColumn("days_to_match", to_match).where(F.col("days_to_match") <= days)
    weeks = weeks.groupBy(*TEAM, "days_to_match").agg(F.count("*").alias("days"), F.avg(LOAD).alias("mean_load"))
    at_match = F.max(F.when(F.col("days_to_match") == 0, F.col("mean_load"))).over(Window.partitionBy(*TEAM))
    return weeks.withColumn("match_share", safe_div(F.col("mean_load"), at_match))


# ---------------------------------------------------------------- the data itself


def fetch_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Activities to request again, because no accepted statistics or no usable roster ever arrived for them.

    An activity leaves the list once both have landed; later failed fetches don't bring it back.
    """
    w = Warehouse(spark, base)
    with_stats = ingest.accepted_sessions(w.raw_sessions.select("activity_id", "athlete_id", "team_id", "date_id", "fetched_at"))
    with_stats = with_stats.select("activity_id").distinct().withColumn("_stats", F.lit(True))
    fetches = ingest.parse_roster_fetches(w.raw_payloads).groupBy("activity_id").agg(
        F.bool_or(F.col("reason").isNull()).alias("_roster"),
        F.count("*").alias("_fetches"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    rows = w.activities.select("activity_id", "team_id", "date_id").join(with_stats, "activity_id", "left").join(fetches, "activity_id", "left")
    rows = rows.withColumns({"needs_stats": F.col("_stats").isNull(), "needs_roster": ~F.coalesce("_roster", F.lit(False))})
    return rows.where("needs_stats OR needs_roster").select(
        "activity_id", "team_id", "date_id", "needs_stats", "needs_roster", F.coalesce("_fetches", F.lit(0)).cast("bigint").alias("roster_fetches"), "last_status"
    )


def activity_tag_history(spark: SparkSession, base: str) -> DataFrame:
    """Which session tag each activity had and when, over all listing pulls, so a changed report can be traced to an edited tag."""
    pulls = Warehouse(spark, base).raw_activities.select(
        F.col("id").alias("activity_id"), "pulled_at", F.struct("team_id", ingest.activity_tag(F.col("tag_list")).alias("tag")).alias("pull")
    )
    pulls = pulls.groupBy("activity_id", "pulled_at").agg(F.min("pull").alias("pull")).select("activity_id", "pulled_at", "pull.*")
    first_team = F.min_by("team_id", "pulled_at").over(Window.partitionBy("activity_id"))
    runs = number_spells(pulls.withColumn("team_id", first_team), ["activity_id"], "pulled_at", "tag").groupBy("activity_id", SPELL).agg(
        F.first("team_id").alias("team_id"), F.first("tag").alias("tag"), F.min("pulled_at").alias("valid_from"), F.count("*").alias("pulls")
    )
    return runs.select("activity_id", "team_id", "tag", "valid_from", following(["activity_id"], "valid_from").alias("valid_to"), "pulls")


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """What ingestion set aside, by team, source and reason, and how much of it no later fetch has made good."""
    w = Warehouse(spark, base)

    def marked(bad: DataFrame, good: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``bad`` with whether any row of ``good`` has its ``keys``; null keys match nothing."""
        return bad.join(good.select(*keys).distinct().withColumn("_good", F.lit(True)), list(keys), "left")

    session = ["activity_id", "athlete_id"]
    raw = w.raw_sessions.select(*session, "team_id", "date_id", "fetched_at")
    bad_rows = raw.where(ingest.session_rejection(raw).isNotNull())
    stats = marked(bad_rows, ingest.accepted_sessions(raw), session).withColumn("reason", F.when(F.col("date_id").isNull(), "no_date").otherwise("bad_date"))

    fetches = ingest.parse_roster_fetches(w.raw_payloads)
    usable = fetches.where("reason IS NULL").drop("reason", "body")
    unusable = fetches.where("reason IS NOT NULL").select("activity_id", "team_id", "fetched_at", F.when(F.col("status") == 200, "body").otherwise("status").alias("reason"))
    failed = marked(unusable, usable, ["activity_id"])

    records = ingest.roster_records(ingest.used_fetches(usable)).withColumn("athlete_id", F.col("rec.id"))
    refused = records.where("reason IS NOT NULL").withColumn("reason", F.replace("reason", F.lit("null "), F.lit("")))
    listed = marked(refused, records.where("reason IS NULL"), ["fetch_id", "athlete_id"])

    parts = [rows.select("team_id", F.lit(source).alias("source"), "reason", "_good", "fetched_at") for source, rows in (("stats", stats), ("fetch", failed), ("record", listed))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("team_id", "source", "reason").agg(
        F.count("*").alias("items"), F.count_if(F.col("_good").isNull()).alias("unresolved"), F.max("fetched_at").alias("last_seen")
    )
