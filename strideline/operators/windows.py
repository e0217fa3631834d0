"""Calendar-aware window measures over keyed daily series.

A series is the rows of one key (an athlete, a team, a position, optionally
with a session tag). Frames are RANGE frames over the day number, so gaps in
the calendar count as days without any gap rows being materialised. The
``d``-day frame of a row dated ``t`` holds the series' rows dated ``t-d`` to
``t-1``.

Inputs are at daily grain: each series holds at most one row per calendar day,
so the largest window partition is bounded by the date span, not by data volume.
Callers cluster the input once by the series key (``cluster``); every window
below whose key extends it (e.g. key plus tag) reuses that single exchange.

Operators take ``metrics``, a mapping from output prefix to source column, and
add columns named ``<prefix>_<stat>`` (just ``<stat>`` for an empty prefix).

Measures of many metrics are worked out for all of them together (``measured``): as window
expressions, each metric's frames would be gone through again for every row. Callers
that need several give them to one call, since each call moves the rows anew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline import config
from strideline.functions import series as dated
from strideline.functions.columns import safe_div
from strideline.functions.dates import day_number

DAY = "_day"


def stat_name(prefix: str, stat: str) -> str:
    return f"{prefix}_{stat}" if prefix else stat


def cluster(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by the series key once, for all windows that follow.

    Windows widen rows, so a task's rows take many times the memory that they took in the
    shuffle. The number of partitions is therefore given: small ones aren't merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_day(df: DataFrame, date_col: str = "date_id") -> DataFrame:
    return df.withColumn(DAY, day_number(F.col(date_col)))


def series(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(DAY)


def previous_days(keys: Sequence[str], d: int) -> WindowSpec:
    """The d calendar days before the row's day, the day itself excluded."""
    return series(keys).rangeBetween(-d, -1)


def whole(keys: Sequence[str]) -> WindowSpec:
    """The entire series, later rows included."""
    return Window.partitionBy(*keys)


@dataclass(frozen=True)
class Measure:
    """Columns ``<prefix>_<stat>`` for each of ``metrics``, a mapping from prefix to source column.

    ``values`` takes a series' day numbers, its metrics (a row per day) and its labels (a
    number per day, -1 for none), and gives the same shape as the metrics for each stat.
    """

    metrics: Mapping[str, str]
    stats: Sequence[str]
    values: Callable[[np.ndarray, np.ndarray, np.ndarray | None], Mapping[str, np.ndarray]]
    label: str | None = None

    def columns(self) -> list[str]:
        return [stat_name(prefix, stat) for prefix in self.metrics for stat in self.stats]


def measured(df: DataFrame, keys: Sequence[str], *measures: Measure, every_day: bool = False) -> DataFrame:
    """``df`` with the columns of all ``measures``, from one pass over each series.

    A task holds one series at a time, and works on all its days and metrics together.
    With ``every_day`` the rows that ``fill_gaps`` adds come from the same pass.
    """

    def measure(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(DAY)
        days = rows[DAY].to_numpy().astype("int64")
        added = {}
        for one in measures:
            x = np.column_stack([rows[src].to_numpy().astype("float64") for src in one.metrics.values()])
            labels = None
            if one.label:
                labels = pa.array(rows[one.label].to_pylist()).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            found = one.values(days, x, labels)
            for i, prefix in enumerate(one.metrics):
                for stat in one.stats:
                    added[stat_name(prefix, stat)] = pa.array(np.ascontiguousarray(found[stat][:, i]), from_pandas=True)
        found = pa.Table.from_arrays([*rows.columns, *added.values()], names=[*rows.column_names, *added])
        return with_missing_days(found, keys, days) if every_day else found

    schema = T.StructType([T.StructField(field.name, field.dataType) for field in df.schema])
    for name in (name for one in measures for name in one.columns()):
        schema.add(name, T.DoubleType())
    return df.groupBy(*keys).applyInArrow(measure, schema.add("filled", T.BooleanType()) if every_day else schema)


def with_missing_days(rows: pa.Table, keys: Sequence[str], days: np.ndarray, date_col: str = "date_id") -> pa.Table:
    """One series' rows, and a row with only its key and date for each day missing between them; ``filled`` marks these."""
    missing = np.setdiff1d(np.arange(days[0], days[-1] + 1), days)
    filled = np.repeat([False, True], [len(days), len(missing)])
    spread = rows.take(pa.array(np.arange(len(filled)), mask=filled))
    for key in keys:
        spread = spread.set_column(spread.column_names.index(key), key, rows[key].take(pa.array(np.zeros(len(filled), "int64"))))
    dates = pa.array(np.concatenate([days, missing]).astype("int32")).cast(pa.date32())
    return spread.set_column(spread.column_names.index(date_col), date_col, dates).append_column("filled", pa.array(filled))


def trailing_measure(
    metrics: Mapping[str, str], spans: Sequence[int] = config.SPANS, stats: Sequence[str] = ("mean", "std", "z")
) -> Measure:
    """Trailing simple mean, population deviation and z-score over d-day frames.

    mean_d and std_d skip NULLs; std_d is 0 for one value and NULL for none.
    z_d = (x - mean_d) / std_d, NULL when x is NULL, the frame is empty or std is 0.
    """

    def values(days: np.ndarray, x: np.ndarray, labels: np.ndarray | None) -> dict[str, np.ndarray]:
        found = {}
        for d in spans:
            mean, std = dated.trailing(days, x, d)
            found |= {f"mean_{d}": mean, f"std_{d}": std, f"z_{d}": dated.ratio(x - mean, std)}
        return found

    return Measure(metrics, [f"{stat}_{d}" for d in spans for stat in ("mean", "std", "z") if stat in stats], values)


def trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, str],
    spans: Sequence[int] = config.SPANS,
    stats: Sequence[str] = ("mean", "std", "z"),
) -> DataFrame:
    """``df`` with ``trailing_measure``."""
    return measured(df, keys, trailing_measure(metrics, spans, stats))


def ewma_measure(metrics: Mapping[str, str], spans: Sequence[int] = config.SPANS) -> Measure:
    """Exponentially weighted mean of earlier days, with calendar gaps decaying weight.

    For span d and w = (d-1)/(d+1), the value on day t is
    sum(w**(t-s) * x(s)) / sum(w**(t-s)) over the series' days s < t with x(s) not
    NULL; 0 on the series' first day when nothing precedes it, else NULL when
    nothing does.
    """
    if any(d < 2 for d in spans):
        raise ValueError("EWMA spans must be at least 2 days")

    def values(days: np.ndarray, x: np.ndarray, labels: np.ndarray | None) -> dict[str, np.ndarray]:
        found = dated.lagged_ewma(days, x, spans)
        return {f"ewma_{d}": found[:, i] for i, d in enumerate(spans)}

    return Measure(metrics, [f"ewma_{d}" for d in spans], values)


def lagged_ewma(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, str],
    spans: Sequence[int] = config.SPANS,
) -> DataFrame:
    """``df`` with ``ewma_measure``."""
    return measured(df, keys, ewma_measure(metrics, spans))


def ewma_acwr(
    df: DataFrame,
    prefix: str = "",
    acute: int = config.ACUTE_SPAN,
    chronic: int = config.CHRONIC_SPAN,
    name: str = "acwr",
) -> DataFrame:
    """Acute:chronic ratio of the lagged EWMAs; NULL when either is NULL or chronic is 0."""
    a = F.col(stat_name(prefix, f"ewma_{acute}"))
    c = F.col(stat_name(prefix, f"ewma_{chronic}"))
    return df.withColumn(stat_name(prefix, name), safe_div(a, c))


def tagged_measure(
    metrics: Mapping[str, str],
    tag: str = "tag",
    spans: Sequence[int] = config.TAGGED_SPANS,
    ratio_span: int = config.CHRONIC_SPAN,
) -> Measure:
    """Same-tag trailing means, z-scores and ratio.

    tagged_mean_d: mean of non-null x on same-tag days in the d-day frame.
    tagged_z_d: (x - tagged_mean_d) / sample deviation of the whole same-tag series.
    tagged_acwr: x / same-tag mean of the previous ``ratio_span`` days.
    Rows with a NULL tag get NULLs.
    """
    stats = [*[f"tagged_mean_{d}" for d in spans], *[f"tagged_z_{d}" for d in spans], "tagged_acwr"]

    def values(days: np.ndarray, x: np.ndarray, labels: np.ndarray | None) -> dict[str, np.ndarray]:
        found = {stat: np.full(x.shape, np.nan) for stat in stats}
        for label in np.unique(labels[labels >= 0]):
            same = labels == label
            own = x[same]
            deviation = dated.sample_deviation(own)
            means = {d: dated.trailing(days[same], own, d)[0] for d in {*spans, ratio_span}}
            for d in spans:
                found[f"tagged_mean_{d}"][same] = means[d]
                found[f"tagged_z_{d}"][same] = dated.ratio(own - means[d], deviation)
            found["tagged_acwr"][same] = dated.ratio(own, means[ratio_span])
        return found

    return Measure(metrics, stats, values, tag)


def tagged_stats(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, str],
    tag: str = "tag",
    spans: Sequence[int] = config.TAGGED_SPANS,
    ratio_span: int = config.CHRONIC_SPAN,
) -> DataFrame:
    """``df`` with ``tagged_measure``."""
    return measured(df, keys, tagged_measure(metrics, tag, spans, ratio_span))


def gated_tagged_stats(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, str],
    tag: str = "tag",
    spans: Sequence[int] = config.SPANS,
    standardize: bool = False,
) -> DataFrame:
    """Same-tag trailing means that need history, and a score from each.

    gated_mean_d is the same-tag mean of the d-day frame when the frame holds at
    least 3 * (d // 7) values, else NULL. gated_score_d is x - gated_mean_d / s
    (s the whole same-tag series' sample deviation) by default, or
    (x - gated_mean_d) / s with ``standardize``.
    """
    tkeys = [*keys, tag]
    means, scores = [], []
    for prefix, src in metrics.items():
        x = F.col(src)
        s = F.stddev_samp(x).over(whole(tkeys))
        for d in spans:
            frame = previous_days(tkeys, d)
            need = 3 * (d // 7)
            gated = F.when(F.count(x).over(frame) >= need, F.avg(x).over(frame))
            means.append(gated.alias(stat_name(prefix, f"gated_mean_{d}")))
            mean_col = F.col(stat_name(prefix, f"gated_mean_{d}"))
            if standardize:
                score = safe_div(x - mean_col, F.col(f"_s_{prefix}"))
            else:
                score = F.when(F.col(f"_s_{prefix}") != 0, x - mean_col / F.col(f"_s_{prefix}"))
            scores.append(score.alias(stat_name(prefix, f"gated_score_{d}")))
        means.append(s.alias(f"_s_{prefix}"))
    staged = df.select("*", *means)
    return staged.select(*df.columns, *[c for c in staged.columns if "gated_mean_" in c], *scores)


def l2_normalize(df: DataFrame, keys: Sequence[str], src: str, name: str = "x_l2") -> DataFrame:
    """x / sqrt(sum of x*x over the whole series); NULL when x is NULL or the sum is 0."""
    x = F.col(src)
    norm = F.sqrt(F.sum(x * x).over(whole(keys)))
    return df.withColumn(name, safe_div(x, norm))


def series_zscore(df: DataFrame, keys: Sequence[str], src: str, name: str = "z") -> DataFrame:
    """(x - whole-series mean) / whole-series sample deviation."""
    x = F.col(src)
    mean = F.avg(x).over(whole(keys))
    s = F.stddev_samp(x).over(whole(keys))
    return df.withColumn(name, safe_div(x - mean, s))


def series_measure(metrics: Mapping[str, str]) -> Measure:
    """series_z: (x - whole-series mean) / whole-series sample deviation."""

    def values(days: np.ndarray, x: np.ndarray, labels: np.ndarray | None) -> dict[str, np.ndarray]:
        return {"series_z": dated.ratio(x - dated.mean(x), dated.sample_deviation(x))}

    return Measure(metrics, ["series_z"], values)


def group_measure(
    metrics: Mapping[str, str], spans: Sequence[int] = config.SPANS, ratio_span: int = config.CHRONIC_SPAN
) -> Measure:
    """Trailing simple means of a group's daily means, their z-scores and absolute ratio.

    mean_d: mean of non-null x in the d-day frame. z_d: (x - mean_d) / sample
    deviation of the whole series. acwr: x / mean of the previous ``ratio_span`` days.
    """

    def values(days: np.ndarray, x: np.ndarray, labels: np.ndarray | None) -> dict[str, np.ndarray]:
        deviation = dated.sample_deviation(x)
        means = {d: dated.trailing(days, x, d)[0] for d in {*spans, ratio_span}}
        found = {"acwr": dated.ratio(x, means[ratio_span])}
        for d in spans:
            found |= {f"mean_{d}": means[d], f"z_{d}": dated.ratio(x - means[d], deviation)}
        return found

    return Measure(metrics, [*[f"mean_{d}" for d in spans], *[f"z_{d}" for d in spans], "acwr"], values)


def group_trailing(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, str],
    spans: Sequence[int] = config.SPANS,
    ratio_span: int = config.CHRONIC_SPAN,
) -> DataFrame:
    """``df`` with ``group_measure``."""
    return measured(df, keys, group_measure(metrics, spans, ratio_span))


def fill_calendar(df: DataFrame, keys: Sequence[str], src: str, date_col: str = "date_id") -> DataFrame:
    """One row per calendar day from each series' first day to its last.

    Days with an input row carry its value as x (filled false); inserted days
    have x NULL and filled true.
    """
    return fill_gaps(df.select(*keys, date_col, F.col(src).alias("x")), keys, date_col=date_col)


def fill_gaps(df: DataFrame, keys: Sequence[str], keep: Sequence[str] = (), date_col: str = "date_id") -> DataFrame:
    """Add a row for each calendar day missing between a series' recorded days.

    Each recorded row is expanded to itself plus the days up to (not including)
    the series' next recorded day, inside the series' own partition: no join and
    no second pass over the input. Inserted rows keep the key, the date and the
    ``keep`` columns, have every other column NULL, and ``filled`` true.
    """
    nxt = F.lead(F.col(date_col)).over(Window.partitionBy(*keys).orderBy(date_col))
    ends = df.select("*", F.coalesce(F.date_sub(nxt, 1), F.col(date_col)).alias("_fill_last"))
    days = F.sequence(F.col(date_col), F.col("_fill_last"), F.expr("INTERVAL 1 DAY"))
    spread = ends.select("*", F.explode(days).alias("_fill_date"))
    filled = F.col("_fill_date") != F.col(date_col)
    fixed = set(keys) | set(keep)
    cols = []
    for c in df.columns:
        if c == date_col:
            cols.append(F.col("_fill_date").alias(date_col))
        elif c in fixed:
            cols.append(F.col(c))
        else:
            cols.append(F.when(~filled, F.col(c)).alias(c))
    return spread.select(*cols, filled.alias("filled"))
