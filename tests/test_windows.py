import datetime as dt
import math
import random

from pyspark.sql import functions as F

from strideline.operators import windows as win

KEYS = ["team_id", "athlete_id"]
START = dt.date(2024, 1, 1)

# One athlete's series in January 2024 with a gap and a missing value.
WORKED = [(1, "MD-1", 100.0), (2, "MD", 200.0), (4, "MD-1", 300.0), (5, "MD", None), (9, "MD-1", 150.0), (20, "MD", 250.0)]


def _series(spark, rows, team=1, athlete="a"):
    data = [(team, athlete, START + dt.timedelta(days=d - 1), tag, x) for d, tag, x in rows]
    df = spark.createDataFrame(data, "team_id long, athlete_id string, date_id date, tag string, x double")
    return win.with_day(win.cluster(df, KEYS))


def _by_day(df, col):
    return {(r["date_id"] - START).days + 1: r[col] for r in df.select("date_id", col).collect()}


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_lagged_ewma_worked_series(spark):
    out = win.lagged_ewma(_series(spark, WORKED), KEYS, {"": "x"})
    e7, e28 = _by_day(out, "ewma_7"), _by_day(out, "ewma_28")
    expect7 = {1: 0, 2: 100, 4: 157.142857, 5: 229.133858, 9: 229.133858, 20: 175.334295}
    expect28 = {1: 0, 2: 100, 4: 151.785714, 5: 207.216353, 9: 207.216353, 20: 187.284152}
    for d in expect7:
        assert _close(e7[d], expect7[d]), (d, e7[d])
        assert _close(e28[d], expect28[d]), (d, e28[d])


def test_ewma_ratio_worked_series(spark):
    out = win.ewma_acwr(win.lagged_ewma(_series(spark, WORKED), KEYS, {"": "x"}, (7, 28)))
    acwr = _by_day(out, "acwr")
    expect = {1: None, 2: 1, 4: 1.035294, 5: 1.105771, 9: 1.105771, 20: 0.936194}
    for d, v in expect.items():
        assert _close(acwr[d], v), (d, acwr[d])


def test_trailing_stats_worked_series(spark):
    out = win.trailing_stats(_series(spark, WORKED), KEYS, {"": "x"}, spans=(7,))
    std, z, mean = _by_day(out, "std_7"), _by_day(out, "z_7"), _by_day(out, "mean_7")
    for d, v in {1: None, 2: 0.0, 4: 50.0, 5: 81.649658, 9: 50.0, 20: None}.items():
        assert _close(std[d], v), (d, std[d])
    for d, v in {1: None, 2: None, 4: 3.0, 5: None, 9: -2.0, 20: None}.items():
        assert _close(z[d], v), (d, z[d])
    for d, v in {1: None, 2: 100, 4: 150, 5: 200, 9: 250, 20: None}.items():
        assert _close(mean[d], v), (d, mean[d])


def test_tagged_stats_worked_series(spark):
    out = win.tagged_stats(_series(spark, WORKED), KEYS, {"": "x"})
    m14, m28 = _by_day(out, "tagged_mean_14"), _by_day(out, "tagged_mean_28")
    z28, ratio = _by_day(out, "tagged_z_28"), _by_day(out, "tagged_acwr")
    for d, v in {1: None, 2: None, 4: 100, 5: 200, 9: 200, 20: None}.items():
        assert _close(m14[d], v), (d, m14[d])
    for d, v in {1: None, 2: None, 4: 100, 5: 200, 9: 200, 20: 200}.items():
        assert _close(m28[d], v), (d, m28[d])
    for d, v in {1: None, 2: None, 4: 1.921538, 5: None, 9: -0.480384, 20: 1.414214}.items():
        assert _close(z28[d], v), (d, z28[d])
    for d, v in {1: None, 2: None, 4: 3, 5: None, 9: 0.75, 20: 1.25}.items():
        assert _close(ratio[d], v), (d, ratio[d])


def test_group_trailing_worked_series(spark):
    out = win.group_trailing(_series(spark, WORKED), KEYS, {"": "x"})
    out = win.series_zscore(out, KEYS, "x", "zs")
    z7, acwr, zs = _by_day(out, "z_7"), _by_day(out, "acwr"), _by_day(out, "zs")
    for d, v in {1: None, 2: 1.264911, 4: 1.897367, 5: None, 9: -1.264911, 20: None}.items():
        assert _close(z7[d], v), (d, z7[d])
    for d, v in {1: None, 2: 2, 4: 2, 5: None, 9: 0.75, 20: 1.333333}.items():
        assert _close(acwr[d], v), (d, acwr[d])
    for d, v in {1: -1.264911, 2: 0, 4: 1.264911, 5: None, 9: -0.632456, 20: 0.632456}.items():
        assert _close(zs[d], v), (d, zs[d])


def test_gated_means_need_history(spark):
    rows = [(1, "MD", 100.0), (2, "MD", 200.0), (4, "MD", 300.0), (5, "MD", None)]
    out = win.gated_tagged_stats(_series(spark, rows), KEYS, {"": "x"})
    g7 = _by_day(out, "gated_mean_7")
    assert g7 == {1: None, 2: None, 4: None, 5: 200.0}
    score = _by_day(out, "gated_score_7")
    assert score[5] is None


def test_l2_normalize_skips_nulls(spark):
    rows = [(1, "MD", 3.0), (2, "MD", None), (3, "MD", 4.0)]
    out = _by_day(win.l2_normalize(_series(spark, rows), KEYS, "x"), "x_l2")
    assert _close(out[1], 0.6) and out[2] is None and _close(out[3], 0.8)


def test_fill_calendar_marks_gap_days(spark):
    df = _series(spark, WORKED).drop("_day")
    out = win.fill_calendar(df, KEYS, "x")
    rows = {(r["date_id"] - START).days + 1: (r["x"], r["filled"]) for r in out.collect()}
    assert len(rows) == 20
    assert rows[3] == (None, True) and rows[4] == (300.0, False) and rows[5] == (None, False)


def _brute_ewma(points, d):
    """Direct formula: weights w**(t-s) over earlier non-null days."""
    w = (d - 1) / (d + 1)
    days = sorted(points)
    out = {}
    for t in days:
        prior = [(s, points[s]) for s in days if s < t and points[s] is not None]
        if not prior:
            out[t] = 0.0 if t == days[0] else None
            continue
        # Weights relative to the newest prior day: the common factor w**(t - last)
        # cancels in the ratio and would underflow after a long break.
        last = prior[-1][0]
        num = sum(w ** (last - s) * x for s, x in prior)
        den = sum(w ** (last - s) for s, _ in prior)
        out[t] = num / den
    return out


def test_lagged_ewma_matches_direct_formula_on_random_gappy_series(spark):
    rng = random.Random(7)
    data, expected = [], {}
    for a in range(6):
        day, points = 0, {}
        for _ in range(60):
            # Mostly short steps, sometimes a very long break (longer than a scaling block).
            day += rng.choice([1, 1, 2, 3, 5, 9]) if rng.random() > 0.03 else rng.randint(1500, 3000)
            points[day] = None if rng.random() < 0.15 else round(rng.uniform(-50, 900), 3)
        for t, x in points.items():
            data.append((1, f"a{a}", START + dt.timedelta(days=t), "MD", x))
        for d in (7, 28):
            for t, v in _brute_ewma(points, d).items():
                expected[(f"a{a}", t, d)] = v
    df = spark.createDataFrame(data, "team_id long, athlete_id string, date_id date, tag string, x double")
    out = win.lagged_ewma(win.with_day(win.cluster(df, KEYS)), KEYS, {"": "x"}, (7, 28))
    got = out.select("athlete_id", ((F.col("_day") - F.unix_date(F.lit(START))).alias("t")), "ewma_7", "ewma_28").collect()
    assert len(got) == len(data)
    for r in got:
        for d in (7, 28):
            exp = expected[(r["athlete_id"], r["t"], d)]
            val = r[f"ewma_{d}"]
            assert _close(val, exp, 1e-9), (r["athlete_id"], r["t"], d, val, exp)
            if val is not None:
                assert math.isfinite(val)


def test_today_value_does_not_change_todays_trailing_measures(spark):
    base = _series(spark, WORKED)
    bumped = _series(spark, [(d, t, (x * 10 if d == 9 and x is not None else x)) for d, t, x in WORKED])
    cols = ["ewma_7", "ewma_28"]
    a = _by_day(win.lagged_ewma(base, KEYS, {"": "x"}), cols[0])
    b = _by_day(win.lagged_ewma(bumped, KEYS, {"": "x"}), cols[0])
    assert a[9] == b[9]
    ma = _by_day(win.trailing_stats(base, KEYS, {"": "x"}), "mean_28")
    mb = _by_day(win.trailing_stats(bumped, KEYS, {"": "x"}), "mean_28")
    assert ma[9] == mb[9]


def test_weighted_means_of_all_spans_and_metrics_share_one_sort(spark):
    df = win.cluster(spark.createDataFrame([(1, 1, 2.0, 3.0)], f"k int, {win.DAY} int, x double, y double"), ["k"])
    plan = win.lagged_ewma(df, ["k"], {"x": "x", "y": "y"})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange") == 1


def test_small_series_partitions_are_not_merged(spark):
    df = win.cluster(spark.range(1000), ["id"])
    assert df.select(F.spark_partition_id().alias("part")).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_measures_and_missing_days_come_from_one_pass(spark):
    df = win.with_day(spark.createDataFrame([("a", dt.date(2024, 1, 1), "x", 2.0), ("a", dt.date(2024, 1, 4), "x", 6.0), ("b", dt.date(2024, 1, 2), None, 1.0)], "k string, date_id date, tag string, x double"))
    metrics = {"": "x"}
    both = win.measured(df, ["k"], win.trailing_measure(metrics, (7,), ("mean", "std", "z")), win.tagged_measure(metrics, spans=()), every_day=True)
    assert both._jdf.queryExecution().executedPlan().toString().count("FlatMapGroupsInArrow") == 1
    found = {(r.k, r.date_id.day): (r.filled, r.tag, r.x, r.mean_7, r.std_7, r.z_7, r.tagged_acwr) for r in both.collect()}
    gap = (True, None, None, None, None, None, None)
    assert found == {
        ("a", 1): (False, "x", 2.0, None, None, None, None),
        ("a", 2): gap,
        ("a", 3): gap,
        ("a", 4): (False, "x", 6.0, 2.0, 0.0, None, 3.0),
        ("b", 2): (False, None, 1.0, None, None, None, None),
    }
