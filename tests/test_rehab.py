"""Rehab reports and revised ratios against plain Python over the layers they are made from."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline import config
from strideline.operators.logistic import fit_logistic
from strideline.plans import dashboard, jobs, rehab
from tests.compare import diff, rows_of_spark

SUMMARY = config.METRIC_GROUPS["summary"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def seasons(data_root):
    """Enough weeks for rehab to follow on some days and not on others."""
    return os.path.join(data_root, "sf0.01")


def same(found, rows):
    want = found.sparkSession.createDataFrame(rows, found.schema)
    assert diff(rows_of_spark(found), rows_of_spark(want)) is None


def by_athlete(rows):
    of = defaultdict(dict)
    for row in rows:
        of[row["team_id"], row["athlete_id"]][row["date_id"]] = row
    return of


def counted_days(spark, folder):
    """(team, athlete, date, ratio, whether rehab follows) of the days that the risk reports count."""
    statuses = by_athlete(dashboard.daily_status(jobs.Warehouse(spark, folder)).collect())
    for athlete, days in by_athlete(jobs.ewma_acwr(spark, folder).collect()).items():
        roster = {day: row["status"] for day, row in statuses[athlete].items()}
        for day, row in days.items():
            week = [roster[d] for k in range(1, 8) if (d := day + dt.timedelta(days=k)) in roster]
            if row["acwr"] is not None and roster.get(day) != "Rehab" and week:
                yield *athlete, day, row["acwr"], "Rehab" in week


def test_rehab_risk_by_ratio(spark, seasons):
    groups = defaultdict(list)
    for team, _, _, acwr, follows in counted_days(spark, seasons):
        groups[team, "low" if acwr < 0.9 else "high" if acwr > 1.2 else "inside"].append(follows)
    risk = {key: sum(found) / len(found) for key, found in groups.items()}
    inside = lambda team: risk.get((team, "inside"))
    want = [(*key, len(found), sum(found), risk[key], risk[key] / inside(key[0]) if inside(key[0]) else None) for key, found in groups.items()]
    assert want
    same(rehab.rehab_risk_by_ratio(spark, seasons), want)


def test_rehab_risk_model(spark, seasons):
    counted = {row[:3]: row[4] for row in counted_days(spark, seasons)}
    y, ratios = np.array(list(counted.values()), dtype=float), []
    for metric in SUMMARY:
        of = {(row["team_id"], row["athlete_id"], row["date_id"]): row["acwr"] for row in jobs.ewma_acwr(spark, seasons, metric).collect()}
        ratios.append([1.0 if of[key] is None else of[key] for key in counted])
    found = {row["metric"]: row for row in rehab.rehab_risk_model(spark, seasons).collect()}
    r = np.array(ratios).T
    x = (r - r.mean(axis=0)) / r.std(axis=0)
    b = np.log([found[metric]["odds_ratio"] for metric in SUMMARY])
    assert np.allclose([found[metric]["mean_ratio"] for metric in SUMMARY], r.mean(axis=0))
    assert np.allclose([found[metric]["deviation"] for metric in SUMMARY], r.std(axis=0))
    low, high = -50.0, 50.0  # the intercept for which the predictions' mean is right
    for _ in range(100):
        a = (low + high) / 2
        p = 1 / (1 + np.exp(-(a + x @ b)))
        low, high = (a, high) if p.mean() < y.mean() else (low, a)
    assert np.abs((p - y) @ x / len(y) + 0.01 * b).max() < 1e-9  # no slope is left


def test_no_model_without_both_outcomes(spark, data_root):
    assert rehab.rehab_risk_model(spark, os.path.join(data_root, "sf0.001")).count() == 0


def test_logistic_weights_of_far_and_constant_features(spark):
    rows = spark.createDataFrame([(k % 7 == 0, float(k % 7 == 0) * 1000 + k, 0.0) for k in range(200)], "y boolean, far double, none double")
    a, far, none = fit_logistic(rows, F.col("y").cast("int"), [F.col("far") / 500, F.col("none")], 0.005)
    assert math.isfinite(a) and far > 1 and none == 0


def test_return_to_load(spark, folder):
    spells, ewma, acwr = defaultdict(list), by_athlete(jobs.lagged_ewma(spark, folder).collect()), by_athlete(jobs.ewma_acwr(spark, folder).collect())
    for row in dashboard.availability_spells(spark, folder).orderBy("start_date").collect():
        spells[row["team_id"], row["athlete_id"]].append(row)
    want = []
    for athlete, of in spells.items():
        for i, spell in enumerate(of):
            if spell["status"] != "Rehab":
                continue
            start, days = spell["start_date"], sorted(ewma[athlete])
            returned = of[i + 1]["start_date"] if i + 1 < len(of) else None
            again = next((other["start_date"] for other in of[i + 1 :] if other["status"] == "Rehab"), None)
            earlier = [day for day in days if day < start]
            baseline = (ewma[athlete][earlier[-1]]["ewma_28"] or None) if earlier else None
            after = [day for day in days if returned and day >= returned and (not again or day < again)]
            reach = lambda day: baseline is not None and (now := ewma[athlete][day]["ewma_7"]) is not None and now >= baseline * (1 - 1e-9)
            recovered = next((day for day in after if reach(day)), None)
            peaks = [acwr[athlete][day]["acwr"] for day in after if recovered is None or day <= recovered]
            want.append((*athlete, start, returned, again, baseline, recovered, max((x for x in peaks if x is not None), default=None)))
    assert want
    same(rehab.return_to_load(spark, folder), want)
