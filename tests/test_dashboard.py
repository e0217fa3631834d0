"""Pages and reports against plain Python over the layers they are made from."""

import datetime as dt
import json
import math
import os
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from strideline import config
from strideline.operators.correlations import correlations
from strideline.plans import dashboard, jobs
from tests.compare import diff, rows_of_spark

PRIORITY = ["Rehab", "Modified", "Full"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def same(found, rows):
    want = found.sparkSession.createDataFrame(rows, found.schema)
    assert diff(rows_of_spark(found), rows_of_spark(want)) is None


def test_correlations_of_odd_columns(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(900, 5)) * [1, 1, 1e-3, 1, 1] + [0, 1e6, 5, 0, 0]
    values[:, 3], values[:, 4] = 0.1, values[:, 0] * 2 + values[:, 2]
    missing = rng.random(values.shape) < 0.2
    teams = [None if k % 5 == 0 else k % 5 for k in range(900)]
    rows = [(team, *[None if gone else float(x) for x, gone in zip(row, lost, strict=True)]) for team, row, lost in zip(teams, values, missing, strict=True)]
    rows += [(77, 1.0, 2.0, 3.0, None, None), (78, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "team_id long, " + ", ".join(f"c{k} double" for k in range(5))).repartition(7)
    found = {(r["team_id"], r["metric_a"], r["metric_b"]): (r["n"], r["correlation"]) for r in correlations(df, "team_id", [f"c{k}" for k in range(5)]).collect()}
    assert len(found) == 7 * 10
    for team in {row[0] for row in rows}:
        of_team = np.array([row[1:] for row in rows if row[0] == team], dtype=float)
        for a, b in combinations(range(5), 2):
            x, y = of_team[~np.isnan(of_team[:, [a, b]]).any(axis=1)][:, [a, b]].T
            n, r = found[team, f"c{a}", f"c{b}"]
            assert n == len(x)
            if n < 2 or len(set(x)) == 1 or len(set(y)) == 1:
                assert r is None
            else:
                assert math.isclose(r, np.corrcoef(x - x.mean(), y - y.mean())[0, 1], rel_tol=1e-7, abs_tol=1e-9)


def test_every_pair_of_metrics(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    found = dashboard.metric_correlations(spark, base).collect()
    assert len(found) == 325 * len({row["team_id"] for row in found}) > 0
    assert all(row["metric_a"] < row["metric_b"] and (row["correlation"] is None or abs(row["correlation"]) <= 1) for row in found)


def test_availability_spells(spark, folder):
    days, loads = defaultdict(set), {}
    for row in jobs.daily_availability(spark, folder).collect():
        days[row["team_id"], row["athlete_id"], row["date_id"]].add(row["tag_0"])
    for row in jobs.daily_rollup(spark, folder).collect():
        loads[row["team_id"], row["athlete_id"], row["date_id"]] = row["total_player_load"]
    order = lambda tag: (PRIORITY.index(tag) if tag in PRIORITY else 3 if tag is not None else 4, tag or "")
    series = sorted((key, min(tags, key=order)) for key, tags in days.items())
    want = []
    for athlete, rows in groupby(series, key=lambda row: row[0][:2]):
        spells = [list(spell) for _, spell in groupby(rows, key=lambda row: row[1])]
        for spell, following in zip(spells, [*spells[1:], [(None, None)]], strict=True):
            load = [loads[key] for key, _ in spell if key in loads]
            mean = sum(load) / len(load) if load else None
            want.append((*athlete, spell[0][0][2], spell[-1][0][2], spell[0][1], len(spell), mean, following[0][1]))
    same(dashboard.availability_spells(spark, folder), want)


def test_activity_tag_history(spark, folder):
    pulls = defaultdict(dict)
    for row in jobs.Warehouse(spark, folder).raw_activities.collect():
        tags = [tag["tag_name"] for tag in row["tag_list"] or [] if tag["tag_type_name"] == "Activity"]
        pulls[row["id"]][row["pulled_at"]] = (row["team_id"], "na" if not tags or tags[-1] is None else tags[-1])
    want = []
    for activity, of_time in pulls.items():
        times = sorted(of_time)
        runs = [list(run) for _, run in groupby(times, key=lambda time: of_time[time][1])]
        ends = [run[0] for run in runs[1:]] + [None]
        want += [(activity, of_time[times[0]][0], of_time[run[0]][1], run[0], end, len(run)) for run, end in zip(runs, ends, strict=True)]
    same(dashboard.activity_tag_history(spark, folder), want)


def test_match_week_taper(spark, data_root):
    base, of_team = os.path.join(data_root, "sf0.01"), defaultdict(list)
    for row in jobs.team_daily(spark, base).collect():
        of_team[row["team_id"]].append((row["date_id"], (row["tag"] or "").strip().upper() == "MD", row["total_player_load"]))
    want = []
    for team, days in of_team.items():
        by_distance = defaultdict(list)
        for day, _, load in days:
            ahead = [(match - day).days for match, is_match, _ in days if is_match and match >= day]
            if ahead and min(ahead) <= 6:
                by_distance[min(ahead)].append(load)
        means = {k: sum(x for x in loads if x is not None) / n if (n := sum(x is not None for x in loads)) else None for k, loads in by_distance.items()}
        want += [(team, k, len(loads), means[k], means[k] / means[0] if means[k] is not None and means.get(0) else None) for k, loads in by_distance.items()]
    assert want
    same(dashboard.match_week_taper(spark, base), want)


def test_session_spread(spark, folder):
    players = jobs.full_participants(spark, folder).collect()
    want = []
    for level, metrics in config.SPREAD.items():
        groups = defaultdict(list)
        for row in players:
            groups[row["team_id"], row["position_name"] if level == "position" else None, row["date_id"]].append(row)
        for key, rows in groups.items():
            for metric in metrics:
                if values := [row[metric] for row in rows if row[metric] is not None]:
                    want.append((level, *key, metric, len(values), *map(float, np.percentile(values, [0, 25, 50, 75, 100]))))
    same(dashboard.session_spread(spark, folder), want)


def _record_fault(record):
    return next((field for field in ("id", "first_name", "last_name", "tag_list") if record.get(field) is None), None)


def test_quarantine_report(spark, folder):
    w, items = jobs.Warehouse(spark, folder), defaultdict(list)
    rows = w.raw_sessions.select("activity_id", "athlete_id", "team_id", "date_id", "fetched_at").collect()

    def fault(day):
        try:
            return None if dt.date.fromisoformat(day) and len(day) == 10 else "bad_date"
        except ValueError:
            return "bad_date"
        except TypeError:
            return "no_date"

    good = {(row["activity_id"], row["athlete_id"]) for row in rows if fault(row["date_id"]) is None}
    for row in rows:
        if reason := fault(row["date_id"]):
            items[row["team_id"], "stats", reason].append(((row["activity_id"], row["athlete_id"]) not in good, row["fetched_at"]))
    usable, failed = defaultdict(list), []
    for row in w.raw_payloads.collect():
        try:
            body = json.loads(row["body"]) if row["status"] == 200 else None
        except (TypeError, ValueError):
            body = None
        if isinstance(body, list) and all(isinstance(record, dict) for record in body):
            usable[row["activity_id"]].append((row["fetched_at"], row["fetch_id"], row["team_id"], body))
        else:
            failed.append(row)
    for row in failed:
        items[row["team_id"], "fetch", "body" if row["status"] == 200 else "status"].append((row["activity_id"] not in usable, row["fetched_at"]))
    for fetches in usable.values():
        time, _, team, body = max(fetches, key=lambda fetch: fetch[:2])
        listed = {record["id"] for record in body if _record_fault(record) is None}
        for record in body:
            if reason := _record_fault(record):
                items[team, "record", reason].append((record.get("id") not in listed, time))
    want = [(*key, len(found), sum(open_ for open_, _ in found), max(time for _, time in found)) for key, found in items.items()]
    assert want
    same(dashboard.quarantine_report(spark, folder), want)


def test_pages_agree_with_the_jobs_of_one_metric(spark, folder):
    key = lambda row: (row["team_id"], row["date_id"])
    page = defaultdict(dict)
    for row in dashboard.team_page(spark, folder).collect():
        page[row["view"], row["metric"], row["span"]][key(row)] = row["value"]
    close = lambda a, b: (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
    team = {key(row): row for row in jobs.team_daily(spark, folder).collect()}
    last = {name: max(day for other, day in team if other == name) for name, _ in team}
    for metric in ("average_distance_session", "player_load_per_minute"):
        means = {key(row): row for row in jobs.group_trailing_mean(spark, folder, metric).collect()}
        ratios = {key(row): row["acwr"] for row in jobs.absolute_acwr(spark, folder, metric).collect()}
        tagged = {key(row): row["tagged_z_28"] for row in jobs.group_tagged_metrics(spark, folder, metric).collect()}
        assert page["ratios", metric, 0].keys() == ratios.keys()
        assert all(close(value, ratios[k]) for k, value in page["ratios", metric, 0].items())
        assert set(page["averages", metric, 14]) == set(last.items())
        assert all(close(value, means[k]["mean_14"]) for k, value in page["averages", metric, 14].items())
        shown = {k for k in team if (last[k[0]] - k[1]).days < 36 and team[k]["tag"] is not None and team[k]["tag"] == team[k[0], last[k[0]]]["tag"]}
        assert page["practices", metric, 0].keys() == shown
        assert all(close(value, tagged[k]) for k, value in page["practices", metric, 0].items())
    assert all(close(value, team[k]["average_duration_session"] / 60) for k, value in page["latest", "average_duration_session", 0].items())

    metric, athlete = "high_speed_running_avg", lambda row: (row["team_id"], row["athlete_id"], row["date_id"])
    ewma = {athlete(row): row for row in jobs.lagged_ewma(spark, folder, metric).collect()}
    acwr = {athlete(row): row["acwr"] for row in jobs.ewma_acwr(spark, folder, metric).collect()}
    found = dashboard.athlete_page(spark, folder).where(f"metric = '{metric}'").collect()
    assert {athlete(row) for row in found} == {max(keys) for _, keys in groupby(sorted(ewma), key=lambda k: k[:2]) for keys in [list(keys)]}
    for row in found:
        assert close(row["ewma_21"], ewma[athlete(row)]["ewma_21"]) and close(row["acwr"], acwr[athlete(row)])
        assert row["outside_band"] == (row["acwr"] is not None and not 0.9 <= row["acwr"] <= 1.2)


def test_position_page(spark, folder):
    players = jobs.full_participants(spark, folder).collect()
    last, means = defaultdict(lambda: dt.date.min), defaultdict(list)
    for row in players:
        last[row["team_id"]] = max(last[row["team_id"]], row["date_id"])
        if row["max_vel"] is not None:
            means[row["team_id"], row["position_name"], row["date_id"]].append(row["max_vel"])
    means = {key: sum(values) / len(values) for key, values in means.items()}
    want = []
    for row in players:
        team, position, day = row["team_id"], row["position_name"], row["date_id"]
        if day == last[team]:
            now = means.get((team, position, day))
            before = [x for (t, p, d), x in means.items() if (t, p) == (team, position) and 0 < (day - d).days <= 28]
            ratio = now / (sum(before) / len(before)) if before and now is not None and sum(before) else None
            want.append((team, position, row["athlete_id"], day, "max_vel", row["max_vel"], now, ratio))
    same(dashboard.position_page(spark, folder).where("metric = 'max_vel'"), want)


def test_fetch_worklist(spark, folder, tmp_path):
    for table in ("activities", "teams"):
        os.symlink(os.path.join(folder, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    # the samples have nearly everything, so each table lacks some activities here
    for table, rest in (("session_stats", 0), ("roster_payloads", 1)):
        rows = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        rows.where(f"activity_id IS NULL OR crc32(activity_id) % 5 != {rest}").write.parquet(str(tmp_path / f"{table}.parquet"))
    folder = str(tmp_path)
    w = jobs.Warehouse(spark, folder)
    with_stats = {row["activity_id"] for row in jobs.ingest_session_stats(spark, folder).select("activity_id").distinct().collect()}
    fetches = defaultdict(list)
    for row in w.raw_payloads.collect():
        try:
            body = json.loads(row["body"]) if row["status"] == 200 else None
        except (TypeError, ValueError):
            body = None
        usable = isinstance(body, list) and all(isinstance(record, dict) for record in body)
        fetches[row["activity_id"]].append((row["fetched_at"], row["fetch_id"], row["status"], usable))
    want = []
    for row in jobs.ingest_activities(spark, folder).collect():
        tried = fetches.get(row["activity_id"], [])
        needs = row["activity_id"] not in with_stats, not any(usable for *_, usable in tried)
        if any(needs):
            last = max(tried, key=lambda fetch: fetch[:2])[2] if tried else None
            want.append((row["activity_id"], row["team_id"], row["date_id"], *needs, len(tried), last))
    assert {row[3:5] for row in want} >= {(True, False), (False, True)}
    same(dashboard.fetch_worklist(spark, folder), want)


def test_calendar_page(spark, folder):
    tags = {(row["team_id"], row["date_id"]): row["tag"] for row in jobs.team_daily(spark, folder).select("team_id", "date_id", "tag").collect()}
    found = dashboard.calendar_page(spark, folder).persist()
    ratios = found.columns[5:]
    scores = {(row["team_id"], row["date_id"]): [row[name] for name in ratios] for row in jobs.group_composites(spark, folder).collect()}
    want = []
    for team, month in {(team, day.replace(day=1)) for team, day in tags}:
        day = month
        while day.month == month.month:
            key = team, day
            want.append((team, month, day, key in tags, tags.get(key), *scores.get(key, [None] * len(ratios))))
            day += dt.timedelta(days=1)
    assert any(row[3] for row in want) and not all(row[3] for row in want)
    same(found, want)
