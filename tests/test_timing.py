"""Early starts, concurrency peaks and close times against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from panelkit.operators import timing
from panelkit.plans import runs

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    opened = {r["log_id"]: r for r in read(base, "run_log")}
    closes = defaultdict(dict)
    for u in read(base, "run_updates"):
        if None not in (u["log_task_id"], u["status_flag"], u["log_msg"], u["log_id"]) and u["log_id"].strip(" "):
            closes[u["log_id"].lower()][u["update_id"]] = u
    return base, opened, closes


def read(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def newest(closes):
    return max(closes, key=lambda u: (u["updated_at"], u["update_id"]), default=None)


def test_premature_runs(spark, tables):
    base, opened, closes = tables
    rules, rejected = defaultdict(list), set()
    for r in read(base, "task_prerequisites"):
        rules[r["task_id"]].append(r)
        if r["prereq_task_id"] is None or r["allowed_status"] is None or any(s not in (-1, 1, 2, 3) for s in r["allowed_status"]):
            rejected.add(r["task_id"])
    by_day = defaultdict(list)
    for r in opened.values():
        by_day[r["log_task_id"], r["log_dt_time"].date()].append(r)

    def status(task, day, t=None):
        seen = [r for r in by_day[task, day] if t is None or r["log_dt_time"] < t]
        if not seen:
            return -1
        run = max(seen, key=lambda r: (r["log_dt_time"], r["log_id"].lower()))
        close = newest(u for u in closes[run["log_id"].lower()].values() if t is None or u["updated_at"] <= t)
        return close["status_flag"] if close else run["status_flag"]

    expected = []
    for r in opened.values():
        task, t = r["log_task_id"], r["log_dt_time"]
        if task in rules and task not in rejected:
            failed = sum(status(p["prereq_task_id"], t.date(), t) not in p["allowed_status"] for p in rules[task])
            if failed:
                finally_ = all(status(p["prereq_task_id"], t.date()) in p["allowed_status"] for p in rules[task])
                expected.append((r["log_id"], task, t, len(rules[task]), failed, finally_))
    assert expected
    assert sorted(map(tuple, runs.premature_runs(spark, base).collect())) == sorted(expected)


def test_run_concurrency_peaks(spark, tables):
    base, opened, closes = tables
    names = {r["task_id"]: r["database_name"] for r in read(base, "log_tasks")}
    pieces, total = defaultdict(list), 0
    for r in opened.values():
        close = newest(closes[r["log_id"].lower()].values())
        if close and close["updated_at"] > r["log_dt_time"]:
            start, end = r["log_dt_time"], close["updated_at"]
            total += (end - start).total_seconds()
            while start < end:
                midnight = dt.datetime.combine(start.date() + DAY, dt.time())
                pieces[names.get(r["log_task_id"]), start.date()].append((start, min(end, midnight)))
                start = midnight
    expected = {}
    for key, spans in pieces.items():
        n, best = 0, (0, None)
        changes = Counter()
        for a, b in spans:
            changes[a] += 1
            changes[b] -= 1
        for t in sorted(changes):
            n += changes[t]
            if n > best[0]:
                best = (n, t)
        expected[key] = (*best, sum((b - a).total_seconds() for a, b in spans))
    got = {(r.database_name, r.run_date): (r.peak_runs, r.peak_at, r.run_seconds) for r in runs.run_concurrency_peaks(spark, base).collect()}
    assert got.keys() == expected.keys()
    for key, (n, at, seconds) in expected.items():
        assert got[key][:2] == (n, at) and math.isclose(got[key][2], seconds, abs_tol=1e-3)
    assert math.isclose(sum(v[2] for v in got.values()), total, rel_tol=1e-9)


def test_run_close_survival(spark, tables):
    base, opened, closes = tables
    end = dt.datetime(2024, 4, 1)
    ages = defaultdict(list)
    for r in opened.values():
        if r["status_flag"] == 2 and r["log_dt_time"] <= end:
            first = min((u["updated_at"] for u in closes[r["log_id"].lower()].values()), default=None)
            closed = first is not None and first <= end
            ages[r["log_task_id"]].append((max(0, ((first if closed else end) - r["log_dt_time"]) // dt.timedelta(minutes=1)), closed))
    expected = {}
    for task, all_ages in ages.items():
        share = 1.0
        for age in sorted({a for a, closed in all_ages if closed}):
            at_risk, n = sum(a >= age for a, _ in all_ages), sum(a == age and closed for a, closed in all_ages)
            share *= 1 - n / at_risk
            expected[task, age] = (at_risk, n, share)
    got = {(r.log_task_id, r.age_minutes): (r.n_at_risk, r.n_closed, r.share_open) for r in runs.run_close_survival(spark, base).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and math.isclose(got[k][2], v[2], abs_tol=1e-9) for k, v in expected.items())


def test_peaks_around_midnight(spark):
    """Made-up runs: one over two nights, one that ends as another begins, one of an unknown task."""
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)
    current = spark.createDataFrame(
        [("a", 1, 1, at(1, 20), at(3)), ("b", 1, 1, at(2), at(2, 5)), ("c", 1, 1, at(2, 5), at(2, 6)), ("d", 9, 1, at(5), at(5, 1)), ("e", 1, 2, at(1), None)],
        "log_id string, log_task_id long, status_flag int, log_dt_time timestamp_ntz, closed_at timestamp_ntz")
    tasks = spark.createDataFrame([(1, "ops")], "task_id long, database_name string")
    got = {(r[0], r[1].day): tuple(r[2:]) for r in timing.run_concurrency_peaks(current, tasks).collect()}
    assert got == {("ops", 1): (1, at(1, 20), 4 * 3600.0), ("ops", 2): (2, at(2), 30 * 3600.0), (None, 5): (1, at(5), 3600.0)}
