"""Held requests, rerun plans and outages against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from panelkit.operators import incidents
from panelkit.plans import gates, runs
from panelkit.sinks.versioned import VersionedTable

DAY = dt.timedelta(days=1)


def read(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_scheduler_replay(spark, base, tmp_path):
    closes, by_day, rules, rejected = defaultdict(list), defaultdict(list), defaultdict(list), set()
    for u in read(base, "run_updates"):
        if None not in (u["log_task_id"], u["log_msg"], u["log_id"]) and u["log_id"].strip(" "):
            closes[u["log_id"].lower()].append((u["updated_at"], u["update_id"], u["status_flag"]))
    for r in {r["log_id"]: r for r in read(base, "run_log")}.values():
        by_day[r["log_task_id"], r["log_dt_time"].date()].append((r["log_dt_time"], r["log_id"].lower(), r["status_flag"]))
    for r in read(base, "task_prerequisites"):
        rules[r["task_id"]].append(r)
        if r["prereq_task_id"] is None or r["allowed_status"] is None or any(s not in (-1, 1, 2, 3) for s in r["allowed_status"]):
            rejected.add(r["task_id"])

    def status(task, day, t):
        seen = max((r for r in by_day[task, day] if r[0] <= t), default=None)
        return -1 if seen is None else max((c for c in closes[seen[1]] if c[0] <= t), default=seen)[2]

    judged = {r.request_id: r for r in gates.gate_evaluation(spark, base).collect()}
    expected, passed = {}, defaultdict(list)
    for q in read(base, "gate_requests"):
        known, task = judged[q["request_id"]], q["task_id"]
        expected[q["request_id"]] = (known.decision if known.decision in ("invalid", "skip_holiday") else "expired", None)
        if known.decision in ("invalid", "skip_holiday"):
            continue
        day = known.ref_date
        opened = [r for p in rules[task] for r in by_day[p["prereq_task_id"], day]]
        times = {q["requested_at"], *(r[0] for r in opened), *(c[0] for r in opened for c in closes[r[1]])}
        end = dt.datetime.combine(day, dt.time()) + DAY
        for t in sorted(t for t in times if q["requested_at"] <= t < end):
            if all(status(p["prereq_task_id"], day, t) in p["allowed_status"] for p in rules[task]):
                passed[task, day].append((t, q["request_id"]))
                break
    for first, *others in map(sorted, passed.values()):
        expected[first[1]] = ("run", first[0])
        expected |= {request: ("already_run", None) for _, request in others}
    for _ in range(2):  # running the job again opens no run twice
        rows = gates.run_scheduler_replay(spark, base, str(tmp_path)).collect()
    assert {r.request_id: (r.decision, r.started_at) for r in rows} == expected
    assert {d for d, _ in expected.values()} >= {"run", "invalid", "skip_holiday"}
    opens = VersionedTable(spark, f"{tmp_path}/run_opens", runs.OPEN_SCHEMA).read().collect()
    assert sorted((r.request_id, r.log_dt_time) for r in opens) == sorted((k, t) for k, (d, t) in expected.items() if d == "run")
    rejects = VersionedTable(spark, f"{tmp_path}/request_rejects", gates.REQUEST_REJECT_SCHEMA).read().collect()
    assert {r.request_id for r in rejects} == {k for k, (d, _) in expected.items() if d == "invalid"}


def test_rerun_plan(spark, base):
    up = defaultdict(set)
    for r in read(base, "task_prerequisites"):
        if r["prereq_task_id"] is not None:
            up[r["task_id"]].add(r["prereq_task_id"])
    above = {}
    for task in list(up):
        seen, todo = set(), list(up[task])
        while todo:
            one = todo.pop()
            if one not in seen:
                seen.add(one)
                todo += up.get(one, ())
        above[task] = seen
    failed = defaultdict(set)
    for r in runs.latest_task_status(spark, base).collect():
        if r.status_flag == 2:
            failed[r.run_date].add(r.log_task_id)
    expected = []
    for day, bad in failed.items():
        plan = bad | {t for t, a in above.items() if a & bad}

        def wave(task):
            group = {task} | {t for t in above.get(task, ()) if task in above.get(t, ())}
            return max((wave(p) + 1 for t in group for p in up.get(t, ()) if p in plan - group), default=0)

        expected += [(day, t, t in bad, len(above.get(t, set()) & bad - {t}), wave(t)) for t in plan]
    assert len({w for *_, w in expected}) > 1
    assert sorted(map(tuple, gates.rerun_plan(spark, base).collect())) == sorted(expected)


def plain_incidents(current):
    """``current``: (log_id, task, status, message, opened, closed) of every run."""
    quiet, failures, found = dt.timedelta(minutes=30), defaultdict(list), []
    for _, task, status, message, _, closed in current:
        if status == 2 and message and message.startswith("An error occurred:\n") and closed and message[19:].strip():
            failures[message[19:]].append((closed, task))
    for signature, rows in failures.items():
        groups = []
        for row in sorted(rows):
            if not groups or row[0] - groups[-1][-1][0] > quiet:
                groups.append([])
            groups[-1].append(row)
        for group in groups:
            last = {task: at for at, task in group}
            if len(last) > 1:
                again = [min((c or o for _, t, s, _, o, c in current if t == task and s in (1, 3) and o > at), default=None) for task, at in last.items()]
                found.append((signature, group[0][0], group[-1][0], len(group), len(last), group[0][1], None if None in again else max(again)))
    return sorted(found, key=str)


def test_shared_error_incidents(spark, base):
    current = [tuple(r) for r in runs._signed_runs(spark, base).collect()]
    assert sorted(map(tuple, runs.shared_error_incidents(spark, base).collect()), key=str) == plain_incidents(current)


def test_incident_borders(spark):
    """Made-up failures: exactly 30 minutes apart, a microsecond more, equal times, and a run opened as another failed."""
    t0, m = dt.datetime(2024, 3, 1, 10, 59), dt.timedelta(minutes=1)
    bad = [(1, t0), (2, t0 + 30 * m), (3, t0 + 60 * m), (3, t0 + 90 * m + dt.timedelta(microseconds=1)), (5, t0 + 91 * m), (4, t0 + 91 * m)]
    rows = [(f"f{i}", task, 2, "An error occurred:\nlost", at - m, at) for i, (task, at) in enumerate(bad)]
    rows += [("a", 1, 1, "", t0, t0 + m), ("b", 1, 3, "", t0 + 600 * m, None), ("c", 1, 1, "", t0 + 500 * m, t0 + 700 * m)]
    rows += [(f"s{task}", task, 1, "", t0 + 200 * m, t0 + task * 210 * m) for task in (2, 3, 4)]
    table = spark.createDataFrame(rows, "log_id string, log_task_id long, status_flag int, log_msg string, log_dt_time timestamp_ntz, closed_at timestamp_ntz")
    found = sorted(map(tuple, incidents.shared_error_incidents(table).collect()), key=str)
    assert found == plain_incidents(rows) and [r[3:] for r in found] == [(3, 3, 1, t0 + 630 * m), (3, 3, 3, None)]
