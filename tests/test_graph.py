"""Prerequisite-graph jobs against plain-Python graph walks."""

from __future__ import annotations

import os
import random
import statistics
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from panelkit.functions.medians import exact_medians
from panelkit.operators import gates as G
from panelkit.operators import graph as GR
from panelkit.operators.runlog import CURRENT_RUNS_CTE, LATEST_STATUS_CTE
from panelkit.plans import gates
from tests.oracle import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    base = os.path.join(data_root, request.param)
    rules = pq.read_table(os.path.join(base, "task_prerequisites.parquet")).to_pylist()
    return base, rules


def graph(rules):
    up = defaultdict(set)
    nodes = set()
    for r in rules:
        nodes.add(r["task_id"])
        if r["prereq_task_id"] is not None:
            up[r["task_id"]].add(r["prereq_task_id"])
            nodes.add(r["prereq_task_id"])
    return up, nodes


def closure(rules):
    up, nodes = graph(rules)
    out = {}
    for t in nodes:
        seen, q = {}, deque((u, 1) for u in up[t])
        while q:
            u, d = q.popleft()
            if u in seen:
                continue
            seen[u] = d
            q.extend((v, d + 1) for v in up[u])
        for u, d in seen.items():
            out[(t, u)] = d
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upstream_closure(spark, folder):
    base, rules = folder
    expected = sorted(((t, u, d) for (t, u), d in closure(rules).items()), key=repr)
    assert rows(gates.upstream_closure(spark, base)) == expected


def test_levels_include_tasks_without_prerequisite(spark):
    from panelkit import schemas
    # made-up rules: task 3 has only a rule with no prerequisite
    rules = spark.createDataFrame([(1, 2, "a", 1, [1]), (2, 3, "b", None, [1])], schemas.TASK_PREREQUISITES)
    got = sorted(tuple(r) for r in GR.dependency_levels(rules).collect())
    assert got == [(1, 0, False), (2, 1, False), (3, 0, False)]


def test_dependency_levels(spark, folder):
    base, rules = folder
    up, nodes = graph(rules)
    clo = closure(rules)
    cyc = {t for t in nodes if (t, t) in clo}
    tainted = {t for t in nodes if t in cyc or any((t, c) in clo for c in cyc)}
    memo = {}

    def level(t):
        if t not in memo:
            memo[t] = 0 if not up[t] else 1 + max(level(u) for u in up[t])
        return memo[t]
    expected = sorted(((t, None if t in tainted else level(t), t in cyc) for t in nodes), key=repr)
    assert rows(gates.dependency_levels(spark, base)) == expected


CHECKS_SQL = f"""WITH {CURRENT_RUNS_CTE}, {LATEST_STATUS_CTE}, {G.RULES_CTE},
days AS (SELECT CAST(d AS DATE) AS ref_date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT DISTINCT r.task_id, d.ref_date, r.prereq_task_id
FROM rules r JOIN days d ON true
LEFT JOIN latest_status l ON l.log_task_id = r.prereq_task_id AND l.run_date = d.ref_date
WHERE r.reason IS NULL AND NOT list_contains(r.allowed_status, coalesce(l.status_flag, -1))
"""


def test_blocked_root_causes(spark, folder):
    base, _ = folder
    _, cal = duck_rows(base, G.GATE_PASS_CALENDAR_SQL)
    _, fails = duck_rows(base, CHECKS_SQL)
    failed_gate = {(t, d) for t, d, _, _, passed in cal if passed is False}
    failing = defaultdict(set)
    for t, d, p in fails:
        failing[(t, d)].add(p)
    best = {}

    def walk(root_task, day, x, path, depth):
        for p in failing[(x, day)]:
            if p in path or (p, day) not in failed_gate:
                k = (root_task, day, p)
                best[k] = min(best.get(k, depth + 1), depth + 1)
            else:
                walk(root_task, day, p, path | {p}, depth + 1)
    for t, d in failed_gate:
        walk(t, d, t, {t}, 0)
    expected = sorted(((t, d, p, n) for (t, d, p), n in best.items()), key=repr)
    assert rows(gates.blocked_root_causes(spark, base)) == expected


def test_batch_critical_path(spark, folder):
    base, rules = folder
    up, nodes = graph(rules)
    levels = {r.task_id: r.level for r in gates.dependency_levels(spark, base).collect()}
    durations = defaultdict(list)
    _, found = duck_rows(base, f"WITH {CURRENT_RUNS_CTE} SELECT log_task_id, epoch_us(closed_at) - epoch_us(log_dt_time) FROM current_runs "
                               "WHERE closed_at IS NOT NULL AND status_flag IN (1, 3)")
    for task, micros in found:
        durations[task].append(micros / 1e6)
    typical = {t: max(0.0, statistics.median(durations[t])) if durations[t] else 0.0 for t in nodes}
    finish, expected = {}, {}
    for t in sorted((t for t in nodes if levels[t] is not None), key=levels.get):
        last = min(up[t], key=lambda u: (-finish[u], u), default=None)
        start = finish[last] if last is not None else 0.0
        finish[t] = start + typical[t]
        expected[t] = (start, finish[t], last)
    got = {r.task_id: r for r in gates.batch_critical_path(spark, base).collect()}
    assert got.keys() == nodes
    for t, r in got.items():
        start, end, last = expected.get(t, (None, None, None))
        assert r.typical_seconds == pytest.approx(typical[t]) and r.waits_for == last
        assert (r.start_seconds, r.finish_seconds) == (pytest.approx(start), pytest.approx(end))


def test_exact_medians(spark):
    rng = random.Random(3)
    rows = [("many", float(rng.randrange(1000))) for _ in range(30_001)] + [("even", v) for v in (1.0, 2.0, 9.0, 4.0)] + [("one", -3.5), ("null", None)]
    got = dict(map(tuple, exact_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()))
    assert got == {"many": statistics.median(v for k, v in rows if k == "many"), "even": 3.0, "one": -3.5}
