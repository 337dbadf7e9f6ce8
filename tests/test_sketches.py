"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from panelkit.operators import run_analytics as A
from panelkit.operators import runlog as R
from panelkit.plans import runs
from tests.oracle import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_top_error_signatures(spark, base):
    _, exact = duck_rows(base, A.ERROR_SIGNATURES_SQL)
    n = sum(r[1] for r in exact)
    counts = {r[0]: r[1] for r in exact}
    got = {r["signature"]: r["n_runs_approx"] for r in runs.approx_top_error_signatures(spark, base).collect()}
    for sig, c in counts.items():
        if c >= 0.02 * n:
            assert sig in got
    for sig, c in got.items():
        assert counts[sig] >= 0.01 * n
        assert abs(c - counts[sig]) <= 0.005 * n


def test_duration_quantiles(spark, base):
    _, rows = duck_rows(base, R.RUN_DURATIONS_SQL)
    per = defaultdict(list)
    for r in rows:
        per[r[1]].append(r[4])
    got = {r["log_task_id"]: r for r in runs.run_duration_quantiles(spark, base).collect()}
    assert got.keys() == per.keys()
    for task, values in per.items():
        values.sort()
        n = len(values)
        assert got[task]["n_runs"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got[task][name] <= hi
