"""Learned predictions beat (or match) the per-task baselines on runs after the training cut-off."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict

import pytest

from panelkit.operators import models
from panelkit.operators import runlog as R
from panelkit.plans import runs
from tests.oracle import duck_rows

CUT = "2024-03-01"


def auc(pairs):
    """Area under the ROC curve of (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    ranked = sorted((s, y) for s, y in pairs)
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_failure_model_auc(spark, base):
    _, cur = duck_rows(base, R.CLOSE_RUNS_SQL)
    import datetime as dt
    cut = dt.datetime(2024, 3, 1)
    past, future = [r for r in cur if r[4] < cut], {r[0]: r for r in cur if r[4] >= cut}
    fails, counts = defaultdict(int), defaultdict(int)
    for r in past:
        counts[r[1]] += 1
        fails[r[1]] += r[2] == 2
    got = {r["log_id"]: r["p_fail"] for r in runs.run_failure_model(spark, base).collect()}
    assert got.keys() == future.keys()
    assert all(0.0 <= p <= 1.0 for p in got.values())
    model = auc([(got[i], r[2] == 2) for i, r in future.items()])
    baseline = auc([((fails[r[1]] / counts[r[1]]) if counts[r[1]] else 0.0, r[2] == 2) for r in future.values()])
    assert model >= baseline - 0.01


def test_training_rows_follow_tasks_not_runs(spark):
    """Made-up runs: those that look alike and end alike are one weighted row, and weigh as much as before."""
    runs_ = spark.range(4000).selectExpr("id % 2 AS log_task_id", "2 AS open_status", "5 AS hour", "1 AS dow", "double(id % 8 = 0) AS failed")
    train = models._counted(runs_)
    assert train.count() == 3
    shares = {r.log_task_id: r.task_share for r in models._shares(train, prior_weight=0.0)["task_share"].collect()}
    assert shares == {0: 0.25, 1: 0.0}


def test_duration_model_error(spark, base):
    _, durs = duck_rows(base, R.RUN_DURATIONS_SQL)
    import datetime as dt
    cut = dt.datetime(2024, 3, 1)
    durs = [r for r in durs if r[4] >= 1]
    past = defaultdict(list)
    for r in durs:
        if r[3] < cut:
            past[r[1]].append(r[4])
    overall = statistics.median([d for v in past.values() for d in v])
    future = {r[0]: r for r in durs if r[3] >= cut}
    got = {r["log_id"]: r["predicted_seconds"] for r in runs.run_duration_model(spark, base).collect()}
    assert got.keys() == future.keys()
    assert all(p > 0 for p in got.values())
    model = statistics.fmean(abs(math.log(got[i]) - math.log(r[4])) for i, r in future.items())
    baseline = statistics.fmean(abs(math.log(statistics.median(past[r[1]]) if past[r[1]] else overall)
                                    - math.log(r[4])) for r in future.values())
    assert model <= baseline
