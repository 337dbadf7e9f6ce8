"""Tasks failing together against plainly counted sets."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest

from panelkit.operators.cofailures import tasks_failing_together
from panelkit.operators.runlog import LATEST_TASK_STATUS_SQL
from panelkit.plans import runs
from tests.oracle import duck_rows


def counted(rows, least_dates=5, least_share=0.1):
    """Sets grown one task at a time, each counted on its own."""
    dates, failed = {d for _, d, _ in rows}, defaultdict(set)
    for task, day, status in rows:
        if status == 2:
            failed[task].add(day)
    n = len(dates)
    found, level = {}, {(t,): d for t, d in failed.items()}
    while level:
        level = {k: d for k, d in level.items() if len(d) >= least_dates and len(d) >= least_share * n}
        found |= {k: d for k, d in level.items() if len(k) > 1}
        level = {(*k, t): d & failed[t] for k, d in level.items() for t in failed if t > k[-1]}
    out = {}
    for tasks, days in found.items():
        expected = 1.0
        for t in tasks:
            expected *= len(failed[t]) / n
        out[tasks] = (len(days), len(days) / n, len(days) / n / expected)
    return out


def check(got, expected):
    got = {tuple(r.task_ids): (r.n_dates, r.share, r.lift) for r in got.collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())
    assert all(sub in got for k in got for size in range(2, len(k)) for sub in itertools.combinations(k, size))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, data_root, name):
    base = os.path.join(data_root, name)
    _, rows = duck_rows(base, LATEST_TASK_STATUS_SQL)
    check(runs.tasks_failing_together(spark, base), counted([(r[0], r[1], r[3]) for r in rows]))


def test_planted_groups(spark):
    """Made-up statuses over 130 days: two groups of tasks with a cause in common, and others that fail by chance."""
    rng, rows = random.Random(5), []
    for i in range(130):
        day, one, two = dt.date(2024, 1, 1) + dt.timedelta(days=i), rng.random() < 0.2, rng.random() < 0.15
        rows += [(t, day, 2 if (t < 4 and one) or (3 <= t < 7 and two) or rng.random() < 0.04 else 1) for t in range(12)]
    latest = spark.createDataFrame(rows, "log_task_id long, run_date date, status_flag int")
    expected = counted(rows)
    assert any(len(k) == 4 for k in expected)
    check(tasks_failing_together(latest), expected)
    assert tasks_failing_together(latest.limit(0)).count() == 0


def test_log_is_read_once(spark):
    """The latest statuses stand for the whole run log, so working them out twice would double the job."""
    read = spark.sparkContext.accumulator(0)

    def counted_rows(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=i), 2) for t in range(3) for i in range(10)]
    schema = "log_task_id long, run_date date, status_flag int"
    latest = spark.createDataFrame(rows, schema).mapInArrow(counted_rows, schema)
    assert tasks_failing_together(latest).count() == 4
    assert read.value == len(rows)
