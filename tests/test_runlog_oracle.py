"""Run-log and gate jobs agree with their expected-result SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from panelkit.operators import gates as G
from panelkit.operators import run_analytics as A
from panelkit.operators import runlog as R
from panelkit.plans import gates, runs
from tests.oracle import assert_matches_sql

CASES = {
    "close_rejects": (runs.close_rejects, R.CLOSE_REJECTS_SQL),
    "close_runs": (runs.close_runs, R.CLOSE_RUNS_SQL),
    "latest_task_status": (runs.latest_task_status, R.LATEST_TASK_STATUS_SQL),
    "recent_runs": (runs.recent_runs, R.RECENT_RUNS_SQL),
    "run_notices": (runs.run_notices, R.RUN_NOTICES_SQL),
    "run_durations": (runs.run_durations, R.RUN_DURATIONS_SQL),
    "stale_open_runs": (runs.stale_open_runs, R.STALE_OPEN_RUNS_SQL),
    "orphan_closes": (runs.orphan_closes, R.ORPHAN_CLOSES_SQL),
    "task_daily_summary": (runs.task_daily_summary, A.TASK_DAILY_SUMMARY_SQL),
    "task_monthly_rollup": (runs.task_monthly_rollup, A.TASK_MONTHLY_ROLLUP_SQL),
    "retries_until_success": (runs.retries_until_success, A.RETRIES_UNTIL_SUCCESS_SQL),
    "failure_streaks": (runs.failure_streaks, A.FAILURE_STREAKS_SQL),
    "run_gaps": (runs.run_gaps, A.RUN_GAPS_SQL),
    "error_signatures": (runs.error_signatures, A.ERROR_SIGNATURES_SQL),
    "top_failing_tasks": (runs.top_failing_tasks, A.TOP_FAILING_TASKS_SQL),
    "hourly_run_counts": (runs.hourly_run_counts, A.HOURLY_RUN_COUNTS_SQL),
    "holiday_flags": (gates.holiday_flags, G.HOLIDAY_FLAGS_SQL),
    "rule_rejects": (gates.rule_rejects, G.RULE_REJECTS_SQL),
    "prerequisite_checks": (gates.prerequisite_checks, G.PREREQUISITE_CHECKS_SQL),
    "prerequisite_gates": (gates.prerequisite_gates, G.PREREQUISITE_GATES_SQL),
    "gate_pass_calendar": (gates.gate_pass_calendar, G.GATE_PASS_CALENDAR_SQL),
    "gate_first_pass_time": (gates.gate_first_pass_time, G.GATE_FIRST_PASS_TIME_SQL),
    "next_working_day": (gates.next_working_day, G.NEXT_WORKING_DAY_SQL),
    "missed_runs": (gates.missed_runs, G.MISSED_RUNS_SQL),
    "conflicting_closes": (runs.conflicting_closes, R.CONFLICTING_CLOSES_SQL),
    "gate_wait_durations": (gates.gate_wait_durations, G.GATE_WAIT_DURATIONS_SQL),
    "run_log_quality_daily": (runs.run_log_quality_daily, R.RUN_LOG_QUALITY_DAILY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_matches_sql(job(spark, base), base, sql)


def test_gate_evaluation_job(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    first = gates.gate_evaluation(spark, base)
    assert_matches_sql(first, base, G.GATE_EVALUATION_SQL)
    assert sorted(first.collect()) == sorted(gates.gate_evaluation(spark, base).collect())


def test_open_runs_once_per_request(spark, data_root):
    import pyarrow.parquet as pq
    base = os.path.join(data_root, "odd")
    opened = runs.open_runs(spark, base)
    rows = opened.collect()
    requests = pq.read_table(os.path.join(base, "gate_requests.parquet")).to_pylist()
    tasks = {t["task_id"]: t["task_name"].strip() for t in
             pq.read_table(os.path.join(base, "log_tasks.parquet")).to_pylist()}
    valid = [r for r in requests if r["task_id"] is not None]
    assert sorted(r["request_id"] for r in rows) == sorted(r["request_id"] for r in valid)
    assert len({r["log_id"] for r in rows}) == len(rows)
    assert all(len(r["log_id"]) == 36 and r["log_id"] == r["log_id"].lower() for r in rows)
    by_id = {r["request_id"]: r for r in valid}
    for r in rows:
        req = by_id[r["request_id"]]
        name = tasks.get(req["task_id"], f"task {req['task_id']}")
        assert (r["log_task_id"], r["status_flag"], r["log_msg"], r["log_dt_time"]) == (
            req["task_id"], 2, f"{name} Started", req["requested_at"])
    assert sorted(opened.collect()) == sorted(rows)
