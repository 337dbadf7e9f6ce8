"""Properties of the physical plans: no Python in the run-log paths, pushed filters, pruned reads,
and the expected number of shuffles where it matters."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from panelkit.operators import pages as P
from panelkit.operators import snapshot as S
from panelkit.plans import gates, runs
from panelkit.sources.rest import SCHEMA
from panelkit.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(text: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", text))


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [runs.close_runs, runs.latest_task_status, runs.task_daily_summary,
                                 runs.error_signatures, gates.prerequisite_gates, gates.gate_first_pass_time,
                                 gates.holiday_flags, gates.missed_runs])
def test_no_python_in_run_log_and_gate_plans(spark, base, job):
    text = plan_text(job(spark, base))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_closes_are_applied_in_one_shuffle(spark, base):
    assert shuffles(plan_text(runs.close_runs(spark, base))) == 1


def test_status_reports_leave_messages_unread(spark, base):
    text = plan_text(runs.latest_task_status(spark, base))
    reads = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert reads and all("log_msg" not in r for r in reads)


def test_filters_reach_the_scan(spark, base):
    text = plan_text(gates.missed_runs(spark, base))
    assert "EqualTo(schedule,daily)" in text and "EqualTo(is_active,true)" in text


def test_response_flattening_is_narrow(spark):
    responses = spark.createDataFrame([(1, 1, 200, '{"participants":[]}')], SCHEMA)
    text = plan_text(P.snapshot_from_responses(responses, dt.date(2024, 3, 21)))
    assert shuffles(text) == 0


def test_no_shuffle_carries_page_bodies(spark, base):
    """Also when nothing is small enough to broadcast; ``rec`` is a record with all its keys."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        snapshot = S.participant_snapshot(read_table(spark, base, "participant_pages"))
        text = snapshot._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = re.findall(r"\) Exchange\nInput[^:]*: (\[.*\])", text)
    assert len(moved) > 2 and any("profile_url" in columns for columns in moved)
    assert not any(re.search(r"\b(body|rec)#", columns) for columns in moved)
