"""Holiday and prerequisite gate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.operators import gates as G
from panelkit.operators import graph as GR
from panelkit.operators import runlog as R
from panelkit.operators import waiting
from panelkit.plans.runs import current_status, run_open_runs
from panelkit.session import job_folder
from panelkit.sinks.versioned import VersionedTable
from panelkit.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def _latest(spark, base_dir):
    return R.latest_task_status(current_status(spark, base_dir))


def holiday_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each run request's date is a holiday under its weekend flag."""
    return G.holiday_flags(_t(spark, base_dir, "gate_requests"), _t(spark, base_dir, "holiday_calendar"))


def rule_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prerequisite rules that cannot be evaluated, with reason and illegal codes."""
    return G.rule_rejects(_t(spark, base_dir, "task_prerequisites"))


def prerequisite_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid request against every valid rule of its task."""
    return G.prerequisite_checks(_t(spark, base_dir, "gate_requests"), _t(spark, base_dir, "task_prerequisites"),
                                 _latest(spark, base_dir))


def prerequisite_gates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether all prerequisite rules of each request's task passed that day."""
    return G.prerequisite_gates(_t(spark, base_dir, "gate_requests"), _t(spark, base_dir, "task_prerequisites"),
                                _latest(spark, base_dir))


def gate_pass_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate results of every gated task on every day of the span."""
    return G.gate_pass_calendar(_t(spark, base_dir, "task_prerequisites"), _latest(spark, base_dir))


def gate_first_pass_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest instant of each day at which a gated task's rules all passed."""
    return waiting.gate_first_pass_time(_t(spark, base_dir, "task_prerequisites"), current_status(spark, base_dir))


def next_working_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first runnable date on or after each valid request's date."""
    return G.next_working_day(_t(spark, base_dir, "gate_requests"), _t(spark, base_dir, "holiday_calendar"))


def missed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working days on which an active daily task logged no run."""
    return G.missed_runs(_t(spark, base_dir, "log_tasks"), _t(spark, base_dir, "run_log"),
                         _t(spark, base_dir, "holiday_calendar"))


def upstream_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every direct and indirect prerequisite of each task, with the shortest chain."""
    return GR.upstream_closure(_t(spark, base_dir, "task_prerequisites"))


def dependency_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest upstream chain of each task, and whether it is on or below a cycle."""
    return GR.dependency_levels(_t(spark, base_dir, "task_prerequisites"))


def blocked_root_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upstream tasks whose failure explains each failed gate."""
    rules = _t(spark, base_dir, "task_prerequisites")
    latest = _latest(spark, base_dir)
    return GR.blocked_root_causes(G.gate_pass_calendar(rules, latest), G.rule_day_checks(rules, latest))


def batch_critical_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each task of a full batch can start and finish, and which prerequisite it waits for longest."""
    return GR.batch_critical_path(_t(spark, base_dir, "task_prerequisites"), R.run_durations(current_status(spark, base_dir)))


DECISION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("task_id", T.LongType()),
    T.StructField("ref_date", T.DateType()), T.StructField("is_holiday", T.BooleanType()),
    T.StructField("gate_passed", T.BooleanType()), T.StructField("decision", T.StringType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()), T.StructField("task_id", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("invalid_codes", T.ArrayType(T.IntegerType())),
])


def run_gate_evaluation(spark: SparkSession, requests: DataFrame, rules: DataFrame, holidays: DataFrame,
                        current: DataFrame, root: str) -> DataFrame:
    """The scheduling check as one job: rejects and decisions written, decisions returned.

    All requests and dates are decided together by joins; rerunning on the
    same inputs replaces both tables with the same rows.
    """
    VersionedTable(spark, f"{root}/rule_rejects", REJECT_SCHEMA).replace(G.rule_rejects(rules), allow_empty=True)
    latest = R.latest_task_status(current)
    decisions = G.gate_evaluation(G.holiday_flags(requests, holidays),
                                  G.prerequisite_gates(requests, rules, latest))
    table = VersionedTable(spark, f"{root}/decisions", DECISION_SCHEMA)
    table.replace(decisions, allow_empty=True)
    return table.read()


def gate_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run, skip for a holiday, wait or invalid for every request; writes rejects and decisions."""
    return run_gate_evaluation(spark, _t(spark, base_dir, "gate_requests"), _t(spark, base_dir, "task_prerequisites"),
                               _t(spark, base_dir, "holiday_calendar"), current_status(spark, base_dir),
                               job_folder(spark, "gate_evaluation"))


def gate_wait_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after each request its prerequisites first passed on the requested day."""
    first_pass = waiting.gate_first_pass_time(_t(spark, base_dir, "task_prerequisites"), current_status(spark, base_dir))
    return G.gate_wait_durations(_t(spark, base_dir, "gate_requests"), first_pass)


REQUEST_REJECT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("task_id", T.LongType()), T.StructField("reason", T.StringType()),
])

REPLAY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("task_id", T.LongType()), T.StructField("ref_date", T.DateType()),
    T.StructField("decision", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
])


def run_scheduler_replay(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The scheduler as one job: rejects, decisions and one opened run for each request that starts.

    Rejects and decisions are replaced as a whole. Runs are only opened for requests that have none yet, so
    running the job again starts nothing twice.
    """
    requests, rules, holidays = (_t(spark, base_dir, name) for name in ("gate_requests", "task_prerequisites", "holiday_calendar"))
    VersionedTable(spark, f"{root}/rule_rejects", REJECT_SCHEMA).replace(G.rule_rejects(rules), allow_empty=True)
    rejects = waiting.request_problems(requests, rules, holidays).filter("reason is not null").select(*REQUEST_REJECT_SCHEMA.names)
    VersionedTable(spark, f"{root}/request_rejects", REQUEST_REJECT_SCHEMA).replace(rejects, allow_empty=True)
    table = VersionedTable(spark, f"{root}/decisions", REPLAY_SCHEMA)
    table.replace(waiting.scheduler_replay(requests, rules, holidays, _t(spark, base_dir, "run_log"), _t(spark, base_dir, "run_updates")),
                  allow_empty=True)
    decisions = table.read()
    run_open_runs(spark, decisions.filter("decision = 'run'").withColumnRenamed("started_at", "requested_at"),
                  _t(spark, base_dir, "log_tasks"), root)
    return decisions


def scheduler_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold each request until its prerequisites pass, judged by what was known at each moment, and start its run once."""
    return run_scheduler_replay(spark, base_dir, job_folder(spark, "scheduler_replay"))


def rerun_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, every task to run again after failures, in waves that respect the prerequisites."""
    return GR.rerun_plan(_t(spark, base_dir, "task_prerequisites"), _latest(spark, base_dir))
