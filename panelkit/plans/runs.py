"""Run-bookkeeping jobs over the operations run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.operators import cofailures, incidents
from panelkit.operators import models as M
from panelkit.operators import run_analytics as A
from panelkit.operators import runlog as R
from panelkit.operators import timing
from panelkit.session import job_folder
from panelkit.sinks.versioned import VersionedTable
from panelkit.sources.tables import read_table


def current_runs(spark: SparkSession, base_dir: str, with_messages: bool = True) -> DataFrame:
    """The current run log derived from opens and closes (optionally without messages)."""
    return R.close_runs(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"),
                        with_messages)


def current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current run log without messages, for reports on statuses and times only."""
    return current_runs(spark, base_dir, with_messages=False)


def close_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closes that cannot be applied, with their first reason."""
    return R.close_rejects(read_table(spark, base_dir, "run_updates"))


def close_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current run log: every opened run with its latest valid close applied."""
    return current_runs(spark, base_dir)


def latest_task_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run and its current status per task and day."""
    return R.latest_task_status(current_status(spark, base_dir))


def recent_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten newest runs of the current run log."""
    return R.recent_runs(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"))


def run_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The [OK]/[ERROR] notice of every run."""
    return R.run_notices(current_runs(spark, base_dir), read_table(spark, base_dir, "log_tasks"))


def run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from opening to the winning close, for closed runs."""
    return R.run_durations(current_status(spark, base_dir))


def stale_open_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs still marked started and never closed, aged at the cut-off."""
    return R.stale_open_runs(current_status(spark, base_dir))


def orphan_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closes whose run id matches no opened run."""
    return R.orphan_closes(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"))


def task_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, successes, failures, open runs and the final status per task and day."""
    return A.task_daily_summary(current_status(spark, base_dir))


def task_monthly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly run and failure counts by task, owner group, month and overall."""
    return A.task_monthly_rollup(current_status(spark, base_dir), read_table(spark, base_dir, "log_tasks"))


def retries_until_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures before the first success of each task-day, and when it came."""
    return A.retries_until_success(current_status(spark, base_dir))


def failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each task's longest streak of consecutive failed days."""
    return A.failure_streaks(R.latest_task_status(current_status(spark, base_dir)))


def run_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each task's longest silence between consecutive runs."""
    return A.run_gaps(read_table(spark, base_dir, "run_log"))


def _signed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current run log with messages reduced to their error signatures."""
    return R.close_runs(A.shrink_messages(read_table(spark, base_dir, "run_log")),
                        A.shrink_messages(read_table(spark, base_dir, "run_updates")))


def error_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error signatures with their frequency, task spread and first and last occurrence."""
    return A.error_signatures(_signed_runs(spark, base_dir))


def top_failing_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the ten tasks with the most runs closed as failed."""
    return A.top_failing_tasks(current_status(spark, base_dir))


def hourly_run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs opened per task and clock hour."""
    return A.hourly_run_counts(read_table(spark, base_dir, "run_log"))


OPEN_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("log_id", T.StringType()),
    T.StructField("log_task_id", T.LongType()), T.StructField("status_flag", T.IntegerType()),
    T.StructField("log_msg", T.StringType()), T.StructField("log_dt_time", T.TimestampNTZType()),
])


def run_open_runs(spark: SparkSession, requests: DataFrame, tasks: DataFrame, root: str) -> DataFrame:
    """Open one run per valid request into the run-open table; returns that table.

    Requests already opened are skipped (an anti-join on request_id), so a
    retried job never creates a second run, and each id is drawn once and
    stored, so reading the table again gives the same ids.
    """
    table = VersionedTable(spark, f"{root}/run_opens", OPEN_SCHEMA)
    done = table.read().select("request_id")
    todo = requests.join(done, "request_id", "left_anti")
    table.append(R.open_runs(todo, tasks))
    return table.read()


def open_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open one run per valid request (run twice: the retry adds nothing); returns the run-open table."""
    root = job_folder(spark, "open_runs")
    requests, tasks = read_table(spark, base_dir, "gate_requests"), read_table(spark, base_dir, "log_tasks")
    run_open_runs(spark, requests, tasks, root)
    return run_open_runs(spark, requests, tasks, root)


def approx_top_error_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frequent error signatures from one frequent-items sketch."""
    return A.approx_top_error_signatures(_signed_runs(spark, base_dir))


def run_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per task."""
    return A.run_duration_quantiles(R.run_durations(current_status(spark, base_dir)))


def run_failure_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each run from March on ends failed, learned from earlier runs."""
    return M.run_failure_model(read_table(spark, base_dir, "run_log"), current_status(spark, base_dir))


def run_duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted duration of each closed run from March on, learned from earlier runs."""
    return M.run_duration_model(read_table(spark, base_dir, "run_log"), current_status(spark, base_dir))


def conflicting_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs closed more than once with different statuses, and which close won."""
    return R.conflicting_closes(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"))


def run_log_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, copied opens and closes, rejected and orphan closes and unclosed runs."""
    return R.run_log_quality_daily(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"))


def premature_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of gated tasks that started before their prerequisites had passed, by what was known then."""
    return timing.premature_runs(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"),
                                 read_table(spark, base_dir, "task_prerequisites"),
                                 R.latest_task_status(current_status(spark, base_dir)))


def run_concurrency_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most runs in progress at once on each database and day, and when that was."""
    return timing.run_concurrency_peaks(current_status(spark, base_dir), read_table(spark, base_dir, "log_tasks"))


def run_close_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per task, the share of runs still open after each minute."""
    return timing.run_close_survival(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"))


def tasks_failing_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of tasks that tend to fail on the same days."""
    return cofailures.tasks_failing_together(R.latest_task_status(current_status(spark, base_dir)))


def shared_error_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages that hit several tasks with the same error, and when all of them worked again."""
    return incidents.shared_error_incidents(_signed_runs(spark, base_dir))
