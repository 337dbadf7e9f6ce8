"""Caller-supplied SQL over registered tables, with bound values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.tables import register_views


def sql_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run ``text`` with named parameter markers (``:name``) bound to ``args``.

    Values are bound, never spliced into the text, so quotes in them need no
    escaping and are returned exactly as given.  The result stays a lazy
    DataFrame planned by Catalyst.
    """
    return spark.sql(text, args=args or {})


# A run summary per task over the whole run log: runs, runs opened with a given
# status, and the task's registered name.
TASK_SUMMARY_SQL = """
SELECT r.log_task_id, trim(t.task_name) AS task_name, count(*) AS n_rows,
       count(DISTINCT r.log_id) AS n_runs,
       count(DISTINCT CASE WHEN r.status_flag = :status THEN r.log_id END) AS n_with_status
FROM run_log r LEFT JOIN log_tasks t ON t.task_id = r.log_task_id
GROUP BY r.log_task_id, t.task_name
"""


def register_run_views(spark: SparkSession, base_dir: str) -> None:
    """Views over the run tables: the inputs, plus the derived ``current_runs`` (closes applied)
    and ``latest_task_status`` (latest run per task and day), all lazy."""
    from panelkit.operators import runlog as R
    from panelkit.sources.tables import read_table

    register_views(spark, base_dir, ["run_log", "run_updates", "log_tasks"])
    current = R.close_runs(read_table(spark, base_dir, "run_log"), read_table(spark, base_dir, "run_updates"))
    current.createOrReplaceTempView("current_runs")
    R.latest_task_status(current).createOrReplaceTempView("latest_task_status")


def sql_passthrough(spark: SparkSession, base_dir: str, text: str = TASK_SUMMARY_SQL,
                    args: dict | None = None) -> DataFrame:
    """Register the run views and run ``text`` with ``args`` over them."""
    register_run_views(spark, base_dir)
    return sql_query(spark, text, args if args is not None else {"status": 2})
