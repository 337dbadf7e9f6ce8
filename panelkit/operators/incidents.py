"""Outages: the same error hitting several tasks in close succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE, ntz_from_micros, ntz_micros
from panelkit.operators.run_analytics import signature_rows
from panelkit.operators.runlog import SUCCESS, SUCCESS_WITH_WARNINGS
from panelkit.session import checkpoint_root

QUIET_MINUTES = 30


def _next_success(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Add ``recovered``: the earliest success among the runs that the task opened after ``last``.

    Both are put in one order within clock hours; the best of all later hours is carried back to each hour.
    """
    none = F.lit(None).cast("bigint")
    events = (failures.select("log_task_id", F.col("last").alias("at"), "signature", "incident", none.alias("success"))
              .unionByName(successes.select("log_task_id", F.col("opened").alias("at"), F.lit(None).cast("string").alias("signature"),
                                            none.alias("incident"), "success"))
              .withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR)))
    hours = events.groupBy("log_task_id", "hour").agg(F.min("success").alias("best"))
    later = Window.partitionBy("log_task_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("log_task_id", "hour", F.min("best").over(later).alias("carried"))
    # a run opened at the very moment of the failure was not opened after it
    within = (Window.partitionBy("log_task_id", "hour").orderBy(F.desc("at"), F.col("success").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn("own", F.min("success").over(within)).filter("success is null").join(carried, ["log_task_id", "hour"])
            .select("log_task_id", "signature", "incident", F.least("own", "carried").alias("recovered")))


def shared_error_incidents(current: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """One row per incident: failures of one signature, none over ``quiet_minutes`` after the one before, of two tasks or more.

    ``current`` is the current run log. Failures are first counted in blocks of ``quiet_minutes``: those of a block
    always belong together, so only one row for each block is put in order, however common an error is. An
    incident is over once every task has had a success in a run opened after its last failure.
    """
    checkpoint_root(current.sparkSession)
    quiet = quiet_minutes * MICROS_PER_MINUTE
    closed = ntz_micros(F.col("closed_at"))
    failures = (signature_rows(current).filter(F.col("closed_at").isNotNull()).withColumn("at", closed)
                .groupBy("signature", "log_task_id", F.floor(F.col("at") / quiet).alias("block"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))).checkpoint(eager=True)
    blocks = failures.groupBy("signature", "block").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    order = Window.partitionBy("signature").orderBy("block")
    new = F.coalesce(F.col("begin") - F.lag("end").over(order) > quiet, F.lit(True))
    starts = blocks.withColumn("new", new).withColumn("incident", F.max(F.when(F.col("new"), F.col("begin"))).over(order))
    tasks = (failures.join(starts.select("signature", "block", "incident"), ["signature", "block"])
             .groupBy("signature", "incident", "log_task_id").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    shared = tasks.groupBy("signature", "incident").agg(F.count(F.lit(1)).alias("n_tasks")).filter("n_tasks > 1")
    tasks = tasks.join(shared, ["signature", "incident"]).checkpoint(eager=True)
    opened = ntz_micros(F.col("log_dt_time"))
    successes = (current.filter(F.col("status_flag").isin(SUCCESS, SUCCESS_WITH_WARNINGS))
                 .select("log_task_id", opened.alias("opened"), F.coalesce(closed, opened).alias("success")))
    recovered = _next_success(tasks, successes)
    works = F.when(F.count("recovered") == F.count(F.lit(1)), F.max("recovered")).alias("recovered")
    return (tasks.join(recovered, ["signature", "incident", "log_task_id"]).groupBy("signature", "incident")
            .agg(F.max("last").alias("end"), F.sum("n").alias("n_runs"), F.count(F.lit(1)).alias("n_tasks"),
                 F.min(F.struct("first", "log_task_id")).alias("hit"), works)
            .select("signature", ntz_from_micros(F.col("incident")).alias("started_at"), ntz_from_micros(F.col("end")).alias("ended_at"),
                    "n_runs", "n_tasks", F.col("hit.log_task_id").alias("first_task_id"), ntz_from_micros(F.col("recovered")).alias("recovered_at")))
