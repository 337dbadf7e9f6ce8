"""When runs started, overlapped and closed: early starts, concurrency peaks and time until a run is closed.

All three are sweeps over time.  Ordered passes run inside clock hours, and a
second pass over the hours' summaries carries the state on, so neither a busy
task nor a busy database is worked on by a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, ntz_from_micros, ntz_literal, ntz_micros
from panelkit.operators.gates import NO_RUN, rules_with_reason
from panelkit.operators.runlog import STARTED_OR_FAILED, run_key, valid_closes


def _evaluable_rules(rules: DataFrame) -> DataFrame:
    """The rules of tasks none of whose rules is rejected."""
    scored = rules_with_reason(rules)
    return scored.join(scored.filter(F.col("reason").isNotNull()).select("task_id").distinct(), "task_id", "left_anti")


def _earlier_runs(starts: DataFrame, opened: DataFrame) -> DataFrame:
    """For each start (log_id, prereq_task_id, t), the prerequisite's last run opened before t that day.

    Starts and opened runs are put in one order.  At the same instant starts
    come first, so a run opened at t itself is not seen.
    """
    none = F.lit(None).cast("struct<t:timestamp_ntz,lid:string,status:int>")
    run = F.struct(F.col("log_dt_time").alias("t"), F.lower("log_id").alias("lid"), F.col("status_flag").alias("status"))
    events = (opened.select(F.col("log_task_id").alias("prereq_task_id"), F.col("log_dt_time").alias("t"),
                            F.lit(None).cast("string").alias("log_id"), run.alias("run"))
              .unionByName(starts.select("prereq_task_id", "t", "log_id", none.alias("run")))
              .withColumn("day", F.to_date("t")).withColumn("hour", F.hour("t")))
    key = ["prereq_task_id", "day"]
    last = events.groupBy(*key, "hour").agg(F.max("run").alias("last"))
    before = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*key, "hour", F.max("last").over(before).alias("carried"))
    so_far = (Window.partitionBy(*key, "hour").orderBy("t", F.col("run").isNotNull(), "run.lid")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn("seen", F.last("run", ignorenulls=True).over(so_far))
            .filter(F.col("log_id").isNotNull())
            .join(carried, [*key, "hour"])
            .select("log_id", "prereq_task_id", "t", F.coalesce("seen", "carried").alias("run")))


def premature_runs(runs: DataFrame, updates: DataFrame, rules: DataFrame, latest: DataFrame) -> DataFrame:
    """Runs of gated tasks that started while a rule failed, by what was known at that moment.

    A prerequisite's status is that of its last run opened earlier the same
    day, as closed by then; a close that came later counts for nothing.
    ``latest`` is latest_task_status and only tells whether the gate passed in
    the end.  Tasks with a rejected rule can't be judged and are left out.
    """
    rules = _evaluable_rules(rules).select("task_id", "prereq_task_id", "allowed_status")
    opened = runs.dropDuplicates(["log_id"]).select("log_id", "log_task_id", "log_dt_time", "status_flag")
    needed = rules.select(F.col("task_id").alias("log_task_id"), "prereq_task_id").distinct()
    starts = opened.join(needed, "log_task_id").select("log_id", "prereq_task_id", F.col("log_dt_time").alias("t"))
    relevant = opened.join(needed.select(F.col("prereq_task_id").alias("log_task_id")).distinct(), "log_task_id", "left_semi")
    earlier = _earlier_runs(starts, relevant)
    closes = valid_closes(updates).select(run_key().alias("lid"), "updated_at", "update_id",
                                          F.col("status_flag").alias("closed_status"))
    known = (earlier.withColumn("lid", F.col("run.lid"))
             .join(closes, "lid", "left")
             .groupBy("log_id", "prereq_task_id")
             .agg(F.first("run.status").alias("opened_status"),
                  F.max(F.when(F.col("updated_at") <= F.col("t"), F.struct("updated_at", "update_id", "closed_status")))
                  .alias("close"))
             .select("log_id", "prereq_task_id",
                     F.coalesce("close.closed_status", "opened_status", F.lit(NO_RUN)).alias("status")))
    checks = (opened.select("log_id", F.col("log_task_id").alias("task_id"))
              .join(rules, "task_id").join(known, ["log_id", "prereq_task_id"]))
    failed = checks.groupBy("log_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_rules"),
        F.count_if(~F.array_contains("allowed_status", F.col("status"))).cast("int").alias("n_failed"))
    early = opened.join(failed.filter("n_failed > 0"), "log_id").withColumn("day", F.to_date("log_dt_time"))
    days = early.select(F.col("log_task_id").alias("task_id"), "day").distinct().join(rules, "task_id")
    final = latest.select(F.col("log_task_id").alias("prereq_task_id"), F.col("run_date").alias("day"), "status_flag")
    passed = (days.join(final, ["prereq_task_id", "day"], "left")
              .groupBy(F.col("task_id").alias("log_task_id"), "day")
              .agg(F.bool_and(F.array_contains("allowed_status", F.coalesce("status_flag", F.lit(NO_RUN))))
                   .alias("passed_finally")))
    return early.join(passed, ["log_task_id", "day"]).select(
        "log_id", "log_task_id", "log_dt_time", "n_rules", "n_failed", "passed_finally")


def run_concurrency_peaks(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per database and day: the most runs in progress at once, when that was first reached, and the time spent.

    A run counts from its opening until just before its close.  Each run adds
    two events, however many days it spans: the number in progress at midnight
    is the sum of all earlier changes, and a day's time follows from that
    number and from how much of the day is left at each event.  Runs never
    closed have no known end and are left out; tasks that are not registered
    form one group without a name.
    """
    closed = current.filter(F.col("closed_at") > F.col("log_dt_time"))
    named = closed.join(tasks.select("task_id", "database_name"), closed.log_task_id == F.col("task_id"), "left")
    # equality joins drop nulls, so the group without a name gets a key as well
    base = F.coalesce(F.concat(F.lit("="), "database_name"), F.lit("")).alias("base")
    change = F.explode(F.array(F.struct(ntz_micros(F.col("log_dt_time")).alias("at"), F.lit(1).alias("change")),
                               F.struct(ntz_micros(F.col("closed_at")).alias("at"), F.lit(-1).alias("change"))))
    events = (named.select(base, change.alias("event")).groupBy("base", F.col("event.at").alias("at"))
              .agg(F.sum("event.change").alias("change"))
              .withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
              .withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY)))
    hours = events.groupBy("base", "hour").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy("base").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("base", "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("base", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.join(carried, ["base", "hour"]).withColumn("n", F.col("carried") + F.sum("change").over(so_far))
    left = (F.col("day") + 1) * MICROS_PER_DAY - F.col("at")
    busy = counted.groupBy("base", "day").agg(
        F.max(F.struct("n", (-F.col("at")).alias("back"))).alias("peak"), F.min("at").alias("first"),
        F.sum("change").alias("net"), F.sum(F.col("change") * left).alias("micros"))
    span = busy.groupBy("base").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    previous = Window.partitionBy("base").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = span.join(busy, ["base", "day"], "left").withColumn("carried", F.coalesce(F.sum("net").over(previous), F.lit(0)))
    midnight = F.col("day") * MICROS_PER_DAY
    # what was carried over counts at midnight, unless runs open or close at that very instant
    at_midnight = F.when(F.col("first").isNull() | (F.col("first") > midnight),
                         F.struct(F.col("carried").alias("n"), (-midnight).alias("back")))
    peak = F.greatest("peak", at_midnight)
    return days.withColumn("best", peak).filter("best.n > 0").select(
        F.when(F.col("base") != "", F.expr("substring(base, 2)")).alias("database_name"),
        F.date_from_unix_date(F.col("day").cast("int")).alias("run_date"),
        F.col("best.n").alias("peak_runs"), ntz_from_micros(-F.col("best.back")).alias("peak_at"),
        ((F.coalesce("micros", F.lit(0)) + F.col("carried") * MICROS_PER_DAY) / 1e6).alias("run_seconds"))


def run_close_survival(runs: DataFrame, updates: DataFrame, as_of: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """Per task and age in minutes at which a run was closed, the share of runs still open after it.

    This is the product-limit estimate: runs not closed by ``as_of`` count as
    open for as long as they were watched, so they neither shorten nor
    lengthen the others' times.  Runs are first counted by task and age, and only
    these counts are put in order.
    """
    end = ntz_literal(as_of)
    opened = (runs.filter((F.col("status_flag") == STARTED_OR_FAILED) & (F.col("log_dt_time") <= end))
              .dropDuplicates(["log_id"]).select(run_key().alias("key"), "log_task_id", "log_dt_time"))
    closes = valid_closes(updates).groupBy(run_key().alias("key")).agg(F.min("updated_at").alias("closed_at"))
    watched = opened.join(closes, "key", "left").withColumn("closed", F.coalesce(F.col("closed_at") <= end, F.lit(False)))
    until = F.when(F.col("closed"), F.col("closed_at")).otherwise(end)
    age = F.greatest(F.floor((ntz_micros(until) - ntz_micros(F.col("log_dt_time"))) / MICROS_PER_MINUTE), F.lit(0))
    ages = watched.groupBy("log_task_id", age.cast("bigint").alias("age_minutes")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("n_closed"))
    older = Window.partitionBy("log_task_id").orderBy(F.desc("age_minutes"))
    younger = Window.partitionBy("log_task_id").orderBy("age_minutes")
    at_risk = ages.withColumn("n_at_risk", F.sum("n").over(older)).filter("n_closed > 0")
    # a product as a sum of logarithms; once all runs at risk have closed, nothing is left open
    all_closed = F.col("n_closed") == F.col("n_at_risk")
    stays = F.when(~all_closed, F.log(1 - F.col("n_closed") / F.col("n_at_risk")))
    share = F.when(all_closed, F.lit(0.0)).otherwise(F.exp(F.sum(stays).over(younger)))
    return at_risk.select("log_task_id", "age_minutes", "n_at_risk", "n_closed", share.alias("share_open"))
