"""The earliest moment at which all prerequisite rules of a task pass.

A rule passes while its prerequisite has an allowed status. From any moment on, the search asks every rule
when it passes next, goes on to the latest of these answers and asks again, until all rules pass at once. Each
answer comes from an equality join on the clock hour, which also knows the first passing time of the hours
after it. So the rows compared follow the rules asked and the days, not every run of a busy prerequisite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import (MICROS_PER_DAY, MICROS_PER_HOUR, SPAN_END, SPAN_START, ntz_from_micros, ntz_micros,
                                      span_days)
from panelkit.operators.gates import NO_RUN, holiday_flags, rules_with_reason
from panelkit.operators.runlog import run_key, valid_closes
from panelkit.session import checkpoint_root

HOURS = MICROS_PER_DAY // MICROS_PER_HOUR


def _freeze(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _whole(value, size: int):
    return F.floor(value / F.lit(size)).cast("bigint")


def conditions(rules: DataFrame) -> DataFrame:
    """Distinct (task_id, prereq_task_id, cond, allowed_status) of tasks without a rejected rule."""
    scored = rules_with_reason(rules)
    rejected = scored.filter(F.col("reason").isNotNull()).select("task_id").distinct()
    allowed = F.array_sort(F.array_distinct("allowed_status"))
    return (scored.join(rejected, "task_id", "left_anti")
            .select("task_id", "prereq_task_id", F.array_join(allowed, ",").alias("cond"), allowed.alias("allowed_status"))
            .distinct())


def with_end(states: DataFrame) -> DataFrame:
    """Add ``until``: when the next state of the same task begins that day, else the end of the day.

    States are put in order within clock hours; the first of the next busy hour follows the last of an hour.
    """
    hourly = states.withColumn("hour", _whole(F.col("since"), MICROS_PER_HOUR))
    first = hourly.groupBy("prereq_task_id", "hour").agg(F.min("since").alias("first"))
    of_day = Window.partitionBy("prereq_task_id", _whole(F.col("hour"), HOURS)).orderBy("hour")
    following = first.select("prereq_task_id", "hour", F.lead("first").over(of_day).alias("following"))
    within = Window.partitionBy("prereq_task_id", "hour").orderBy("since")
    end_of_day = (_whole(F.col("hour"), HOURS) + 1) * MICROS_PER_DAY
    return (hourly.withColumn("next", F.lead("since").over(within)).join(following, ["prereq_task_id", "hour"])
            .withColumn("until", F.coalesce("next", "following", end_of_day)).drop("next", "following", "hour"))


def final_states(current: DataFrame) -> DataFrame:
    """(prereq_task_id, since, status): the status each run ended with, from the moment it opened."""
    return (current.groupBy(F.col("log_task_id").alias("prereq_task_id"), ntz_micros(F.col("log_dt_time")).alias("since"))
            .agg(F.max_by("status_flag", F.lower("log_id")).alias("status")))


def known_states(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """(prereq_task_id, since, status): each task's status as it was known, changing with opens and closes.

    The run opened last counts. A close changes it from the moment of the close, and not at all once the next
    run has opened.
    """
    latest = (runs.groupBy(F.col("log_task_id").alias("prereq_task_id"), ntz_micros(F.col("log_dt_time")).alias("since"))
              .agg(F.max(F.struct(run_key().alias("key"), F.col("status_flag").alias("status"))).alias("run")))
    opened = with_end(latest).select("prereq_task_id", "run.key", "since", "until", "run.status")
    closes = valid_closes(updates).select(run_key().alias("key"), ntz_micros(F.col("updated_at")).alias("closed"), "update_id",
                                          F.col("status_flag").alias("closed_status"))
    closed = (opened.join(closes, "key").withColumn("since", F.greatest("since", "closed")).filter("since < until")
              .select("prereq_task_id", "since", F.struct("closed", "update_id", F.col("closed_status").alias("status")).alias("state")))
    none = F.lit(None).cast("bigint")
    begun = opened.select("prereq_task_id", "since", F.struct(none.alias("closed"), none.alias("update_id"), "status").alias("state"))
    # nulls are the least, so a close that was there already when the run opened wins
    return (begun.unionByName(closed).groupBy("prereq_task_id", "since").agg(F.max("state").alias("state"))
            .select("prereq_task_id", "since", "state.status"))


def _passing(asks: DataFrame, conds: DataFrame, states: DataFrame) -> DataFrame:
    """(prereq_task_id, cond, hour, since, until) while a rule passes, for all hours in which it does.

    One more row for an hour, without an end, holds the first start in any later hour of the day.
    """
    day = _whole(F.col("at"), MICROS_PER_DAY).alias("day")
    needed = asks.join(conds, "task_id").select("prereq_task_id", "cond", "allowed_status", day).distinct()
    states = _freeze(states.join(conds.select("prereq_task_id").distinct(), "prereq_task_id", "left_semi"))
    spans = with_end(states).withColumn("day", _whole(F.col("since"), MICROS_PER_DAY))
    ran = spans.join(needed, ["prereq_task_id", "day"]).filter("array_contains(allowed_status, status)")
    first = spans.groupBy("prereq_task_id", "day").agg(F.min("since").alias("first"))
    midnight = F.col("day") * MICROS_PER_DAY
    idle = (needed.filter(F.array_contains("allowed_status", F.lit(NO_RUN))).join(first, ["prereq_task_id", "day"], "left")
            .select("prereq_task_id", "cond", midnight.alias("since"), F.coalesce("first", midnight + MICROS_PER_DAY).alias("until")).filter("since < until"))
    passing = _freeze(ran.select("prereq_task_id", "cond", "since", "until").unionByName(idle))
    key = ["prereq_task_id", "cond"]
    hours = passing.withColumn("hour", F.explode(F.sequence(_whole(F.col("since"), MICROS_PER_HOUR), _whole(F.col("until") - 1, MICROS_PER_HOUR))))
    starts = passing.groupBy(*key, _whole(F.col("since"), MICROS_PER_HOUR).alias("begins")).agg(F.min("since").alias("since"))
    before = F.lag("begins").over(Window.partitionBy(*key, _whole(F.col("begins"), HOURS)).orderBy("begins"))
    later = (starts.withColumn("from", F.coalesce(before, _whole(F.col("begins"), HOURS) * HOURS)).filter("from < begins")
             .select(*key, F.explode(F.sequence(F.col("from"), F.col("begins") - 1)).alias("hour"), "since", F.lit((1 << 63) - 1).alias("until")))
    return _freeze(hours.select(*key, "hour", "since", "until").unionByName(later))


def first_passes(asks: DataFrame, conds: DataFrame, states: DataFrame) -> DataFrame:
    """(ask, passed_at) for every ask (ask, task_id, at) whose task's rules all pass at ``at`` or later that day.

    Times are microseconds. Asks of tasks without rules get no row.
    """
    conds = _freeze(conds)
    passing = _passing(asks, conds, states)
    counts = conds.groupBy("task_id").agg(F.count(F.lit(1)).alias("n_rules"))
    pending = asks.join(counts, "task_id").select("ask", "task_id", "at", "n_rules")
    found = None
    while True:
        each = (pending.join(conds.drop("allowed_status"), "task_id").withColumn("hour", _whole(F.col("at"), MICROS_PER_HOUR))
                .join(passing, ["prereq_task_id", "cond", "hour"]).filter("until > at").repartition("ask")
                .groupBy("ask", "task_id", "at", "n_rules", "prereq_task_id", "cond").agg(F.min(F.greatest("since", "at")).alias("next")))
        # a rule without an answer never passes again that day
        step = _freeze(each.groupBy("ask", "task_id", "at", "n_rules").agg(F.max("next").alias("next"), F.count(F.lit(1)).alias("n"))
                       .filter("n = n_rules"))
        done = step.filter("next = at").select("ask", F.col("at").alias("passed_at"))
        found = done if found is None else found.unionByName(done)
        pending = step.filter("next > at").select("ask", "task_id", F.col("next").alias("at"), "n_rules")
        if pending.isEmpty():
            return found


def gate_first_pass_time(rules: DataFrame, current: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """The earliest instant of each day at which every rule of a gated task passes, by the statuses runs ended with."""
    conds = conditions(rules)
    days = conds.select("task_id").distinct().withColumn("ref_date", F.explode(span_days(start, end)))
    asks = days.select(F.struct("task_id", "ref_date").alias("ask"), "task_id",
                       (F.unix_date("ref_date").cast("bigint") * MICROS_PER_DAY).alias("at"))
    relevant = current.filter(F.to_date("log_dt_time").between(F.lit(start), F.lit(end)))
    passes = first_passes(asks, conds, final_states(relevant)).select("ask.*", ntz_from_micros(F.col("passed_at")).alias("first_pass_at"))
    return days.join(passes, ["task_id", "ref_date"], "left")


def request_problems(requests: DataFrame, rules: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every request with its date, whether that is a holiday, and the reason why it can't be judged, if any."""
    rejected = rules_with_reason(rules).filter(F.col("reason").isNotNull()).select("task_id", F.lit(True).alias("rejected")).distinct()
    flags = holiday_flags(requests, holidays).select("request_id", "ref_date", "is_holiday")
    reason = (F.when(F.col("task_id").isNull(), "missing task_id").when(F.col("ref_date").isNull(), "invalid ref_date")
              .when(F.col("is_holiday").isNull(), "invalid include_weekend").when(F.col("rejected"), "task has a rejected rule"))
    return (requests.select("request_id", "task_id", "requested_at").join(flags, "request_id").join(rejected, "task_id", "left")
            .select("request_id", "task_id", "ref_date", "requested_at", "is_holiday", reason.alias("reason")))


def scheduler_replay(requests: DataFrame, rules: DataFrame, holidays: DataFrame, runs: DataFrame, updates: DataFrame) -> DataFrame:
    """What a scheduler decides on each request that waits for its prerequisites, by what is known at each moment.

    A request waits from the moment it is made until its date ends. The first to pass for a task and date starts
    a run ('run'), later ones find it running ('already_run'), and those that never pass are 'expired', as are
    requests made after their date.
    """
    conds = conditions(rules)
    judged = _freeze(request_problems(requests, rules, holidays))
    made, midnight = ntz_micros(F.col("requested_at")), F.unix_date("ref_date").cast("bigint") * MICROS_PER_DAY
    idle = F.bool_and(F.array_contains("allowed_status", F.lit(NO_RUN))).alias("idle")
    waiting = (judged.filter("reason is null and not is_holiday").join(conds.groupBy("task_id").agg(idle), "task_id", "left")
               .withColumn("made", made).filter(F.col("made") < midnight + MICROS_PER_DAY))
    # before the date begins, no prerequisite has a run on it
    at_once = F.col("idle").isNull() | (F.col("idle") & (F.col("made") < midnight))
    waiting = _freeze(waiting.withColumn("at_once", at_once))
    asks = waiting.filter("not at_once").select(F.col("request_id").alias("ask"), "task_id", F.greatest("made", midnight).alias("at"))
    passes = (first_passes(asks, conds, known_states(runs, updates)).withColumnRenamed("ask", "request_id")
              .unionByName(waiting.filter("at_once").select("request_id", F.col("made").alias("passed_at"))))
    passed = judged.select("request_id", "task_id", "ref_date").join(passes, "request_id")
    first = passed.groupBy("task_id", "ref_date").agg(F.min(F.struct("passed_at", "request_id")).alias("first"))
    started = first.select("first.request_id", F.col("first.passed_at").alias("started"))
    decision = (F.when(F.col("reason").isNotNull(), "invalid").when(F.col("is_holiday"), "skip_holiday")
                .when(F.col("started").isNotNull(), "run").when(F.col("passed_at").isNotNull(), "already_run").otherwise("expired"))
    return (judged.join(passes, "request_id", "left").join(started, "request_id", "left")
            .select("request_id", "task_id", "ref_date", decision.alias("decision"), ntz_from_micros(F.col("started")).alias("started_at")))
