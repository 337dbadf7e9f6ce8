"""Groups of tasks that fail on the same days, found level by level as frequent sets.

A set can only be frequent if all its subsets are, so sets of k tasks are put
together from those of k - 1 that differ in their last task.  What is joined are
sets, not days: each set carries the dates on which all its tasks failed as a
bitmap, and the dates of a joined set are the ones that both bitmaps share.
Its size depends on the number of days alone, however many runs were logged.
Shared dates are counted while joining, so that only frequent sets leave the join.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.runlog import STARTED_OR_FAILED
from panelkit.session import checkpoint_root

#: Dates in one word of a bitmap; the sign bit stays unused.
WORD_DAYS = 62
#: All single tasks share the empty prefix, so they are joined in so many parts.
PARTS = 64


def _failed_days(latest: DataFrame) -> tuple[DataFrame, list[str], int]:
    """(task_ids, n_dates, words of the bitmap) of every task that ever failed, the words' names, and the number of dates in the log."""
    bounds = latest.agg(F.count_distinct("run_date").alias("n"), F.min("run_date").alias("first"), F.max("run_date").alias("last")).first()
    n_words = (bounds["last"] - bounds["first"]).days // WORD_DAYS + 1 if bounds["n"] else 0
    day = F.date_diff("run_date", F.lit(bounds["first"]))
    failed = latest.filter(F.col("status_flag") == STARTED_OR_FAILED).select("log_task_id", day.alias("day")).distinct()
    bit = F.expr(f"shiftleft(1L, day % {WORD_DAYS})")
    words = [F.coalesce(F.sum(F.when(F.floor(F.col("day") / WORD_DAYS) == i, bit)), F.lit(0)).alias(f"days{i}") for i in range(n_words)]
    single = failed.groupBy("log_task_id").agg(F.count(F.lit(1)).alias("n_dates"), *words)
    names = [f"days{i}" for i in range(n_words)]
    return single.select(F.array("log_task_id").alias("task_ids"), "n_dates", *names), names, bounds["n"]


def _longer_sets(level: DataFrame, words: list[str], least: float, parts: int) -> DataFrame:
    """Frequent sets of one task more: of two sets that agree in all but their last task, the one with the greater adds it."""
    prefix = F.slice("task_ids", 1, F.size("task_ids") - 1)
    one = level.withColumn("prefix", prefix).withColumn("last", F.element_at("task_ids", -1))
    other = one.select("prefix", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("last").alias("added"),
                       F.col("last_share").alias("added_share"), *[F.col(w).alias(f"other_{w}") for w in words])
    one = one.withColumn("part", F.pmod(F.xxhash64("last"), F.lit(parts)).cast("int"))
    shared = [F.col(w).bitwiseAND(F.col(f"other_{w}")) for w in words]
    n_dates = reduce(add, [F.bit_count(w) for w in shared], F.lit(0).cast("bigint"))
    one, other = one.alias("one"), other.hint("shuffle_hash").alias("other")
    same = (F.col("one.prefix") == F.col("other.prefix")) & (F.col("one.part") == F.col("other.part"))
    return one.join(other, same & (F.col("added") > F.col("last")) & (n_dates >= least)).select(
        F.concat("task_ids", F.array("added")).alias("task_ids"), n_dates.alias("n_dates"), *[s.alias(w) for s, w in zip(shared, words)],
        (F.col("expected") * F.col("added_share")).alias("expected"), F.col("added_share").alias("last_share"))


def tasks_failing_together(latest: DataFrame, least_dates: int = 5, least_share: float = 0.1) -> DataFrame:
    """Every set of two or more tasks that failed together on enough dates, with its lift.

    ``latest`` is latest_task_status: a task fails on a date when its last run
    of the day did.  Lift compares the share of dates on which all of the set
    failed with what independent failures would give; sets well above 1 have
    a cause in common.
    """
    checkpoint_root(latest.sparkSession)
    single, words, n_all = _failed_days(latest.select("log_task_id", "run_date", "status_flag").checkpoint(eager=True))
    least = max(least_dates, least_share * n_all)
    share = F.col("n_dates") / F.lit(float(max(n_all, 1)))
    level = single.filter(F.col("n_dates") >= least).withColumn("expected", share).withColumn("last_share", share).checkpoint(eager=True)
    found, parts = None, PARTS
    while True:
        level, parts = _longer_sets(level, words, least, parts).checkpoint(eager=True), 1
        found = level if found is None else found.unionByName(level)
        if level.isEmpty():
            break
    return found.select("task_ids", "n_dates", share.alias("share"), (share / F.col("expected")).alias("lift"))
