"""Reports over the current run log: daily and monthly summaries, retries,
failure streaks, silences, error signatures and top lists.

Hot tasks (a one-minute poller can hold a tenth of all runs) are handled by
grouping with partial aggregation before every shuffle; ordered scans are
split by time bucket so that no single task's history lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import hour_start, seconds_between
from panelkit.functions.text import ERROR_PREFIX, error_signature
from panelkit.operators.runlog import (CURRENT_RUNS_CTE, LATEST_STATUS_CTE, STARTED_OR_FAILED, SUCCESS,
                                       SUCCESS_WITH_WARNINGS)



def _ok():
    return F.col("status_flag").isin(SUCCESS, SUCCESS_WITH_WARNINGS)


def _failed():
    return F.col("status_flag") == STARTED_OR_FAILED


def task_daily_summary(current: DataFrame) -> DataFrame:
    """Per task and day: runs, successes, closed failures, open runs and the final status."""
    closed = F.col("closed_at").isNotNull()
    last = F.max(F.struct("log_dt_time", F.lower("log_id"), "status_flag"))
    return (current.groupBy("log_task_id", F.to_date("log_dt_time").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count(F.when(_ok(), 1)).alias("n_ok"),
                 F.count(F.when(_failed() & closed, 1)).alias("n_failed"),
                 F.count(F.when(_failed() & ~closed, 1)).alias("n_open"),
                 last.getField("status_flag").alias("last_status")))


def task_monthly_rollup(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """Run and failure counts by task, owner group, month and overall.

    Runs are first reduced to (task, month) counts, so the join with the task
    register and the rollup work on small rows only.
    """
    monthly = (current.groupBy("log_task_id", F.trunc("log_dt_time", "month").cast("date").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_runs"), F.count(F.when(_failed(), 1)).alias("n_failed")))
    owners = tasks.select(F.col("task_id").alias("log_task_id"), "owner_group").dropDuplicates(["log_task_id"])
    joined = monthly.join(owners, "log_task_id", "left")
    rolled = (joined.rollup("month", "owner_group", "log_task_id")
              .agg(F.sum("n_runs").alias("n_runs"), F.sum("n_failed").alias("n_failed"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "task").when(F.col("gid") == 1, "owner")
             .when(F.col("gid") == 3, "month").otherwise("all"))
    return rolled.select(
        level.alias("level"), "owner_group", "log_task_id", "month",
        F.col("n_runs").cast("bigint").alias("n_runs"), F.col("n_failed").cast("bigint").alias("n_failed"),
        (F.col("n_failed") / F.col("n_runs")).cast("double").alias("failure_rate"))


def retries_until_success(current: DataFrame) -> DataFrame:
    """Per task and day: failures before the first success, and when that success came."""
    day = ["log_task_id", "run_date"]
    runs = current.select("log_task_id", F.to_date("log_dt_time").alias("run_date"), "log_dt_time",
                          F.lower("log_id").alias("lid"), "status_flag")
    first_ok = (runs.groupBy(*day)
                .agg(F.min(F.when(_ok(), F.struct("log_dt_time", "lid"))).alias("first_ok")))
    before = F.col("first_ok").isNull() | (F.struct("log_dt_time", "lid") < F.col("first_ok"))
    return (runs.join(first_ok, day)
            .groupBy(*day)
            .agg(F.count(F.when(_failed() & before, 1)).alias("failures_before_success"),
                 F.first("first_ok").getField("log_dt_time").alias("first_success_at")))


def failure_streaks(latest: DataFrame) -> DataFrame:
    """Each task's longest run of consecutive failed days (earliest on ties).

    ``latest`` is latest_task_status: at most one row per task and day, so the
    per-task window is bounded by the number of days.
    """
    failed = latest.filter(F.col("status_flag") == STARTED_OR_FAILED).select("log_task_id", "run_date")
    w = Window.partitionBy("log_task_id").orderBy("run_date")
    islands = failed.withColumn("grp", F.date_sub("run_date", F.row_number().over(w).cast("int")))
    streaks = (islands.groupBy("log_task_id", "grp")
               .agg(F.count(F.lit(1)).alias("n"), F.min("run_date").alias("start")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), "start"))
    return (streaks.groupBy("log_task_id").agg(best.alias("b"))
            .select("log_task_id", (-F.col("b.neg")).cast("int").alias("longest_streak_days"),
                    F.col("b.start").alias("streak_start")))


def run_gaps(runs: DataFrame) -> DataFrame:
    """Per task, the longest silence between consecutive runs and when it began.

    Runs are ordered inside (task, hour) buckets, and the gaps across bucket
    borders come from a second, much smaller ordering of the bucket ends; a
    busy task is therefore spread over many window partitions.
    """
    distinct = runs.select("log_task_id", "log_id", "log_dt_time").dropDuplicates(["log_id"])
    b = distinct.withColumn("bucket", hour_start(F.col("log_dt_time")))
    inner_w = Window.partitionBy("log_task_id", "bucket").orderBy("log_dt_time", "log_id")
    inner = (b.withColumn("next_t", F.lead("log_dt_time").over(inner_w))
             .filter(F.col("next_t").isNotNull())
             .select("log_task_id", F.col("log_dt_time").alias("gap_start"), "next_t"))
    ends = b.groupBy("log_task_id", "bucket").agg(F.min("log_dt_time").alias("first_t"),
                                                   F.max("log_dt_time").alias("last_t"))
    outer_w = Window.partitionBy("log_task_id").orderBy("bucket")
    border = (ends.withColumn("prev_last", F.lag("last_t").over(outer_w))
              .filter(F.col("prev_last").isNotNull())
              .select("log_task_id", F.col("prev_last").alias("gap_start"), F.col("first_t").alias("next_t")))
    gaps = inner.unionByName(border).withColumn("gap", seconds_between("next_t", "gap_start"))
    # largest gap first, then the earliest start among equal gaps
    best = gaps.groupBy("log_task_id").agg(
        F.min(F.struct((-F.col("gap")).alias("neg_gap"), "gap_start")).alias("g"))
    counts = distinct.groupBy("log_task_id").agg(F.count(F.lit(1)).alias("n_runs"))
    return counts.join(best, "log_task_id", "left").select(
        "log_task_id", "n_runs", (-F.col("g.neg_gap")).cast("double").alias("max_gap_seconds"),
        F.col("g.gap_start").alias("gap_start"))


def shrink_messages(df: DataFrame) -> DataFrame:
    """Replace each message by its error signature (prefix kept) before runs are merged.

    Signatures are idempotent, so the signature of the shrunken message equals
    that of the original; other messages become empty (never null, so a close's
    validity is unchanged).  Multi-kilobyte tracebacks then never enter the shuffle.
    """
    msg = F.col("log_msg")
    short = F.concat(F.lit(ERROR_PREFIX + "\n"), F.coalesce(error_signature(msg), F.lit("")))
    return df.withColumn("log_msg", F.when(msg.isNull(), msg).when(msg.startswith(ERROR_PREFIX), short)
                         .otherwise(F.lit("")))


def signature_rows(current: DataFrame) -> DataFrame:
    """Failed runs whose message carries the error prefix, with their signature."""
    return (current.filter(_failed() & F.col("log_msg").startswith(ERROR_PREFIX))
            .withColumn("signature", error_signature(F.col("log_msg")))
            .filter(F.col("signature").isNotNull()))


def error_signatures(current: DataFrame) -> DataFrame:
    """Error signatures with their run count, task spread and first/last occurrence."""
    return (signature_rows(current).groupBy("signature")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.count_distinct("log_task_id").alias("n_tasks"),
                 F.min("log_dt_time").alias("first_seen"), F.max("log_dt_time").alias("last_seen")))


def top_failing_tasks(current: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the n tasks with most runs closed as failed (ties to the smaller task id)."""
    failed = current.filter(_failed() & F.col("closed_at").isNotNull())
    counts = (failed.groupBy(F.trunc("log_dt_time", "month").cast("date").alias("month"), "log_task_id")
              .agg(F.count(F.lit(1)).alias("n_failed")))
    w = Window.partitionBy("month").orderBy(F.col("n_failed").desc(), F.col("log_task_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("month", "rank", "log_task_id", "n_failed"))


def hourly_run_counts(runs: DataFrame) -> DataFrame:
    """Runs opened per task and clock hour; copies of an open count once."""
    return (runs.groupBy("log_task_id", hour_start(F.col("log_dt_time")).alias("hour_start"))
            .agg(F.count_distinct("log_id").alias("n_runs")))


# Expected-result SQL (DuckDB dialect) for the reports; see runlog.CURRENT_RUNS_CTE.

TASK_DAILY_SUMMARY_SQL = f"""WITH {CURRENT_RUNS_CTE}, {LATEST_STATUS_CTE}
SELECT c.log_task_id, CAST(c.log_dt_time AS DATE) AS run_date, count(*) AS n_runs,
  count(*) FILTER (WHERE c.status_flag IN (1, 3)) AS n_ok,
  count(*) FILTER (WHERE c.status_flag = 2 AND c.closed_at IS NOT NULL) AS n_failed,
  count(*) FILTER (WHERE c.status_flag = 2 AND c.closed_at IS NULL) AS n_open,
  any_value(l.status_flag) AS last_status
FROM current_runs c JOIN latest_status l
  ON l.log_task_id = c.log_task_id AND l.run_date = CAST(c.log_dt_time AS DATE)
GROUP BY 1, 2
"""

TASK_MONTHLY_ROLLUP_SQL = f"""WITH {CURRENT_RUNS_CTE},
j AS (SELECT c.*, t.owner_group, CAST(date_trunc('month', c.log_dt_time) AS DATE) AS month
      FROM current_runs c LEFT JOIN log_tasks t ON t.task_id = c.log_task_id),
g AS (
  SELECT 'task' AS level, owner_group, log_task_id, month, count(*) AS n, count(*) FILTER (WHERE status_flag = 2) AS f
  FROM j GROUP BY owner_group, log_task_id, month
  UNION ALL
  SELECT 'owner', owner_group, NULL, month, count(*), count(*) FILTER (WHERE status_flag = 2) FROM j GROUP BY owner_group, month
  UNION ALL
  SELECT 'month', NULL, NULL, month, count(*), count(*) FILTER (WHERE status_flag = 2) FROM j GROUP BY month
  UNION ALL
  SELECT 'all', NULL, NULL, NULL, count(*), count(*) FILTER (WHERE status_flag = 2) FROM j)
SELECT level, owner_group, log_task_id, month, n AS n_runs, f AS n_failed, CAST(f AS DOUBLE) / n AS failure_rate FROM g
"""

RETRIES_UNTIL_SUCCESS_SQL = f"""WITH {CURRENT_RUNS_CTE},
r AS (SELECT *, CAST(log_dt_time AS DATE) AS run_date, lower(log_id) AS lid FROM current_runs),
s AS (SELECT log_task_id, run_date, log_dt_time AS t, lid FROM (
        SELECT *, row_number() OVER (PARTITION BY log_task_id, run_date ORDER BY log_dt_time, lid) AS rn
        FROM r WHERE status_flag IN (1, 3)) WHERE rn = 1)
SELECT r.log_task_id, r.run_date,
  count(*) FILTER (WHERE r.status_flag = 2 AND (s.t IS NULL OR (r.log_dt_time, r.lid) < (s.t, s.lid)))
    AS failures_before_success,
  any_value(s.t) AS first_success_at
FROM r LEFT JOIN s USING (log_task_id, run_date) GROUP BY 1, 2
"""

FAILURE_STREAKS_SQL = f"""WITH {CURRENT_RUNS_CTE}, {LATEST_STATUS_CTE},
f AS (SELECT log_task_id, run_date,
             run_date - CAST(row_number() OVER (PARTITION BY log_task_id ORDER BY run_date) AS INTEGER) AS grp
      FROM latest_status WHERE status_flag = 2),
s AS (SELECT log_task_id, count(*) AS n, min(run_date) AS start FROM f GROUP BY log_task_id, grp)
SELECT log_task_id, CAST(n AS INTEGER) AS longest_streak_days, start AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY log_task_id ORDER BY n DESC, start) AS rn FROM s) WHERE rn = 1
"""

RUN_GAPS_SQL = """
WITH r AS (SELECT DISTINCT log_id, log_task_id, log_dt_time FROM run_log),
g AS (SELECT log_task_id, log_dt_time AS gap_start,
             CAST(epoch_us(lead(log_dt_time) OVER (PARTITION BY log_task_id ORDER BY log_dt_time, log_id))
                  - epoch_us(log_dt_time) AS DOUBLE) / 1e6 AS gap FROM r),
b AS (SELECT log_task_id, gap, gap_start FROM (
        SELECT *, row_number() OVER (PARTITION BY log_task_id ORDER BY gap DESC, gap_start) AS rn
        FROM g WHERE gap IS NOT NULL) WHERE rn = 1)
SELECT n.log_task_id, n.n_runs, b.gap AS max_gap_seconds, b.gap_start
FROM (SELECT log_task_id, count(*) AS n_runs FROM r GROUP BY 1) n LEFT JOIN b USING (log_task_id)
"""

ERROR_SIGNATURES_SQL = f"""WITH {CURRENT_RUNS_CTE},
s AS (SELECT *, lower(regexp_replace(trim(list_filter(string_split(substr(log_msg, 19), chr(10)),
                                                   lambda x: trim(x) <> '')[-1]), '[0-9]+', '#', 'g')) AS signature
      FROM current_runs WHERE status_flag = 2 AND starts_with(log_msg, 'An error occurred:'))
SELECT signature, count(*) AS n_runs, count(DISTINCT log_task_id) AS n_tasks,
       min(log_dt_time) AS first_seen, max(log_dt_time) AS last_seen
FROM s WHERE signature IS NOT NULL GROUP BY 1
"""

TOP_FAILING_TASKS_SQL = f"""WITH {CURRENT_RUNS_CTE},
c AS (SELECT CAST(date_trunc('month', log_dt_time) AS DATE) AS month, log_task_id, count(*) AS n_failed
      FROM current_runs WHERE status_flag = 2 AND closed_at IS NOT NULL GROUP BY 1, 2)
SELECT month, rank, log_task_id, n_failed FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n_failed DESC, log_task_id) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10
"""

HOURLY_RUN_COUNTS_SQL = """
SELECT log_task_id, date_trunc('hour', log_dt_time) AS hour_start, count(DISTINCT log_id) AS n_runs
FROM run_log GROUP BY 1, 2
"""


def approx_top_error_signatures(current: DataFrame, share: float = 0.02, slack: float = 0.005,
                                max_tracked: int = 10000) -> DataFrame:
    """Frequent error signatures from one frequent-items sketch over the failed runs.

    With ``max_tracked`` counters the sketch's count error stays far below
    ``slack`` of all signed runs; keeping items whose estimate reaches
    ``share - slack`` returns every signature at ``share`` or more and none
    below ``share - 2 * slack``.
    """
    k = int(1 / (share - 2 * slack)) + 1
    agg = signature_rows(current).agg(
        F.expr(f"approx_top_k(signature, {k}, {max_tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    items = agg.select("n", F.explode("top").alias("t"))
    return (items.filter(F.col("t.count") >= (share - slack) * F.col("n"))
            .select(F.col("t.item").alias("signature"), F.col("t.count").cast("bigint").alias("n_runs_approx")))


def run_duration_quantiles(durations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile run duration per task (rank error 1/accuracy)."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (durations.groupBy("log_task_id")
            .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("q"))
            .select("log_task_id", "n_runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
