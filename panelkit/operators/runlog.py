"""The run log as tables: opened runs, their closes, and the current state of every run.

Opens (``run_log``) and closes (``run_updates``) are append-only.  The current
run log is derived, never updated in place: the latest valid close of a run
sets its status and message.  Ids match regardless of letter case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import ntz_literal, seconds_between

# Run status codes.
NO_RUN = -1
SUCCESS = 1
STARTED_OR_FAILED = 2
SUCCESS_WITH_WARNINGS = 3

CURRENT_COLUMNS = ["log_id", "log_task_id", "status_flag", "log_msg", "log_dt_time", "closed_at"]


def run_key(col: str = "log_id"):
    """The case-insensitive run id used to match closes with opens."""
    return F.lower(F.col(col))


def close_reject_reason():
    """First failed check of a close, in order; null when the close is valid."""
    return (F.when(F.col("log_task_id").isNull(), F.lit("missing log_task_id"))
            .when(F.col("status_flag").isNull(), F.lit("missing status_flag"))
            .when(F.col("log_msg").isNull(), F.lit("missing log_msg"))
            .when(F.col("log_id").isNull() | (F.trim(F.col("log_id")) == ""), F.lit("missing log_id")))


def close_rejects(updates: DataFrame) -> DataFrame:
    """Closes that cannot be applied, one row per update_id, with the first reason."""
    rejected = updates.withColumn("reason", close_reject_reason()).filter(F.col("reason").isNotNull())
    # copies share update_id and all values, so one row per id is any of them
    return (rejected.groupBy("update_id")
            .agg(F.first("log_id").alias("log_id"), F.first("reason").alias("reason")))


def valid_closes(updates: DataFrame) -> DataFrame:
    """Closes that pass every check."""
    return updates.filter(close_reject_reason().isNull())


def close_runs(runs: DataFrame, updates: DataFrame, with_messages: bool = True) -> DataFrame:
    """Apply closes to opened runs: one row per run, with its current status.

    Opens and valid closes are unioned and grouped once by the lower-cased id,
    so copies of opens collapse and the winning close (latest updated_at, ties
    to the greater update_id) is found in the same single shuffle, with
    partial aggregation before it.  Reports that never read messages pass
    ``with_messages=False``: messages (often multi-kilobyte tracebacks) then
    stay out of the shuffle and the ``log_msg`` column is left out.
    """
    run_fields = ["log_id", "log_task_id", "status_flag", "log_dt_time"] + (["log_msg"] if with_messages else [])
    close_fields = ["updated_at", "update_id", "status_flag"] + (["log_msg"] if with_messages else [])
    opens = runs.select(run_key().alias("key"), F.struct(*run_fields).alias("run"))
    opens = opens.withColumn("close", F.lit(None).cast(
        updates.select(F.struct(*close_fields).alias("c")).schema["c"].dataType))
    closes = valid_closes(updates).select(
        run_key().alias("key"),
        F.lit(None).cast(opens.schema["run"].dataType).alias("run"),
        F.struct(*close_fields).alias("close"))
    merged = (opens.unionByName(closes).groupBy("key")
              .agg(F.first("run", ignorenulls=True).alias("run"), F.max("close").alias("close"))
              .filter(F.col("run").isNotNull()))
    closed = F.col("close").isNotNull()
    cols = [
        F.col("run.log_id").alias("log_id"),
        F.col("run.log_task_id").alias("log_task_id"),
        F.when(closed, F.col("close.status_flag")).otherwise(F.col("run.status_flag")).alias("status_flag"),
    ]
    if with_messages:
        cols.append(F.when(closed, F.col("close.log_msg")).otherwise(F.col("run.log_msg")).alias("log_msg"))
    cols += [F.col("run.log_dt_time").alias("log_dt_time"), F.col("close.updated_at").alias("closed_at")]
    return merged.select(*cols)


def latest_task_status(current: DataFrame) -> DataFrame:
    """Per task and day, the latest run (ties to the greater lower-cased id) and its status."""
    latest = F.max(F.struct("log_dt_time", F.lower("log_id").alias("lid"), "log_id", "status_flag"))
    return (current.groupBy("log_task_id", F.to_date("log_dt_time").alias("run_date"))
            .agg(latest.alias("l"))
            .select("log_task_id", "run_date", "l.log_id", "l.status_flag", "l.log_dt_time"))


def newest_ids(runs: DataFrame, n: int) -> list[str]:
    """Ids of the n newest runs: a distributed top-k that is widened while copies of a run take up its rows."""
    size = n
    while True:
        top = runs.orderBy(F.desc("log_dt_time"), F.lower("log_id").desc()).select(run_key().alias("key")).limit(size).collect()
        ids = list(dict.fromkeys(r["key"] for r in top))
        if len(ids) >= n or len(top) < size:
            return ids[:n]
        size *= 2


def recent_runs(runs: DataFrame, updates: DataFrame, n: int = 10) -> DataFrame:
    """The n newest runs with their closes applied; only the rows of these runs are shuffled."""
    ids = newest_ids(runs, n)
    current = close_runs(runs.filter(run_key().isin(ids)), updates.filter(run_key().isin(ids)))
    order = Window.orderBy(F.desc("log_dt_time"), F.lower("log_id").desc())
    return current.select(F.row_number().over(order).cast("int").alias("rn"), *CURRENT_COLUMNS)


def run_durations(current: DataFrame) -> DataFrame:
    """Seconds from opening to the winning close, for closed runs (negative values kept)."""
    return current.filter(F.col("closed_at").isNotNull()).select(
        "log_id", "log_task_id", "status_flag", "log_dt_time",
        seconds_between("closed_at", "log_dt_time").alias("duration_seconds"))


def stale_open_runs(current: DataFrame, as_of: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """Runs still marked started and never closed, with their age in hours at ``as_of``."""
    as_of_lit = ntz_literal(as_of)
    return (current.filter((F.col("status_flag") == STARTED_OR_FAILED) & F.col("closed_at").isNull())
            .withColumn("_as_of", as_of_lit)
            .select("log_id", "log_task_id", "log_dt_time",
                    (seconds_between("_as_of", "log_dt_time") / 3600.0).alias("age_hours")))


def orphan_closes(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Closes whose id matches no opened run (case ignored), one row per update_id."""
    opened = runs.select(run_key().alias("key"))
    closes = updates.filter(F.col("log_id").isNotNull()).withColumn("key", run_key())
    orphans = closes.join(opened, "key", "left_anti")
    return (orphans.groupBy("update_id")
            .agg(F.first("log_id").alias("log_id"), F.first("log_task_id").alias("log_task_id"),
                 F.first("status_flag").alias("status_flag"), F.first("updated_at").alias("updated_at")))


def task_job_names(tasks: DataFrame) -> DataFrame:
    """task_id -> the name runs report under: the registered name without surrounding blanks."""
    return tasks.select("task_id", F.trim("task_name").alias("job"))


NOTICE_FOOTER = "*This is an auto generated email, do not reply to this email."


def notice(job, day, status_flag, log_msg):
    """Subject and body of a run notice, as two columns.

    ``day`` is a date column written like '01 March 2024'; status 2 gives an
    [ERROR] notice whose body carries the message without its leading
    'An error occurred:' line, any other status an [OK] notice.
    """
    day_text = F.date_format(day, "dd MMMM yyyy")
    failed = status_flag == STARTED_OR_FAILED
    subject = F.concat(F.when(failed, F.lit("[ERROR] ")).otherwise(F.lit("[OK] ")), job, F.lit(" - "), day_text)
    error_text = F.coalesce(F.regexp_replace(log_msg, r"^An error occurred:\n", ""), F.lit(""))
    body = F.when(failed, F.concat(F.lit("An error occurred: \n"), error_text, F.lit(" "))).otherwise(
        F.concat(job, F.lit(" completed successfully.")))
    return subject.alias("subject"), F.concat(body, F.lit("\n" + NOTICE_FOOTER)).alias("body")


def run_notices(current: DataFrame, tasks: DataFrame) -> DataFrame:
    """The [OK]/[ERROR] notice of every run: subject with job and date, body with the error text."""
    named = current.join(task_job_names(tasks), current.log_task_id == F.col("task_id"), "left")
    job = F.coalesce(F.col("job"), F.concat(F.lit("task "), F.col("log_task_id").cast("string")))
    return named.select("log_id", *notice(job, F.col("log_dt_time"), F.col("status_flag"), F.col("log_msg")))


def open_runs(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """One started run per request with a task: a fresh UUID, status 2, '<job> Started'.

    ``uuid()`` is evaluated once per row; callers persist the result before
    reading it twice, so the ids are stable once written.
    """
    valid = requests.filter(F.col("task_id").isNotNull())
    named = valid.join(task_job_names(tasks), "task_id", "left")
    job = F.coalesce(F.col("job"), F.concat(F.lit("task "), F.col("task_id").cast("string")))
    return named.select(
        "request_id",
        F.expr("lower(uuid())").alias("log_id"),
        F.col("task_id").alias("log_task_id"),
        F.lit(STARTED_OR_FAILED).cast("int").alias("status_flag"),
        F.concat(job, F.lit(" Started")).alias("log_msg"),
        F.col("requested_at").alias("log_dt_time"),
    )


# Expected-result SQL (DuckDB dialect) stating what the run-log queries return, over
# the input tables registered as views.  Tests compare the Spark jobs with it.
CURRENT_RUNS_CTE = """
current_runs AS (
  WITH runs AS (SELECT DISTINCT log_id, log_task_id, status_flag, log_msg, log_dt_time FROM run_log),
  closes AS (
    SELECT lower(log_id) AS k, status_flag, log_msg, updated_at,
           row_number() OVER (PARTITION BY lower(log_id) ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM run_updates
    WHERE log_task_id IS NOT NULL AND status_flag IS NOT NULL AND log_msg IS NOT NULL
      AND log_id IS NOT NULL AND trim(log_id) <> '')
  SELECT r.log_id, r.log_task_id,
         CASE WHEN c.k IS NULL THEN r.status_flag ELSE c.status_flag END AS status_flag,
         CASE WHEN c.k IS NULL THEN r.log_msg ELSE c.log_msg END AS log_msg,
         r.log_dt_time, c.updated_at AS closed_at
  FROM runs r LEFT JOIN closes c ON lower(r.log_id) = c.k AND c.rn = 1
)"""

CLOSE_RUNS_SQL = f"WITH {CURRENT_RUNS_CTE} SELECT * FROM current_runs"

CLOSE_REJECTS_SQL = """
SELECT DISTINCT update_id, log_id,
  CASE WHEN log_task_id IS NULL THEN 'missing log_task_id'
       WHEN status_flag IS NULL THEN 'missing status_flag'
       WHEN log_msg IS NULL THEN 'missing log_msg'
       ELSE 'missing log_id' END AS reason
FROM run_updates
WHERE log_task_id IS NULL OR status_flag IS NULL OR log_msg IS NULL OR log_id IS NULL OR trim(log_id) = ''
"""

LATEST_STATUS_CTE = """
latest_status AS (
  SELECT log_task_id, run_date, log_id, status_flag, log_dt_time FROM (
    SELECT *, CAST(log_dt_time AS DATE) AS run_date,
           row_number() OVER (PARTITION BY log_task_id, CAST(log_dt_time AS DATE)
                              ORDER BY log_dt_time DESC, lower(log_id) DESC) AS rn
    FROM current_runs) WHERE rn = 1
)"""

LATEST_TASK_STATUS_SQL = f"WITH {CURRENT_RUNS_CTE}, {LATEST_STATUS_CTE} SELECT * FROM latest_status"

RECENT_RUNS_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT CAST(row_number() OVER (ORDER BY log_dt_time DESC, lower(log_id) DESC) AS INTEGER) AS rn, *
FROM current_runs ORDER BY log_dt_time DESC, lower(log_id) DESC LIMIT 10
"""

RUN_NOTICES_SQL = f"""WITH {CURRENT_RUNS_CTE},
named AS (
  SELECT c.*, coalesce(trim(t.task_name), 'task ' || CAST(c.log_task_id AS VARCHAR)) AS job,
         strftime(c.log_dt_time, '%d %B %Y') AS day
  FROM current_runs c LEFT JOIN log_tasks t ON t.task_id = c.log_task_id)
SELECT log_id,
  CASE WHEN status_flag = 2 THEN '[ERROR] ' ELSE '[OK] ' END || job || ' - ' || day AS subject,
  CASE WHEN status_flag = 2
       THEN 'An error occurred: ' || chr(10)
            || coalesce(regexp_replace(log_msg, '^An error occurred:\\n', ''), '') || ' '
       ELSE job || ' completed successfully.' END
  || chr(10) || '*This is an auto generated email, do not reply to this email.' AS body
FROM named
"""

RUN_DURATIONS_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT log_id, log_task_id, status_flag, log_dt_time,
       CAST(epoch_us(closed_at) - epoch_us(log_dt_time) AS DOUBLE) / 1e6 AS duration_seconds
FROM current_runs WHERE closed_at IS NOT NULL
"""

STALE_OPEN_RUNS_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT log_id, log_task_id, log_dt_time,
       CAST(epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(log_dt_time) AS DOUBLE) / 3.6e9 AS age_hours
FROM current_runs WHERE status_flag = 2 AND closed_at IS NULL
"""

ORPHAN_CLOSES_SQL = """
SELECT DISTINCT update_id, log_id, log_task_id, status_flag, updated_at FROM run_updates u
WHERE log_id IS NOT NULL AND lower(log_id) NOT IN (SELECT lower(log_id) FROM run_log)
"""


def conflicting_closes(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Opened runs closed more than once with different statuses, and which close won.

    Such runs change their reported outcome depending on which close is
    applied, so they are listed for follow-up: the distinct statuses sent,
    the winning status (latest close, ties to the greater update_id) and the
    time span of the closes.  Copies of one close count once.
    """
    opened = runs.select(run_key().alias("key")).distinct()
    closes = valid_closes(updates).dropDuplicates(["update_id"]).withColumn("key", run_key())
    per_run = (closes.join(opened, "key", "left_semi").groupBy("key")
               .agg(F.count(F.lit(1)).cast("int").alias("n_closes"),
                    F.array_sort(F.collect_set("status_flag")).alias("statuses"),
                    F.max(F.struct("updated_at", "update_id", "status_flag")).getField("status_flag")
                    .alias("winning_status"),
                    F.min("updated_at").alias("first_close_at"), F.max("updated_at").alias("last_close_at"))
               .filter(F.size("statuses") > 1))
    ids = runs.select(run_key().alias("key"), "log_id", "log_task_id").dropDuplicates(["key"])
    return per_run.join(ids, "key").select("log_id", "log_task_id", "n_closes", "statuses", "winning_status",
                                            "first_close_at", "last_close_at")


def run_log_quality_daily(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Per day, the data problems of the run log: copied opens and closes, rejected and
    orphan closes, and runs never closed.

    Opens count on the day they opened, closes on the day they were sent.
    """
    opened_keys = runs.select(run_key().alias("key")).distinct().withColumn("is_open", F.lit(True))
    open_day = (runs.groupBy(F.to_date("log_dt_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_open_rows"), F.count_distinct("log_id").alias("n_runs")))
    u = (updates.withColumn("reason", close_reject_reason()).withColumn("key", run_key())
         .join(opened_keys, "key", "left"))
    close_day = (u.groupBy(F.to_date("updated_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n_close_rows"), F.count_distinct("update_id").alias("n_closes"),
                      F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("update_id"))).alias("n_rejected"),
                      F.count_distinct(F.when(F.col("key").isNotNull() & F.col("is_open").isNull(),
                                              F.col("update_id"))).alias("n_orphan")))
    closed_keys = valid_closes(updates).select(run_key().alias("key")).distinct()
    unclosed = (runs.dropDuplicates(["log_id"]).withColumn("key", run_key())
                .join(closed_keys, "key", "left_anti")
                .groupBy(F.to_date("log_dt_time").alias("day")).agg(F.count(F.lit(1)).alias("n_unclosed")))
    out = open_day.join(close_day, "day", "full").join(unclosed, "day", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "day",
        F.coalesce("n_runs", z).alias("n_runs"),
        (F.coalesce("n_open_rows", z) - F.coalesce("n_runs", z)).alias("n_open_copies"),
        F.coalesce("n_closes", z).alias("n_closes"),
        (F.coalesce("n_close_rows", z) - F.coalesce("n_closes", z)).alias("n_close_copies"),
        F.coalesce("n_rejected", z).alias("n_rejected_closes"),
        F.coalesce("n_orphan", z).alias("n_orphan_closes"),
        F.coalesce("n_unclosed", z).alias("n_unclosed_runs"))


CONFLICTING_CLOSES_SQL = """
WITH closes AS (
  SELECT DISTINCT update_id, lower(log_id) AS k, status_flag, updated_at FROM run_updates
  WHERE log_task_id IS NOT NULL AND status_flag IS NOT NULL AND log_msg IS NOT NULL
    AND log_id IS NOT NULL AND trim(log_id) <> ''
    AND lower(log_id) IN (SELECT lower(log_id) FROM run_log)),
per AS (
  SELECT k, CAST(count(*) AS INTEGER) AS n_closes, list_sort(list_distinct(list(status_flag))) AS statuses,
         arg_max(status_flag, (updated_at, update_id)) AS winning_status,
         min(updated_at) AS first_close_at, max(updated_at) AS last_close_at
  FROM closes GROUP BY k HAVING count(DISTINCT status_flag) > 1),
ids AS (SELECT DISTINCT lower(log_id) AS k, log_id, log_task_id FROM run_log)
SELECT ids.log_id, ids.log_task_id, n_closes, statuses, winning_status, first_close_at, last_close_at
FROM per JOIN ids USING (k)
"""

RUN_LOG_QUALITY_DAILY_SQL = """
WITH o AS (SELECT CAST(log_dt_time AS DATE) AS day, count(*) AS n_open_rows, count(DISTINCT log_id) AS n_runs
           FROM run_log GROUP BY 1),
u AS (SELECT *, lower(log_id) AS k,
             (log_task_id IS NULL OR status_flag IS NULL OR log_msg IS NULL OR log_id IS NULL OR trim(log_id) = '')
               AS rejected
      FROM run_updates),
c AS (SELECT CAST(updated_at AS DATE) AS day, count(*) AS n_close_rows, count(DISTINCT update_id) AS n_closes,
             count(DISTINCT CASE WHEN rejected THEN update_id END) AS n_rejected,
             count(DISTINCT CASE WHEN k IS NOT NULL AND k NOT IN (SELECT lower(log_id) FROM run_log)
                                 THEN update_id END) AS n_orphan
      FROM u GROUP BY 1),
n AS (SELECT CAST(log_dt_time AS DATE) AS day, count(*) AS n_unclosed
      FROM (SELECT DISTINCT log_id, log_dt_time FROM run_log) r
      WHERE lower(log_id) NOT IN (SELECT k FROM u WHERE NOT rejected) GROUP BY 1)
SELECT coalesce(o.day, c.day) AS day, coalesce(n_runs, 0) AS n_runs,
       coalesce(n_open_rows, 0) - coalesce(n_runs, 0) AS n_open_copies,
       coalesce(n_closes, 0) AS n_closes, coalesce(n_close_rows, 0) - coalesce(n_closes, 0) AS n_close_copies,
       coalesce(n_rejected, 0) AS n_rejected_closes, coalesce(n_orphan, 0) AS n_orphan_closes,
       coalesce(n.n_unclosed, 0) AS n_unclosed_runs
FROM o FULL JOIN c ON o.day = c.day LEFT JOIN n ON n.day = coalesce(o.day, c.day)
"""
