"""Scheduling gates: holidays, prerequisite rules and the run-or-wait decision.

All requests, rules and dates are evaluated together as joins and
aggregations, never one lookup per rule.  The holiday calendar is the only
broadcast side: its distinct dates are bounded by the calendar days of the
years it covers.  Everything else is joined by key and left to adaptive
execution, which splits skewed keys (a common prerequisite task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import SPAN_END, SPAN_START, is_weekend, parse_iso_date, seconds_between, span_days
from panelkit.operators.runlog import CURRENT_RUNS_CTE, LATEST_STATUS_CTE

# The status codes a rule may accept: no run, success, started/failed, success with warnings.
LEGAL_STATUS = [-1, 1, 2, 3]
NO_RUN = -1


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates, broadcast: bounded by the days of the calendar's years."""
    return F.broadcast(holidays.select("holiday_date").filter(F.col("holiday_date").isNotNull()).distinct())


def _parsed_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("ref_date", parse_iso_date(F.col("ref_date")))


def holiday_flags(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Whether each request's date is a holiday (weekends count only with flag 1)."""
    req = _parsed_requests(requests)
    listed = holiday_dates(holidays).withColumn("listed", F.lit(True))
    joined = req.join(listed, req.ref_date == listed.holiday_date, "left")
    flag = F.col("include_weekend")
    valid = F.col("ref_date").isNotNull() & flag.isin(0, 1)
    value = F.coalesce(F.col("listed"), F.lit(False)) | ((flag == 1) & is_weekend(F.col("ref_date")))
    return joined.select("request_id", "ref_date", "include_weekend",
                         F.when(valid, value).alias("is_holiday"))


def _reject_reason(allowed: Column, prereq: Column) -> Column:
    legal = F.array(*[F.lit(c) for c in LEGAL_STATUS])
    bad = F.exists(allowed, lambda x: x.isNull() | ~F.array_contains(legal, x))
    return (F.when(prereq.isNull(), F.lit("missing prereq_task_id"))
            .when(allowed.isNull(), F.lit("missing allowed_status"))
            .when(bad, F.lit("invalid allowed_status")))


def rules_with_reason(rules: DataFrame) -> DataFrame:
    """The rules with the reason each one cannot be evaluated (null when valid)."""
    return rules.withColumn("reason", _reject_reason(F.col("allowed_status"), F.col("prereq_task_id")))


def rule_rejects(rules: DataFrame) -> DataFrame:
    """Rules that cannot be evaluated, with their first reason and the illegal codes."""
    legal = F.array(*[F.lit(c) for c in LEGAL_STATUS])
    invalid = F.array_sort(F.array_distinct(F.filter(
        "allowed_status", lambda x: x.isNotNull() & ~F.array_contains(legal, x))))
    return (rules_with_reason(rules).filter(F.col("reason").isNotNull())
            .select("rule_id", "task_id", "reason",
                    F.when(F.col("reason") == "invalid allowed_status", invalid)
                    .otherwise(F.array().cast("array<int>")).alias("invalid_codes")))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with a task and a real yyyy-MM-dd date, the date parsed."""
    return _parsed_requests(requests).filter(F.col("task_id").isNotNull() & F.col("ref_date").isNotNull())


def prerequisite_checks(requests: DataFrame, rules: DataFrame, latest: DataFrame) -> DataFrame:
    """Every valid request against every valid rule of its task.

    ``latest`` is latest_task_status; a prerequisite without a run that day
    has status -1.
    """
    req = valid_requests(requests).select("request_id", "task_id", "ref_date")
    ok_rules = rules_with_reason(rules).filter(F.col("reason").isNull()).select(
        "rule_id", "task_id", "prereq_task_id", "allowed_status")
    pairs = req.join(ok_rules, "task_id")
    status = latest.select(F.col("log_task_id").alias("prereq_task_id"), F.col("run_date").alias("ref_date"),
                           F.col("status_flag").alias("status"))
    checked = pairs.join(status, ["prereq_task_id", "ref_date"], "left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit(NO_RUN)))
    return checked.select("request_id", "rule_id", "task_id", "ref_date", "prereq_task_id",
                          F.col("status").cast("int").alias("status"),
                          F.array_contains("allowed_status", F.col("status")).alias("passed"))


def _rule_counts(rules: DataFrame) -> DataFrame:
    return (rules_with_reason(rules).groupBy("task_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_rules"),
                 F.max(F.col("reason").isNotNull()).alias("any_rejected")))


def prerequisite_gates(requests: DataFrame, rules: DataFrame, latest: DataFrame) -> DataFrame:
    """Whether every prerequisite rule of each request's task passed on its date."""
    req = _parsed_requests(requests).select("request_id", "task_id", "ref_date")
    checks = (prerequisite_checks(requests, rules, latest).groupBy("request_id")
              .agg(F.min(F.col("passed").cast("int")).alias("all_passed")))
    joined = req.join(_rule_counts(rules), "task_id", "left").join(checks, "request_id", "left")
    n_rules = F.coalesce(F.col("n_rules"), F.lit(0))
    valid = F.col("task_id").isNotNull() & F.col("ref_date").isNotNull()
    passed = (F.when(~valid | F.coalesce(F.col("any_rejected"), F.lit(False)), F.lit(None).cast("boolean"))
              .when(n_rules == 0, F.lit(True))
              .otherwise(F.col("all_passed") == 1))
    return joined.select("request_id", "task_id", "ref_date", n_rules.cast("int").alias("n_rules"),
                         passed.alias("passed"))


def gate_evaluation(flags: DataFrame, gates: DataFrame) -> DataFrame:
    """Run, skip for a holiday, wait for prerequisites, or invalid, per request."""
    j = gates.join(flags.select("request_id", "is_holiday"), "request_id")
    decision = (F.when(F.col("is_holiday").isNull() | F.col("passed").isNull(), "invalid")
                .when(F.col("is_holiday"), "skip_holiday")
                .when(~F.col("passed"), "wait")
                .otherwise("run"))
    return j.select("request_id", "task_id", "ref_date", "is_holiday",
                    F.col("passed").alias("gate_passed"), decision.alias("decision"))


def rule_day_checks(rules: DataFrame, latest: DataFrame,
                    start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Every rule on every day of the span, with the check result (null for rejected rules)."""
    r = rules_with_reason(rules).select(
        "rule_id", "task_id", "prereq_task_id", "allowed_status", "reason",
        F.explode(span_days(start, end)).alias("ref_date"))
    status = latest.select(F.col("log_task_id").alias("prereq_task_id"), F.col("run_date").alias("ref_date"),
                           F.col("status_flag").alias("status"))
    j = r.join(status, ["prereq_task_id", "ref_date"], "left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit(NO_RUN)))
    return j.withColumn("passed", F.when(F.col("reason").isNull(),
                                         F.array_contains("allowed_status", F.col("status"))))


def gate_pass_calendar(rules: DataFrame, latest: DataFrame,
                       start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """For every gated task and day of the span: rules, rules passed and the gate result."""
    checks = rule_day_checks(rules, latest, start, end)
    agg = checks.groupBy("task_id", "ref_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_rules"),
        F.count(F.when(F.col("passed"), 1)).cast("int").alias("n_passed"),
        F.max(F.col("reason").isNotNull()).alias("any_rejected"))
    return agg.select("task_id", "ref_date", "n_rules", "n_passed",
                      F.when(~F.col("any_rejected"), F.col("n_passed") == F.col("n_rules")).alias("passed"))


def blocked_days(holidays: DataFrame, include_weekend: int) -> DataFrame:
    """Days on which a task with the given weekend flag does not run, with the next free day.

    Covers the calendar's range plus a week each side; outside it only
    weekends block, which the caller resolves arithmetically.
    """
    hol = holiday_dates(holidays)
    days = hol
    if include_weekend == 1:
        bounds = hol.agg(F.min("holiday_date").alias("lo"), F.max("holiday_date").alias("hi"))
        weekend = (bounds.select(F.explode(F.sequence(F.date_sub("lo", 7), F.next_day(F.date_add("hi", 7), "Mon"))).alias("holiday_date"))
                   .filter(is_weekend(F.col("holiday_date"))))
        days = hol.unionByName(weekend).distinct()
    w = Window.orderBy("holiday_date")
    islands = days.withColumn("grp", F.date_sub("holiday_date", F.row_number().over(w).cast("int")))
    ends = islands.groupBy("grp").agg(F.max("holiday_date").alias("last"))
    return (islands.join(ends, "grp").select(F.col("holiday_date").alias("day"),
                                             F.date_add("last", 1).alias("next_free"))
            .withColumn("flag", F.lit(include_weekend)))


def next_working_day(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """The first date on or after each valid request's date that is not a holiday for it."""
    flags = holiday_flags(requests, holidays).filter(F.col("is_holiday").isNotNull())
    blocked = F.broadcast(blocked_days(holidays, 0).unionByName(blocked_days(holidays, 1)))
    j = flags.join(blocked, (F.col("ref_date") == F.col("day")) & (F.col("include_weekend") == F.col("flag")),
                   "left")
    wd = F.weekday("ref_date")
    weekend_skip = (F.when((F.col("include_weekend") == 1) & (wd == 5), F.date_add("ref_date", 2))
                    .when((F.col("include_weekend") == 1) & (wd == 6), F.date_add("ref_date", 1)))
    return j.select("request_id", "ref_date",
                    F.coalesce(F.col("next_free"), weekend_skip, F.col("ref_date")).alias("next_run_date"))


def missed_runs(tasks: DataFrame, runs: DataFrame, holidays: DataFrame,
                start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Working days on which an active daily task logged no run at all."""
    daily = tasks.filter((F.col("schedule") == "daily") & F.col("is_active")).select("task_id")
    expected = (daily.select("task_id", F.explode(span_days(start, end)).alias("run_date"))
                .filter(~is_weekend(F.col("run_date"))))
    expected = expected.join(holiday_dates(holidays), expected.run_date == F.col("holiday_date"), "left_anti")
    logged = runs.select(F.col("log_task_id").alias("task_id"), F.to_date("log_dt_time").alias("run_date")).distinct()
    return expected.join(logged, ["task_id", "run_date"], "left_anti")


# Expected-result SQL (DuckDB dialect) for the gate queries; see runlog.CURRENT_RUNS_CTE.

PARSED_REQUESTS_CTE = """
req AS (
  SELECT request_id, task_id, include_weekend, requested_at,
         CASE WHEN regexp_full_match(trim(ref_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(ref_date) AS DATE) END AS ref_date
  FROM gate_requests)"""

RULES_CTE = """
rules AS (
  SELECT *, CASE WHEN prereq_task_id IS NULL THEN 'missing prereq_task_id'
                 WHEN allowed_status IS NULL THEN 'missing allowed_status'
                 WHEN len(list_filter(allowed_status, lambda x: x IS NULL OR x NOT IN (-1, 1, 2, 3))) > 0
                   THEN 'invalid allowed_status' END AS reason
  FROM task_prerequisites)"""

HOLIDAY_FLAGS_SQL = f"""WITH {PARSED_REQUESTS_CTE}
SELECT request_id, ref_date, include_weekend,
  CASE WHEN ref_date IS NULL OR include_weekend IS NULL OR include_weekend NOT IN (0, 1) THEN NULL
       ELSE ref_date IN (SELECT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL)
            OR (include_weekend = 1 AND isodow(ref_date) >= 6) END AS is_holiday
FROM req
"""

RULE_REJECTS_SQL = f"""WITH {RULES_CTE}
SELECT rule_id, task_id, reason,
  CASE WHEN reason = 'invalid allowed_status'
       THEN list_sort(list_distinct(list_filter(allowed_status, lambda x: x NOT IN (-1, 1, 2, 3))))
       ELSE CAST([] AS INTEGER[]) END AS invalid_codes
FROM rules WHERE reason IS NOT NULL
"""

PREREQUISITE_CHECKS_SQL = f"""WITH {CURRENT_RUNS_CTE}, {LATEST_STATUS_CTE}, {PARSED_REQUESTS_CTE}, {RULES_CTE}
SELECT q.request_id, r.rule_id, q.task_id, q.ref_date, r.prereq_task_id,
       CAST(coalesce(l.status_flag, -1) AS INTEGER) AS status,
       list_contains(r.allowed_status, coalesce(l.status_flag, -1)) AS passed
FROM req q JOIN rules r ON r.task_id = q.task_id AND r.reason IS NULL
LEFT JOIN latest_status l ON l.log_task_id = r.prereq_task_id AND l.run_date = q.ref_date
WHERE q.task_id IS NOT NULL AND q.ref_date IS NOT NULL
"""

PREREQUISITE_GATES_SQL = f"""WITH checks AS ({PREREQUISITE_CHECKS_SQL}),
{PARSED_REQUESTS_CTE}, {RULES_CTE},
per_task AS (SELECT task_id, count(*) AS n_rules, bool_or(reason IS NOT NULL) AS any_rejected FROM rules GROUP BY 1),
per_req AS (SELECT request_id, bool_and(passed) AS all_passed FROM checks GROUP BY 1)
SELECT q.request_id, q.task_id, q.ref_date, CAST(coalesce(p.n_rules, 0) AS INTEGER) AS n_rules,
  CASE WHEN q.task_id IS NULL OR q.ref_date IS NULL OR coalesce(p.any_rejected, false) THEN NULL
       WHEN coalesce(p.n_rules, 0) = 0 THEN true
       ELSE coalesce(c.all_passed, false) END AS passed
FROM req q LEFT JOIN per_task p USING (task_id) LEFT JOIN per_req c USING (request_id)
"""

GATE_EVALUATION_SQL = f"""WITH g AS ({PREREQUISITE_GATES_SQL}), h AS ({HOLIDAY_FLAGS_SQL})
SELECT g.request_id, g.task_id, g.ref_date, h.is_holiday, g.passed AS gate_passed,
  CASE WHEN h.is_holiday IS NULL OR g.passed IS NULL THEN 'invalid'
       WHEN h.is_holiday THEN 'skip_holiday' WHEN NOT g.passed THEN 'wait' ELSE 'run' END AS decision
FROM g JOIN h USING (request_id)
"""

GATE_PASS_CALENDAR_SQL = f"""WITH {CURRENT_RUNS_CTE}, {LATEST_STATUS_CTE}, {RULES_CTE},
days AS (SELECT CAST(d AS DATE) AS ref_date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT r.task_id, d.ref_date, r.reason,
             CASE WHEN r.reason IS NULL THEN list_contains(r.allowed_status, coalesce(l.status_flag, -1)) END AS ok
      FROM rules r JOIN days d ON true
      LEFT JOIN latest_status l ON l.log_task_id = r.prereq_task_id AND l.run_date = d.ref_date)
SELECT task_id, ref_date, CAST(count(*) AS INTEGER) AS n_rules,
       CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS n_passed,
       CASE WHEN bool_or(reason IS NOT NULL) THEN NULL ELSE count(*) FILTER (WHERE ok) = count(*) END AS passed
FROM c GROUP BY 1, 2
"""

GATE_FIRST_PASS_TIME_SQL = f"""WITH {CURRENT_RUNS_CTE}, {RULES_CTE},
ok_rules AS (SELECT * FROM rules WHERE task_id NOT IN (SELECT task_id FROM rules WHERE reason IS NOT NULL)),
days AS (SELECT CAST(d AS DATE) AS ref_date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
cand AS (
  SELECT DISTINCT r.task_id, d.ref_date, CAST(d.ref_date AS TIMESTAMP) AS t FROM ok_rules r JOIN days d ON true
  UNION
  SELECT DISTINCT r.task_id, CAST(c.log_dt_time AS DATE), c.log_dt_time
  FROM ok_rules r JOIN current_runs c ON c.log_task_id = r.prereq_task_id
  WHERE CAST(c.log_dt_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
st AS (
  SELECT k.task_id, k.ref_date, k.t, r.rule_id,
    coalesce((SELECT c.status_flag FROM current_runs c
              WHERE c.log_task_id = r.prereq_task_id AND CAST(c.log_dt_time AS DATE) = k.ref_date
                AND c.log_dt_time <= k.t
              ORDER BY c.log_dt_time DESC, lower(c.log_id) DESC LIMIT 1), -1) AS status,
    r.allowed_status
  FROM cand k JOIN ok_rules r ON r.task_id = k.task_id),
ok AS (SELECT task_id, ref_date, t FROM st GROUP BY 1, 2, 3 HAVING bool_and(list_contains(allowed_status, status)))
SELECT d.task_id, d.ref_date, min(ok.t) AS first_pass_at
FROM (SELECT DISTINCT task_id, ref_date FROM ok_rules JOIN days ON true) d
LEFT JOIN ok USING (task_id, ref_date) GROUP BY 1, 2
"""

NEXT_WORKING_DAY_SQL = f"""WITH h AS ({HOLIDAY_FLAGS_SQL}),
cand AS (SELECT h.request_id, h.ref_date, h.include_weekend, CAST(h.ref_date + INTERVAL (k) DAY AS DATE) AS d
         FROM h, range(0, 400) t(k) WHERE h.is_holiday IS NOT NULL)
SELECT request_id, ref_date, min(d) AS next_run_date FROM cand
WHERE d NOT IN (SELECT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL)
  AND NOT (include_weekend = 1 AND isodow(d) >= 6)
GROUP BY 1, 2
"""

MISSED_RUNS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
t AS (SELECT task_id FROM log_tasks WHERE schedule = 'daily' AND is_active)
SELECT t.task_id, days.run_date FROM t JOIN days ON true
WHERE isodow(days.run_date) <= 5
  AND days.run_date NOT IN (SELECT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM run_log r WHERE r.log_task_id = t.task_id AND CAST(r.log_dt_time AS DATE) = days.run_date)
"""


def gate_wait_durations(requests: DataFrame, first_pass: DataFrame) -> DataFrame:
    """How long after each request its task's prerequisites first passed on the requested day.

    One row per valid request of a gated task (no rejected rule) whose date lies in the span
    of ``first_pass`` (gate_first_pass_time).  wait_seconds is 0 when the gate had already
    passed when the request came, and null when it never passed that day.
    """
    req = valid_requests(requests).select("request_id", "task_id", "ref_date", "requested_at")
    j = req.join(first_pass, ["task_id", "ref_date"])
    wait = F.greatest(seconds_between("first_pass_at", "requested_at"), F.lit(0.0))
    return j.select("request_id", "task_id", "ref_date", "requested_at", "first_pass_at",
                    F.when(F.col("first_pass_at").isNotNull(), wait).alias("wait_seconds"))


GATE_WAIT_DURATIONS_SQL = f"""WITH fp AS ({GATE_FIRST_PASS_TIME_SQL}), {PARSED_REQUESTS_CTE}
SELECT q.request_id, q.task_id, q.ref_date, q.requested_at, fp.first_pass_at,
       CASE WHEN fp.first_pass_at IS NULL THEN NULL
            ELSE greatest(CAST(epoch_us(fp.first_pass_at) - epoch_us(q.requested_at) AS DOUBLE) / 1e6, 0.0)
       END AS wait_seconds
FROM req q JOIN fp ON fp.task_id = q.task_id AND fp.ref_date = q.ref_date
WHERE q.task_id IS NOT NULL AND q.ref_date IS NOT NULL
"""
