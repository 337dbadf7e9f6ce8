"""Loading jobs: the daily participant import and the table maintenance around it.

Each job writes its tables under one folder (by default a fresh folder in the
cluster's checkpoint location) and returns the resulting table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import schemas
from panelkit.operators import departed as D
from panelkit.operators import pages as P
from panelkit.operators import panel as N
from panelkit.operators import runlog as R
from panelkit.operators import snapshot as S
from panelkit.operators.record_table import load_record_table
from panelkit.session import checkpoint_root, job_folder, path_exists
from panelkit.sinks.versioned import VersionedTable
from panelkit.sources.tables import read_table, spread_narrow_scan

BATCH_ROWS = 50
IMPORT_TASK_ID = 124
IMPORT_JOB = "Participant import"

MASTER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("tags", T.StringType()),
    T.StructField("time_zone", T.StringType()), T.StructField("created_at", T.StringType()),
    T.StructField("profile_url", T.StringType()), T.StructField("first_import_date", T.DateType()),
    T.StructField("last_import_date", T.DateType()),
])

OPEN_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("log_id", T.StringType()),
    T.StructField("log_task_id", T.LongType()), T.StructField("status_flag", T.IntegerType()),
    T.StructField("log_msg", T.StringType()), T.StructField("log_dt_time", T.TimestampNTZType()),
])

CLOSE_SCHEMA = T.StructType([
    T.StructField("log_id", T.StringType()), T.StructField("log_task_id", T.LongType()),
    T.StructField("status_flag", T.IntegerType()), T.StructField("log_msg", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("panel_id", T.LongType()), T.StructField("import_date", T.DateType()),
    T.StructField("batch_no", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("total_rows", T.LongType()),
])

NOTICE_SCHEMA = T.StructType([
    T.StructField("log_id", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("panel_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("reason", T.StringType()),
    T.StructField("bad_page", T.IntegerType()), T.StructField("body", T.StringType()),
])


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_narrow_scan(read_table(spark, base_dir, "participant_pages"))


def _snapshot_of(pages: DataFrame, day: dt.date) -> DataFrame:
    return S.participant_snapshot(P.pages_of_import_dates(pages, [day])).filter(F.col("import_date") == F.lit(day))


def snapshot_table(spark: SparkSession, root: str) -> VersionedTable:
    """The participant table kept under ``root``."""
    return VersionedTable(spark, f"{root}/participants", schemas.SNAPSHOT)


# ---------------------------------------------------------------- import job

def run_participant_import(spark: SparkSession, pages: DataFrame, root: str,
                           run_date: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """The daily import as one run; returns the participant table afterwards.

    Opens a run (status 2), validates every attempt and quarantines the pages
    of bad ones, replaces the participant table all-or-nothing with each
    panel's latest good snapshot on or before ``run_date``, writes the 50-row
    batch audit, then closes the run (1 when every panel of ``run_date``
    loaded, else 2 with the first error, also when none was fetched) and writes its notice.  A rerun
    replaces, never appends.
    """
    opens = VersionedTable(spark, f"{root}/run_opens", OPEN_SCHEMA)
    closes = VersionedTable(spark, f"{root}/run_closes", CLOSE_SCHEMA)
    started = dt.datetime.now()
    opened = spark.createDataFrame(
        [(None, None, IMPORT_TASK_ID, R.STARTED_OR_FAILED, f"{IMPORT_JOB} Started", started)], OPEN_SCHEMA
    ).withColumn("log_id", F.expr("lower(uuid())"))
    opens.append(opened)
    log_id = opens.read().orderBy(F.col("log_dt_time").desc()).limit(1).collect()[0]["log_id"]

    status_flag, message = R.SUCCESS, f"{IMPORT_JOB} completed"
    table = snapshot_table(spark, root)
    try:
        status = P.attempt_status(pages).checkpoint()
        bad = status.filter(~F.col("good")).select("fetch_id", "reason", "bad_page")
        quarantine = pages.join(bad, "fetch_id").select(*QUARANTINE_SCHEMA.fieldNames())
        VersionedTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).replace(quarantine, allow_empty=True)

        rows = N.current_panel_rows(pages, run_date)
        table.replace(rows.select(*schemas.SNAPSHOT_COLUMNS), allow_empty=False)
        audit = S.load_audit(rows, BATCH_ROWS)
        VersionedTable(spark, f"{root}/load_audit", AUDIT_SCHEMA).replace(audit, allow_empty=True)

        today = status.filter(F.col("import_date") == F.lit(run_date))
        failed = (today.groupBy("panel_id")
                  .agg(F.max(F.col("good").cast("int")).alias("ok"),
                       F.min_by(F.struct("reason", "bad_page"), "fetch_id").alias("first"))
                  .filter(F.col("ok") == 0).orderBy("panel_id").limit(1).collect())
        if today.isEmpty():
            status_flag, message = R.STARTED_OR_FAILED, f"An error occurred:\nno panel was fetched on {run_date}"
        elif failed:
            f = failed[0]
            status_flag = R.STARTED_OR_FAILED
            message = (f"An error occurred:\npanel {f['panel_id']}: {f['first']['reason']}"
                       + (f" on page {f['first']['bad_page']}" if f["first"]["bad_page"] is not None else ""))
    except Exception as exc:  # the run is closed as failed, then the error is raised again
        _close(spark, closes, log_id, R.STARTED_OR_FAILED, f"An error occurred:\n{exc}", root, run_date)
        raise
    _close(spark, closes, log_id, status_flag, message, root, run_date)
    return table.read()


def _close(spark, closes: VersionedTable, log_id: str, status_flag: int, message: str, root: str,
           run_date: dt.date) -> None:
    """Close the run (closing first, so a notice fault cannot mark a good load failed), then notify."""
    closes.append(spark.createDataFrame(
        [(log_id, IMPORT_TASK_ID, status_flag, message, dt.datetime.now())], CLOSE_SCHEMA))
    row = spark.createDataFrame([(log_id, status_flag, message, run_date)],
                                "log_id string, status_flag int, log_msg string, day date")
    text = row.select("log_id", *R.notice(F.lit(IMPORT_JOB), F.col("day"), F.col("status_flag"), F.col("log_msg")))
    VersionedTable(spark, f"{root}/notices", NOTICE_SCHEMA).append(text)


def participant_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily import for 2024-03-31 into a fresh job folder; returns the participant table."""
    return run_participant_import(spark, _pages(spark, base_dir),
                                  job_folder(spark, "participant_import"))


# ------------------------------------------------------------ table upkeep

def snapshot_refresh(spark: SparkSession, base_dir: str, first_date: dt.date = dt.date(2024, 1, 2),
                     second_date: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Load one date's snapshot, then replace the whole table with another date's."""
    pages = _pages(spark, base_dir)
    table = snapshot_table(spark, job_folder(spark, "snapshot_refresh"))
    table.replace(_snapshot_of(pages, first_date), allow_empty=True)
    table.replace(_snapshot_of(pages, second_date), allow_empty=False)
    return table.read()


def snapshot_append(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Append one date's snapshot twice, by column name, in files of at most 50 rows."""
    pages = _pages(spark, base_dir)
    table = snapshot_table(spark, job_folder(spark, "snapshot_append"))
    rows = _snapshot_of(pages, day)
    shuffled = rows.select(*reversed(rows.columns))  # column order does not matter: matched by name
    table.append(shuffled, batch_rows=BATCH_ROWS)
    table.append(rows, batch_rows=BATCH_ROWS)
    return table.read()


def snapshot_update_where(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Normalise tags (trim spaces, lower case) on the rows whose tags are not yet normalised."""
    pages = _pages(spark, base_dir)
    table = snapshot_table(spark, job_folder(spark, "snapshot_update_where"))
    table.replace(_snapshot_of(pages, day), allow_empty=True)
    clean = F.lower(F.trim(F.col("tags")))
    table.update_where(F.col("tags").isNotNull() & (F.col("tags") != clean), {"tags": clean})
    return table.read()


def snapshot_delete_where(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Delete the rows tagged exactly 'mobile'; rows with null tags stay."""
    pages = _pages(spark, base_dir)
    table = snapshot_table(spark, job_folder(spark, "snapshot_delete_where"))
    table.replace(_snapshot_of(pages, day), allow_empty=True)
    table.delete_where(F.col("tags") == F.lit("mobile"))
    return table.read()


def participant_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every day's snapshot into the participant master keyed by id."""
    pages = _pages(spark, base_dir)
    master = VersionedTable(spark, f"{job_folder(spark, 'participant_upsert')}/master", MASTER_SCHEMA)
    updates = S.latest_per_id(S.snapshot_rows(pages))
    master.replace(S.merge_master(master.read(), updates), allow_empty=True)
    return master.read()


def participant_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute history of every participant as validity intervals."""
    return S.participant_versions(S.snapshot_rows(_pages(spark, base_dir)))


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per 50-row batch and running totals per panel and import date."""
    return S.load_audit(S.snapshot_rows(_pages(spark, base_dir)), BATCH_ROWS)


# ------------------------------------------------------------ history backfill

def load_snapshot_history(spark: SparkSession, pages: DataFrame, root: str, dates_per_commit: int = 14,
                          stop_after: int | None = None) -> DataFrame:
    """Backfill every import date into a table partitioned by import_date.

    The snapshot is computed once and checkpointed; dates are then written in
    chunks with dynamic partition overwrite, and each finished chunk is
    recorded in ``_committed`` with a digest of its dates' rows.  A restart
    skips dates whose rows are still the same, replaces those that a later
    good attempt has changed, and rewrites (never doubles) a chunk that was
    interrupted.  ``stop_after`` ends the run after that many chunks, as a
    stop part way would.
    """
    data_dir, log_dir = f"{root}/data", f"{root}/_committed"
    snap = S.participant_snapshot(pages).checkpoint()
    digest = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*schemas.SNAPSHOT_COLUMNS)).alias("rows")).alias("digest")
    now = {r["import_date"]: tuple(r["digest"]) for r in snap.groupBy("import_date").agg(digest).collect()}
    done = {}
    if path_exists(spark, log_dir):
        last = spark.read.parquet(log_dir).groupBy("import_date").agg(F.max_by("digest", "loaded_at").alias("digest"))
        done = {r["import_date"]: tuple(r["digest"]) for r in last.collect()}
    pending = [d for d in sorted(now) if done.get(d) != now[d]]
    for i in range(0, len(pending), dates_per_commit):
        if stop_after is not None and i // dates_per_commit >= stop_after:
            break
        chunk = pending[i:i + dates_per_commit]
        (snap.filter(F.col("import_date").isin(chunk)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("import_date").parquet(data_dir))
        loaded = [(d, now[d], dt.datetime.now(dt.timezone.utc)) for d in chunk]
        spark.createDataFrame(loaded, "import_date date, digest struct<n: bigint, rows: bigint>, loaded_at timestamp").coalesce(
            1).write.mode("append").parquet(log_dir)
    if not path_exists(spark, data_dir):
        return spark.createDataFrame([], schemas.SNAPSHOT)
    return spark.read.parquet(data_dir).select(*schemas.SNAPSHOT_COLUMNS)


def participant_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every import date into a date-partitioned history table; returns it."""
    return load_snapshot_history(spark, _pages(spark, base_dir),
                                 job_folder(spark, "snapshot_history"))


def inferred_record_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the API's records with whatever columns they carry; returns each column's type and how often it occurs."""
    checkpoint_root(spark)
    return load_record_table(read_table(spark, base_dir, "participant_pages"), job_folder(spark, "record_table"))[1]


RESPONSE_SCHEMA = T.StructType([f for f in schemas.PARTICIPANT_PAGES.fields if f.name != "body"]
                               + [T.StructField("n_records", T.IntegerType()), T.StructField("n_blanked", T.IntegerType()),
                                  T.StructField("body", T.StringType())])


def blank_departed_participants(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store all API responses anew, without the records of people who left their panel over 30 days ago.

    The new table appears at once or not at all, and no unblanked response is ever written to it. The responses
    it takes the place of belong to the caller, who removes them once this job has ended.
    """
    table = VersionedTable(spark, f"{root or job_folder(spark, 'blank_departed_participants')}/responses", RESPONSE_SCHEMA)
    table.replace(D.blank_departed(spread_narrow_scan(read_table(spark, base_dir, "participant_pages"))), allow_empty=True)
    return table.read().select("response_id", "panel_id", "n_records", "n_blanked", "body")
