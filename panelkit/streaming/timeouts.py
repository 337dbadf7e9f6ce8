"""Alert on runs still unclosed six hours after they opened, from the run streams.

Spark's streaming aggregation keeps one state row for each run: its open, and its first and last close. Closes may
come months late, so no run is ever dropped; the state lies in RocksDB on local disks and in the query's checkpoint.
Each micro-batch brings the runs that it touched. They are judged together with the runs that still wait for a close,
which are few, since a run waits only until event time has passed its deadline. Event time is the earlier of the
latest open and the latest close read, so closes that come behind the opens cause no alert.

Under its root a query keeps, in one folder for each micro-batch, the alerts given, the runs waiting and the latest
times read. A folder appears whole, under the batch's number, and only once. A batch repeated after a restart reads
what earlier batches left, comes to the same rows, and finds in place what it had written before.

A close timed in time may arrive after the alert: then a second row withdraws the alert.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.functions.dates import ntz_from_micros, ntz_micros
from panelkit.operators import runlog as R
from panelkit.session import checkpoint_root, list_subfolders, rename_new
from panelkit.streaming.sources import table_stream

TIMEOUT = dt.timedelta(hours=6)

RUN_SCHEMA = "log_id string, log_task_id long, opened long"
ALERT_SCHEMA = f"{RUN_SCHEMA}, withdrawn boolean"
TIMES_SCHEMA = "last_open long, last_close long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def run_times(opens: DataFrame, updates: DataFrame) -> DataFrame:
    """One row for each run id: its started open, and its first and last valid close, times in microseconds."""
    opens = opens.where(F.col("status_flag") == R.STARTED_OR_FAILED).select(
        R.run_key().alias("key"), F.struct("log_id", "log_task_id", ntz_micros(F.col("log_dt_time")).alias("opened")).alias("run"),
        F.lit(None).cast("long").alias("closed"))
    closes = R.valid_closes(updates).select(
        R.run_key().alias("key"), F.lit(None).cast(f"struct<{RUN_SCHEMA}>").alias("run"), ntz_micros(F.col("updated_at")).alias("closed"))
    return opens.union(closes).groupBy("key").agg(
        F.min("run").alias("run"), F.min("closed").alias("closed"), F.max("closed").alias("last_close"))


class TimeoutSink:
    """foreachBatch target that alerts runs past their deadline, and withdraws alerts of runs closed in time after all."""

    def __init__(self, spark: SparkSession, root: str, timeout: dt.timedelta = TIMEOUT):
        self.spark, self.root, self.timeout = spark, root, _micros(timeout)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        times = self._before("times", TIMES_SCHEMA, batch_id).first()
        touched, last_open, last_close = self._touched(batch, first=times is None)
        if times is not None:
            last_open = max((t for t in (last_open, times.last_open) if t is not None), default=None)
            last_close = max((t for t in (last_close, times.last_close) if t is not None), default=None)
        now = None if last_open is None or last_close is None else min(last_open, last_close)

        waiting = self._before("waiting", RUN_SCHEMA, batch_id).join(touched, "log_id", "left_anti")
        late = touched.where("NOT in_time").drop("in_time").union(waiting)
        passed = F.lit(False) if now is None else F.col("opened") + self.timeout < now
        standing = self._standing(touched, batch_id)
        alerts = late.where(passed).join(standing, "log_id", "left_anti").withColumn("withdrawn", F.lit(False))
        withdrawn = touched.where("in_time").drop("in_time").join(standing, "log_id", "left_semi").withColumn("withdrawn", F.lit(True))
        self._keep("alerts", alerts.union(withdrawn), batch_id)
        self._keep("waiting", late.where(~passed), batch_id)
        self._keep("times", self.spark.createDataFrame([(last_open, last_close)], TIMES_SCHEMA), batch_id)

    def _touched(self, batch: DataFrame, first: bool) -> tuple[DataFrame, int | None, int | None]:
        """The batch's opened runs, and the latest open and close in it.

        Runs closed in time matter only if an earlier batch may have alerted them or left them waiting.
        """
        in_time = F.coalesce(F.col("closed") <= F.col("run.opened") + self.timeout, F.lit(False))
        latest = Observation("latest")
        runs = batch.observe(latest, F.max("run.opened").alias("open"), F.max("last_close").alias("close")).select(
            "run.*", in_time.alias("in_time"))
        runs = runs.where(F.col("opened").isNotNull() & ~(F.col("in_time") & F.lit(first))).checkpoint(eager=True)
        return runs, latest.get["open"], latest.get["close"]

    def _standing(self, touched: DataFrame, batch_id: int) -> DataFrame:
        """Ids of alerted runs, as far back as the touched runs go, whose alert was not withdrawn before this batch."""
        oldest = touched.agg(F.min("opened")).first()[0]
        if not batch_id or oldest is None:
            return self.spark.createDataFrame([], "log_id string")
        alerts = self.spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(f"{self.root}/alerts")
        alerts = alerts.where((F.col("batch") < batch_id) & (F.col("opened") >= oldest))
        return alerts.groupBy("log_id").agg(F.bool_or("withdrawn").alias("withdrawn")).where("NOT withdrawn").select("log_id")

    def _before(self, name: str, schema: str, batch_id: int) -> DataFrame:
        if not batch_id:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={batch_id - 1}")

    def _keep(self, name: str, rows: DataFrame, batch_id: int) -> None:
        aside = f"{self.root}/_staged/{uuid.uuid4().hex}"
        rows.write.parquet(aside)
        rename_new(self.spark, aside, f"{self.root}/{name}/batch={batch_id}")


def start_timeouts(spark: SparkSession, opens_location: str, updates_location: str, root: str,
                   available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the stream of alerts, or go on with the one that ``root`` holds."""
    checkpoint_root(spark)
    runs = run_times(table_stream(spark, opens_location, "run_log", max_files),
                     table_stream(spark, updates_location, "run_updates", max_files))
    writer = runs.writeStream.outputMode("update").foreachBatch(TimeoutSink(spark, root)).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the runs of years need not fit in memory; a query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def _published(runs: DataFrame, timeout: dt.timedelta) -> DataFrame:
    return runs.select("log_id", "log_task_id", ntz_from_micros(F.col("opened")).alias("log_dt_time"),
                       ntz_from_micros(F.col("opened") + _micros(timeout)).alias("deadline"))


def standing_alerts(spark: SparkSession, root: str, timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """The alerts given so far and not withdrawn, one row for each run."""
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts")
    runs = alerts.groupBy("log_id", "log_task_id", "opened").agg(F.bool_or("withdrawn").alias("withdrawn"))
    return _published(runs.where("NOT withdrawn"), timeout)


def undecided_runs(spark: SparkSession, root: str, timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """Runs not closed in time whose deadline event time has not passed: they time out if no more input comes."""
    last = max(int(name.removeprefix("batch=")) for name in list_subfolders(spark, f"{root}/waiting"))
    return _published(spark.read.schema(RUN_SCHEMA).parquet(f"{root}/waiting/batch={last}"), timeout)


# Expected-result SQL (DuckDB dialect): the alerts once both inputs are complete.
OPEN_RUN_TIMEOUTS_SQL = """
WITH runs AS (SELECT DISTINCT log_id, log_task_id, log_dt_time FROM run_log WHERE status_flag = 2),
closes AS (SELECT lower(log_id) AS k, updated_at FROM run_updates
           WHERE log_task_id IS NOT NULL AND status_flag IS NOT NULL AND log_msg IS NOT NULL
             AND log_id IS NOT NULL AND trim(log_id) <> '')
SELECT log_id, log_task_id, log_dt_time, log_dt_time + INTERVAL 6 HOUR AS deadline FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM closes c WHERE c.k = lower(r.log_id) AND c.updated_at <= r.log_dt_time + INTERVAL 6 HOUR)
"""
