"""The current run log, maintained from the streams of run opens and closes.

State is kept per lower-cased run id in a table bucketed by a hash of the id.
Each micro-batch is reduced to one row per id (the open, if seen, and the
best close), merged with the stored rows of the touched buckets only, and
committed atomically; a close that arrives before its open waits in the state.
The merge is idempotent (first open wins, latest close wins), so a batch
replayed after a restart leaves the same state, and so does any order or
split of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators import runlog as R
from panelkit.session import checkpoint_root
from panelkit.sinks.versioned import PartitionedVersionedTable
from panelkit.streaming.sources import table_stream

BUCKETS = 64

RUN_T = T.StructType([
    T.StructField("log_id", T.StringType()), T.StructField("log_task_id", T.LongType()),
    T.StructField("status_flag", T.IntegerType()), T.StructField("log_msg", T.StringType()),
    T.StructField("log_dt_time", T.TimestampNTZType()),
])
CLOSE_T = T.StructType([
    T.StructField("updated_at", T.TimestampNTZType()), T.StructField("update_id", T.LongType()),
    T.StructField("status_flag", T.IntegerType()), T.StructField("log_msg", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("run", RUN_T),
    T.StructField("close", CLOSE_T), T.StructField("bucket", T.IntegerType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("log_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def tagged_changes(opens: DataFrame, updates: DataFrame) -> DataFrame:
    """Opens and valid closes as one stream of (key, run, close) rows."""
    o = opens.select(R.run_key().alias("key"),
                     F.struct(*RUN_T.fieldNames()).cast(RUN_T).alias("run"),
                     F.lit(None).cast(CLOSE_T).alias("close"),
                     F.lit(None).cast("struct<update_id:bigint,log_id:string,reason:string>").alias("reject"))
    u = updates.withColumn("reason", R.close_reject_reason())
    c = u.select(F.when(F.col("reason").isNull(), R.run_key()).alias("key"),
                 F.lit(None).cast(RUN_T).alias("run"),
                 F.when(F.col("reason").isNull(), F.struct(*CLOSE_T.fieldNames()).cast(CLOSE_T)).alias("close"),
                 F.when(F.col("reason").isNotNull(), F.struct("update_id", "log_id", "reason")).alias("reject"))
    return o.unionByName(c)


class RunStateSink:
    """foreachBatch target that merges each micro-batch into the run state."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        checkpoint_root(spark)
        self.state = PartitionedVersionedTable(spark, f"{root}/state", STATE_SCHEMA, "bucket")
        self.rejects = PartitionedVersionedTable(
            spark, f"{root}/close_rejects",
            T.StructType(REJECT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())]), "batch_id")
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rejects = batch.filter(F.col("reject").isNotNull()).select("reject.*", F.lit(batch_id).alias("batch_id"))
        self.rejects.replace_partitions(rejects, [batch_id])
        delta = (batch.filter(F.col("key").isNotNull())
                 .groupBy("key").agg(F.first("run", ignorenulls=True).alias("run"), F.max("close").alias("close"))
                 .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int")))
        delta = delta.checkpoint(eager=True)
        touched = [r[0] for r in delta.select("bucket").distinct().collect()]
        if not touched:
            return
        old = self.state.read_partitions(touched)
        d = delta.select(*[F.col(c).alias(f"d_{c}") for c in STATE_SCHEMA.fieldNames()])
        merged = old.join(d, old.key == d.d_key, "full").select(
            F.coalesce("key", "d_key").alias("key"),
            F.coalesce("run", "d_run").alias("run"),
            F.greatest("close", "d_close").alias("close"),
            F.coalesce("bucket", "d_bucket").alias("bucket"))
        self.state.replace_partitions(merged.checkpoint(eager=True), touched)

    def current(self) -> DataFrame:
        """The current run log: every opened run with its latest valid close applied."""
        s = self.state.read().filter(F.col("run").isNotNull())
        closed = F.col("close").isNotNull()
        return s.select(
            F.col("run.log_id").alias("log_id"), F.col("run.log_task_id").alias("log_task_id"),
            F.when(closed, F.col("close.status_flag")).otherwise(F.col("run.status_flag")).alias("status_flag"),
            F.when(closed, F.col("close.log_msg")).otherwise(F.col("run.log_msg")).alias("log_msg"),
            F.col("run.log_dt_time").alias("log_dt_time"), F.col("close.updated_at").alias("closed_at"))

    def close_rejects(self) -> DataFrame:
        return self.rejects.read().drop("batch_id").dropDuplicates(["update_id"])


def start_run_state(spark: SparkSession, opens_location: str, updates_location: str, root: str,
                    available_now: bool = True, max_files: int | None = None):
    """Start the run-state stream; returns (query, sink).

    ``available_now`` processes what has landed and stops (the batch job);
    otherwise the query keeps running on a processing-time trigger.
    """
    opens = table_stream(spark, opens_location, "run_log", max_files)
    updates = table_stream(spark, updates_location, "run_updates", max_files)
    sink = RunStateSink(spark, root)
    writer = (tagged_changes(opens, updates).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{root}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), sink
