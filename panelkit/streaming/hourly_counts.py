"""Runs per task and clock hour, counted continuously from the run-open stream, however late a run arrives.

The ids of counted runs are kept by the day the runs were opened.  A batch
reads and rewrites only the days it touches: it adds the ids that are new there
and counts these days again.  Copies of a run share its time, so they meet in
the same day.  Nothing depends on when rows arrive, and a batch that is replayed
after a stop finds its ids and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.dates import hour_start
from panelkit.session import checkpoint_root
from panelkit.sinks.versioned import PartitionedVersionedTable
from panelkit.streaming.sources import table_stream

COUNTED_SCHEMA = T.StructType([
    T.StructField("log_id", T.StringType()), T.StructField("log_task_id", T.LongType()),
    T.StructField("hour_start", T.TimestampNTZType()), T.StructField("day", T.DateType()),
])
RESULT_SCHEMA = T.StructType([
    T.StructField("log_task_id", T.LongType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("n_runs", T.LongType()), T.StructField("day", T.DateType()),
])


class HourlyCountSink:
    """foreachBatch target that keeps the counted ids and the hourly counts of each day."""
    def __init__(self, spark: SparkSession, root: str):
        checkpoint_root(spark)
        self.counted = PartitionedVersionedTable(spark, f"{root}/counted_runs", COUNTED_SCHEMA, "day")
        self.table = PartitionedVersionedTable(spark, f"{root}/hourly_counts", RESULT_SCHEMA, "day")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.select("log_id", "log_task_id", hour_start(F.col("log_dt_time")).alias("hour_start"),
                           F.to_date("log_dt_time").alias("day")).checkpoint(eager=True)
        days = [r[0] for r in new.select("day").distinct().collect()]
        if not days:
            return
        runs = self.counted.read_partitions(days).unionByName(new).dropDuplicates(["day", "log_id"]).checkpoint(eager=True)
        self.counted.replace_partitions(runs, days)
        self.table.replace_partitions(runs.groupBy("log_task_id", "hour_start", "day").agg(F.count(F.lit(1)).alias("n_runs")), days)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


def start_hourly_counts(spark: SparkSession, location: str, root: str, available_now: bool = True,
                        max_files: int | None = None):
    """Start the hourly-count stream; returns (query, sink)."""
    sink = HourlyCountSink(spark, root)
    writer = (table_stream(spark, location, "run_log", max_files).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{root}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), sink
