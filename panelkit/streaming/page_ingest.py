"""Ingest API pages as they land and emit an attempt's records once it is known good.

Pages are kept in a landing table bucketed by attempt, so every micro-batch
re-judges only the attempts in the buckets it touched.  An attempt is emitted
once, when it first passes every check (all pages up to its first empty page
present and valid); a page arriving after that never changes its rows, nor
does it put the attempt into quarantine.  Pages of other attempts that are (so
far) bad are kept in a quarantine table, replaced per bucket.  Records are appended to a table partitioned by import_date; an
anti-join against the attempts already emitted makes a replayed batch emit
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import schemas
from panelkit.functions.dates import utc_date
from panelkit.operators import pages as P
from panelkit.session import checkpoint_root
from panelkit.sinks.versioned import PartitionedVersionedTable
from panelkit.streaming.sources import table_stream

BUCKETS = 64

RECORD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("panel_id", T.LongType()),
    T.StructField("import_date", T.DateType()), T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("tags", T.StringType()), T.StructField("time_zone", T.StringType()),
    T.StructField("created_at", T.StringType()),
])
LANDING_SCHEMA = T.StructType(schemas.PARTICIPANT_PAGES.fields + [T.StructField("bucket", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("panel_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("reason", T.StringType()),
    T.StructField("bad_page", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])


class PageIngestSink:
    """foreachBatch target that lands pages, judges touched attempts and emits good ones."""
    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        checkpoint_root(spark)
        self.buckets = buckets
        self.landing = PartitionedVersionedTable(spark, f"{root}/landing", LANDING_SCHEMA, "bucket")
        self.records = PartitionedVersionedTable(spark, f"{root}/records", RECORD_SCHEMA, "import_date")
        self.quarantine = PartitionedVersionedTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, "bucket")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("bucket", F.pmod(F.col("fetch_id"), F.lit(self.buckets)).cast("int"))
        new = new.checkpoint(eager=True)
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        pages = (self.landing.read_partitions(touched).unionByName(new)
                 .dropDuplicates(["response_id"]).checkpoint(eager=True))
        self.landing.replace_partitions(pages, touched)
        status = P.attempt_status(pages.drop("bucket")).checkpoint(eager=True)
        # an attempt's records lie in the partition of its earliest page when it was emitted: read only such dates
        dates = [r[0] for r in pages.select(utc_date(F.col("requested_at"))).distinct().collect()]
        emitted = self.records.read_partitions(dates).select("fetch_id").distinct().checkpoint(eager=True)
        fresh = status.filter("good").select("fetch_id").join(emitted, "fetch_id", "left_anti")
        chosen = pages.drop("bucket").join(fresh, "fetch_id", "left_semi")
        self.records.append_partitioned(P.record_rows(chosen).select(*RECORD_SCHEMA.fieldNames()))
        bad = status.filter(~F.col("good")).select("fetch_id", "reason", "bad_page").join(emitted, "fetch_id", "left_anti")
        self.quarantine.replace_partitions(pages.join(bad, "fetch_id").select(*QUARANTINE_SCHEMA.fieldNames()),
                                           touched)

    def result(self) -> DataFrame:
        return self.records.read()


def start_page_ingest(spark: SparkSession, location: str, root: str, available_now: bool = True,
                      max_files: int | None = None):
    """Start the page-ingest stream; returns (query, sink)."""
    sink = PageIngestSink(spark, root)
    writer = (table_stream(spark, location, "participant_pages", max_files).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{root}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), sink
