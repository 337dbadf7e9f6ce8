"""Streaming jobs run over the tables that have landed so far, then stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import job_folder
from panelkit.streaming.hourly_counts import start_hourly_counts
from panelkit.streaming.page_ingest import start_page_ingest
from panelkit.streaming.run_state import start_run_state
from panelkit.streaming.timeouts import standing_alerts, start_timeouts, undecided_runs


def run_log_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume all landed opens and closes into the current run log table."""
    query, sink = start_run_state(spark, base_dir, base_dir, job_folder(spark, "run_log_sync"))
    query.awaitTermination()
    return sink.current()


def run_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The continuous run-state query, drained of everything available and stopped."""
    query, sink = start_run_state(spark, base_dir, base_dir, job_folder(spark, "run_state_stream"),
                                  available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sink.current()


def hourly_run_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly run counts maintained by a late-tolerant stream over the run log."""
    query, sink = start_hourly_counts(spark, base_dir, job_folder(spark, "hourly_run_counts_stream"))
    query.awaitTermination()
    return sink.result()


def page_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of good attempts emitted by the page stream, once each."""
    query, sink = start_page_ingest(spark, base_dir, job_folder(spark, "page_stream_ingest"))
    query.awaitTermination()
    return sink.result()


def open_run_timeouts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts over everything landed; the input is then complete, so runs still waiting have timed out too."""
    root = job_folder(spark, "open_run_timeouts")
    start_timeouts(spark, base_dir, base_dir, root).awaitTermination()
    return standing_alerts(spark, root).union(undecided_runs(spark, root))
