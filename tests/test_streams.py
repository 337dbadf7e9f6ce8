"""Streaming jobs end with the same tables as the batch answers, however the input arrives."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from panelkit.operators import run_analytics as A
from panelkit.operators import runlog as R
from panelkit.plans import streams
from panelkit.schemas import TABLES
from panelkit.streaming import timeouts
from panelkit.streaming.hourly_counts import HourlyCountSink, start_hourly_counts
from panelkit.streaming.run_state import start_run_state
from tests.oracle import assert_matches_sql


def land(src_base: str, name: str, dest: str, parts: int, only=None):
    """Write table ``name`` as ``parts`` files in row (arrival) order under dest/<name>.parquet/."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    out = os.path.join(dest, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return dest


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "odd")


def test_run_log_sync_matches_close_runs(spark, base):
    assert_matches_sql(streams.run_log_sync(spark, base), base, R.CLOSE_RUNS_SQL)


def test_run_state_in_increments_with_restart(spark, base):
    landing = tempfile.mkdtemp(prefix="panelkit-landing-")
    root = tempfile.mkdtemp(prefix="panelkit-state-")
    # closes land ahead of opens, in several files, and the job stops half way
    land(base, "run_updates", landing, 6, only={0, 1, 2, 3})
    land(base, "run_log", landing, 6, only={0, 1})
    q, sink = start_run_state(spark, landing, landing, root, available_now=True, max_files=1)
    q.awaitTermination()
    land(base, "run_updates", landing, 6)
    land(base, "run_log", landing, 6)
    q, sink = start_run_state(spark, landing, landing, root, available_now=True, max_files=2)
    q.awaitTermination()
    assert_matches_sql(sink.current(), base, R.CLOSE_RUNS_SQL)
    assert_matches_sql(sink.close_rejects(), base, R.CLOSE_REJECTS_SQL)
    shutil.rmtree(landing)


def test_hourly_counts_stream(spark, base):
    assert_matches_sql(streams.hourly_run_counts_stream(spark, base), base, A.HOURLY_RUN_COUNTS_SQL)


def test_hourly_counts_of_late_runs_and_copies(spark, base):
    """The odd tables list runs up to three months late; here the job also stops half way and starts again."""
    landing = tempfile.mkdtemp(prefix="panelkit-landing-")
    root = tempfile.mkdtemp(prefix="panelkit-hourly-")
    land(base, "run_log", landing, 3, only={0, 2})
    start_hourly_counts(spark, landing, root, max_files=1)[0].awaitTermination()
    land(base, "run_log", landing, 3)
    q, sink = start_hourly_counts(spark, landing, root, max_files=1)
    q.awaitTermination()
    assert_matches_sql(sink.result(), base, A.HOURLY_RUN_COUNTS_SQL)


def test_hourly_counts_correct_earlier_days(spark):
    """Made-up runs: one 75 days late, with a copy just as late, and a replayed batch."""
    sink = HourlyCountSink(spark, tempfile.mkdtemp(prefix="panelkit-hourly-"))

    def batch(*rows):
        return spark.createDataFrame([(i, 1, dt.datetime(2024, m, d, 5, 30)) for i, m, d in rows], "log_id string, log_task_id long, log_dt_time timestamp_ntz")

    for k, rows in enumerate([[("a", 1, 1)], [("b", 3, 16)], [("late", 1, 1)], [("late", 1, 1), ("a", 1, 1)], [("late", 1, 1), ("a", 1, 1)]]):
        sink(batch(*rows), k)
    assert sorted(map(tuple, sink.result().collect())) == [(1, dt.datetime(2024, 1, 1, 5), 2), (1, dt.datetime(2024, 3, 16, 5), 1)]


def test_timeouts_single_pass(spark, base):
    assert_matches_sql(streams.open_run_timeouts_stream(spark, base), base, timeouts.OPEN_RUN_TIMEOUTS_SQL)


@pytest.mark.parametrize("order", ["rising", "falling"])
def test_timeouts_in_increments(spark, data_root, order):
    """Files are read by their times, which the test sets; falling times bring the oldest runs last."""
    base = os.path.join(data_root, "sf0.01")
    landing = tempfile.mkdtemp(prefix="panelkit-landing-")
    root = tempfile.mkdtemp(prefix="panelkit-timeouts-")
    for name in ("run_log", "run_updates"):
        land(base, name, landing, 4)
        files = sorted(str(p) for p in pathlib.Path(landing).rglob("*.parquet") if name in str(p) and p.is_file())
        for k, path in enumerate(files if order == "rising" else files[::-1]):
            os.utime(path, (1_700_000_000 + 60 * k,) * 2)
    timeouts.start_timeouts(spark, landing, landing, root, max_files=1).awaitTermination()
    alerts = timeouts.standing_alerts(spark, root)
    assert not alerts.isEmpty()
    assert_matches_sql(alerts.union(timeouts.undecided_runs(spark, root)), base, timeouts.OPEN_RUN_TIMEOUTS_SQL)


def test_timeouts_with_restarts_and_late_closes(spark):
    """Made-up runs; the stream stops after every batch and goes on with the next."""
    landing = tempfile.mkdtemp(prefix="panelkit-landing-")
    root = tempfile.mkdtemp(prefix="panelkit-timeouts-")

    def run_batch(k, opens, closes):
        tables = {"run_log": [(i, 1, 2, "", dt.datetime(2024, 1, *t)) for i, t in opens],
                  "run_updates": [(k, i, 1, 1, "done", dt.datetime(2024, 1, *t)) for i, t in closes]}
        for name, rows in tables.items():
            os.makedirs(f"{landing}/{name}.parquet", exist_ok=True)
            if rows:
                pq.write_table(spark.createDataFrame(rows, TABLES[name]).toArrow(), f"{landing}/{name}.parquet/{k}.parquet")
        timeouts.start_timeouts(spark, landing, landing, root).awaitTermination()
        return [sorted(r.log_id for r in runs(spark, root).collect()) for runs in (timeouts.standing_alerts, timeouts.undecided_runs)]

    first = [("never", (1,)), ("lag", (1,)), ("x", (1,))]
    assert run_batch(0, first, [("X", (1, 1))]) == [[], ["lag", "never"]]
    # the closes are still at the first day, so nothing is late yet
    assert run_batch(1, [("y", (20,)), ("late", (2,))], [("lag", (1, 2))]) == [[], ["late", "never", "y"]]
    assert run_batch(2, [("z", (20, 2))], [("y", (20, 1))]) == [["late", "never"], ["z"]]
    # a close in time arrives 18 days late; one after the deadline, a copied open and an old open arrive too
    assert run_batch(3, [("never", (1,)), ("old", (3,))], [("late", (2, 1)), ("never", (21,))]) == [["never", "old"], ["z"]]
    assert run_batch(4, [("late", (2,))], [("late", (2, 1))]) == [["never", "old"], ["z"]]
    given = spark.read.parquet(f"{root}/alerts").where("NOT withdrawn")
    assert sorted(r.log_id for r in given.collect()) == ["late", "never", "old"]


def test_timeouts_of_a_replayed_batch(spark):
    """Made-up runs: each batch is given twice, as after a stop between its work and its commit."""
    root = tempfile.mkdtemp(prefix="panelkit-timeouts-")
    sink, hour = timeouts.TimeoutSink(spark, root), 3_600_000_000

    def run(name, opened, closed=None):
        return name, (name, 1, opened * hour), None if closed is None else closed * hour, None if closed is None else closed * hour

    for k, rows in enumerate([[run("late", 0), run("done", 9, 10)], [run("late", 0, 5), run("new", 20, 40)]]):
        for _ in range(2):
            sink(spark.createDataFrame(rows, f"key string, run struct<{timeouts.RUN_SCHEMA}>, closed long, last_close long"), k)
    given = sorted((r.log_id, r.withdrawn) for r in spark.read.parquet(f"{root}/alerts").collect())
    assert given == [("late", False), ("late", True)]
    assert [r.log_id for r in timeouts.undecided_runs(spark, root).collect()] == ["new"]


def test_page_ingest_equals_records(spark, data_root):
    from panelkit.streaming.page_ingest import start_page_ingest
    from tests import brute_pages as B
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        expected = sorted((tuple(r[c] for c in ["fetch_id", "panel_id", "import_date", "page", "position", "id",
                                                 "tags", "time_zone", "created_at"])
                           for r in B.records(B.load_pages(base))), key=repr)
        landing = tempfile.mkdtemp(prefix="panelkit-landing-")
        root = tempfile.mkdtemp(prefix="panelkit-pages-")
        land(base, "participant_pages", landing, 5, only={0, 1, 2})
        q, sink = start_page_ingest(spark, landing, root, available_now=True, max_files=1)
        q.awaitTermination()
        land(base, "participant_pages", landing, 5)
        q, sink = start_page_ingest(spark, landing, root, available_now=True, max_files=1)
        q.awaitTermination()
        got = sorted((tuple(r) for r in sink.result().collect()), key=repr)
        assert got == expected
        shutil.rmtree(landing)


def test_pages_after_an_attempt_was_emitted(spark):
    """Made-up responses: a conflicting copy and a page from the day before arrive after the records went out."""
    from panelkit.streaming.page_ingest import PageIngestSink
    sink = PageIngestSink(spark, tempfile.mkdtemp(prefix="panelkit-pages-"))
    record = '{"id": 1, "tags": "a", "time_zone": null, "created_at": "2024-01-01", "links": {}}'

    def batch(*rows):
        rows = [(i, 1, fetch, page, dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc), 200, "", f'{{"participants": [{body}]}}')
                for i, fetch, page, day, body in rows]
        return spark.createDataFrame(rows, TABLES["participant_pages"])

    sink(batch((1, 7, 1, 5, record), (2, 7, 2, 5, ""), (3, 8, 1, 5, record)), 0)
    before = sink.result().collect()
    assert [(r.fetch_id, r.id) for r in before] == [(7, 1)]
    sink(batch((4, 7, 1, 5, ""), (5, 8, 3, 5, "")), 1)
    sink(batch((6, 7, 2, 4, "")), 2)
    assert sink.result().collect() == before
    assert sorted(r.response_id for r in sink.quarantine.read().collect()) == [3, 5]
