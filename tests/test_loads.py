"""Table loads: all-or-nothing replace, append, rewrites, merge, audit and restartable backfill."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import schemas
from panelkit.operators import snapshot as S
from panelkit.plans import loads
from panelkit.sinks.versioned import ConcurrentWriteError, EmptyInputError, VersionedTable
from panelkit.sources.tables import read_table
from tests import brute_pages as B

COLS = schemas.SNAPSHOT_COLUMNS
DAY = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def folder(data_root):
    base = os.path.join(data_root, "sf0.01")
    pages = B.load_pages(base)
    return base, pages, B.snapshot(pages)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def snap_rows(snap, day=None):
    return sorted((tuple(r[c] for c in COLS) for r in snap if day is None or r["import_date"] == day), key=repr)


def fresh_table(spark):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="panelkit-table-"), schemas.SNAPSHOT)


def test_refresh_replaces_with_second_date(spark, folder):
    base, _, snap = folder
    assert rows(loads.snapshot_refresh(spark, base)) == snap_rows(snap, DAY)


def test_refresh_refuses_empty_and_survives_failure(spark, folder):
    base, _, snap = folder
    table = fresh_table(spark)
    pages = read_table(spark, base, "participant_pages")
    table.replace(S.participant_snapshot(pages).filter(F.col("import_date") == DAY))
    before = rows(table.read())
    with pytest.raises(EmptyInputError):
        table.replace(S.participant_snapshot(pages).filter(F.lit(False)))
    assert rows(table.read()) == before
    # a transform that fails while the new rows are computed leaves the old table readable
    broken = S.participant_snapshot(pages).withColumn("tags", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        table.replace(broken)
    assert rows(table.read()) == before


def test_append_twice_by_name(spark, folder):
    base, _, snap = folder
    expected = sorted(snap_rows(snap, DAY) * 2, key=repr)
    assert rows(loads.snapshot_append(spark, base)) == expected


def test_update_where_and_idempotence(spark, folder):
    base, _, snap = folder
    got = rows(loads.snapshot_update_where(spark, base))

    def fix(r):
        t = r[2]
        return r if t is None else (r[0], r[1], t.strip(" ").lower(), *r[3:])
    assert got == sorted((fix(r) for r in snap_rows(snap, DAY)), key=repr)
    table = fresh_table(spark)
    table.replace(spark.createDataFrame(got, schemas.SNAPSHOT))
    clean = F.lower(F.trim(F.col("tags")))
    table.update_where(F.col("tags").isNotNull() & (F.col("tags") != clean), {"tags": clean})
    assert rows(table.read()) == got


def test_delete_where_keeps_null_predicate_rows(spark, folder):
    base, _, snap = folder
    expected = [r for r in snap_rows(snap, DAY) if r[2] != "mobile"]
    assert rows(loads.snapshot_delete_where(spark, base)) == sorted(expected, key=repr)
    table = fresh_table(spark)
    table.replace(spark.createDataFrame(expected, schemas.SNAPSHOT))
    table.delete_where(F.lit(True))
    assert table.read().count() == 0


def _master(snap):
    best, first, last = {}, {}, {}
    for r in snap:
        i = r["id"]
        if i is None:
            continue
        key = (r["import_date"], r["position"])
        if i not in best or key > best[i][0]:
            best[i] = (key, r)
        first[i] = min(first.get(i, r["import_date"]), r["import_date"])
        last[i] = max(last.get(i, r["import_date"]), r["import_date"])
    return sorted(((i, *(b[1][a] for a in S.ATTRS), first[i], last[i]) for i, b in best.items()), key=repr)


def test_upsert_is_latest_per_id_and_idempotent(spark, folder):
    base, _, snap = folder
    got = rows(loads.participant_upsert(spark, base))
    assert got == _master(snap)
    master = spark.createDataFrame(got, loads.MASTER_SCHEMA)
    pages = read_table(spark, base, "participant_pages")
    one_day = S.latest_per_id(S.snapshot_rows(pages).filter(F.col("import_date") == DAY))
    assert rows(S.merge_master(master, one_day)) == got


def test_versions(spark, folder):
    base, _, snap = folder
    per = defaultdict(dict)
    panel_last = defaultdict(lambda: dt.date.min)
    for r in snap:
        panel_last[r["panel_id"]] = max(panel_last[r["panel_id"]], r["import_date"])
        if r["id"] is None:
            continue
        cur = per[r["id"]].get(r["import_date"])
        if cur is None or r["position"] > cur["position"]:
            per[r["id"]][r["import_date"]] = r
    out = []
    for i, days in per.items():
        dates = sorted(days)
        versions = []
        for d in dates:
            attrs = tuple(days[d][a] for a in S.ATTRS)
            if not versions or versions[-1][1] != attrs:
                versions.append([d, attrs])
        last = dates[-1]
        for k, (start, attrs) in enumerate(versions):
            end = versions[k + 1][0] if k + 1 < len(versions) else last + dt.timedelta(days=1)
            current = k + 1 == len(versions) and last == panel_last[days[last]["panel_id"]]
            out.append((i, start, end, *attrs, current))
    assert rows(loads.participant_versions(spark, base)) == sorted(out, key=repr)


def test_load_audit_counts(spark, folder):
    base, _, snap = folder
    n = defaultdict(int)
    for r in snap:
        n[(r["panel_id"], r["import_date"])] += 1
    out = []
    for (p, d), total in n.items():
        for b in range(1, (total + 49) // 50 + 1):
            out.append((p, d, b, min(50, total - 50 * (b - 1)), min(50 * b, total)))
    assert rows(loads.load_audit(spark, base)) == sorted(out, key=repr)


@pytest.mark.parametrize("n,batches,last", [(500, 10, 50), (1288, 26, 38), (1, 1, 1), (50, 1, 50), (51, 2, 1)])
def test_load_audit_golden_batches(spark, n, batches, last):
    df = spark.range(n).select(F.lit(7).cast("bigint").alias("panel_id"),
                               F.lit(DAY).alias("import_date"), F.col("id").alias("position"))
    got = S.load_audit(df).orderBy("batch_no").collect()
    assert len(got) == batches
    assert got[-1]["n_rows"] == last and got[-1]["total_rows"] == n
    assert all(r["n_rows"] == 50 for r in got[:-1])


def test_participant_import_and_rerun(spark, folder):
    base, pages_rows, snap = folder
    latest = {}
    for a in B.attempts(pages_rows).values():
        if a["good"] and a["import_date"] <= DAY:
            latest[a["panel_id"]] = max(latest.get(a["panel_id"], a["import_date"]), a["import_date"])
    expected = sorted((tuple(r[c] for c in COLS) for r in snap if latest.get(r["panel_id"]) == r["import_date"]),
                      key=repr)
    root = tempfile.mkdtemp(prefix="panelkit-import-")
    pages = read_table(spark, base, "participant_pages")
    assert rows(loads.run_participant_import(spark, pages, root)) == expected
    assert rows(loads.run_participant_import(spark, pages, root)) == expected
    notices = VersionedTable(spark, f"{root}/notices", loads.NOTICE_SCHEMA).read().collect()
    assert len(notices) == 2 and all(n["subject"].endswith("31 March 2024") for n in notices)
    audit = VersionedTable(spark, f"{root}/load_audit", loads.AUDIT_SCHEMA).read()
    assert audit.groupBy().sum("n_rows").collect()[0][0] == len(expected)


def test_history_restart_matches_clean_run(spark, folder):
    base, _, snap = folder
    pages = read_table(spark, base, "participant_pages")
    root = tempfile.mkdtemp(prefix="panelkit-history-")
    loads.load_snapshot_history(spark, pages, root, dates_per_commit=10, stop_after=2)
    resumed = loads.load_snapshot_history(spark, pages, root, dates_per_commit=10)
    assert rows(resumed) == snap_rows(snap)
    again = loads.load_snapshot_history(spark, pages, root, dates_per_commit=10)
    assert rows(again) == snap_rows(snap)


def test_failed_append_keeps_earlier_rows(spark, folder):
    base, _, snap = folder
    table = fresh_table(spark)
    rows_in = spark.createDataFrame(snap_rows(snap, DAY), schemas.SNAPSHOT)
    table.append(rows_in, batch_rows=50)
    before = rows(table.read())
    broken = rows_in.withColumn("tags", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        table.append(broken, batch_rows=50)
    assert rows(table.read()) == before
    # files hold at most one 50-row batch each
    commit = table.latest_commit()
    per_file = spark.read.parquet(*commit["paths"]).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 50


def test_half_written_commit_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), T.StructType([T.StructField("x", T.LongType())]))
    table.append(spark.range(3).toDF("x"))
    (tmp_path / "t" / "_commits" / "v=000000000001").mkdir()  # a commit that never finished
    assert table.read().count() == 3
    table.append(spark.range(2).toDF("x"))
    assert table.read().count() == 5


def test_second_of_two_writers_fails_and_loses_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), T.StructType([T.StructField("x", T.LongType())]))
    table.append(spark.range(3).toDF("x"))
    version = table.head()[0]
    table.append(spark.range(10, 12).toDF("x"))  # another writer commits in between
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(1).toDF("x"), version=version)
    assert table.read().count() == 5
