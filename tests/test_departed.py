"""Blanked responses and panel weights against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest

from panelkit.operators.departed import record_spans
from panelkit.operators.weights import panel_weights
from panelkit.plans import loads, participants
from tests import brute_pages as B

MONTH = dt.timedelta(days=30)


def blanked(pages):
    """{response_id: (panel_id, n_records, n_blanked, parsed body or text)}"""
    last, latest = {}, {}
    for r in B.records(pages):
        p, day = r["panel_id"], r["import_date"]
        latest[p] = max(latest.get(p, day), day)
        last[p, r["id"]] = max(last.get((p, r["id"]), day), day)
    out = {}
    for page in pages:
        p, body = page["panel_id"], page["body"]
        try:
            parsed = json.loads(body or "")
        except ValueError:
            parsed = None
        if isinstance(parsed, dict) and isinstance(parsed.get("participants"), list):
            recs = parsed["participants"]
            gone = [isinstance(r, dict) and r.get("id") is not None and (p, r["id"]) in last and last[p, r["id"]] < latest[p] - MONTH for r in recs]
            parsed["participants"] = [{} if g else r for g, r in zip(gone, recs)]
            out[page["response_id"]] = (p, len(recs), sum(gone), parsed)
        else:
            old = p in latest and page["requested_at"].astimezone(dt.timezone.utc).date() < latest[p] - MONTH
            out[page["response_id"]] = (p, None, None, None if old else body)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blank_departed_participants(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    root = tempfile.mkdtemp(prefix="panelkit-blanked-")
    got = {r.response_id: (r.panel_id, r.n_records, r.n_blanked, r.body if r.n_records is None else json.loads(r.body))
           for r in loads.blank_departed_participants(spark, base, root).collect()}
    want = blanked(B.load_pages(base))
    assert got == want
    # a second run over the new responses changes nothing
    again = tempfile.mkdtemp(prefix="panelkit-again-")
    table = loads.VersionedTable(spark, f"{root}/responses", loads.RESPONSE_SCHEMA)
    shutil.copytree(table.latest_commit()["paths"][0], f"{again}/participant_pages.parquet")
    second = {r.response_id: (r.panel_id, r.n_records, r.body) for r in loads.blank_departed_participants(spark, again).where("coalesce(n_blanked, 0) = 0").collect()}
    first = {r.response_id: (r.panel_id, r.n_records, r.body) for r in table.read().collect()}
    assert second == first


def test_record_spans_of_odd_bodies():
    body = ' {"a": [1, {"participants": []}], "participants" : [ {"id": 12, "x": 1.50} , null,{"id":"7"},{}], "b": "]"} '
    assert [(body[a:b], i) for a, b, i in record_spans(body)] == [('{"id": 12, "x": 1.50}', "12"), ("null", None), ('{"id":"7"}', "7"), ("{}", None)]
    assert record_spans('{"participants": []}') == []
    for other in (None, "", "[]", "{}", '{"participants": null}', '{"participants": [{"id": 1}', '{"participants": [NaN]}',
                  '{"participants": []} x', '{"participants": [], "participants": []}', "[" * 100_000):
        assert record_spans(other) is None


def plain_weights(rows):
    """rows: (panel, date, id, position, time_zone, tags); every participant is weighted on their own."""
    out = {}
    for panel in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == panel and r[2] is not None]
        if not mine:
            continue
        days = min(r[1] for r in mine), max(r[1] for r in mine)
        base, now = ({r[2]: list(r[4:]) for r in sorted(mine, key=lambda r: r[3]) if r[1] == day} for day in days)
        for k in (0, 1):
            both = {t[k] for t in base.values()} & {t[k] for t in now.values()}
            for people in (base, now):
                for t in people.values():
                    t[k] = t[k] if t[k] in both else None
        w = dict.fromkeys(now, 1.0)
        for _ in range(50):
            for k in (0, 1):
                wanted, sums = Counter(t[k] for t in base.values()), defaultdict(float)
                for i in now:
                    sums[now[i][k]] += w[i]
                for i in now:
                    if sums[now[i][k]]:
                        w[i] *= wanted[now[i][k]] * len(now) / len(base) / sums[now[i][k]]
        total = sum(w.values())
        out |= {(panel, i): w[i] * len(now) / total if total else 1.0 for i in now}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_panel_weights(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = [tuple(r[c] for c in ("panel_id", "import_date", "id", "position", "time_zone", "tags")) for r in B.snapshot(B.load_pages(base))]
    got = participants.panel_weights(spark, base).collect()
    want = plain_weights(rows)
    assert len(got) == len(want)
    assert {(r.panel_id, r.id): r.weight for r in got} == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_weights_of_small_panels(spark):
    """Made-up panels: a new time zone, an id listed twice, a panel seen once, and one without anything in common."""
    a, b = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [(1, a, 1, 1, "x", "s"), (1, a, 2, 2, "y", "s"), (1, a, 3, 3, "y", None), (1, b, 1, 1, "x", "s"), (1, b, 2, 2, "x", "s"),
            (1, b, 2, 3, "y", None), (1, b, 4, 4, "new", "s"), (2, a, 5, 1, None, None), (2, a, None, 2, "x", "x"),
            (3, a, 6, 1, "x", "s"), (3, b, 7, 1, None, "s"), (3, b, 8, 2, "z", "t"), (4, a, None, 1, "x", "s")]
    snap = spark.createDataFrame(rows, "panel_id long, import_date date, id long, position int, time_zone string, tags string")
    got = {(r.panel_id, r.id): r.weight for r in panel_weights(snap).collect()}
    assert got == pytest.approx(plain_weights(rows))
    assert panel_weights(snap.limit(0)).count() == 0
