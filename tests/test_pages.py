"""Page validation, record flattening and the snapshot against a plain-Python statement of the rules."""

from __future__ import annotations

import os

import pytest

from panelkit.plans import participants
from tests import brute_pages as B

FOLDERS = ["sf0.01", "odd"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _expected(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip("no tables")
    return base, B.load_pages(base)


def test_fetch_attempt_status(spark, folder):
    base, pages = folder
    cols = ["fetch_id", "panel_id", "import_date", "good", "reason", "bad_page", "n_pages", "n_records"]
    got = _rows(participants.fetch_attempt_status(spark, base), cols)
    assert got == _expected(B.attempts(pages).values(), cols)


def test_participant_records(spark, folder):
    base, pages = folder
    cols = ["fetch_id", "panel_id", "import_date", "page", "position", "id", "tags", "time_zone", "created_at"]
    df = participants.participant_records(spark, base)
    assert df.columns == cols
    assert _rows(df, cols) == _expected(B.records(pages), cols)


def test_profile_url_lookup(spark, folder):
    base, pages = folder
    cols = ["fetch_id", "position", "id", "profile_url"]
    assert _rows(participants.profile_url_lookup(spark, base), cols) == _expected(B.records(pages), cols)


def test_participants_since(spark, folder):
    base, pages = folder
    cols = ["fetch_id", "position", "created_at"]
    expected = [r for r in B.records(pages) if B.since(r)]
    assert _rows(participants.participants_since(spark, base), cols) == _expected(expected, cols)


def test_participant_snapshot(spark, folder):
    base, pages = folder
    cols = ["import_date", "id", "tags", "time_zone", "created_at", "profile_url"]
    df = participants.participant_snapshot(spark, base)
    assert df.columns == cols
    assert _rows(df, cols) == _expected(B.snapshot(pages), cols)


def test_bad_page_quarantine(spark, folder):
    base, pages = folder
    att = B.attempts(pages)
    expected = [dict(p, reason=att[p["fetch_id"]]["reason"], bad_page=att[p["fetch_id"]]["bad_page"])
                for p in pages if not att[p["fetch_id"]]["good"]]
    cols = ["response_id", "fetch_id", "panel_id", "page", "status_code", "reason", "bad_page", "body"]
    assert _rows(participants.bad_page_quarantine(spark, base), cols) == _expected(expected, cols)
