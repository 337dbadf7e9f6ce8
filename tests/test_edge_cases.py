"""Edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions import json_records as J
from panelkit.functions.text import error_signature
from panelkit.operators import gates as G
from panelkit.operators import waiting
from panelkit.operators import pages as P
from panelkit.operators import run_analytics as A
from panelkit.operators import runlog as R

A_URL = {"id": "configurator_login_url", "contents": "https://example.test/a"}
B_URL = {"id": "configurator_login_url", "contents": "https://example.test/b"}
OTHER = {"id": "locale", "contents": "en"}

LINK_CASES = [
    ({"configuration_parameters": [OTHER, A_URL]}, "https://example.test/a"),
    ({"configuration_parameters": [A_URL]}, "https://example.test/a"),
    ({"configuration_parameters": [A_URL, B_URL]}, "https://example.test/a"),
    ({"configuration_parameters": [OTHER]}, None),
    ({"configuration_parameters": []}, None),
    ({}, None),
    ({"configuration_parameters": [{"id": "configurator_login_url"}, B_URL]}, None),
    ({"configuration_parameters": [{"contents": "x"}, A_URL]}, None),
    (None, None),
    ({"configuration_parameters": None}, None),
    ({"configuration_parameters": [None, A_URL]}, "https://example.test/a"),
    ({"configuration_parameters": [{"id": None}, A_URL]}, "https://example.test/a"),
    ({"configuration_parameters": [{"id": "Configurator_Login_URL", "contents": "no"}, A_URL]},
     "https://example.test/a"),
]


def test_profile_url_rules(spark):
    rows = [(i, json.dumps(links) if links is not None else None) for i, (links, _) in enumerate(LINK_CASES)]
    df = spark.createDataFrame(rows, "i int, links string")
    got = dict(df.select("i", J.profile_url(F.col("links")).alias("u")).collect())
    assert got == {i: want for i, (_, want) in enumerate(LINK_CASES)}


def _page(resp, fetch, page, body, status=200, t=0):
    at = dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=t)
    return (resp, 1, fetch, page, at, status, "page=%d" % page, body)


def _body(records):
    return json.dumps({"participants": records})


REC = {"id": 1, "tags": "pilot", "time_zone": "UTC", "created_at": "2023-05-01T00:00:00Z", "links": {}}
EMPTY = _body([])


def test_attempt_reasons(spark):
    rows = [
        _page(1, 10, 1, _body([REC]), t=1), _page(2, 10, 2, EMPTY, t=2), _page(3, 10, 3, "garbage after end", t=3),
        _page(4, 11, 1, _body([REC])), _page(5, 11, 3, EMPTY),
        _page(6, 12, 1, None, status=500),
        _page(7, 13, 1, '{"participants":[{"id":1},'),
        _page(8, 14, 1, '{"error":1}'),
        _page(9, 15, 1, _body([REC])), _page(10, 15, 1, _body([dict(REC, id=2)])), _page(11, 15, 2, EMPTY),
        _page(12, 16, 1, _body([REC])),
        _page(13, 17, 1, EMPTY),
        _page(14, 18, 1, _body([{"id": 1, "tags": "x", "time_zone": "UTC", "links": {}}])), _page(15, 18, 2, EMPTY),
        _page(16, 19, 1, _body([REC])), _page(17, 19, 1, _body([REC])), _page(18, 19, 2, EMPTY),
        _page(19, 20, 1, '[1, 2]'),
        _page(20, 21, 1, _body([REC, None])),
        # end pages that only look like JSON
        *[_page(30 + 2 * k + n, 30 + k, 1 + n, b) for k, end in enumerate(
            ['{"participants":[]} xyz', '{"participants":[]}{"participants":[]}', "{'participants':[]}", '{"participants":"[]"}'])
          for n, b in enumerate([_body([REC]), end])],
    ]
    pages = spark.createDataFrame(rows, schemas.PARTICIPANT_PAGES)
    got = {r["fetch_id"]: (r["good"], r["reason"], r["bad_page"], r["n_pages"], r["n_records"])
           for r in P.fetch_attempt_status(pages).collect()}
    assert got == {
        10: (True, None, None, 3, 1),
        11: (False, "missing_page", 2, 2, None),
        12: (False, "http_status", 1, 1, None),
        13: (False, "bad_json", 1, 1, None),
        14: (False, "no_participants", 1, 1, None),
        15: (False, "conflicting_copies", 1, 2, None),
        16: (False, "no_end_page", None, 1, None),
        17: (False, "no_records", None, 1, None),
        18: (False, "missing_key", None, 2, None),
        19: (True, None, None, 2, 1),
        20: (False, "bad_json", 1, 1, None),
        21: (False, "no_participants", 1, 1, None),
        **{k: (False, "bad_json", 2, 2, None) for k in (30, 31, 32)},
        33: (False, "no_participants", 2, 2, None),
    }
    recs = P.participant_records(pages).collect()
    assert sorted((r["fetch_id"], r["position"]) for r in recs) == [(10, 1), (19, 1)]


def test_records_keep_text_and_positions(spark):
    first = [dict(REC, id=1, tags=["A b", "Ü"]), dict(REC, id=2, tags=None), {"id": 3, "links": {}}]
    second = [dict(REC, id=1, time_zone=" Asia/Tokyo ")]
    rows = [_page(1, 30, 1, _body(first)), _page(2, 30, 2, _body(second)), _page(3, 30, 3, EMPTY)]
    pages = spark.createDataFrame(rows, schemas.PARTICIPANT_PAGES)
    got = [(r["position"], r["page"], r["id"], r["tags"], r["time_zone"], r["created_at"])
           for r in P.participant_records(pages).orderBy("position").collect()]
    assert got == [(1, 1, 1, '["A b","Ü"]', "UTC", "2023-05-01T00:00:00Z"), (2, 1, 2, None, "UTC",
                   "2023-05-01T00:00:00Z"), (3, 1, 3, None, None, None), (4, 2, 1, "pilot", " Asia/Tokyo ",
                                                                        "2023-05-01T00:00:00Z")]


def test_holiday_examples(spark):
    holidays = spark.createDataFrame([(dt.date(2022, 5, 1), "a"), (dt.date(2022, 5, 1), "b"),
                                      (dt.date(2022, 5, 1), "a")], schemas.HOLIDAY_CALENDAR)
    reqs = [(1, 1, "2022-04-28", 1), (2, 1, "2022-04-30", 1), (3, 1, "2022-04-30", 0), (4, 1, "2022-05-01", 1),
            (5, 1, "2022-05-01", 0), (6, 1, "2022-05-01", 2), (7, 1, " 2022-05-02 ", 0), (8, 1, "2022/05/02", 0),
            (9, 1, None, 1), (10, 1, "2022-02-30", 1), (11, 1, "2022-04-30", None)]
    requests = spark.createDataFrame([(a, b, c, d, dt.datetime(2022, 4, 1)) for a, b, c, d in reqs],
                                     schemas.GATE_REQUESTS)
    got = {r["request_id"]: r["is_holiday"] for r in G.holiday_flags(requests, holidays).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True, 6: None, 7: False, 8: None, 9: None,
                   10: None, 11: None}
    nxt = {r["request_id"]: r["next_run_date"] for r in G.next_working_day(requests, holidays).collect()}
    assert nxt == {1: dt.date(2022, 4, 28), 2: dt.date(2022, 5, 2), 3: dt.date(2022, 4, 30),
                   4: dt.date(2022, 5, 2), 5: dt.date(2022, 5, 2), 7: dt.date(2022, 5, 2)}


def test_rule_validation_and_gate(spark):
    rules = spark.createDataFrame([
        (1, 100, "upload", 88, [1, 3]), (2, 100, "verify", 89, [1]),
        (3, 200, "absent ok", 999, [-1]), (4, 300, "absent", 999, [1]),
        (5, 400, "bad codes", 88, [1, 4, 4, 0]), (6, 500, "no task", None, [1]), (7, 600, "no list", 88, None),
        (8, 700, "empty", 88, []), (9, 800, "null code", 88, [None, 1]),
    ], schemas.TASK_PREREQUISITES)
    rejects = {r["rule_id"]: (r["reason"], r["invalid_codes"]) for r in G.rule_rejects(rules).collect()}
    assert rejects == {5: ("invalid allowed_status", [0, 4]), 6: ("missing prereq_task_id", []),
                       7: ("missing allowed_status", []), 9: ("invalid allowed_status", [])}
    day = dt.date(2024, 1, 5)
    latest = spark.createDataFrame([(88, day, "x", 3, dt.datetime(2024, 1, 5, 9)),
                                    (89, day, "y", 2, dt.datetime(2024, 1, 5, 9)),
                                    (89, dt.date(2024, 1, 4), "z", 1, dt.datetime(2024, 1, 4, 9))],
                                   "log_task_id bigint, run_date date, log_id string, status_flag int, "
                                   "log_dt_time timestamp_ntz")
    reqs = [(i, t, "2024-01-05", 0, dt.datetime(2024, 1, 5)) for i, t in
            [(1, 100), (2, 200), (3, 300), (4, 400), (5, 700), (6, 900), (7, None)]]
    requests = spark.createDataFrame(reqs, schemas.GATE_REQUESTS)
    got = {r["request_id"]: (r["n_rules"], r["passed"]) for r in G.prerequisite_gates(requests, rules, latest).collect()}
    assert got == {1: (2, False), 2: (1, True), 3: (1, False), 4: (1, None), 5: (1, False), 6: (0, True),
                   7: (0, None)}


def test_close_rules(spark):
    t0 = dt.datetime(2024, 1, 1, 8)
    runs = spark.createDataFrame([
        ("aaaa-1", 1, 2, "job Started", t0), ("aaaa-1", 1, 2, "job Started", t0),
        ("bbbb-2", 1, 2, "job Started", t0), ("cccc-3", 2, 1, "done at open", t0),
        ("dddd-4", 3, 2, "job Started", t0), ("eeee-5", 3, 2, "job Started", t0),
    ], schemas.RUN_LOG)
    msg = "An error occurred:\nthis is 't '' test 123"
    updates = spark.createDataFrame([
        (1, "AAAA-1", 1, 1, "first", t0 + dt.timedelta(minutes=1)),
        (2, "aaaa-1", 1, 2, msg, t0 + dt.timedelta(minutes=2)),
        (3, "bbbb-2", 1, 1, "same time, lower id", t0 + dt.timedelta(minutes=5)),
        (4, "bbbb-2", 1, 3, "same time, greater id", t0 + dt.timedelta(minutes=5)),
        (5, None, 1, 1, "no id", t0), (6, "  ", 1, 1, "blank id", t0),
        (7, "dddd-4", None, 1, "no task", t0), (8, "dddd-4", 3, None, "no status", t0),
        (9, "dddd-4", 3, 1, None, t0), (10, "zzzz-9", 3, 1, "unknown run", t0),
        (10, "zzzz-9", 3, 1, "unknown run", t0),
    ], schemas.RUN_UPDATES)
    cur = {r["log_id"]: (r["status_flag"], r["log_msg"], r["closed_at"]) for r in R.close_runs(runs, updates).collect()}
    assert cur == {
        "aaaa-1": (2, msg, t0 + dt.timedelta(minutes=2)),
        "bbbb-2": (3, "same time, greater id", t0 + dt.timedelta(minutes=5)),
        "cccc-3": (1, "done at open", None),
        "dddd-4": (2, "job Started", None),
        "eeee-5": (2, "job Started", None),
    }
    rejects = {r["update_id"]: r["reason"] for r in R.close_rejects(updates).collect()}
    assert rejects == {5: "missing log_id", 6: "missing log_id", 7: "missing log_task_id",
                       8: "missing status_flag", 9: "missing log_msg"}
    # a blank id is not null and matches no run, so it is traced as an orphan too
    orphans = sorted(r["update_id"] for r in R.orphan_closes(runs, updates).collect())
    assert orphans == [6, 10]


def test_latest_status_tie_and_zero_gap(spark):
    t0 = dt.datetime(2024, 1, 1, 8)
    current = spark.createDataFrame([
        ("B-2", 1, 1, "m", t0, None), ("a-1", 1, 2, "m", t0, None), ("c-3", 1, 3, "m", t0 - dt.timedelta(hours=1),
                                                                      None),
    ], "log_id string, log_task_id bigint, status_flag int, log_msg string, log_dt_time timestamp_ntz, "
       "closed_at timestamp_ntz")
    latest = R.latest_task_status(current).collect()
    assert [(r["log_id"], r["status_flag"]) for r in latest] == [("B-2", 1)]
    gaps = A.run_gaps(current.select("log_id", "log_task_id", "status_flag", "log_msg", "log_dt_time")).collect()
    assert [(r["n_runs"], r["max_gap_seconds"], r["gap_start"]) for r in gaps] == [(3, 3600.0, t0 - dt.timedelta(hours=1))]


@pytest.mark.parametrize("msg,sig", [
    ("An error occurred:\nError: 500, exiting", "error: #, exiting"),
    ("An error occurred:\nTraceback\n  File \"job_7.py\", line 12\nKeyError: 'x12'\n  \n", "keyerror: 'x#'"),
    ("An error occurred:\n   ", None),
    ("An error occurred: Login Failed 42 times", "login failed # times"),
])
def test_error_signature(spark, msg, sig):
    got = spark.createDataFrame([(msg,)], "m string").select(error_signature(F.col("m"))).first()[0]
    assert got == sig


def test_first_pass_time_midnight_and_bucket_carry(spark):
    day = dt.date(2024, 1, 10)
    def at(h, m):
        return dt.datetime(2024, 1, 10, h, m)
    rules = spark.createDataFrame([
        (1, 100, "poller ok", 500, [1]), (2, 100, "loader not failed", 600, [-1, 1, 3]),
        (3, 200, "poller ok", 500, [1]),
    ], schemas.TASK_PREREQUISITES)
    current = spark.createDataFrame([
        ("p0", 500, 2, "m", at(0, 0), None),    # failed exactly at midnight
        ("p1", 500, 1, "m", at(0, 30), None),   # passing from 00:30
        ("l1", 600, 2, "m", at(0, 10), None),   # loader fails 00:10 ...
        ("l2", 600, 1, "m", at(3, 5), None),    # ... and succeeds in a later hour bucket
        ("p2", 500, 2, "m", at(5, 0), None),    # poller fails at 05:00 and stays failed
    ], "log_id string, log_task_id bigint, status_flag int, log_msg string, log_dt_time timestamp_ntz, "
       "closed_at timestamp_ntz")
    got = {(r["task_id"], r["ref_date"]): r["first_pass_at"]
           for r in waiting.gate_first_pass_time(rules, current, day, day).collect()}
    assert got == {(100, day): at(3, 5), (200, day): at(0, 30)}


def test_task_name_clashes_on_built_rows(spark):
    from panelkit.operators.panel import task_name_clashes
    created = dt.datetime(2024, 1, 1)
    # made-up task register: names differing only in blanks, case and Unicode form
    tasks = spark.createDataFrame([
        (1, "tLoad", "daily", None, "db", True, created), (2, " tload  ", "daily", None, "db", True, created),
        (3, "Caf\u00e9 Sync", None, None, "db", True, created), (4, "cafe\u0301 sync", None, None, "db", True, created),
        (5, "tOther", None, None, "db", False, created),
    ], schemas.LOG_TASKS)
    df = task_name_clashes(tasks)
    assert df.columns == ["task_id", "task_name", "name_key", "n_tasks"]
    got = sorted((r["task_id"], r["name_key"], r["n_tasks"]) for r in df.collect())
    assert got == [(1, "tload", 2), (2, "tload", 2), (3, "caf\u00e9 sync", 2), (4, "caf\u00e9 sync", 2)]


def test_notice_texts(spark):
    """One line feed stands before the footer, and only a leading error line that ends in one is taken off."""
    rows = [("a", 2, "An error occurred:\nno connection"), ("b", 2, "An error occurred:\r\nno connection"), ("c", 2, None), ("d", 1, "x")]
    current = spark.createDataFrame([(i, 7, s, m, dt.datetime(2024, 3, 1, 9)) for i, s, m in rows],
                                    "log_id string, log_task_id long, status_flag int, log_msg string, log_dt_time timestamp_ntz")
    tasks = spark.createDataFrame([(7, " nightly load ")], "task_id long, task_name string")
    got = {r.log_id: (r.subject, r.body) for r in R.run_notices(current, tasks).collect()}
    footer = "\n*This is an auto generated email, do not reply to this email."
    error = "[ERROR] nightly load - 01 March 2024"
    assert got == {"a": (error, "An error occurred: \nno connection " + footer), "b": (error, "An error occurred: \nAn error occurred:\r\nno connection " + footer),
                   "c": (error, "An error occurred: \n " + footer), "d": ("[OK] nightly load - 01 March 2024", "nightly load completed successfully." + footer)}


def test_recent_runs_among_copies(spark):
    """Made-up runs: the newest is listed thirty times, which must not push out the others."""
    rows = [("new", 9)] * 30 + [("Mid", 5), ("mid2", 5), ("old", 1)]
    opened = spark.createDataFrame([(i, 1, 2, "x", dt.datetime(2024, 1, d)) for i, d in rows], "log_id string, log_task_id long, status_flag int, log_msg string, log_dt_time timestamp_ntz")
    closes = spark.createDataFrame([(1, "MID", 1, 1, "done", dt.datetime(2024, 1, 6))], "update_id long, log_id string, log_task_id long, status_flag int, log_msg string, updated_at timestamp_ntz")
    got = [(r.rn, r.log_id, r.status_flag) for r in R.recent_runs(opened, closes, 3).orderBy("rn").collect()]
    assert got == [(1, "new", 2), (2, "mid2", 2), (3, "Mid", 1)]
    assert R.recent_runs(opened.limit(0), closes).count() == 0


def test_vanished_key_fails_before_the_load(spark):
    """Made-up responses: a key may be missing from some records, but not from all."""
    def check(*records):
        P.check_responses(spark.createDataFrame([(i, json.dumps({"participants": r})) for i, r in enumerate(records)], "page int, body string"))

    whole = {"id": 1, "tags": "a", "time_zone": None, "created_at": "2024-01-01", "links": {}}
    check([whole, {"id": 2}], [])
    with pytest.raises(ValueError, match="no record has: links"):
        check([{k: v for k, v in whole.items() if k != "links"}])
    with pytest.raises(ValueError, match="no records"):
        check([])
