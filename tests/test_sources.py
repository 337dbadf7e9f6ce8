"""Sources: request signing, the paged REST reader, SQL with bound values and JDBC arguments."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import urllib.error
import urllib.parse
import urllib.request

import pytest
from pyspark.sql import functions as F

from panelkit.operators import pages as P
from panelkit.sources import jdbc, rest
from panelkit.sources.sql import sql_passthrough, sql_query


def test_signature_vector():
    assert rest.sign("test-secret", 1700000000, "abcdefghijklmno") == (
        "cb7a30f863bcb11601838a714b1c2bd73fcb13d0029c68b005e6dc2d3ca37a9b")
    params = rest.signed_params("client", "s")
    assert len(params["nonce"]) == 15 and params["nonce"].isalpha()
    assert params["signature"] == rest.sign("s", int(params["timestamp"]), params["nonce"])


def _serve(root, panel, pages):
    for n, body in enumerate(pages, start=1):
        folder = os.path.join(root, f"panel_id={panel}", f"page={n}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
            fh.write(body)


def _record(i, links):
    # made-up participant records for the test
    return {"id": i, "tags": "pilot", "time_zone": "UTC", "created_at": "2023-05-01T00:00:00Z", "links": links}


def test_rest_reader_reads_until_empty_page_in_parallel(spark):
    root = tempfile.mkdtemp(prefix="panel-api-test-")
    a = {"id": "configurator_login_url", "contents": "https://example.test/a"}
    pages = [json.dumps({"participants": [_record(k * 10 + j, {"configuration_parameters": [a]})
                                          for j in range(3)]}) for k in range(5)]
    _serve(root, 1, pages)
    _serve(root, 2, pages[:2])
    df = rest.rest_scan(spark, [1, 2], {"transport": "folder", "path": root, "parallelism": "3"})
    got = df.filter(F.col("body") != '{"participants":[]}').select("panel_id", "page").collect()
    assert sorted(tuple(r) for r in got) == [(1, p) for p in range(1, 6)] + [(2, 1), (2, 2)]
    snap = P.snapshot_from_responses(df, dt.date(2024, 3, 21)).collect()
    assert len(snap) == 21 and all(r["profile_url"] == "https://example.test/a" for r in snap)


def test_rest_reader_fails_on_bad_status(tmp_path):
    class Failing(rest.FolderTransport):
        def get(self, panel_id, params):
            return 500, ""
    reader = rest.PanelApiReader({"panels": "1"})
    reader._transport = lambda: Failing(str(tmp_path))
    with pytest.raises(rest.ApiError, match="status 500"):
        list(reader.read(rest.PagePartition(1, 0, 1)))


def test_http_transport(monkeypatch):
    """The transport with a stand-in for the connection: parameters, timeout, text and failed requests."""
    sent = []

    class Response(io.BytesIO):
        status = 200

    def opener(url, timeout):
        parts = urllib.parse.urlsplit(url)
        sent.append((parts._replace(query="").geturl(), dict(urllib.parse.parse_qsl(parts.query)), timeout))
        page = int(sent[-1][1]["page"])
        if page == 9:
            raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO("später".encode()))
        return Response(json.dumps({"participants": [{"id": page, "tags": "é"}] if page < 3 else []}, ensure_ascii=False).encode())

    monkeypatch.setattr(urllib.request, "urlopen", opener)
    reader = rest.PanelApiReader({"panels": "4", "url": "https://api.example/participants", "client": "me", "secret": "s", "timeout": "5", "query": '{"include": "links,tags"}'})
    got = list(reader.read(rest.PagePartition(4, 0, 1)))
    assert [r[:3] for r in got] == [(4, 1, 200), (4, 2, 200), (4, 3, 200)] and "é" in got[0][3]
    assert len({params["nonce"] for _, params, _ in sent}) == 3  # every request is signed anew
    for k, (url, params, timeout) in enumerate(sent, start=1):
        assert (url, timeout, params["panel"], params["page"], params["include"], params["api_key"]) == ("https://api.example/participants", 5.0, "4", str(k), "links,tags", "me")
        assert params["signature"] == rest.sign("s", int(params["timestamp"]), params["nonce"]) and "secret" not in params
    assert rest.HttpTransport("https://api.example/participants", 5).get(4, {"page": 9}) == (429, "später")


def test_missing_folder_of_responses_fails(tmp_path):
    for path in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}"):
        reader = rest.PanelApiReader({"panels": "1", "transport": "folder", "path": path})
        assert len(list(reader.read(rest.PagePartition(1, 0, 1)))) == 1  # the empty end page
    reader = rest.PanelApiReader({"panels": "1", "transport": "folder", "path": f"{tmp_path}/absent"})
    with pytest.raises(rest.ApiError, match="no folder"):
        list(reader.read(rest.PagePartition(1, 0, 1)))


def test_malformed_page_fails_the_load(spark):
    bad = spark.createDataFrame([(1, 1, 200, '{"error":1}')], rest.SCHEMA)
    with pytest.raises(Exception):
        P.snapshot_from_responses(bad, dt.date(2024, 3, 21)).collect()


def test_sql_with_bound_values_keeps_quotes(spark, data_root):
    text = "this is 't '' test 123"
    got = sql_query(spark, "SELECT :msg AS m, length(:msg) AS n", {"msg": text}).collect()[0]
    assert got["m"] == text and got["n"] == len(text)
    df = sql_passthrough(spark, os.path.join(data_root, "sf0.01"))
    assert df.columns == ["log_task_id", "task_name", "n_rows", "n_runs", "n_with_status"]
    assert df.count() > 0
    latest = sql_passthrough(spark, os.path.join(data_root, "sf0.01"),
                             "SELECT count(*) AS n FROM latest_task_status WHERE status_flag = :s", {"s": 1})
    assert latest.first()["n"] > 0


def test_jdbc_arguments():
    with pytest.raises(ValueError):
        jdbc.jdbc_scan(None, "jdbc:none", table="a", query="select 1")
