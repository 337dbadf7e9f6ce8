"""The table with inferred columns against a plain-Python reading of the same records."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from panelkit.operators import record_table as RT
from panelkit.plans import loads
from panelkit.sources.tables import read_table
from tests import brute_pages as B


def kind(value):
    return {bool: "boolean", int: "integer", float: "number", str: "string", list: "array", dict: "object"}[type(value)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, B.records(B.load_pages(base))


def test_column_summary(spark, folder):
    base, records = folder
    seen = defaultdict(list)
    for r in records:
        for key, value in r["rec"].items():
            seen[key].append((r["import_date"], value))
    expected = []
    for key, values in seen.items():
        kinds = {kind(v) for _, v in values if v is not None}
        merged = "null" if not kinds else kinds.pop() if len(kinds) == 1 else "number" if kinds == {"integer", "number"} else "string"
        dates = [d for d, _ in values]
        expected.append((key, merged, len(values), sum(v is not None for _, v in values), min(dates), max(dates)))
    assert sorted(map(tuple, loads.inferred_record_table(spark, base).collect())) == sorted(expected)


def test_table_holds_every_record(spark, folder, tmp_path):
    base, records = folder
    table, summary = RT.load_record_table(read_table(spark, base, "participant_pages"), str(tmp_path / "records"))
    rows = table.read()
    types = {r.column_name: r.column_type for r in summary.collect()}
    assert set(rows.columns) == set(RT.PLACE) | set(RT.column_names(list(types)).values())
    got = {(r.fetch_id, r.position): r for r in rows.collect()}
    assert len(got) == len(records)
    for r in records[:500]:
        row = got[r["fetch_id"], r["position"]]
        for key, name in RT.column_names(list(types)).items():
            value, cell = r["rec"].get(key), row[name]
            if types[key] in ("array", "object"):
                cell = None if cell is None else cell.toPython()
            elif types[key] == "string" and value is not None and not isinstance(value, str):
                cell = json.loads(cell)
            assert cell == value, (key, value, cell)


def test_a_new_key_gets_its_column(spark):
    """Made-up records: one key in a single record, mixed kinds, and keys that are alike as column names."""
    records = [{"id": 1, "score": 2, "A": True, "mix": 5}, {"id": 2, "score": 2.5, "a": None, "mix": "x", "new key": {"deep": [1, "z"]}}, {"id": 3, "mix": [1, 2]}]
    rows = spark.createDataFrame([(1, 7, i, json.dumps(r)) for i, r in enumerate(records)], "fetch_id long, panel_id long, position int, text string")
    rows = rows.selectExpr("fetch_id", "panel_id", "date'2024-01-01' AS import_date", "position", "from_json(text, 'map<string, variant>') AS record")
    types = {r.column_name: r.column_type for r in RT.column_summary(rows).collect()}
    assert types == {"id": "integer", "score": "number", "A": "boolean", "a": "null", "mix": "string", "new key": "object"}
    first, second, third = RT.typed_columns(rows, types).orderBy("position").collect()
    assert (first.id, first.score, first.A, first.a_2, first.mix, first.new_key) == (1, 2.0, True, None, "5", None)
    assert (second.score, second.A, second.mix, second.new_key.toPython()) == (2.5, None, "x", {"deep": [1, "z"]})
    assert (third.score, third.mix) == (None, "[1,2]")
    assert RT.column_summary(rows.limit(0)).count() == 0
