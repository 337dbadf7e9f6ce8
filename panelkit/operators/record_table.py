"""Participant records as a table with whatever columns the API sends.

Records are read as maps of Spark variants, which keep each value's own JSON
type.  One pass over all records finds the keys and the kinds of their values; a
second one writes a column for each key.  Only the list of keys, one row each,
passes through the driver, which has to name the table's columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import json_records as J
from panelkit.operators import pages as P
from panelkit.sinks.versioned import VersionedTable

# Kinds of JSON values by the type name that Spark gives a variant, and the column type of each kind.
KINDS = {"BOOLEAN": "boolean", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "STRING": "string",
         "ARRAY": "array", "OBJECT": "object"}
COLUMN_TYPES = {"boolean": "boolean", "integer": "bigint", "number": "double", "string": "string", "null": "string",
                "array": "variant", "object": "variant"}
PLACE = ["fetch_id", "panel_id", "import_date", "position"]


def _kind(value: Column) -> Column:
    """The kind of a variant; null for a JSON null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.element_at(F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair]), name)


def whole_records(pages: DataFrame) -> DataFrame:
    """Every record of a good attempt with its place and ``record``, a map from its keys to variants."""
    records = F.from_json("body", "participants array<map<string, variant>>", J.STRICT).getField("participants")
    parsed = pages.select("response_id", "fetch_id", "panel_id", F.posexplode(records).alias("pos", "record"))
    return parsed.join(P.record_pages(pages), "response_id").select(
        "fetch_id", "panel_id", "import_date", (F.col("offset") + F.col("pos") + 1).cast("int").alias("position"), "record")


def column_summary(records: DataFrame) -> DataFrame:
    """One row for each key: the type that holds all its values, how often it occurs, and its first and last date.

    Values of one kind give that type, integers and other numbers a number,
    any other mix a string, and a key that is always null has the type 'null'.
    """
    keys = records.select("import_date", F.explode("record").alias("column_name", "value"))
    found = keys.withColumn("kind", _kind(F.col("value"))).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("kind").alias("n_values"), F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.min("import_date").alias("first_import_date"), F.max("import_date").alias("last_import_date"))
    numbers = F.array(F.lit("integer"), F.lit("number"))
    merged = (F.when(F.size("kinds") == 0, "null").when(F.size("kinds") == 1, F.col("kinds")[0])
              .when(F.col("kinds") == numbers, "number").otherwise("string"))
    return found.select("column_name", merged.alias("column_type"), "n_records", "n_values", "first_import_date", "last_import_date")


def column_names(keys: list[str]) -> dict[str, str]:
    """A table column for each key: other characters than letters, digits and _ become _, and names alike get a number."""
    names, taken = {}, {name.lower() for name in PLACE}
    for key in sorted(keys):
        plain = re.sub(r"\W", "_", key, flags=re.ASCII) or "_"
        name, n = plain, 1
        while name.lower() in taken:
            n += 1
            name = f"{plain}_{n}"
        names[key] = name
        taken.add(name.lower())
    return names


def typed_columns(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """``records`` with one column for each key of ``types``, null where a record lacks it.

    Arrays and objects stay nested values; in a column of strings, values that aren't text are kept as JSON text.
    """
    columns = []
    for key, name in column_names(list(types)).items():
        value, kind = F.try_element_at("record", F.lit(key)), types[key]
        if COLUMN_TYPES[kind] == "string":
            text = F.when(_kind(value) == "string", F.variant_get(value, "$", "string")).otherwise(F.to_json(value))
            cell = F.when(_kind(value).isNotNull(), text)
        elif COLUMN_TYPES[kind] == "variant":
            cell = F.when(_kind(value).isNotNull(), value)
        else:
            cell = F.variant_get(value, "$", COLUMN_TYPES[kind])
        columns.append(cell.alias(name))
    return records.select(*PLACE, *columns)


def load_record_table(pages: DataFrame, root: str) -> tuple[VersionedTable, DataFrame]:
    """Write all records of good attempts under ``root`` as a table of typed columns; returns it and its summary."""
    records = whole_records(pages)
    summary = column_summary(records).checkpoint(eager=True)
    rows = typed_columns(records, {r["column_name"]: r["column_type"] for r in summary.collect()})
    table = VersionedTable(pages.sparkSession, root, rows.schema)
    table.replace(rows, allow_empty=True)
    return table, summary
