"""Blank the records of people who left their panel, in all stored API responses.

Someone has left when the last import date that lists them lies more than 30 days before their panel's latest
one. Only the text of their records changes, so everything else in a response stays as it was sent.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelkit.functions.dates import utc_date
from panelkit.operators import pages as P

KEEP_DAYS = 30
SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def record_spans(body: str | None) -> list[tuple[int, int, str | None]] | None:
    """(start, end, id) of every element of the ``participants`` array, in order.

    None unless the body is a JSON object with exactly one such member, and that an array.
    """
    def skip(at: int) -> int:
        return SPACE.match(body, at).end()

    try:
        if body is None or not isinstance(DECODER.decode(body), dict):
            return None
    except (ValueError, RecursionError):
        return None
    spans, at = None, skip(skip(0) + 1)
    while body[at] != "}":
        key, at = json.decoder.scanstring(body, at + 1)
        at = skip(skip(at) + 1)
        if key != "participants":
            at = DECODER.raw_decode(body, at)[1]
        elif spans is not None or body[at] != "[":
            return None
        else:
            spans, at = [], skip(at + 1)
            while body[at] != "]":
                record, end = DECODER.raw_decode(body, at)
                number = record.get("id") if isinstance(record, dict) else None
                spans.append((at, end, number if isinstance(number, str) else None))
                at = skip(end)
                at = skip(at + 1) if body[at] == "," else at
            at += 1
        at = skip(at)
        at = skip(at + 1) if body[at] == "," else at
    return spans


@pandas_udf(T.ArrayType(T.StringType()))
def record_ids(bodies: pd.Series) -> pd.Series:
    """The id of every element as text, null where it has none."""
    return pd.Series([None if spans is None else [s[2] for s in spans] for spans in map(record_spans, bodies)], dtype=object)


@pandas_udf(T.StructType([T.StructField("n_records", T.IntegerType()), T.StructField("body", T.StringType())]))
def with_blanks(bodies: pd.Series, positions: pd.Series) -> pd.DataFrame:
    """How many elements a body has, and its text with those at ``positions`` as ``{}`` (null if there are none)."""
    counts, texts = [], []
    for body, gone in zip(bodies, positions):
        spans, text = record_spans(body), None
        if gone is not None:
            parts, at = [], 0
            for start, end, _ in (spans[k] for k in sorted(gone)):
                parts += [body[at:start], "{}"]
                at = end
            text = "".join(parts) + body[at:]
        counts.append(None if spans is None else len(spans))
        texts.append(text)
    return pd.DataFrame({"n_records": pd.array(counts, "Int32"), "body": pd.Series(texts, dtype=object)})


def blank_departed(pages: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """All responses with ``n_records`` and ``n_blanked``, and ``{}`` in place of each record of someone who left.

    A body without a participants array, such as one cut off, may hide such people: it becomes null once it is
    older than ``keep_days`` before the panel's latest import, and both counts are null. A panel without any good
    attempt keeps its bodies. A second run changes nothing.
    """
    verdicts = P.page_verdicts(pages, materialize=True)
    status = P.attempt_status(pages, verdicts)
    oldest = (status.where("good").groupBy("panel_id").agg(F.max("import_date").alias("latest"))
              .select("panel_id", F.date_sub("latest", keep_days).alias("oldest_kept")))
    seen = P.record_rows(pages, status, verdicts).where("id IS NOT NULL").groupBy("panel_id", "id").agg(F.max("import_date").alias("last_seen"))
    left = seen.join(oldest, "panel_id").where("last_seen < oldest_kept").select("panel_id", "id")
    listed = pages.select("response_id", "panel_id", F.posexplode(record_ids("body")).alias("position", "number"))
    hits = (listed.withColumn("id", F.expr("try_cast(number AS BIGINT)")).join(left, ["panel_id", "id"], "left_semi")
            .groupBy("response_id").agg(F.collect_set("position").alias("positions")))  # as many as a page has records at most
    marked = (pages.join(hits, "response_id", "left").join(oldest, "panel_id", "left")
              .withColumn("blanked", with_blanks("body", "positions")))
    is_list = F.col("blanked.n_records").isNotNull()
    hidden = ~is_list & F.coalesce(utc_date(F.col("requested_at")) < F.col("oldest_kept"), F.lit(False))
    return marked.select(*[c for c in pages.columns if c != "body"], F.col("blanked.n_records").alias("n_records"),
                         F.when(is_list, F.coalesce(F.array_size("positions"), F.lit(0))).alias("n_blanked"),
                         F.when(~hidden, F.coalesce("blanked.body", "body")).alias("body"))
