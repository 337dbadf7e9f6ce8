"""Text normalisation for names, tags and error messages."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfc_fold(values: pd.Series) -> pd.Series:
    def fold(value):
        if value is None:
            return None
        return unicodedata.normalize("NFC", value).strip().lower()
    return values.map(fold, na_action="ignore")


def name_key(text: Column) -> Column:
    """NFC-normalised, trimmed of white space and lower-cased.

    Spark has no Unicode normaliser, so this one step runs as an Arrow-batched
    pandas UDF; callers apply it to already reduced (distinct) values.
    """
    return _nfc_fold(text)


ERROR_PREFIX = "An error occurred:"


def error_signature(message: Column) -> Column:
    """Signature of an error message: its last non-blank line after the prefix,
    trimmed, with every run of digits replaced by '#', lower-cased."""
    rest = F.substring(message, len(ERROR_PREFIX) + 1, 1 << 30)
    lines = F.split(rest, r"\r?\n")
    kept = F.filter(lines, lambda line: F.length(F.regexp_replace(line, r"(?U)^\s+|\s+$", "")) > 0)
    last = F.try_element_at(kept, F.lit(-1))
    return F.lower(F.regexp_replace(F.regexp_replace(last, r"(?U)^\s+|\s+$", ""), "[0-9]+", "#"))
