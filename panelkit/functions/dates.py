"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The span the run history and the daily imports cover, inclusive.
SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 3, 31)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written exactly yyyy-MM-dd (blanks around it allowed), else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_DATE_PATTERN), F.try_to_date(trimmed, "yyyy-MM-dd"))


def leading_iso_date(text: Column) -> Column:
    """The date written in the first ten characters of ``text``, without any zone shift."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(ISO_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def utc_date(instant: Column) -> Column:
    """Calendar date in UTC of a TIMESTAMP (instant) column, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(day) >= 5


def span_days(start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> Column:
    """An array column holding every date of the span, for ``explode``."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a naive timestamp, from its date and time fields.

    Field extraction from a naive timestamp never consults a time zone, so the
    result is the same under any session zone (no daylight-saving gaps).
    """
    seconds = F.extract(F.lit("SECOND"), ts)  # seconds with their fraction, decimal(8,6)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(MICROS_PER_DAY)
            + F.hour(ts).cast("bigint") * F.lit(MICROS_PER_HOUR)
            + F.minute(ts).cast("bigint") * F.lit(MICROS_PER_MINUTE)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def ntz_from_micros(micros: Column) -> Column:
    """The naive timestamp ``micros`` microseconds after 1970-01-01 00:00:00, built from fields."""
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    rest = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hour = F.floor(rest / F.lit(MICROS_PER_HOUR)).cast("int")
    minute = F.floor(F.pmod(rest, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    second = (F.pmod(rest, F.lit(MICROS_PER_MINUTE)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)

def seconds_between(later: str, earlier: str) -> Column:
    """``later - earlier`` for two naive-timestamp columns, in seconds with microsecond precision."""
    return (ntz_micros(F.col(later)) - ntz_micros(F.col(earlier))) / F.lit(1_000_000.0)


def instant_as_ntz(col: Column) -> Column:
    """The UTC wall-clock time of an instant, as a naive timestamp."""
    return ntz_from_micros(F.unix_micros(col))


def ntz_literal(value: dt.datetime) -> Column:
    """A naive timestamp literal, independent of the session and host time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """A naive timestamp truncated to its clock hour, built field by field (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
