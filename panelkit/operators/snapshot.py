"""From validated records to the participant snapshot the daily import loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import leading_iso_date
from panelkit.operators import pages as P
from panelkit.schemas import SNAPSHOT_COLUMNS

# The import asks the API for participants created on or after this date.
DATE_FROM = dt.date(2023, 3, 31)


def participants_since(records: DataFrame, date_from: dt.date = DATE_FROM) -> DataFrame:
    """Keep records whose created_at starts with a valid date on or after ``date_from``.

    The date is read as written (first ten characters), without any zone shift.
    """
    return records.filter(leading_iso_date(F.col("created_at")) >= F.lit(date_from))


def chosen_attempts(status: DataFrame) -> DataFrame:
    """Per panel and import date, the good attempt that started last (ties: greater fetch_id)."""
    return (status.filter("good")
            .groupBy("panel_id", "import_date")
            .agg(F.max(F.struct("first_requested_at", "fetch_id")).getField("fetch_id").alias("fetch_id")))


def snapshot_rows(pages: DataFrame, date_from: dt.date = DATE_FROM) -> DataFrame:
    """Snapshot records with their panel, attempt, position and parsed map.

    The attempt is chosen from small per-attempt rows before any record is joined.
    """
    verdicts = P.page_verdicts(pages, materialize=True)
    status = P.attempt_status(pages, verdicts)
    chosen = status.join(chosen_attempts(status).select("fetch_id"), "fetch_id", "left_semi")
    return participants_since(P.record_rows(pages, chosen, verdicts), date_from)


def participant_snapshot(pages: DataFrame, date_from: dt.date = DATE_FROM) -> DataFrame:
    """The participant table rows of every panel and import date, in load column order."""
    return snapshot_rows(pages, date_from).select(*SNAPSHOT_COLUMNS)


def load_audit(snap: DataFrame, batch_size: int = 50) -> DataFrame:
    """Rows per numbered batch of ``batch_size`` and the running total, per panel and import date.

    Batches follow position order and only the last may be short, so the
    counts follow from each panel-day's row count alone: no row numbering,
    no ordering of a large panel in one task.
    """
    counts = snap.groupBy("panel_id", "import_date").agg(F.count(F.lit(1)).alias("n"))
    n_batches = F.ceil(F.col("n") / F.lit(batch_size)).cast("bigint")
    batches = counts.select("panel_id", "import_date", "n",
                            F.explode(F.sequence(F.lit(1).cast("bigint"), n_batches)).alias("batch_no"))
    return batches.select(
        "panel_id", "import_date", "batch_no",
        F.least(F.lit(batch_size).cast("bigint"), F.col("n") - (F.col("batch_no") - 1) * batch_size).alias("n_rows"),
        F.least(F.col("batch_no") * batch_size, F.col("n")).cast("bigint").alias("total_rows"))


ATTRS = ["tags", "time_zone", "created_at", "profile_url"]


def latest_per_id(snap: DataFrame) -> DataFrame:
    """One row per id: values from its latest import date (greater position on ties),
    with the first and last dates it appeared."""
    best = F.max_by(F.struct(*ATTRS), F.struct("import_date", "position"))
    return (snap.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(best.alias("a"), F.min("import_date").alias("first_import_date"),
                 F.max("import_date").alias("last_import_date"))
            .select("id", *[F.col(f"a.{c}").alias(c) for c in ATTRS], "first_import_date", "last_import_date"))


MASTER_COLUMNS = ["id", *ATTRS, "first_import_date", "last_import_date"]


def merge_master(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the participant master keyed by id.

    An update wins when its last date is on or after the master's, so merging
    a date again, or dates in any order, gives the same table.  Ids missing
    from the updates keep their values.
    """
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in MASTER_COLUMNS])
    u = updates.select(*[F.col(c).alias(f"u_{c}") for c in MASTER_COLUMNS])
    j = m.join(u, F.col("m_id") == F.col("u_id"), "full")
    take_u = F.col("m_id").isNull() | (F.col("u_id").isNotNull()
                                       & (F.col("u_last_import_date") >= F.col("m_last_import_date")))
    return j.select(
        F.coalesce("u_id", "m_id").alias("id"),
        *[F.when(take_u, F.col(f"u_{c}")).otherwise(F.col(f"m_{c}")).alias(c) for c in ATTRS],
        F.least("m_first_import_date", "u_first_import_date").alias("first_import_date"),
        F.greatest("m_last_import_date", "u_last_import_date").alias("last_import_date"))


def participant_versions(snap: DataFrame) -> DataFrame:
    """Validity intervals of each participant's attributes across snapshot dates."""
    day = (snap.filter(F.col("id").isNotNull())
           .groupBy("id", "import_date")
           .agg(F.max_by(F.struct(*ATTRS, "panel_id"), F.col("position")).alias("a")))
    w = Window.partitionBy("id").orderBy("import_date")
    starts = (day.withColumn("prev", F.lag(F.struct(*[F.col(f"a.{c}") for c in ATTRS])).over(w))
              .withColumn("is_start", F.col("prev").isNull()
                          | ~F.col("prev").eqNullSafe(F.struct(*[F.col(f"a.{c}") for c in ATTRS])))
              .withColumn("version", F.sum(F.col("is_start").cast("int")).over(w)))
    versions = (starts.groupBy("id", "version")
                .agg(F.min("import_date").alias("valid_from"), F.first("a", ignorenulls=True).alias("a0"),
                     F.max_by("a", "import_date").alias("a_last"), F.max("import_date").alias("last_seen")))
    vw = Window.partitionBy("id").orderBy("valid_from")
    last_of_id = Window.partitionBy("id")
    panel_latest = snap.groupBy(F.col("panel_id").alias("p")).agg(F.max("import_date").alias("panel_last"))
    out = (versions
           .withColumn("next_from", F.lead("valid_from").over(vw))
           .withColumn("id_last", F.max("last_seen").over(last_of_id))
           .withColumn("id_panel", F.max_by(F.col("a_last.panel_id"), F.col("last_seen")).over(last_of_id)))
    out = out.join(panel_latest, out.id_panel == panel_latest.p, "left")
    return out.select(
        "id", "valid_from",
        F.coalesce(F.col("next_from"), F.date_add("id_last", 1)).alias("valid_to"),
        *[F.col(f"a0.{c}").alias(c) for c in ATTRS],
        (F.col("next_from").isNull() & (F.col("id_last") == F.col("panel_last"))).alias("is_current"))
