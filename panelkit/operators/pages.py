"""Validate API fetch attempts and flatten their pages into participant records.

An attempt (``fetch_id``) reads one panel's whole list page by page.  It is
good only when its pages 1..k are all present, answered 200 with a JSON object
whose ``participants`` member is an array of objects, agree between repeated
copies, and page k is the first empty one.  Only good attempts ever reach a
snapshot; every page of a bad one is set aside with the attempt's reason.

Plan shape: bodies are parsed once per branch inside the scan stage; page- and
attempt-level checks are aggregations over small derived rows, and records are
taken out of the bodies before they are joined with the page-level verdict on
``response_id``: no shuffle carries bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import json_records as J
from panelkit.functions.dates import utc_date
from panelkit.session import checkpoint_root

# Failure reasons of an attempt, in the order pages are checked.
MISSING_PAGE = "missing_page"
HTTP_STATUS = "http_status"
BAD_JSON = "bad_json"
NO_PARTICIPANTS = "no_participants"
CONFLICTING_COPIES = "conflicting_copies"
NO_END_PAGE = "no_end_page"
NO_RECORDS = "no_records"
MISSING_KEY = "missing_key"


def _page_copies(pages: DataFrame) -> DataFrame:
    """One row per stored page copy with its parse verdict; bodies are reduced to a digest."""
    parsed = pages.select(
        "response_id", "panel_id", "fetch_id", "page", "requested_at", "status_code",
        # 64-bit hash, CRC and length together identify a body; copies are compared by this digest
        F.when(F.col("body").isNotNull(), F.struct(F.xxhash64("body").alias("h"), F.crc32("body").alias("c"),
                                                   F.length("body").alias("n"))).alias("body_digest"),
        J.is_object(F.col("body")).alias("is_object"),
        J.records(F.col("body")).alias("recs"),
    )
    return parsed.select(
        "response_id", "panel_id", "fetch_id", "page", "requested_at", "status_code", "body_digest",
        "is_object",
        J.all_objects(F.col("recs")).alias("recs_ok"),
        F.size("recs").alias("n_recs"),
        *[J.has_key(F.col("recs"), k).alias(f"has_{k}") for k in J.REQUIRED_KEYS],
    )


def page_verdicts(pages: DataFrame, materialize: bool = False) -> DataFrame:
    """One row per (fetch_id, page): first failing check, emptiness and record count.

    With ``materialize`` the rows (one small row per page, no bodies) are
    checkpointed to the cluster's checkpoint folder, so the several plans that
    read them (attempt status, record offsets, attempt choice) do not parse
    every body again.
    """
    copies = _page_copies(pages)
    agg = copies.groupBy("fetch_id", "page").agg(
        F.first("panel_id").alias("panel_id"),
        F.min("requested_at").alias("first_requested_at"),
        F.min("response_id").alias("response_id"),
        F.max((F.col("status_code") != 200).cast("int")).alias("bad_status"),
        F.max((~F.col("is_object")).cast("int")).alias("bad_json"),
        F.max((~F.coalesce(F.col("recs_ok"), F.lit(False))).cast("int")).alias("bad_member"),
        F.min("body_digest").alias("digest_lo"), F.max("body_digest").alias("digest_hi"),
        F.max(F.col("body_digest").isNull().cast("int")).alias("any_null_body"),
        F.min(F.col("body_digest").isNull().cast("int")).alias("all_null_body"),
        F.max("n_recs").alias("n_recs"),
        *[F.max(F.col(f"has_{k}").cast("int")).alias(f"has_{k}") for k in J.REQUIRED_KEYS],
    )
    reason = (F.when(F.col("bad_status") == 1, F.lit(HTTP_STATUS))
              .when(F.col("bad_json") == 1, F.lit(BAD_JSON))
              .when(F.col("bad_member") == 1, F.lit(NO_PARTICIPANTS))
              .when((F.col("digest_lo") != F.col("digest_hi"))
                    | ((F.col("any_null_body") == 1) & (F.col("all_null_body") == 0)), F.lit(CONFLICTING_COPIES)))
    out = agg.withColumn("page_reason", reason).withColumn(
        "is_end", F.col("page_reason").isNull() & (F.col("n_recs") == 0))
    if materialize:
        checkpoint_root(pages.sparkSession)
        out = out.checkpoint(eager=True)
    return out


def attempt_status(pages: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Classify every fetch attempt: one row per fetch_id.

    Columns: fetch_id, panel_id, import_date, good, reason, bad_page, n_pages,
    n_records, and for downstream joins end_page and first_requested_at.
    """
    v = verdicts if verdicts is not None else page_verdicts(pages)
    whole = Window.partitionBy("fetch_id")
    ordered = Window.partitionBy("fetch_id").orderBy("page")
    v = (v.withColumn("end_page", F.min(F.when(F.col("is_end"), F.col("page"))).over(whole))
          .withColumn("next_page", F.lead("page").over(ordered)))
    before_end = F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))
    checked = F.col("end_page").isNull() | (F.col("page") <= F.col("end_page"))
    per = v.groupBy("fetch_id").agg(
        F.first("panel_id").alias("panel_id"),
        F.min("first_requested_at").alias("first_requested_at"),
        F.count("page").alias("n_pages"),
        F.first("end_page").alias("end_page"),
        F.min("page").alias("min_page"),
        # first absent page: the page after the first gap between present pages
        F.min(F.when(F.col("next_page") > F.col("page") + 1, F.col("page") + 1)).alias("first_gap"),
        F.min(F.when(F.col("page_reason").isNotNull() & checked, F.col("page"))).alias("bad_at"),
        F.min_by("page_reason", F.when(F.col("page_reason").isNotNull() & checked, F.col("page"))
                 ).alias("bad_reason"),
        F.sum(F.when(before_end, F.col("n_recs")).otherwise(0)).alias("n_before_end"),
        *[F.max(F.when(before_end, F.col(f"has_{k}")).otherwise(0)).alias(f"has_{k}")
          for k in J.REQUIRED_KEYS],
    )
    first_missing = F.when(F.col("min_page") > 1, F.lit(1)).otherwise(F.col("first_gap"))
    missing = F.when(F.col("end_page").isNull() | (first_missing < F.col("end_page")), first_missing)
    bad_page = F.least(missing, F.col("bad_at"))
    all_keys = F.least(*[F.col(f"has_{k}") for k in J.REQUIRED_KEYS]) == 1
    reason = (F.when(bad_page.isNotNull() & (bad_page == missing), F.lit(MISSING_PAGE))
              .when(bad_page.isNotNull(), F.col("bad_reason"))
              .when(F.col("end_page").isNull(), F.lit(NO_END_PAGE))
              .when(F.col("n_before_end") == 0, F.lit(NO_RECORDS))
              .when(~all_keys, F.lit(MISSING_KEY)))
    return per.select(
        "fetch_id", "panel_id",
        utc_date(F.col("first_requested_at")).alias("import_date"),
        reason.isNull().alias("good"),
        reason.alias("reason"),
        bad_page.cast("int").alias("bad_page"),
        F.col("n_pages").cast("int").alias("n_pages"),
        F.when(reason.isNull(), F.col("n_before_end")).cast("bigint").alias("n_records"),
        "end_page", "first_requested_at",
    )


def pages_of_import_dates(pages: DataFrame, dates: list) -> DataFrame:
    """Only the pages of attempts whose import date is in ``dates``.

    An attempt's import date depends on its earliest request only, so it is
    found from the (fetch_id, requested_at) columns alone, a small columnar
    read; the bodies of other attempts are then never parsed.
    """
    starts = (pages.groupBy("fetch_id").agg(F.min("requested_at").alias("first"))
              .filter(utc_date(F.col("first")).isin(list(dates))).select("fetch_id"))
    return pages.join(starts, "fetch_id", "left_semi")


def fetch_attempt_status(pages: DataFrame) -> DataFrame:
    """The attempt verdicts in their published columns."""
    return attempt_status(pages).select(
        "fetch_id", "panel_id", "import_date", "good", "reason", "bad_page", "n_pages", "n_records")


def record_pages(pages: DataFrame, status: DataFrame | None = None, verdicts: DataFrame | None = None) -> DataFrame:
    """(response_id, import_date, offset) of the pages that hold a good attempt's records.

    These are the pages before its end page, each as its lowest
    ``response_id`` copy, with the number of records on the pages before.
    Pass the ``verdicts`` and ``status`` already built on the same pages so
    the plan shares them instead of judging the pages again.
    """
    verdicts = verdicts if verdicts is not None else page_verdicts(pages, materialize=True)
    status = status if status is not None else attempt_status(pages, verdicts)
    good = status.filter("good").select("fetch_id", "end_page", "import_date")
    return (verdicts.join(good, "fetch_id")
            .filter(F.col("page") < F.col("end_page"))
            .withColumn("offset", F.coalesce(
                F.sum("n_recs").over(Window.partitionBy("fetch_id").orderBy("page")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select("response_id", "import_date", "offset"))


def record_rows(pages: DataFrame, status: DataFrame | None = None, verdicts: DataFrame | None = None) -> DataFrame:
    """One row per record of every good attempt (see ``record_pages`` for the arguments).

    Keeps the parsed record map (``rec``) so that callers can read further keys.
    """
    offsets = record_pages(pages, status, verdicts)
    # bodies are taken apart where they are read, so the join moves the fields in use only
    parsed = pages.select("response_id", "panel_id", "fetch_id", "page", F.posexplode(J.records(F.col("body"))).alias("pos", "rec"))
    rec = F.col("rec")
    fields = parsed.select(
        "response_id", "fetch_id", "panel_id", "page", "pos",
        F.expr("try_cast(rec['id'] AS BIGINT)").alias("id"),
        rec.getItem("tags").alias("tags"),
        rec.getItem("time_zone").alias("time_zone"),
        rec.getItem("created_at").alias("created_at"),
        J.profile_url(rec.getItem("links")).alias("profile_url"),
        rec,
    )
    return fields.join(offsets, "response_id").select(
        "fetch_id", "panel_id", "import_date", "page",
        (F.col("offset") + F.col("pos") + 1).cast("int").alias("position"),
        "id", "tags", "time_zone", "created_at", "profile_url", "rec")


RECORD_COLUMNS = ["fetch_id", "panel_id", "import_date", "page", "position", "id", "tags",
                  "time_zone", "created_at"]


def participant_records(pages: DataFrame) -> DataFrame:
    """Records of good attempts with the fields the snapshot needs."""
    return record_rows(pages).select(*RECORD_COLUMNS)


def profile_url_lookup(pages: DataFrame) -> DataFrame:
    """Profile URL of every record of a good attempt."""
    return record_rows(pages).select("fetch_id", "position", "id", "profile_url")


def bad_page_quarantine(pages: DataFrame) -> DataFrame:
    """Every stored page of a bad attempt, with the attempt's reason and failing page."""
    bad = fetch_attempt_status(pages).filter(~F.col("good")).select("fetch_id", "reason", "bad_page")
    return pages.join(bad, "fetch_id").select(
        "response_id", "fetch_id", "panel_id", "page", "status_code", "reason", "bad_page", "body")


def check_responses(responses: DataFrame) -> None:
    """Raise unless the live responses hold records, and each required key in at least one of them.

    A key that the API no longer sends would otherwise load as a column of
    nulls; call this before the participant table is replaced.
    """
    recs = J.records(F.col("body"))
    found = responses.agg(F.sum(F.size(recs)).alias("n"), *[F.bool_or(J.has_key(recs, key)).alias(key) for key in J.REQUIRED_KEYS]).first()
    if not found["n"]:
        raise ValueError("the responses hold no records")
    missing = [key for key in J.REQUIRED_KEYS if not found[key]]
    if missing:
        raise ValueError(f"no record has: {', '.join(missing)}")


def snapshot_from_responses(responses: DataFrame, run_date, date_from=None) -> DataFrame:
    """The load rows of live API responses (panel_id, page, body), stamped with ``run_date``.

    Flattens every page's records, takes the profile link, keeps records
    created on or after ``date_from`` when given, and projects the load
    columns.  A body that is not a JSON object with a participants array
    fails the read (it must never reach the table as zero rows).  A run
    without any record gives no rows, which the table refuses as a new version.
    """
    from panelkit.functions.dates import leading_iso_date

    recs = J.records(F.col("body"))
    checked = responses.withColumn("recs", F.when(
        J.is_object(F.col("body")) & J.all_objects(recs), recs).otherwise(
        F.raise_error(F.concat(F.lit("malformed page "), F.col("page").cast("string")))))
    flat = checked.select("panel_id", "page", F.posexplode("recs").alias("pos", "rec"))
    rec = F.col("rec")
    out = flat.select(
        F.lit(run_date).cast("date").alias("import_date"),
        F.expr("try_cast(rec['id'] AS BIGINT)").alias("id"),
        rec.getItem("tags").alias("tags"), rec.getItem("time_zone").alias("time_zone"),
        rec.getItem("created_at").alias("created_at"),
        J.profile_url(rec.getItem("links")).alias("profile_url"))
    if date_from is not None:
        out = out.filter(leading_iso_date(F.col("created_at")) >= F.lit(date_from))
    return out
