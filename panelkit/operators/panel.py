"""Panel analytics over the snapshots: sizes, churn, zones, tags, cohorts, devices,
duplicates and data-quality checks on the API's records."""

from __future__ import annotations

import datetime as dt
import json
import zoneinfo

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelkit import schemas
from panelkit.functions.dates import SPAN_END, SPAN_START, instant_as_ntz, span_days, utc_date
from panelkit.functions.text import name_key
from panelkit.operators import pages as P
from panelkit.operators import snapshot as S

ATTRS = ["tags", "time_zone", "created_at", "profile_url"]
RUN_DATE = dt.date(2024, 3, 31)


def current_panel_rows(pages: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Snapshot rows each panel holds after the import of ``run_date``: the rows of its
    latest import date on or before ``run_date`` that had a good attempt.

    The date is chosen on the small per-attempt table, then the records of the
    chosen attempts are read once.
    """
    verdicts = P.page_verdicts(pages, materialize=True)
    status = P.attempt_status(pages, verdicts)
    chosen = S.chosen_attempts(status).filter(F.col("import_date") <= F.lit(run_date))
    latest = chosen.groupBy("panel_id").agg(F.max(F.struct("import_date", "fetch_id")).getField("fetch_id")
                                            .alias("fetch_id"))
    chosen_pages = pages.join(latest, "fetch_id", "left_semi")
    return S.participants_since(P.record_rows(chosen_pages, status, verdicts))


def _panel_dates(snap: DataFrame) -> DataFrame:
    """Each panel's snapshot dates with the previous and next one (one row per panel and date)."""
    dates = snap.select("panel_id", "import_date").distinct()
    w = Window.partitionBy("panel_id").orderBy("import_date")
    return (dates.withColumn("panel_prev", F.lag("import_date").over(w))
            .withColumn("panel_next", F.lead("import_date").over(w)))


def _appearances(rows: DataFrame, snap: DataFrame) -> DataFrame:
    """Per (panel, id, date): the id's previous and next appearance in the panel and the panel's
    previous and next snapshot dates.  The window is per panel and id, so it is bounded by the
    number of days, and no set of ids is joined with another."""
    w = Window.partitionBy("panel_id", "id").orderBy("import_date")
    seen = (rows.withColumn("prev_app", F.lag("import_date").over(w))
            .withColumn("next_app", F.lead("import_date").over(w)))
    return seen.join(_panel_dates(snap), ["panel_id", "import_date"])


def panel_daily_counts(snap: DataFrame) -> DataFrame:
    """Per panel and import date: rows, distinct ids, ids with a URL, joiners and leavers."""
    base = snap.groupBy("panel_id", "import_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_participants"),
        F.count_distinct(F.when(F.col("profile_url").isNotNull(), F.col("id"))).alias("n_with_url"))
    ids = snap.filter(F.col("id").isNotNull()).select("panel_id", "import_date", "id").distinct()
    seen = _appearances(ids, snap)
    # joined: not present on the panel's previous date (all ids on its first date)
    joined = (seen.filter(F.col("panel_prev").isNull() | F.col("prev_app").isNull()
                          | (F.col("prev_app") != F.col("panel_prev")))
              .groupBy("panel_id", "import_date").agg(F.count(F.lit(1)).alias("n_joined")))
    # left: present now but absent on the panel's next date, counted on that next date
    left = (seen.filter(F.col("panel_next").isNotNull()
                        & (F.col("next_app").isNull() | (F.col("next_app") != F.col("panel_next"))))
            .groupBy("panel_id", F.col("panel_next").alias("import_date")).agg(F.count(F.lit(1)).alias("n_left")))
    return (base.join(joined, ["panel_id", "import_date"], "left").join(left, ["panel_id", "import_date"], "left")
            .select("panel_id", "import_date", "n_rows", "n_participants", "n_with_url",
                    F.coalesce("n_joined", F.lit(0)).cast("bigint").alias("n_joined"),
                    F.coalesce("n_left", F.lit(0)).cast("bigint").alias("n_left")))


def _last_copy(snap: DataFrame) -> DataFrame:
    """One row per (panel, date, id): the copy with the greater position."""
    latest = F.max_by(F.struct(*ATTRS), F.col("position"))
    return (snap.filter(F.col("id").isNotNull())
            .groupBy("panel_id", "import_date", "id").agg(latest.alias("a")))


def participant_daily_changes(snap: DataFrame) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshot dates of each panel."""
    rows = _last_copy(snap)
    w = Window.partitionBy("panel_id", "id").orderBy("import_date")
    seen = _appearances(rows.withColumn("prev_a", F.lag("a").over(w)), snap)
    was_there = F.col("prev_app").isNotNull() & (F.col("prev_app") == F.col("panel_prev"))
    now = seen.filter(F.col("panel_prev").isNotNull()).select(
        "panel_id", "import_date", F.col("panel_prev").alias("prev_import_date"), "id",
        F.when(~was_there, F.lit("added"))
        .when(~F.col("a").eqNullSafe(F.col("prev_a")), F.lit("changed")).alias("change"))
    gone = seen.filter(F.col("panel_next").isNotNull()
                       & (F.col("next_app").isNull() | (F.col("next_app") != F.col("panel_next")))).select(
        "panel_id", F.col("panel_next").alias("import_date"), F.col("import_date").alias("prev_import_date"), "id",
        F.lit("removed").alias("change"))
    return now.filter(F.col("change").isNotNull()).unionByName(gone)


def panel_retention(snap: DataFrame) -> DataFrame:
    """Per panel and week of first appearance, the share of participants listed in each later week.

    Weeks are counted from each participant's own first date.  A week is
    observed if the panel has a snapshot on one of its seven days, so days
    without an import don't look like departures.  Participants are counted by
    first date; which weeks a first date has observed depends on the panel alone.
    """
    listed = snap.filter(F.col("id").isNotNull()).select("panel_id", "id", "import_date").distinct()
    first = listed.groupBy("panel_id", "id").agg(F.min("import_date").alias("first_date"))
    week = F.floor(F.date_diff("import_date", "first_date") / 7).cast("int").alias("week_no")
    weeks = (listed.join(first, ["panel_id", "id"]).select("panel_id", "id", "first_date", week).distinct()
             .groupBy("panel_id", "first_date", "week_no").agg(F.count(F.lit(1)).alias("n_listed")))
    starts = first.groupBy("panel_id", "first_date").agg(F.count(F.lit(1)).alias("n_observed"))
    dates = listed.select("panel_id", "import_date").distinct()
    observed = (starts.join(dates, "panel_id").filter(F.col("import_date") >= F.col("first_date"))
                .select("panel_id", "first_date", week, "n_observed").distinct())
    cohort = F.date_sub("first_date", F.weekday("first_date")).alias("cohort_week")
    out = (observed.join(weeks, ["panel_id", "first_date", "week_no"], "left").groupBy("panel_id", cohort, "week_no")
           .agg(F.sum("n_observed").alias("n_observed"), F.coalesce(F.sum("n_listed"), F.lit(0)).alias("n_listed")))
    return out.withColumn("retention", F.col("n_listed") / F.col("n_observed"))


def timezone_mix(snap: DataFrame) -> DataFrame:
    """Participants per time zone and import date."""
    return snap.groupBy("import_date", "time_zone").agg(F.count_distinct("id").alias("n_participants"))


@pandas_udf(T.ArrayType(T.StringType()))
def _split_tags(values: pd.Series) -> pd.Series:
    import unicodedata

    def one(text):
        if text is None:
            return []
        items = [text]
        stripped = text.strip()
        if stripped.startswith("["):
            try:
                parsed = json.loads(stripped)
            except ValueError:
                parsed = None
            if isinstance(parsed, list):
                items = [x for x in parsed if isinstance(x, str)]
        out = []
        for x in items:
            tag = unicodedata.normalize("NFC", x).strip().lower()
            if tag:
                out.append(tag)
        return out
    return values.map(one)


def tag_counts(snap: DataFrame) -> DataFrame:
    """Participants per normalised tag and import date; array tags count as several tags.

    The Python normaliser runs once per distinct tag text, joined back by value.
    """
    texts = snap.select("tags").filter(F.col("tags").isNotNull()).distinct()
    split = texts.select("tags", F.explode(_split_tags(F.col("tags"))).alias("tag"))
    return (snap.join(split, "tags").groupBy("import_date", "tag")
            .agg(F.count_distinct("id").alias("n_participants")))


def signup_cohorts(current: DataFrame) -> DataFrame:
    """The current panel by sign-up month, with how many have a profile link."""
    return (current.groupBy(F.substring("created_at", 1, 7).alias("cohort_month"))
            .agg(F.count_distinct("id").alias("n_participants"),
                 F.count_distinct(F.when(F.col("profile_url").isNotNull(), F.col("id"))).alias("n_with_url")))


def device_mix(current: DataFrame) -> DataFrame:
    """Devices of the current panel by type and operating system."""
    devices = F.from_json(F.col("rec").getItem("devices"), schemas.DEVICES)
    d = current.select("id", F.explode(devices).alias("d")).filter(F.col("d").isNotNull())
    return (d.groupBy(F.col("d.type").alias("device_type"), F.col("d.os").alias("os"))
            .agg(F.count_distinct("d.id").alias("n_devices"), F.count_distinct("id").alias("n_participants")))


def duplicate_participants(records: DataFrame) -> DataFrame:
    """Ids listed more than once in one good attempt, and whether the copies agree."""
    return (records.filter(F.col("id").isNotNull()).groupBy("fetch_id", "id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_copies"),
                 F.count_distinct(F.struct(*ATTRS)).alias("n_versions"))
            .filter(F.col("n_copies") >= 2)
            .select("fetch_id", "id", "n_copies", (F.col("n_versions") == 1).alias("identical")))


def created_at_conflicts(records: DataFrame) -> DataFrame:
    """Ids whose created_at text differs between the good attempts listing them."""
    agg = (records.filter(F.col("id").isNotNull()).groupBy("id")
           .agg((F.count_distinct("created_at") + F.max(F.col("created_at").isNull().cast("int")))
                .cast("int").alias("n_values"),
                F.min("import_date").alias("first_date"), F.max("import_date").alias("last_date")))
    return agg.filter(F.col("n_values") >= 2)


def key_presence(records: DataFrame) -> DataFrame:
    """Per good attempt, how many records carry each top-level key."""
    per_key = (records.select("fetch_id", F.explode(F.map_keys("rec")).alias("key_name"))
               .groupBy("fetch_id", "key_name").agg(F.count(F.lit(1)).alias("n_with_key")))
    totals = records.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_records"))
    return per_key.join(totals, "fetch_id")


def inactive_participants(current: DataFrame, days: int = 3) -> DataFrame:
    """Current participants not seen for more than ``days`` days before their snapshot date."""
    text = F.col("rec").getItem("last_seen_at")
    seen = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    rows = (current.select("id", "import_date", "position", seen.alias("last_seen_at"))
            .withColumn("days_inactive", F.datediff("import_date", utc_date(F.col("last_seen_at"))))
            .filter(F.col("id").isNotNull() & (F.col("days_inactive") > days)))
    # a participant listed twice counts once: of the inactive copies, the one listed last
    one = rows.groupBy("id").agg(F.max_by(F.struct("import_date", "last_seen_at", "days_inactive"), "position").alias("r"))
    return one.select("id", "r.*")


# Entries of the zone database that are not time zones, and "ROC", which the JVM's zone rules lack.
NOT_ZONES = {"Factory", "localtime", "posixrules", "ROC"}


def known_zones(spark) -> DataFrame:
    """IANA zone names (a few hundred; broadcast)."""
    names = sorted(z for z in zoneinfo.available_timezones() if z not in NOT_ZONES)
    return F.broadcast(spark.createDataFrame([(z,) for z in names], "time_zone string"))


def local_signup_hours(current: DataFrame) -> DataFrame:
    """Counts of current participants by the local hour (in their own zone) of sign-up."""
    c = F.col("created_at")
    instant = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"),
                     F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    rows = (current.select("id", "time_zone", instant.alias("instant"))
            .filter(F.col("instant").isNotNull())
            .join(known_zones(current.sparkSession), "time_zone", "left_semi"))
    utc_wall = instant_as_ntz(F.col("instant"))
    local = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), utc_wall)
    return (rows.select("id", F.hour(local).alias("local_hour"))
            .groupBy("local_hour").agg(F.count_distinct("id").alias("n_participants")))


def panel_size_as_of(pages: DataFrame, counts: DataFrame,
                     start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Each panel's size on every day, from its latest snapshot on or before the day."""
    panels = pages.select("panel_id").distinct()
    days = panels.select("panel_id", F.explode(span_days(start, end)).alias("day"), F.lit(1).alias("kind"))
    snaps = counts.select("panel_id", F.col("import_date").alias("day"), F.lit(0).alias("kind"),
                          F.col("import_date").alias("snapshot_date"), "n_participants")
    both = days.unionByName(snaps, allowMissingColumns=True)
    w = (Window.partitionBy("panel_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    filled = both.withColumn("s", F.last(F.when(F.col("kind") == 0, F.struct("snapshot_date", "n_participants")),
                                         ignorenulls=True).over(w))
    out = filled.filter(F.col("kind") == 1).select(
        "panel_id", "day", F.col("s.snapshot_date").alias("snapshot_date"),
        F.col("s.n_participants").alias("n_participants"))
    return out.withColumn("stale", F.when(F.col("snapshot_date").isNotNull(),
                                          F.col("snapshot_date") < F.col("day")))


def api_health_daily(status: DataFrame) -> DataFrame:
    """Attempts and panels per import date and outcome, plus panels left without a good attempt."""
    by_reason = (status.groupBy("import_date", F.coalesce("reason", F.lit("ok")).alias("reason"))
                 .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("panel_id").alias("n_panels")))
    per_panel = status.groupBy("import_date", "panel_id").agg(F.max(F.col("good").cast("int")).alias("any_good"))
    missing = (per_panel.groupBy("import_date")
               .agg(F.count(F.when(F.col("any_good") == 0, 1)).alias("n_panels"))
               .select("import_date", F.lit("no_good_attempt").alias("reason"),
                       F.lit(0).cast("bigint").alias("n_attempts"), "n_panels"))
    return by_reason.unionByName(missing)


def approx_distinct_participants(snap: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids per import date (relative error about ``rsd``)."""
    return snap.groupBy("import_date").agg(F.approx_count_distinct("id", rsd).alias("n_participants_approx"))


def task_name_clashes(tasks: DataFrame) -> DataFrame:
    """Tasks whose names collide once Unicode form, surrounding blanks and case are ignored."""
    names = tasks.select("task_name").distinct()
    keys = names.select("task_name", name_key(F.col("task_name")).alias("name_key"))
    keyed = tasks.select("task_id", "task_name").join(keys, "task_name")
    w = Window.partitionBy("name_key")
    return (keyed.withColumn("n_tasks", F.count("task_id").over(w))
            .filter(F.col("name_key").isNotNull() & (F.col("n_tasks") > 1))
            .select("task_id", "task_name", "name_key", "n_tasks"))


def panel_attempt_retries(status: DataFrame) -> DataFrame:
    """Per panel and import date: attempts made, failed attempts before the first good one, and
    the delay from the first attempt to the first good one (null when none was good).

    Built on the per-attempt table only (one small row per attempt), so it costs one aggregation.
    """
    first_good = F.min(F.when(F.col("good"), F.struct("first_requested_at", "fetch_id")))
    agg = status.groupBy("panel_id", "import_date").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.min("first_requested_at").alias("first_attempt_at"),
        first_good.alias("g"))
    before = (status.join(agg.select("panel_id", "import_date", "g"), ["panel_id", "import_date"])
              .filter(~F.col("good") & (F.col("g").isNull()
                                        | (F.struct("first_requested_at", "fetch_id") < F.col("g"))))
              .groupBy("panel_id", "import_date").agg(F.count(F.lit(1)).alias("n_failed_before_good")))
    return (agg.join(before, ["panel_id", "import_date"], "left")
            .select("panel_id", "import_date", "n_attempts",
                    F.coalesce("n_failed_before_good", F.lit(0)).cast("bigint").alias("n_failed_before_good"),
                    F.col("g.first_requested_at").isNotNull().alias("got_good"),
                    "first_attempt_at", F.col("g.first_requested_at").alias("first_good_at"),
                    ((F.unix_micros("g.first_requested_at") - F.unix_micros("first_attempt_at"))
                     / F.lit(1_000_000.0)).alias("delay_seconds")))
