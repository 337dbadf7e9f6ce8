"""Participant-import jobs over the stored API responses (``participant_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import pages as P
from panelkit.operators import panel as N
from panelkit.operators import snapshot as S
from panelkit.operators import weights as W
from panelkit.session import checkpoint_root
from panelkit.sources.tables import read_table, spread_narrow_scan


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_narrow_scan(read_table(spark, base_dir, "participant_pages"))


def fetch_attempt_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every API fetch attempt judged good or bad, with its first failing page and reason."""
    return P.fetch_attempt_status(_pages(spark, base_dir))


def participant_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every good attempt, numbered in page order."""
    return P.participant_records(_pages(spark, base_dir))


def profile_url_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile link of every record of a good attempt."""
    return P.profile_url_lookup(_pages(spark, base_dir))


def bad_page_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored page of a bad attempt, with the attempt's reason, for inspection and replay."""
    return P.bad_page_quarantine(_pages(spark, base_dir))


def participants_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of good attempts created on or after the import's start date."""
    return S.participants_since(P.participant_records(_pages(spark, base_dir)))


def participant_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the daily import loads, for every panel and import date."""
    return S.participant_snapshot(_pages(spark, base_dir))


def _snap(spark, base_dir):
    """Snapshot rows without the raw record maps, materialized once for plans that read them in
    several branches."""
    rows = S.snapshot_rows(_pages(spark, base_dir)).drop("rec")
    checkpoint_root(spark)
    return rows.checkpoint(eager=True)


def _current(spark, base_dir):
    return N.current_panel_rows(_pages(spark, base_dir))


def panel_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, participants, profile links, joiners and leavers per panel and import date."""
    return N.panel_daily_counts(_snap(spark, base_dir))


def participant_daily_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants added, removed or changed between consecutive snapshots of a panel."""
    return N.participant_daily_changes(_snap(spark, base_dir))


def timezone_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants per time zone and import date."""
    return N.timezone_mix(_snap(spark, base_dir))


def tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants per normalised tag and import date; array tags count as several tags."""
    return N.tag_counts(_snap(spark, base_dir))


def signup_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current panel by sign-up month, with how many have a profile link."""
    return N.signup_cohorts(_current(spark, base_dir))


def device_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices of the current panel by type and operating system."""
    return N.device_mix(_current(spark, base_dir))


def duplicate_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants listed more than once in one good attempt, and whether the copies agree."""
    return N.duplicate_participants(P.record_rows(_pages(spark, base_dir)))


def created_at_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants whose creation text differs between the good attempts listing them."""
    return N.created_at_conflicts(P.record_rows(_pages(spark, base_dir)))


def key_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per good attempt, how many records carry each top-level key."""
    return N.key_presence(P.record_rows(_pages(spark, base_dir)))


def inactive_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current participants not seen for more than three days before their snapshot date."""
    return N.inactive_participants(_current(spark, base_dir))


def local_signup_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current participants by the local hour of their sign-up."""
    return N.local_signup_hours(_current(spark, base_dir))


def panel_size_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every panel's size on every day of the span, from its latest snapshot so far."""
    return N.panel_size_as_of(_pages(spark, base_dir), N.panel_daily_counts(_snap(spark, base_dir)))


def api_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, failures by reason and panels without a good snapshot, per day."""
    return N.api_health_daily(P.fetch_attempt_status(_pages(spark, base_dir)))


def approx_distinct_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct participants per import date (HyperLogLog)."""
    return N.approx_distinct_participants(_snap(spark, base_dir))


def task_name_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered tasks whose names collide after Unicode, blank and case folding."""
    return N.task_name_clashes(read_table(spark, base_dir, "log_tasks"))


def panel_attempt_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per panel and day, attempts needed for a good snapshot and the delay until it."""
    return N.panel_attempt_retries(P.attempt_status(_pages(spark, base_dir)))


def panel_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long participants stay: per panel and week of first appearance, the share still listed."""
    return N.panel_retention(_snap(spark, base_dir))


def panel_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights that give every panel's present participants the make-up of its first import."""
    return W.panel_weights(_snap(spark, base_dir))
