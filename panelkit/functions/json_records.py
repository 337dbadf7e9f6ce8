"""Expressions over the API's JSON: page envelopes, records and their nested links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit import schemas

# Key and value that mark the profile link inside links.configuration_parameters.
PROFILE_LINK_ID = "configurator_login_url"

# Top-level record keys the participant table is built from; a good attempt
# must carry each of them in at least one record.
REQUIRED_KEYS = ["id", "tags", "time_zone", "created_at", "links"]


# Spark's reader is laxer than JSON by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object(body: Column) -> Column:
    """True when ``body`` is one JSON object and nothing else; never null."""
    # inside an array, text after the object and a second object show
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<participants: string>>", STRICT)
    return F.coalesce((F.size(whole) == 1) & F.get(whole, 0).isNotNull(), F.lit(False))


def records(body: Column) -> Column:
    """The participants of a page body as an array of key/value maps, null unless the member is an array."""
    return F.from_json(body, f"participants {schemas.RECORDS}", STRICT).getField("participants")


def all_objects(recs: Column) -> Column:
    """True when the parsed member is an array whose every element is an object."""
    return recs.isNotNull() & ~F.exists(recs, lambda r: r.isNull())


def has_key(recs: Column, key: str) -> Column:
    """True when some record of the array carries ``key`` (even with a null value)."""
    return F.exists(recs, lambda r: F.map_contains_key(r, F.lit(key)))


def profile_url(links_text: Column) -> Column:
    """Contents of the first profile-link entry of ``links.configuration_parameters``.

    Entries are scanned in order; null entries and entries whose id is null
    are skipped.  The scan stops at the first entry that has no ``id`` key or
    whose id is the profile-link id; only a stop on a matching entry yields
    its ``contents``.  Entries are parsed as maps so that a missing key and a
    null value stay distinguishable.
    """
    params = F.from_json(links_text, f"struct<configuration_parameters: {schemas.PARAMETERS}>")
    entries = params.getField("configuration_parameters")
    stops = F.filter(entries, lambda e: e.isNotNull() & (
        ~F.map_contains_key(e, F.lit("id")) | (e.getItem("id") == F.lit(PROFILE_LINK_ID))))
    first = F.get(stops, 0)
    return F.when(first.getItem("id") == F.lit(PROFILE_LINK_ID), first.getItem("contents"))
