"""Panel analytics against plain-Python statements built on the brute-force snapshot."""

from __future__ import annotations

import datetime as dt
import json
import os
import unicodedata
import zoneinfo
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from panelkit.plans import participants as M
from tests import brute_pages as B

ATTRS = ["tags", "time_zone", "created_at", "profile_url"]
RUN_DATE = dt.date(2024, 3, 31)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip("no tables")
    pages = B.load_pages(base)
    CURRENT.clear()
    CURRENT.update(good_dates(pages))
    return base, pages, B.snapshot(pages)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def exp(items):
    return sorted((tuple(x) for x in items), key=repr)


CURRENT = {}


def current(snap):
    """Rows of each panel's latest import date (on or before the run date) with a good attempt."""
    return [r for r in snap if CURRENT.get(r["panel_id"]) == r["import_date"]]


def good_dates(pages):
    latest = {}
    for a in B.attempts(pages).values():
        if a["good"] and a["import_date"] <= RUN_DATE:
            latest[a["panel_id"]] = max(latest.get(a["panel_id"], a["import_date"]), a["import_date"])
    return latest


def by_panel_dates(snap):
    d = defaultdict(set)
    for r in snap:
        d[r["panel_id"]].add(r["import_date"])
    return {p: sorted(v) for p, v in d.items()}


def test_panel_daily_counts(spark, folder):
    base, _, snap = folder
    groups = defaultdict(list)
    for r in snap:
        groups[(r["panel_id"], r["import_date"])].append(r)
    out = []
    for p, dates in by_panel_dates(snap).items():
        prev_ids = None
        for d in dates:
            g = groups[(p, d)]
            ids = {r["id"] for r in g if r["id"] is not None}
            url = {r["id"] for r in g if r["id"] is not None and r["profile_url"] is not None}
            joined = len(ids) if prev_ids is None else len(ids - prev_ids)
            left = 0 if prev_ids is None else len(prev_ids - ids)
            out.append((p, d, len(g), len(ids), len(url), joined, left))
            prev_ids = ids
    assert rows(M.panel_daily_counts(spark, base)) == exp(out)


def test_participant_daily_changes(spark, folder):
    base, _, snap = folder
    last = {}
    for r in snap:
        if r["id"] is None:
            continue
        k = (r["panel_id"], r["import_date"], r["id"])
        if k not in last or r["position"] > last[k]["position"]:
            last[k] = r
    by_day = defaultdict(dict)
    for (p, d, i), r in last.items():
        by_day[(p, d)][i] = tuple(r[a] for a in ATTRS)
    out = []
    for p, dates in by_panel_dates(snap).items():
        for prev, d in zip(dates, dates[1:]):
            old, new = by_day[(p, prev)], by_day[(p, d)]
            for i in new.keys() - old.keys():
                out.append((p, d, prev, i, "added"))
            for i in old.keys() - new.keys():
                out.append((p, d, prev, i, "removed"))
            for i in new.keys() & old.keys():
                if new[i] != old[i]:
                    out.append((p, d, prev, i, "changed"))
    assert rows(M.participant_daily_changes(spark, base)) == exp(out)


def test_timezone_mix(spark, folder):
    base, _, snap = folder
    g = defaultdict(set)
    for r in snap:
        if r["id"] is not None:
            g[(r["import_date"], r["time_zone"])].add(r["id"])
        else:
            g.setdefault((r["import_date"], r["time_zone"]), set())
    assert rows(M.timezone_mix(spark, base)) == exp((d, z, len(v)) for (d, z), v in g.items())


def _tags(text):
    if text is None:
        return []
    items = [text]
    if text.strip().startswith("["):
        try:
            parsed = json.loads(text.strip())
        except ValueError:
            parsed = None
        if isinstance(parsed, list):
            items = [x for x in parsed if isinstance(x, str)]
    out = [unicodedata.normalize("NFC", x).strip().lower() for x in items]
    return [t for t in out if t]


def test_tag_counts(spark, folder):
    base, _, snap = folder
    g = defaultdict(set)
    for r in snap:
        for t in _tags(r["tags"]):
            if r["id"] is not None:
                g[(r["import_date"], t)].add(r["id"])
            else:
                g.setdefault((r["import_date"], t), set())
    assert rows(M.tag_counts(spark, base)) == exp((d, t, len(v)) for (d, t), v in g.items())


def test_signup_cohorts(spark, folder):
    base, _, snap = folder
    g, u = defaultdict(set), defaultdict(set)
    for r in current(snap):
        k = r["created_at"][:7] if r["created_at"] is not None else None
        g.setdefault(k, set())
        u.setdefault(k, set())
        if r["id"] is not None:
            g[k].add(r["id"])
            if r["profile_url"] is not None:
                u[k].add(r["id"])
    assert rows(M.signup_cohorts(spark, base)) == exp((k, len(g[k]), len(u[k])) for k in g)


def test_device_mix(spark, folder):
    base, _, snap = folder
    devs, parts = defaultdict(set), defaultdict(set)
    for r in current(snap):
        for d in r["rec"].get("devices") or []:
            if not isinstance(d, dict):
                continue
            k = (d.get("type"), d.get("os"))
            devs.setdefault(k, set())
            parts.setdefault(k, set())
            if d.get("id") is not None:
                devs[k].add(d["id"])
            if r["id"] is not None:
                parts[k].add(r["id"])
    assert rows(M.device_mix(spark, base)) == exp((k[0], k[1], len(devs[k]), len(parts[k])) for k in devs)


def test_duplicates_and_conflicts(spark, folder):
    base, pages, _ = folder
    recs = B.records(pages)
    g = defaultdict(list)
    for r in recs:
        if r["id"] is not None:
            g[(r["fetch_id"], r["id"])].append(tuple(r[a] for a in ATTRS))
    dup = [(f, i, len(v), len(set(v)) == 1) for (f, i), v in g.items() if len(v) >= 2]
    assert rows(M.duplicate_participants(spark, base)) == exp(dup)
    vals, dates = defaultdict(set), defaultdict(list)
    for r in recs:
        if r["id"] is not None:
            vals[r["id"]].add(r["created_at"])
            dates[r["id"]].append(r["import_date"])
    conf = [(i, len(v), min(dates[i]), max(dates[i])) for i, v in vals.items() if len(v) >= 2]
    assert rows(M.created_at_conflicts(spark, base)) == exp(conf)


def test_key_presence(spark, folder):
    base, pages, _ = folder
    per, tot = defaultdict(int), defaultdict(int)
    for r in B.records(pages):
        tot[r["fetch_id"]] += 1
        for k in r["rec"]:
            per[(r["fetch_id"], k)] += 1
    assert rows(M.key_presence(spark, base)) == exp((f, k, n, tot[f]) for (f, k), n in per.items())


def test_inactive_participants(spark, folder):
    base, _, snap = folder
    out = set()
    for r in current(snap):
        t = r["rec"].get("last_seen_at")
        if not isinstance(t, str) or len(t) != 20 or not t.endswith("Z"):
            continue
        try:
            seen = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            continue
        days = (r["import_date"] - seen.date()).days
        if days > 3:
            out.add((r["id"], r["import_date"], seen, days))
    assert rows(M.inactive_participants(spark, base)) == exp(out)


def test_local_signup_hours(spark, folder):
    import re
    base, _, snap = folder
    zones = zoneinfo.available_timezones()
    g = defaultdict(set)
    for r in current(snap):
        c, z = r["created_at"], r["time_zone"]
        if c is None or z is None or z not in zones:
            continue
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})", c):
            continue
        try:
            instant = dt.datetime.fromisoformat(c.replace("Z", "+00:00"))
        except ValueError:
            continue
        g[instant.astimezone(zoneinfo.ZoneInfo(z)).hour].add(r["id"])
    assert rows(M.local_signup_hours(spark, base)) == exp((h, len(v)) for h, v in g.items())


def test_panel_size_as_of(spark, folder):
    base, pages, snap = folder
    sizes = defaultdict(dict)
    for r in snap:
        sizes[r["panel_id"]].setdefault(r["import_date"], set())
        if r["id"] is not None:
            sizes[r["panel_id"]][r["import_date"]].add(r["id"])
    out = []
    for p in {x["panel_id"] for x in pages}:
        day = dt.date(2024, 1, 1)
        while day <= dt.date(2024, 3, 31):
            before = [d for d in sizes[p] if d <= day]
            if before:
                s = max(before)
                out.append((p, day, s, len(sizes[p][s]), s < day))
            else:
                out.append((p, day, None, None, None))
            day += dt.timedelta(days=1)
    assert rows(M.panel_size_as_of(spark, base)) == exp(out)


def test_api_health_daily(spark, folder):
    base, pages, _ = folder
    att = B.attempts(pages).values()
    g, panels, good = defaultdict(int), defaultdict(set), defaultdict(dict)
    for a in att:
        k = (a["import_date"], a["reason"] or "ok")
        g[k] += 1
        panels[k].add(a["panel_id"])
        good[a["import_date"]][a["panel_id"]] = good[a["import_date"]].get(a["panel_id"], False) or a["good"]
    out = [(d, r, n, len(panels[(d, r)])) for (d, r), n in g.items()]
    out += [(d, "no_good_attempt", 0, sum(1 for v in m.values() if not v)) for d, m in good.items()]
    assert rows(M.api_health_daily(spark, base)) == exp(out)


def test_approx_distinct_within_tolerance(spark, folder):
    base, _, snap = folder
    exact = defaultdict(set)
    for r in snap:
        exact[r["import_date"]].add(r["id"])
    got = dict(rows(M.approx_distinct_participants(spark, base)))
    assert got.keys() == exact.keys()
    for d, ids in exact.items():
        n = len({i for i in ids if i is not None})
        assert abs(got[d] - n) <= 0.05 * n


def test_task_name_clashes(spark, data_root):
    base = os.path.join(data_root, "odd")
    tasks = pq.read_table(os.path.join(base, "log_tasks.parquet")).to_pylist()
    key = {t["task_id"]: unicodedata.normalize("NFC", t["task_name"]).strip().lower() for t in tasks}
    n = defaultdict(int)
    for k in key.values():
        n[k] += 1
    out = [(t["task_id"], t["task_name"], key[t["task_id"]], n[key[t["task_id"]]]) for t in tasks
           if n[key[t["task_id"]]] > 1]
    assert rows(M.task_name_clashes(spark, base)) == exp(out)


def test_panel_attempt_retries(spark, folder):
    base, pages, _ = folder
    by_day = defaultdict(list)
    for a in B.attempts(pages).values():
        by_day[(a["panel_id"], a["import_date"])].append(a)
    out = []
    for (p, d), atts in by_day.items():
        atts.sort(key=lambda a: (a["first_req"], a["fetch_id"]))
        good = [a for a in atts if a["good"]]
        first = atts[0]["first_req"]
        g = good[0] if good else None
        failed = sum(1 for a in atts if not a["good"] and (g is None or (a["first_req"], a["fetch_id"]) <
                                                          (g["first_req"], g["fetch_id"])))
        out.append((p, d, len(atts), failed, g is not None, first, g["first_req"] if g else None,
                    (g["first_req"] - first).total_seconds() if g else None))
    got = [tuple(r) for r in M.panel_attempt_retries(spark, base).collect()]

    def norm(rows):
        return sorted(((r[0], r[1], r[2], r[3], r[4], r[5].replace(tzinfo=None) if r[5] else None,
                        r[6].replace(tzinfo=None) if r[6] else None,
                        round(r[7], 6) if r[7] is not None else None) for r in rows), key=repr)
    assert norm(got) == norm(out)


def test_panel_retention(spark, folder):
    base, _, snap = folder
    listed, dates = defaultdict(set), defaultdict(set)
    for r in snap:
        if r["id"] is not None:
            listed[r["panel_id"], r["id"]].add(r["import_date"])
            dates[r["panel_id"]].add(r["import_date"])
    counts = defaultdict(lambda: [0, 0])
    for (panel, _), days in listed.items():
        first = min(days)
        cohort = first - dt.timedelta(days=first.weekday())
        for week in {(d - first).days // 7 for d in dates[panel] if d >= first}:
            counts[panel, cohort, week][0] += 1
            counts[panel, cohort, week][1] += any((d - first).days // 7 == week for d in days)
    got = rows(M.panel_retention(spark, base))
    assert got == exp((*k, n, m, m / n) for k, (n, m) in counts.items())
    assert all(r[5] == 1 for r in got if r[2] == 0)
