"""Plain-Python statement of the page rules, used as a test oracle for the Spark jobs.

Reads the stored API responses with pyarrow and applies the rules one attempt
at a time with the json module; it is slow and only meant for small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq

REQUIRED = ["id", "tags", "time_zone", "created_at", "links"]
DATE_FROM = dt.date(2023, 3, 31)


def load_pages(base_dir):
    return pq.read_table(os.path.join(base_dir, "participant_pages.parquet")).to_pylist()


def _parse(body):
    if body is None:
        return "bad", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    recs = obj.get("participants")
    if not isinstance(recs, list) or not all(isinstance(r, dict) for r in recs):
        return "member", None
    return "ok", recs


def attempts(pages):
    by_fetch = defaultdict(list)
    for p in pages:
        by_fetch[p["fetch_id"]].append(p)
    out = {}
    for fid, rows in by_fetch.items():
        by_page = defaultdict(list)
        for r in rows:
            by_page[r["page"]].append(r)
        first_req = min(r["requested_at"] for r in rows)
        import_date = first_req.astimezone(dt.timezone.utc).date()
        verdict = {}
        for pno, copies in by_page.items():
            reason, recs = None, None
            if any(c["status_code"] != 200 for c in copies):
                reason = "http_status"
            else:
                parsed = [_parse(c["body"]) for c in copies]
                if any(k == "bad" for k, _ in parsed):
                    reason = "bad_json"
                elif any(k == "member" for k, _ in parsed):
                    reason = "no_participants"
                elif len({c["body"] for c in copies}) > 1:
                    reason = "conflicting_copies"
                else:
                    recs = parsed[0][1]
            verdict[pno] = (reason, recs, min(c["response_id"] for c in copies))
        reason, bad_page, end, n = None, None, None, 0
        p = 1
        max_page = max(by_page)
        while p <= max_page:
            if p not in verdict:
                reason, bad_page = "missing_page", p
                break
            r, recs, _ = verdict[p]
            if r is not None:
                reason, bad_page = r, p
                break
            if len(recs) == 0:
                end = p
                break
            p += 1
        records = []
        if reason is None:
            if end is None:
                reason = "no_end_page"
            else:
                for q in range(1, end):
                    for rec in verdict[q][1]:
                        records.append((q, rec))
                if not records:
                    reason = "no_records"
                elif any(all(k not in rec for _, rec in records) for k in REQUIRED):
                    reason = "missing_key"
        out[fid] = dict(fetch_id=fid, panel_id=rows[0]["panel_id"], import_date=import_date,
                        good=reason is None, reason=reason, bad_page=bad_page, n_pages=len(by_page),
                        n_records=len(records) if reason is None else None,
                        first_req=first_req, records=records if reason is None else [])
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def profile_url(rec):
    links = rec.get("links")
    if not isinstance(links, dict):
        return None
    params = links.get("configuration_parameters")
    if not isinstance(params, list):
        return None
    for e in params:
        if not isinstance(e, dict):
            continue
        if "id" not in e:
            return None
        if e["id"] is None:
            continue
        if e["id"] == "configurator_login_url":
            c = e.get("contents")
            return _text(c)
    return None


def records(pages):
    rows = []
    for a in attempts(pages).values():
        for pos, (page, rec) in enumerate(a["records"], start=1):
            rid = rec.get("id")
            rows.append(dict(fetch_id=a["fetch_id"], panel_id=a["panel_id"], import_date=a["import_date"],
                             page=page, position=pos, id=int(rid) if isinstance(rid, (int, float)) else None,
                             tags=_text(rec.get("tags")), time_zone=_text(rec.get("time_zone")),
                             created_at=_text(rec.get("created_at")), profile_url=profile_url(rec), rec=rec))
    return rows


def since(row):
    c = row["created_at"]
    if c is None or len(c) < 10:
        return False
    head = c[:10]
    if not (head[:4].isdigit() and head[4] == "-" and head[5:7].isdigit() and head[7] == "-" and head[8:].isdigit()):
        return False
    try:
        return dt.date.fromisoformat(head) >= DATE_FROM
    except ValueError:
        return False


def snapshot(pages):
    att = attempts(pages)
    chosen = {}
    for a in att.values():
        if not a["good"]:
            continue
        k = (a["panel_id"], a["import_date"])
        if k not in chosen or (a["first_req"], a["fetch_id"]) > (att[chosen[k]]["first_req"], chosen[k]):
            chosen[k] = a["fetch_id"]
    keep = set(chosen.values())
    return [r for r in records(pages) if r["fetch_id"] in keep and since(r)]
