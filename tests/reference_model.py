"""Plain-Python reference versions of the notification and register jobs,
used to check the Spark jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import urllib.parse
from collections import defaultdict

PATH_RE = re.compile(r"[A-Za-z0-9_-]+(?:/[A-Za-z0-9_-]+)*")
PART = r"[A-Za-z](?:[A-Za-z0-9_]*[A-Za-z0-9])?"
IDENT_RE = re.compile(rf"{PART}(?:\.{PART})*")


def parse(body):
    try:
        value = json.loads(body)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else {}


def first_record(j):
    recs = j.get("Records") if j else None
    if not isinstance(recs, list) or not recs:
        return None
    return recs[0] if isinstance(recs[0], dict) else {}


def dig(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def iso_utc(s):
    if not isinstance(s, str):
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?", s)
    if not m:
        return None
    try:
        d = dt.date.fromisoformat(m.group(1))
        hh, mm, ss = int(m.group(2) or 0), int(m.group(3) or 0), int(m.group(4) or 0)
        frac = (m.group(5) or "").ljust(6, "0")
        t = dt.datetime(d.year, d.month, d.day, hh, mm, ss, int(frac or 0))
    except ValueError:
        return None
    zone = m.group(6)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 23 or zm > 59:
            return None
        t = t - sign * dt.timedelta(hours=zh, minutes=zm)
    return t


def decode(row):
    """The flat event fields and reject reason of one notification row."""
    j = parse(row["body"])
    out = {"delivery_id": row["delivery_id"], "user": None, "bucket": None, "etag": None,
           "src_file_path": None, "full_file_path": None, "reject_reason": None,
           "event_time": None, "size": None, "sequencer": None, "event_name": None}
    if j is None:
        out["reject_reason"] = "bad_json"
        return out
    r0 = first_record(j)
    out["full_file_path"] = text(j.get("Key"))
    if r0 is None:
        out["reject_reason"] = "no_records"
        return out
    out["user"] = text(dig(r0, "userIdentity", "principalId"))
    out["bucket"] = text(dig(r0, "s3", "bucket", "name"))
    out["etag"] = text(dig(r0, "s3", "object", "eTag"))
    key = text(dig(r0, "s3", "object", "key"))
    out["src_file_path"] = key.replace("%2F", "/") if key is not None else None
    out["event_time"] = iso_utc(dig(r0, "eventTime"))
    size = dig(r0, "s3", "object", "size")
    out["size"] = size if isinstance(size, int) and not isinstance(size, bool) else None
    out["sequencer"] = text(dig(r0, "s3", "object", "sequencer"))
    out["event_name"] = text(dig(r0, "eventName"))
    if any(out[k] is None for k in ["user", "bucket", "etag", "src_file_path", "full_file_path"]):
        out["reject_reason"] = "missing_field"
    elif not out["src_file_path"].endswith(".csv"):
        out["reject_reason"] = "not_csv"
    return out


def route(d):
    s, k = d["src_file_path"], d["full_file_path"]
    dir_name = s.split("/", 1)[0]
    dataset = dir_name.lower() or "none"
    filename = k.rsplit("/", 1)[-1].split(".", 1)[0]
    return {
        "file_name": s.replace(".csv", ""),
        "dir_name": dir_name,
        "head_path": k.rsplit("/", 1)[0] if "/" in k else "",
        "filename": filename,
        "dataset": dataset,
        "table_name": filename,
        "target_table": f"{dataset}.{filename}_20",
        "target_path": f"{dataset}/20/{filename}",
        "namespace_path": dataset,
    }


def validate(d):
    if d["reject_reason"]:
        return d["reject_reason"], None
    r = route(d)
    s = d["src_file_path"]
    folder = s.rsplit("/", 1)[0] if "/" in s else ""
    if not PATH_RE.fullmatch(folder):
        return "bad_source_path", r["target_table"]
    if not PATH_RE.fullmatch(r["target_path"]):
        return "bad_target_path", r["target_table"]
    if not IDENT_RE.fullmatch(r["target_table"]):
        return "bad_identifier", r["target_table"]
    return None, r["target_table"]


def full_decode(key):
    try:
        raw = urllib.parse.unquote_to_bytes(key.replace("+", " "))
        if re.search(r"%(?![0-9A-Fa-f]{2})", key):
            return None
        return raw.decode("utf-8")
    except (UnicodeDecodeError, ValueError):
        return None


def digest(body):
    return hashlib.sha256(body.encode("utf-8")).hexdigest()


def one_per_body(rows):
    best = {}
    for r in rows:
        key = r["body"]
        if key not in best or r["delivery_id"] < best[key]["delivery_id"]:
            best[key] = r
    return list(best.values())


def admitted_uploads(notifications, distinct_bodies):
    rows = one_per_body(notifications) if distinct_bodies else notifications
    out = []
    for r in rows:
        d = decode(r)
        if d["reject_reason"] is None:
            d.update(route(d))
            d["received_at"] = r["received_at"]
            out.append(d)
    return out


def upload_sessions(notifications, gap=dt.timedelta(minutes=30)):
    by_user = defaultdict(list)
    for u in admitted_uploads(notifications, True):
        if u["event_time"] is not None:
            by_user[u["user"]].append(u)
    out = []
    for user, ups in by_user.items():
        ups.sort(key=lambda u: u["event_time"])
        session = [ups[0]]
        for u in ups[1:]:
            if u["event_time"] - session[-1]["event_time"] > gap:
                out.append(_session(user, session))
                session = []
            session.append(u)
        out.append(_session(user, session))
    return out


def _session(user, ups):
    return {"user": user, "session_start": ups[0]["event_time"], "session_end": ups[-1]["event_time"],
            "uploads": len(ups), "keys": len({u["src_file_path"] for u in ups})}


def late_arrivals(notifications, threshold_ms=3_600_000):
    rows = []
    for r in notifications:
        j = parse(r["body"])
        if j is None:
            continue
        r0 = first_record(j)
        et = iso_utc(dig(r0, "eventTime")) if r0 else None
        if et is not None:
            rows.append((r["delivery_id"], et, r["routing_key"]))
    rows.sort()
    out, frontier = [], None
    for did, et, rk in rows:
        if frontier is not None:
            behind = int((frontier - et) / dt.timedelta(microseconds=1)) // 1000 if frontier >= et else -(
                int((et - frontier) / dt.timedelta(microseconds=1)) // 1000)
            if behind > threshold_ms:
                out.append({"delivery_id": did, "event_time": et, "routing_key": rk, "behind_ms": behind})
        frontier = et if frontier is None else max(frontier, et)
    return out


def arrival_lag_stats(notifications):
    groups = defaultdict(list)
    for u in admitted_uploads(notifications, False):
        if u["received_at"] is None or u["event_time"] is None:
            continue
        micro = int((u["received_at"] - u["event_time"]) / dt.timedelta(microseconds=1))
        lag = int(micro / 1000)
        groups[(u["dataset"], u["event_time"].date())].append(lag)
    return [{"dataset": k[0], "event_date": k[1], "deliveries": len(v), "late": sum(1 for x in v if x > 3_600_000),
             "max_lag_ms": max(v), "avg_lag_ms": sum(v) / len(v)} for k, v in groups.items()]


def uploads_by_principal(notifications):
    groups = defaultdict(list)
    for u in admitted_uploads(notifications, True):
        groups[u["user"]].append(u)
    out = []
    for user, ups in groups.items():
        sizes = [u["size"] for u in ups if u["size"] is not None]
        times = [u["event_time"] for u in ups if u["event_time"] is not None]
        out.append({"user": user, "uploads": len(ups), "bytes": sum(sizes) if sizes else None,
                    "distinct_keys": len({(u["bucket"], u["src_file_path"]) for u in ups}),
                    "first_upload": min(times) if times else None, "last_upload": max(times) if times else None})
    return out


def redelivery_report(notifications):
    first = {}
    for r in notifications:
        first[r["body"]] = min(first.get(r["body"], r["delivery_id"]), r["delivery_id"])
    groups = defaultdict(lambda: [0, 0, 0])
    for r in notifications:
        day = r["received_at"].date() if r["received_at"] is not None else None
        g = groups[day]
        g[0] += 1
        g[1] += 1 if r["redelivered"] else 0
        g[2] += 1 if r["delivery_id"] > first[r["body"]] else 0
    return [{"day": k, "deliveries": v[0], "flagged": v[1], "extra_copies": v[2]} for k, v in groups.items()]


def table_collisions(notifications):
    groups = defaultdict(list)
    for r in notifications:
        d = decode(r)
        reason, target = validate(d)
        if reason is None:
            groups[target.lower()].append(d)
    out = []
    for t, ds in groups.items():
        sources = {(d["bucket"], d["src_file_path"], d["etag"]) for d in ds}
        if len(sources) > 1:
            out.append({"target_table": t, "n_sources": len(sources),
                        "n_keys": len({(d["bucket"], d["src_file_path"]) for d in ds}),
                        "first_delivery": min(d["delivery_id"] for d in ds)})
    return out


def rejection_summary(notifications):
    groups = defaultdict(list)
    for r in notifications:
        d = decode(r)
        reason, _ = validate(d)
        if reason is None:
            continue
        s = d["src_file_path"]
        folder = s.split("/", 1)[0] if s is not None and "/" in s else None
        groups[(folder, reason)].append(s)
    return [{"folder": k[0], "reason": k[1], "deliveries": len(v), "distinct_keys": len({x for x in v if x is not None})}
            for k, v in groups.items()]


def new_etags(notifications, register):
    known = set(register)
    found = set()
    for r in notifications:
        d = decode(r)
        if d["reject_reason"] is None and d["etag"] is not None and len(d["etag"]) <= 50 and d["etag"] not in known:
            found.add(d["etag"])
    return [{"etag": e} for e in found]


def latest_per_key(notifications):
    groups = defaultdict(list)
    for u in admitted_uploads(notifications, False):
        groups[(u["bucket"], u["src_file_path"])].append(u)
    out = []
    for (b, k), ups in groups.items():
        def order(u):
            return (u["event_time"] is not None, u["event_time"] or dt.datetime.min,
                    u["sequencer"] is not None, u["sequencer"] or "", u["delivery_id"])
        best = max(ups, key=order)
        out.append({"bucket": b, "object_key": k, "etag": best["etag"], "event_time": best["event_time"],
                    "size": best["size"], "delivery_id": best["delivery_id"], "notices": len(ups)})
    return out


def register_growth_daily(notifications, register):
    first = {}
    for r in notifications:
        d = decode(r)
        if d["reject_reason"] is None and d["etag"] is not None and len(d["etag"]) <= 50 and d["event_time"]:
            first[d["etag"]] = min(first.get(d["etag"], d["event_time"]), d["event_time"])
    known = set(register)
    days = defaultdict(int)
    for etag, t in first.items():
        if etag not in known:
            days[t.date()] += 1
    out, size = [], len(register)
    for day in sorted(days):
        size += days[day]
        out.append({"day": day, "new_etags": days[day], "register_size": size})
    return out


def uploader_rejections(notifications):
    totals, rejected = defaultdict(int), defaultdict(int)
    for r in notifications:
        d = decode(r)
        if d["user"] is None:
            continue
        totals[d["user"]] += 1
        reason, _ = validate(d)
        if reason:
            rejected[(d["user"], reason)] += 1
    return [{"user": u, "reason": reason, "rejected": n, "deliveries": totals[u], "share": n / totals[u]}
            for (u, reason), n in rejected.items()]
