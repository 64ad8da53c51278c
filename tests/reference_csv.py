"""Plain-Python reference versions of the CSV jobs, built on the standard
``csv`` module, used to check the Spark jobs on small object tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from reference_model import iso_utc

DELIMS = [",", ";", "\t", "|"]
BOM = "﻿"


def header_line(text):
    out, quoted = [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        elif ch in "\r\n" and not quoted:
            break
        out.append(ch)
    return "".join(out)


def dialect(body):
    text = body[1:] if body.startswith(BOM) else body
    head = header_line(text)
    bare = re.sub(r'"[^"]*"|"[\s\S]*', "", head)
    counts = [bare.count(d) for d in DELIMS]
    best = max(counts)
    delim = "," if best == 0 else DELIMS[counts.index(best)]
    pos = text.find("\n")
    ending = None if pos < 0 else ("CRLF" if pos > 0 and text[pos - 1] == "\r" else "LF")
    return delim, ending, body.startswith(BOM)


def records(body):
    """(header, data records, malformed reason, record_no) of one CSV body."""
    if body == "":
        return None, None, "empty", None
    text = body[1:] if body.startswith(BOM) else body
    delim = dialect(body)[0]
    try:
        recs = list(csv.reader(io.StringIO(text, newline=""), delimiter=delim, strict=True))
    except csv.Error:
        lines = text.split("\n")
        opened = 0
        quotes = 0
        for i, line in enumerate(lines):
            if quotes % 2 == 0:
                opened = i
            quotes += line.count('"')
        return None, None, "unclosed_quote", opened
    if text.endswith("\n\n") or text.endswith("\r\n\r\n"):
        recs.append([""])
    header, rows = recs[0], recs[1:]
    for i, row in enumerate(rows, start=1):
        if len(row) != len(header):
            return header, rows, "field_count", i
    return header, rows, None, None


def value(cell):
    return None if cell == "" else cell


def normalize(name):
    return re.sub(r"^_+|_+$", "", re.sub(r"[^A-Za-z0-9]+", "_", name))


def final_names(header):
    finals, bases = [], []
    for i, raw in enumerate(header):
        n = normalize(raw) or f"col_{i + 1}"
        if any(f.lower() == n.lower() for f in finals):
            k = sum(1 for b in bases if b.lower() == n.lower()) + 1
            while any(f.lower() == f"{n}_{k}".lower() for f in finals):
                k += 1
            finals.append(f"{n}_{k}")
        else:
            finals.append(n)
        bases.append(n)
    return finals


def is_int(v):
    return bool(re.fullmatch(r"-?(0|[1-9][0-9]*)", v)) and -(2 ** 63) <= int(v) < 2 ** 63


def is_num(v):
    return bool(re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", v))


def is_date(v):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def infer(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    if all(is_int(v) for v in vals):
        return "bigint"
    if all(is_num(v) for v in vals) and any(("." in v or "e" in v or "E" in v) for v in vals):
        return "double"
    if all(is_date(v) for v in vals):
        return "date"
    if all(iso_utc(v) is not None for v in vals):
        return "timestamp_ntz"
    return "string"


def typed(t, v):
    if t == "boolean":
        return v.lower() == "true"
    if t == "bigint":
        return int(v)
    if t == "double":
        return float(v) + 0.0
    if t == "date":
        return dt.date.fromisoformat(v)
    if t == "timestamp_ntz":
        return iso_utc(v)
    return v


def columns(header, rows):
    out = []
    for i, name in enumerate(header):
        vals = [value(r[i]) for r in rows]
        out.append((i + 1, name, infer(vals), vals))
    return out
