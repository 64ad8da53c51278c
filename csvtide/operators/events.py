"""Decode notifications into flat upload events, split admits from rejects,
derive path parts, and expand or fully decode the records.

Every function maps a DataFrame to a DataFrame with native expressions and
no shuffle, so it applies unchanged to a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvtide.functions import events as ev
from csvtide.operators.frames import materialize

PARSED = "_parsed"
JSON_OK = "_json_ok"

DECODED_FIELDS = ["user", "bucket", "etag", "src_file_path", "full_file_path"]


def decode(notifications: DataFrame) -> DataFrame:
    """Add the flat event fields of the first record and a ``reject_reason``.

    Keeps the input columns, adds ``user, bucket, etag, raw_key,
    src_file_path, full_file_path, event_name, event_time, size, sequencer``
    and ``reject_reason`` (``bad_json``, ``no_records``, ``missing_field``,
    ``not_csv`` in that order, else null).  The parsed body stays available
    as ``_parsed`` for operators that need the other records.  The body is
    parsed once per row, after any repartitioning, and filters on the
    decoded fields are evaluated above the parse.
    """
    parsed = materialize(notifications, **{PARSED: ev.parse_body(F.col("body"))})
    parsed = materialize(parsed, **{JSON_OK: ev.is_json(F.col("body"))})
    fields = ev.first_record_fields(F.col(PARSED))
    reason = ev.decode_reason(F.col(JSON_OK), F.col(PARSED), fields)
    # Invalid JSON may still yield a partial parse; its fields must not leak out.
    guarded = {name: F.when(F.col(JSON_OK), expr) for name, expr in fields.items()}
    return parsed.select(
        *notifications.columns,
        F.col(PARSED),
        F.col(JSON_OK),
        *[expr.alias(name) for name, expr in guarded.items()],
        reason.alias("reject_reason"),
    )


def decoded_events(notifications: DataFrame) -> DataFrame:
    """The flat decoded form: one row per delivery."""
    return decode(notifications).select("delivery_id", *DECODED_FIELDS, "reject_reason")


def filter_csv(decoded: DataFrame) -> DataFrame:
    """Mark each delivery admitted or rejected, keeping the rejects with their reason."""
    return decoded.select(
        "delivery_id",
        F.col("reject_reason").isNull().alias("admitted"),
        F.col("reject_reason").alias("reason"),
    )


def admitted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull())


def with_path_parts(decoded: DataFrame) -> DataFrame:
    """Add ``file_name, dir_name, head_path, filename`` from the decoded keys.

    file_name  key with every ``.csv`` removed, folders kept
    dir_name   key up to its first ``/`` (the whole key if none)
    head_path  full path without its last segment, empty if it has no ``/``
    filename   last segment of the full path up to its first ``.``
    """
    src = F.col("src_file_path")
    full = F.col("full_file_path")
    return decoded.withColumns(
        {
            "file_name": F.replace(src, F.lit(".csv"), F.lit("")),
            "dir_name": F.substring_index(src, "/", 1),
            "head_path": F.regexp_extract(full, r"(?s)^(.*)/[^/]*\z", 1),
            "filename": F.substring_index(F.substring_index(full, "/", -1), ".", 1),
        }
    )


def path_parts(decoded: DataFrame) -> DataFrame:
    return with_path_parts(admitted(decoded)).select("delivery_id", "file_name", "dir_name", "head_path", "filename")


def all_records(notifications: DataFrame) -> DataFrame:
    """One row per element of ``Records`` of every valid JSON notification.

    Each record is decoded on its own, and its full path is built from its
    bucket and key rather than taken from the top-level ``Key``.
    """
    decoded = decode(notifications).filter(F.col(JSON_OK))
    exploded = decoded.select("delivery_id", F.posexplode(F.col(PARSED)["Records"]).alias("record_no", "r"))
    r = F.col("r")
    src = ev.slash_decoded(r["s3"]["object"]["key"])
    bucket = r["s3"]["bucket"]["name"]
    user = r["userIdentity"]["principalId"]
    etag = r["s3"]["object"]["eTag"]
    missing = user.isNull() | bucket.isNull() | etag.isNull() | src.isNull()
    return exploded.select(
        "delivery_id",
        F.col("record_no").cast("int").alias("record_no"),
        user.alias("user"),
        bucket.alias("bucket"),
        etag.alias("etag"),
        src.alias("src_file_path"),
        F.concat(bucket, F.lit("/"), src).alias("full_file_path"),
        F.when(missing, F.lit(ev.REASON_MISSING_FIELD))
        .when(~src.endswith(".csv"), F.lit(ev.REASON_NOT_CSV))
        .alias("reject_reason"),
    )


def full_decode_keys(notifications: DataFrame) -> DataFrame:
    """Fully URL-decode each first-record object key and compare it with ``Key``."""
    decoded = decode(notifications).filter(
        F.col(JSON_OK) & (F.size(F.col(PARSED)["Records"]) > 0) & F.col("raw_key").isNotNull()
    )
    decoded_key = ev.form_decoded(F.col("raw_key"))
    key_tail = F.when(
        F.col("full_file_path").contains("/"),
        F.expr("substr(full_file_path, instr(full_file_path, '/') + 1)"),
    )
    return decoded.select(
        "delivery_id",
        F.col("raw_key"),
        decoded_key.alias("decoded_key"),
        F.coalesce(decoded_key == key_tail, F.lit(False)).alias("matches_key"),
    )


SCHEMA_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z\z"


def schema_problems(notifications: DataFrame) -> DataFrame:
    """Every delivery that deviates from the notification schema, with the first problem.

    Checks, in order: ``bad_json`` (not a JSON object), ``test_event`` (no
    Records but an Event field), ``no_records``, ``bad_event_time``,
    ``bad_size`` (missing, not an integer, or negative), ``no_etag``
    (missing or empty) and ``key_mismatch`` (top-level Key differs from
    bucket + '/' + the slash-decoded object key).
    """
    decoded = decode(notifications)
    parsed = F.col(PARSED)
    records = parsed["Records"]
    rebuilt_key = F.concat(F.col("bucket"), F.lit("/"), F.col("src_file_path"))
    problem = (
        F.when(~F.col(JSON_OK), F.lit("bad_json"))
        .when(records.isNull() & parsed["Event"].isNotNull(), F.lit("test_event"))
        .when(records.isNull() | (F.size(records) == 0), F.lit("no_records"))
        .when(~F.coalesce(F.col("event_time_text").rlike(SCHEMA_EVENT_TIME), F.lit(False)), F.lit("bad_event_time"))
        .when(~F.coalesce(F.col("size_text").rlike(r"^[0-9]+\z"), F.lit(False)), F.lit("bad_size"))
        .when(F.col("etag").isNull() | (F.col("etag") == ""), F.lit("no_etag"))
        .when(~F.coalesce(F.col("full_file_path") == rebuilt_key, F.lit(False)), F.lit("key_mismatch"))
    )
    return decoded.select("delivery_id", problem.alias("problem"), "body").filter(F.col("problem").isNotNull())
