"""Column expressions that decode object-store upload notifications.

A notification body is JSON: a top-level ``Key`` (``bucket/key``, not
encoded) and a ``Records`` array whose elements carry the uploader, the
bucket, the URL-encoded object key, its size and eTag.  Everything here is
a native Spark expression (``from_json``, ``get``, ``replace``), so the
decode runs inside whole-stage code generation for batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_body"

OBJECT_TYPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        # Kept as text so that a malformed size never spoils the record.
        T.StructField("size", T.StringType()),
        T.StructField("eTag", T.StringType()),
        T.StructField("contentType", T.StringType()),
        T.StructField("sequencer", T.StringType()),
    ]
)

RECORD_TYPE = T.StructType(
    [
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("userIdentity", T.StructType([T.StructField("principalId", T.StringType())])),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType()), T.StructField("arn", T.StringType())])),
                    T.StructField("object", OBJECT_TYPE),
                ]
            ),
        ),
    ]
)

BODY_TYPE = T.StructType(
    [
        T.StructField("EventName", T.StringType()),
        T.StructField("Key", T.StringType()),
        T.StructField("Event", T.StringType()),
        T.StructField("Records", T.ArrayType(RECORD_TYPE)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# Reasons a notification cannot be loaded, in the order they are checked.
REASON_BAD_JSON = "bad_json"
REASON_NO_RECORDS = "no_records"
REASON_MISSING_FIELD = "missing_field"
REASON_NOT_CSV = "not_csv"

_ISO_TS = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?\z"


def parse_body(body: Column) -> Column:
    """Parse a notification body into BODY_TYPE; malformed text sets ``_corrupt_body``."""
    return F.from_json(body, BODY_TYPE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json(body: Column) -> Column:
    """True when the body is one JSON value with nothing after it.

    A parse stops at the end of the first value.  So the body is parsed as the
    only element of an array and as the only field of an object: text after it
    can close one of the two early, but not both.
    """
    strict = {"allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    field = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), f"value string, {CORRUPT} string", strict | {"columnNameOfCorruptRecord": CORRUPT})
    return F.coalesce((F.size(element) == 1) & field[CORRUPT].isNull(), F.lit(False))


def slash_decoded(key: Column) -> Column:
    """Turn each upper-case ``%2F`` into ``/``; nothing else is decoded."""
    return F.replace(key, F.lit("%2F"), F.lit("/"))


def form_decoded(key: Column) -> Column:
    """Decode a key as an HTML form value: ``+`` is a space, ``%XX`` a byte.

    A malformed escape gives null; so do bytes that are not valid UTF-8,
    which the decoder would otherwise turn into U+FFFD.
    """
    decoded = F.try_url_decode(key)
    introduced_replacement = F.contains(decoded, F.lit("�")) & ~(
        F.contains(key, F.lit("�")) | F.upper(key).contains("%EF%BF%BD")
    )
    return F.when(introduced_replacement, F.lit(None).cast("string")).otherwise(decoded)


def iso_to_utc(text: Column) -> Column:
    """ISO-8601 date or date-time text as a UTC ``timestamp_ntz``.

    Accepts ``yyyy-MM-dd`` optionally followed by ``' '`` or ``'T'``,
    ``HH:mm:ss``, up to six fraction digits and ``Z`` or ``+HH:MM``; a date
    without a time has no zone.
    Offsets are applied, so the result is UTC.  Impossible dates or times
    and any other shape give null.
    """
    date_part = F.regexp_extract(text, _ISO_TS, 1)
    time_part = F.regexp_extract(text, _ISO_TS, 2)
    zone = F.regexp_extract(text, _ISO_TS, 3)
    local = F.concat(
        date_part, F.lit(" "), F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part)
    ).try_cast(T.TimestampNTZType())
    offset_minutes = F.when(zone.rlike(r"^[+-]"), (
        F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")
    ) * F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    offset_ok = (zone == "") | (zone == "Z") | (
        (F.substring(zone, 2, 2).cast("int") <= 23) & (F.substring(zone, 5, 2).cast("int") <= 59)
    )
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(text.rlike(_ISO_TS) & offset_ok, utc)


def first_record_fields(parsed: Column) -> dict[str, Column]:
    """Fields of the first record of a parsed body, by output name."""
    r0 = F.get(parsed["Records"], 0)
    obj = r0["s3"]["object"]
    return {
        "user": r0["userIdentity"]["principalId"],
        "bucket": r0["s3"]["bucket"]["name"],
        "etag": obj["eTag"],
        "raw_key": obj["key"],
        "src_file_path": slash_decoded(obj["key"]),
        "full_file_path": parsed["Key"],
        "event_name": r0["eventName"],
        "event_time_text": r0["eventTime"],
        "event_time": iso_to_utc(r0["eventTime"]),
        "size_text": obj["size"],
        "size": F.when(obj["size"].rlike(r"^-?[0-9]+\z"), obj["size"].try_cast("bigint")),
        "sequencer": obj["sequencer"],
    }


def decode_reason(json_ok: Column, parsed: Column, fields: dict[str, Column]) -> Column:
    """First reason, in check order, why a notification cannot be loaded; else null."""
    records = parsed["Records"]
    missing = (
        fields["user"].isNull()
        | fields["bucket"].isNull()
        | fields["etag"].isNull()
        | fields["src_file_path"].isNull()
        | fields["full_file_path"].isNull()
    )
    return (
        F.when(~json_ok, F.lit(REASON_BAD_JSON))
        .when(records.isNull() | (F.size(records) == 0), F.lit(REASON_NO_RECORDS))
        .when(missing, F.lit(REASON_MISSING_FIELD))
        .when(~fields["src_file_path"].endswith(".csv"), F.lit(REASON_NOT_CSV))
    )
