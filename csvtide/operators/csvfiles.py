"""Read CSV objects held as text: dialect, tokens, malformed-file checks,
header names, type inference and column profiles.

Input is an object table shaped like ``store_objects`` (``version_id``,
``bucket``, ``object_key``, ``etag``, ``size``, ``last_modified``,
``body``).  :func:`parse_objects` keeps each file in its own row with its
records as arrays, so parsing never shuffles.  Cell-level operators explode
those arrays; per-column results are aggregates keyed by (version,
position), combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvtide.functions import csvtext as ct
from csvtide.functions import names as nm
from csvtide.functions import typerules as tr
from csvtide.operators.frames import materialize
from csvtide.session import cut_lineage

OBJECT_COLUMNS = ["version_id", "bucket", "object_key", "etag", "size", "last_modified"]

REASON_EMPTY = "empty"
REASON_UNCLOSED_QUOTE = "unclosed_quote"
REASON_FIELD_COUNT = "field_count"


def csv_objects(objects: DataFrame, exact_case: bool = False) -> DataFrame:
    """Objects whose key ends in ``.csv`` (any case unless ``exact_case``)."""
    key = F.col("object_key")
    return objects.filter(key.endswith(".csv") if exact_case else F.lower(key).endswith(".csv"))


def parse_objects(objects: DataFrame) -> DataFrame:
    """One row per object: dialect, header tokens, data-record tokens and malformation.

    Adds ``has_bom, delimiter, line_ending, header_fields, header`` (raw
    header tokens), ``rows`` (raw tokens of each data record),
    ``malformed_reason`` and ``malformed_record_no`` (header is record 0).
    """
    body = F.col("body")
    keep = [c for c in OBJECT_COLUMNS if c in objects.columns]
    staged = materialize(
        objects.select(*keep, "body"),
        has_bom=body.startswith(ct.BOM),
        _empty=body == "",
        _text=ct.without_bom(body),
    ).drop("body")
    text = F.col("_text")
    staged = materialize(
        staged,
        _header_line=ct.header_line(text),
        line_ending=ct.line_ending(text),
        _raw_records=F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(ct.RECORD_PATTERN), 1),
    ).drop("_text")
    staged = materialize(staged, delimiter=ct.detect_delimiter(F.col("_header_line"))).drop("_header_line")
    staged = materialize(staged, _records=ct.drop_final_empty(F.col("_raw_records"))).drop("_raw_records")
    staged = materialize(
        staged,
        _tokens=F.transform("_records", lambda r: ct.split_fields(r, F.col("delimiter"))),
        _unclosed_at=F.array_position(F.transform("_records", lambda r: ct.quote_count(r) % 2 == 1), True),
    ).drop("_records")
    tokens = F.col("_tokens")
    n_records = F.size(tokens)
    header = F.coalesce(F.get(tokens, 0), F.array(F.lit("")))  # a file without any text has one unnamed field
    staged = materialize(
        staged,
        header=header,
        header_fields=F.size(header).cast("int"),
        rows=F.when(n_records > 1, F.slice(tokens, 2, n_records - 1)).otherwise(F.array().cast("array<array<string>>")),
    ).drop("_tokens")
    ragged_at = F.array_position(F.transform("rows", lambda t: F.size(t) != F.col("header_fields")), True)
    staged = materialize(staged, _ragged_at=ragged_at)
    unclosed = F.col("_unclosed_at") > 0
    ragged = F.col("_ragged_at") > 0
    reason = (
        F.when(F.col("_empty"), F.lit(REASON_EMPTY))
        .when(unclosed, F.lit(REASON_UNCLOSED_QUOTE))
        .when(ragged, F.lit(REASON_FIELD_COUNT))
    )
    record_no = (
        F.when(F.col("_empty"), F.lit(None).cast("bigint"))
        .when(unclosed, F.col("_unclosed_at") - 1)
        .when(ragged, F.col("_ragged_at"))
    )
    return staged.select(
        *keep, "has_bom", "delimiter", "line_ending", "header_fields", "header", "rows",
        reason.alias("malformed_reason"), record_no.cast("bigint").alias("malformed_record_no"),
    )


def readable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("malformed_reason").isNull())


def dialects(parsed: DataFrame) -> DataFrame:
    """Delimiter, line ending, byte-order mark and header width of each non-empty file."""
    return parsed.filter(F.coalesce(F.col("malformed_reason") != REASON_EMPTY, F.lit(True))).select(
        "version_id", "delimiter", "line_ending", "has_bom", "header_fields"
    )


def malformed(parsed: DataFrame) -> DataFrame:
    """Files that cannot be read as a rectangular table, with reason and first bad record."""
    return parsed.filter(F.col("malformed_reason").isNotNull()).select(
        "version_id", "bucket", "object_key", F.col("malformed_reason").alias("reason"),
        F.col("malformed_record_no").alias("record_no"),
    )


def cells(parsed: DataFrame) -> DataFrame:
    """One row per data cell of readable files: ``version_id, record_no, field_no, value``."""
    records = readable(parsed).select("version_id", F.posexplode("rows").alias("_r", "_tokens"))
    return records.select(
        "version_id",
        (F.col("_r") + 1).cast("bigint").alias("record_no"),
        F.posexplode("_tokens").alias("_f", "_raw"),
    ).select("version_id", "record_no", (F.col("_f") + 1).cast("int").alias("field_no"), ct.unquote(F.col("_raw")).alias("value"))


def _final_names(normalized) -> F.Column:
    """Empty names become ``col_{position}``; a name equal, ignoring case, to an
    earlier final name gets ``_k`` where k counts its occurrences so far, or
    the next number that makes it unique."""
    base = F.transform(normalized, lambda n, i: F.when(n == "", F.concat(F.lit("col_"), (i + 1).cast("string"))).otherwise(n))
    init = F.struct(F.array().cast("array<string>").alias("finals"), F.array().cast("array<string>").alias("bases"))

    def step(acc, n):
        def taken(name):
            return F.exists(acc["finals"], lambda x: F.lower(x) == F.lower(name))

        seen = F.size(F.filter(acc["bases"], lambda x: F.lower(x) == F.lower(n)))
        numbered = F.transform(F.sequence(seen + 1, seen + 1 + F.size(acc["finals"])),
                               lambda k: F.concat(n, F.lit("_"), k.cast("string")))
        final = F.when(taken(n), F.get(F.filter(numbered, lambda name: ~taken(name)), 0)).otherwise(n)
        return F.struct(F.array_append(acc["finals"], final).alias("finals"), F.array_append(acc["bases"], n).alias("bases"))

    return F.aggregate(base, init, step, lambda acc: acc["finals"])


def with_column_names(parsed: DataFrame) -> DataFrame:
    """Add ``raw_names``, ``normalized_names`` and ``column_names`` (final, unique) per file."""
    raw = F.transform("header", lambda t: F.coalesce(ct.unquote(t), F.lit("")))
    staged = materialize(parsed, raw_names=raw)
    staged = materialize(staged, normalized_names=F.transform("raw_names", nm.normalize_name))
    return materialize(staged, column_names=_final_names(F.col("normalized_names")))


def header_names(parsed: DataFrame) -> DataFrame:
    """One row per header field of readable files, with normalised and final names."""
    named = with_column_names(readable(parsed))
    zipped = named.select(
        "version_id", F.posexplode(F.arrays_zip("raw_names", "normalized_names", "column_names")).alias("_p", "z")
    )
    return zipped.select(
        "version_id",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("z.raw_names").alias("raw_name"),
        F.col("z.normalized_names").alias("normalized"),
        (F.col("z.raw_names") == F.col("z.normalized_names")).alias("was_valid"),
        F.col("z.column_names").alias("final_name"),
    )


FLAG_FIELDS = ["n", "all_bool", "all_int", "all_num", "any_frac", "all_date", "all_ts"]


def _column_flags(values) -> list[F.Column]:
    """Which type rules all of a column's non-null values meet.

    Flags of several files combine with AND (``any_frac`` with OR, ``n``
    by sum), so a column split over many files is typed exactly as if its
    values were in one.
    """
    return [
        F.size(values).cast("bigint").alias("n"),
        F.forall(values, tr.is_boolean).alias("all_bool"),
        F.forall(values, tr.is_bigint).alias("all_int"),
        F.forall(values, tr.is_number).alias("all_num"),
        F.exists(values, tr.has_fraction_or_exponent).alias("any_frac"),
        F.forall(values, tr.is_date).alias("all_date"),
        F.forall(values, tr.is_timestamp).alias("all_ts"),
    ]


def type_from_flags(f) -> F.Column:
    """First rule met by every value, from the flags of :func:`_column_flags`."""
    return (
        F.when(f["n"] == 0, F.lit("string"))
        .when(f["all_bool"], F.lit("boolean"))
        .when(f["all_int"], F.lit("bigint"))
        .when(f["all_num"] & f["any_frac"], F.lit("double"))
        .when(f["all_date"], F.lit("date"))
        .when(f["all_ts"], F.lit("timestamp_ntz"))
        .otherwise(F.lit("string"))
    )


def combine_flags(per_file: DataFrame, keys: list[str]) -> DataFrame:
    """Combine per-file column flags into one type per (keys, position)."""
    combined = per_file.groupBy(*keys, "position").agg(
        F.first("column_name").alias("column_name"),
        F.first("final_name").alias("final_name"),
        F.sum("n").alias("n"),
        F.bool_and("all_bool").alias("all_bool"),
        F.bool_and("all_int").alias("all_int"),
        F.bool_and("all_num").alias("all_num"),
        F.bool_or("any_frac").alias("any_frac"),
        F.bool_and("all_date").alias("all_date"),
        F.bool_and("all_ts").alias("all_ts"),
    )
    return combined.withColumn("data_type", type_from_flags(F.struct(*FLAG_FIELDS)))


def with_column_types(parsed: DataFrame, profile: bool = False, only_readable: bool = True) -> DataFrame:
    """Add ``columns``: per column of each readable file its position, header
    name, final name, type-rule flags and inferred type (and, with
    ``profile``, non-null and distinct typed value counts and the numeric sum).

    Each file's columns are computed from the file's own arrays with
    higher-order functions, so inference needs neither a shuffle nor a join.
    With ``only_readable`` false, malformed files are kept (their columns
    are meaningless) so that one pass serves both kinds.
    """
    named = with_column_names(readable(parsed) if only_readable else parsed)
    positions = F.sequence(F.lit(0), F.col("header_fields") - 1)
    gathered = F.transform(
        positions,
        lambda i: F.struct(
            (i + 1).cast("int").alias("position"),
            F.get(F.col("raw_names"), i).alias("column_name"),
            F.get(F.col("column_names"), i).alias("final_name"),
            F.filter(F.transform("rows", lambda r: ct.unquote(F.get(r, i))), lambda v: v.isNotNull()).alias("values"),
        ),
    )
    staged = materialize(named, _gathered=gathered)

    def flag(c):
        fields = [c["position"].alias("position"), c["column_name"].alias("column_name"),
                  c["final_name"].alias("final_name"), *_column_flags(c["values"])]
        if profile:
            fields.append(c["values"].alias("values"))
        return F.struct(*fields)

    staged = materialize(staged, _flagged=F.transform("_gathered", flag)).drop("_gathered")

    def describe(c):
        fields = [c[name].alias(name) for name in ["position", "column_name", "final_name", *FLAG_FIELDS]]
        t = type_from_flags(c)
        fields.append(t.alias("data_type"))
        if profile:
            numeric = F.aggregate(c["values"], F.lit(0.0), lambda acc, v: acc + v.cast("double"))
            fields += [
                F.size(F.array_distinct(F.transform(c["values"], lambda v: tr.canonical_text(t, v)))).cast("bigint").alias("distinct_values"),
                F.when(t.isin("bigint", "double"), numeric).alias("num_sum"),
            ]
        return F.struct(*fields)

    return materialize(staged, columns=F.transform("_flagged", describe)).drop("_flagged")


def infer_types(parsed: DataFrame) -> DataFrame:
    """Type of every column of every readable file: ``version_id, position, column_name, data_type``."""
    return with_column_types(parsed).select("version_id", F.explode("columns").alias("c")).select(
        "version_id", "c.position", "c.column_name", "c.data_type"
    )


def typed_profile(parsed: DataFrame) -> DataFrame:
    """Per file and column: rows, non-null values, distinct typed values and numeric sum."""
    profiled = with_column_types(parsed, profile=True)
    return profiled.select(
        "version_id", F.size("rows").cast("bigint").alias("rows"), F.explode("columns").alias("c")
    ).select(
        "version_id", "c.position", "c.data_type", "rows", F.col("c.n").alias("non_null"), "c.distinct_values", "c.num_sum"
    )


def previous_in_order(rows: DataFrame, keys: list[str], order: list[str], payload: list[str],
                      slot: str = "1 hour") -> DataFrame:
    """Give every row the ``payload`` of the row before it in ``order`` within ``keys``.

    ``order[0]`` must be a timestamp.  Rows are split by (keys, time slot),
    so a key with very many rows is spread over many tasks; a row that opens
    its slot takes its predecessor from a small per-(key, slot) summary
    holding each slot's last row.
    """
    slot_col = F.window(F.col(order[0]), slot).start
    staged = rows.withColumn("_slot", slot_col)
    within = Window.partitionBy(*keys, "_slot").orderBy(*order)
    prev = {f"prev_{p}": F.lag(p).over(within) for p in payload}
    staged = staged.withColumns(prev).withColumn("_first_in_slot", F.row_number().over(within) == 1)
    ordered = F.struct(*order)
    last_of_slot = staged.groupBy(*keys, "_slot").agg(F.max_by(F.struct(*payload), ordered).alias("_last"))
    by_key = Window.partitionBy(*keys).orderBy("_slot")
    carried = last_of_slot.select(*keys, "_slot", F.lag("_last").over(by_key).alias("_carry"))
    joined = staged.join(carried, [*keys, "_slot"])
    return joined.select(
        *rows.columns,
        *[
            F.when(F.col("_first_in_slot"), F.col("_carry")[p]).otherwise(F.col(f"prev_{p}")).alias(f"prev_{p}")
            for p in payload
        ],
    )


def header_drift(parsed: DataFrame) -> DataFrame:
    """Versions whose normalised header differs from the previous version of the same key.

    The per-version header names are saved once (a small table), so the
    objects are tokenised a single time although the pairing reads the
    names twice.
    """
    named = cut_lineage(with_column_names(readable(parsed)).select(
        "bucket", "object_key", "version_id", "last_modified", F.col("column_names").alias("names")
    ))
    paired = previous_in_order(named, ["bucket", "object_key"], ["last_modified", "version_id"], ["version_id", "names"])
    paired = materialize(paired, _cur=F.transform("names", F.lower), _prev=F.transform("prev_names", F.lower))
    cur = F.col("_cur")
    prev = F.col("_prev")
    shared_cur = F.filter(cur, lambda x: F.array_contains(prev, x))
    shared_prev = F.filter(prev, lambda x: F.array_contains(cur, x))
    return paired.filter(F.col("prev_version_id").isNotNull() & (F.col("names") != F.col("prev_names"))).select(
        "bucket", "object_key", "version_id", "prev_version_id",
        F.array_sort(F.array_distinct(F.filter("names", lambda x: ~F.array_contains(prev, F.lower(x))))).alias("added"),
        F.array_sort(F.array_distinct(F.filter("prev_names", lambda x: ~F.array_contains(cur, F.lower(x))))).alias("removed"),
        (shared_cur != shared_prev).alias("reordered"),
    )


# The value rule of every inferred type other than text.
TYPE_RULES = {
    "boolean": tr.is_boolean,
    "bigint": tr.is_bigint,
    "double": tr.is_number,
    "date": tr.is_date,
    "timestamp_ntz": tr.is_timestamp,
}


def column_rule_misses(parsed: DataFrame) -> DataFrame:
    """Per readable file, per column: lower-cased and final name, inferred type,
    and for every type rule the number of non-null values that break it.

    The type follows from the miss counts (a rule is met by all values when
    it has no misses), so one pass over the values serves both.  The result
    holds a few numbers per column, never the values.
    """
    named = with_column_names(readable(parsed))
    positions = F.sequence(F.lit(0), F.col("header_fields") - 1)
    gathered = F.transform(
        positions,
        lambda i: F.struct(
            F.get(F.col("column_names"), i).alias("final_name"),
            F.filter(F.transform("rows", lambda r: ct.unquote(F.get(r, i))), lambda v: v.isNotNull()).alias("values"),
        ),
    )
    staged = materialize(named, _gathered=gathered)

    def count_misses(c):
        misses = [F.size(F.filter(c["values"], lambda v: ~rule(v))).cast("bigint").alias(t) for t, rule in TYPE_RULES.items()]
        return F.struct(
            c["final_name"].alias("final_name"),
            F.size(c["values"]).cast("bigint").alias("n"),
            F.exists(c["values"], tr.has_fraction_or_exponent).alias("any_frac"),
            F.struct(*misses).alias("misses"),
        )

    staged = materialize(staged, _counted=F.transform("_gathered", count_misses)).drop("_gathered")

    def describe(c):
        m = c["misses"]
        flags = F.struct(
            c["n"].alias("n"), (m["boolean"] == 0).alias("all_bool"), (m["bigint"] == 0).alias("all_int"),
            (m["double"] == 0).alias("all_num"), c["any_frac"].alias("any_frac"), (m["date"] == 0).alias("all_date"),
            (m["timestamp_ntz"] == 0).alias("all_ts"),
        )
        return F.struct(
            F.lower(c["final_name"]).alias("key"), c["final_name"].alias("final_name"),
            type_from_flags(flags).alias("data_type"), m.alias("misses"),
        )

    return staged.select("bucket", "object_key", "version_id", "last_modified",
                         F.transform("_counted", describe).alias("columns"))


def cast_drift(parsed: DataFrame) -> DataFrame:
    """Later versions of a key whose values no longer meet the first version's column types.

    Columns match by final name, ignoring case.  A missing column, or one
    with values that break its type rule, gives a row.  Every file is
    tokenised once into its per-column miss counts, which are saved; the
    first version of each key is an aggregate over those counts and the
    comparison a join of them, so only counts cross the network.
    """
    summary = cut_lineage(column_rule_misses(parsed))
    first = F.min_by(F.struct("version_id", "columns"), F.struct("last_modified", "version_id"))
    firsts = summary.groupBy("bucket", "object_key").agg(first.alias("first")).select(
        "bucket", "object_key", F.col("first.version_id").alias("first_version_id"),
        F.col("first.columns").alias("first_columns"),
    )
    later = summary.join(firsts, ["bucket", "object_key"]).filter(F.col("version_id") != F.col("first_version_id"))

    def check(c):
        idx = F.array_position(F.col("columns")["key"], F.lower(c["final_name"]))
        misses = F.get(F.col("columns"), (idx - 1).cast("int"))["misses"]
        bad = F.lit(0).cast("bigint")
        for type_name in TYPE_RULES:
            bad = F.when(c["data_type"] == type_name, misses[type_name]).otherwise(bad)
        return F.struct(
            c["final_name"].alias("column_name"), c["data_type"].alias("data_type"),
            (idx == 0).alias("missing"), F.when(idx == 0, F.lit(0)).otherwise(bad).cast("bigint").alias("bad_values"),
        )

    checks = later.select("bucket", "object_key", "version_id", F.explode(F.transform("first_columns", check)).alias("k"))
    return checks.select("bucket", "object_key", "version_id", "k.*").filter(
        F.col("missing") | (F.col("bad_values") > 0)
    )


def folder_consistency(parsed: DataFrame) -> DataFrame:
    """Per (bucket, folder) of current files: files, distinct headers, unreadable files, consistency.

    Only small per-file columns (header names, readability) reach the
    aggregate that picks each key's current version.
    """
    named = with_column_names(parsed)
    header_key = F.when(F.col("malformed_reason").isNull(), F.transform("column_names", F.lower))
    files = named.select(
        "bucket", "object_key", "version_id", "last_modified",
        header_key.alias("header_key"), F.col("malformed_reason").isNotNull().alias("unreadable"),
    )
    current = files.groupBy("bucket", "object_key").agg(
        F.max_by(F.struct("header_key", "unreadable"), F.struct("last_modified", "version_id")).alias("c")
    )
    folder = F.regexp_extract("object_key", r"(?s)^(.*)/[^/]*\z", 1)
    return current.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("c.header_key").alias("n_headers"),
        F.count(F.when(F.col("c.unreadable"), 1)).alias("unreadable"),
    ).withColumn("consistent", (F.col("n_headers") <= 1) & (F.col("unreadable") == 0))
