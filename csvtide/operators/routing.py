"""Route decoded uploads to datasets, versioned target tables and storage paths,
give each load a replay-stable id, and validate the names before loading.

Layouts
  per-dataset (default)  ``{dataset}/{version}/{table}`` in namespace ``{dataset}``
  shared                 ``working/{dataset}/{version}/{table}``
  folder version         version taken from the folders between dataset and file
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvtide.functions import names
from csvtide.operators import events as ev_ops

DEFAULT_VERSION = "20"

REASON_BAD_SOURCE_PATH = "bad_source_path"
REASON_BAD_TARGET_PATH = "bad_target_path"
REASON_BAD_IDENTIFIER = "bad_identifier"


def load_id(bucket: Column, key: Column, etag: Column) -> Column:
    """SHA-1 of (bucket, key, eTag): equal for redeliveries, distinct otherwise.

    The parts are joined by NUL, which cannot occur in a bucket name, so
    different triples never produce the same joined text.
    """
    return F.sha1(F.concat_ws("\u0000", bucket, key, etag))


def dataset_of(dir_name: Column) -> Column:
    """Dataset: the top folder lower-cased, or ``none`` when it is empty."""
    lowered = F.lower(dir_name)
    return F.when(lowered == "", F.lit("none")).otherwise(lowered)


def with_targets(decoded: DataFrame, version: str = DEFAULT_VERSION, layout: str = "dataset",
                 append_id: bool = False) -> DataFrame:
    """Add ``dataset, table_name, target_table, target_path, namespace_path, load_id``.

    ``layout`` is ``dataset`` (per-dataset namespaces) or ``shared`` (one
    ``working`` area).  An empty ``version`` is left out of both the table
    name and the path.  With ``append_id`` the load id ends both.
    """
    parts = ev_ops.with_path_parts(decoded)
    dataset = dataset_of(F.col("dir_name"))
    table = F.col("filename")
    suffix = F.lit(f"_{version}") if version else F.lit("")
    version_dir = F.lit(f"/{version}/") if version else F.lit("/")
    lid = load_id(F.col("bucket"), F.col("src_file_path"), F.col("etag"))
    target_table = F.concat(dataset, F.lit("."), table, suffix)
    target_path = F.concat(dataset, version_dir, table)
    if layout == "shared":
        target_path = F.concat(F.lit("working/"), target_path)
        namespace_path = F.lit("working")
    elif layout == "dataset":
        namespace_path = dataset
    else:
        raise ValueError(f"unknown layout {layout!r}")
    if append_id:
        target_table = F.concat(target_table, F.lit("_"), lid)
        target_path = F.concat(target_path, F.lit("_"), lid)
    return parts.withColumns(
        {
            "dataset": dataset,
            "table_name": table,
            "load_id": lid,
            "target_table": target_table,
            "target_path": target_path,
            "namespace_path": namespace_path,
        }
    )


def with_folder_version_targets(decoded: DataFrame) -> DataFrame:
    """Targets whose version is the folders between dataset and file, joined by ``_``.

    ``SALES/jan/a.csv`` goes to ``sales.a_jan`` at ``sales/jan/a``; a key with
    fewer than three segments has no version: ``sales.a`` at ``sales/a``.
    """
    routed = with_targets(decoded)
    segments = F.split(F.col("src_file_path"), "/", -1)
    n = F.size(segments)
    version = F.when(n >= 3, F.array_join(F.slice(segments, 2, n - 2), "_")).otherwise(F.lit(""))
    has_version = version != ""
    return routed.withColumns(
        {
            "version": version,
            "target_table": F.when(
                has_version, F.concat(F.col("dataset"), F.lit("."), F.col("filename"), F.lit("_"), version)
            ).otherwise(F.concat(F.col("dataset"), F.lit("."), F.col("filename"))),
            "target_path": F.when(
                has_version, F.concat(F.col("dataset"), F.lit("/"), version, F.lit("/"), F.col("filename"))
            ).otherwise(F.concat(F.col("dataset"), F.lit("/"), F.col("filename"))),
        }
    )


def with_staging(routed: DataFrame) -> DataFrame:
    """Add a private staging table and file per load, keyed by the load id."""
    stem = F.regexp_replace(F.substring_index(F.col("src_file_path"), "/", -1), r"\.[^.]*\z", "")
    return routed.withColumns(
        {
            "staging_table": F.concat(F.col("dataset"), F.lit("_"), F.col("load_id")),
            "staging_path": F.concat(
                F.lit("loading/ingest/"), F.col("dataset"), F.lit("/"), F.col("load_id"), F.lit("/"), stem, F.lit(".parquet")
            ),
        }
    )


def validation_reason(src_file_path: Column, target_path: Column, target_table: Column) -> Column:
    """First naming problem of a routed load, or null when it may be loaded."""
    folder = F.regexp_extract(src_file_path, r"(?s)^(.*)/[^/]*\z", 1)
    return (
        F.when(~names.is_valid_path(folder), F.lit(REASON_BAD_SOURCE_PATH))
        .when(~names.is_valid_path(target_path), F.lit(REASON_BAD_TARGET_PATH))
        .when(~names.is_valid_identifier(target_table), F.lit(REASON_BAD_IDENTIFIER))
    )


def validate(routed: DataFrame) -> DataFrame:
    """Fold the naming checks into ``reject_reason`` and add ``admitted``.

    Rows rejected while decoding keep that reason; their routing columns are
    nulled because they were derived from incomplete fields.
    """
    decode_reason = F.col("reject_reason")
    reason = F.coalesce(
        decode_reason,
        validation_reason(F.col("src_file_path"), F.col("target_path"), F.col("target_table")),
    )
    routing_cols = ["dataset", "table_name", "target_table", "target_path", "namespace_path", "load_id"]
    nulled = {c: F.when(decode_reason.isNull(), F.col(c)) for c in routing_cols if c in routed.columns}
    return routed.withColumns(nulled).withColumns(
        {"reject_reason": reason, "admitted": reason.isNull()}
    )


def routed_and_validated(notifications: DataFrame, version: str = DEFAULT_VERSION) -> DataFrame:
    """Decode, route in the per-dataset layout, and validate every delivery."""
    return validate(with_targets(ev_ops.decode(notifications), version=version))
