"""Readers for the four input tables of the ingestion system.

``notifications``  one row per broker delivery (JSON body, arrival metadata)
``store_objects``  one row per stored object version, content in ``body``
``store_listing``  inventory snapshots of object versions
``register``       eTags already recorded by the register consumer

Tables are Parquet folders or files under a common root.  Readers return
lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOTIFICATIONS = "notifications"
STORE_OBJECTS = "store_objects"
STORE_LISTING = "store_listing"
REGISTER = "register"
INPUT_PARTITIONS = "csvtide.input.partitions"

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over ``csvtide.input.partitions`` tasks, if the session sets that.

    Off by default: large tables arrive in many splits.  A small table stored
    as one row group is read by a single task, which leaves parsing and
    decoding on one core; for such tables the setting is worth its shuffle.
    """
    partitions = int(df.sparkSession.conf.get(INPUT_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NOTIFICATIONS)


def store_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE_OBJECTS)


def store_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE_LISTING)


def register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTER)


def objects_from_files(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """Expose a folder of uploaded files as an object table shaped like ``store_objects``.

    The key of a file is its path below ``folder``.  A folder whose name
    ends in ``.csv`` and holds ``part-*`` files (as Spark writes a CSV) is
    one object made of those parts: every part is one row with the shared
    key, version and eTag and its own ``part`` name, so a large object is
    read and parsed part by part.  A single file's eTag is the MD5 of its
    content; a multi-part object's is the MD5 of its part MD5s followed by
    ``-{parts}``, as object stores tag multipart uploads.  Files starting
    with ``_`` or ``.`` are skipped.
    """
    root = folder.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    local_root = root.split(":", 1)[-1] if root.startswith("file:") else root
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape_regex(local_root.rstrip("/")) + "/", "")
    name = F.substring_index(rel, "/", -1)
    parent = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
    is_part = F.lower(parent).endswith(".csv") & name.startswith("part-")
    staged = files.select(
        F.when(is_part, parent).otherwise(rel).alias("object_key"),
        F.when(is_part, name).otherwise(F.lit("")).alias("part"),
        F.md5(F.col("content")).alias("part_md5"),
        F.col("length"),
        F.col("modificationTime").cast(T.TimestampNTZType()).alias("modified"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )
    per_object = staged.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("parts"),
        F.sort_array(F.collect_list(F.struct("part", "part_md5"))).alias("md5s"),
        F.sum("length").alias("size"),
        F.max("modified").alias("last_modified"),
    )
    multipart_etag = F.concat(
        F.md5(F.array_join(F.transform("md5s", lambda m: m["part_md5"]), "")), F.lit("-"), F.col("parts").cast("string")
    )
    meta = per_object.select(
        "object_key", "size", "last_modified",
        F.when(F.col("parts") == 1, F.col("md5s")[0]["part_md5"]).otherwise(multipart_etag).alias("etag"),
        F.explode(F.transform("md5s", lambda m: m["part"])).alias("part"),
    )
    # One meta row per part: the join key is unique, so parts spread evenly.
    return staged.join(meta, ["object_key", "part"]).select(
        F.sha1(F.concat_ws("|", F.lit(bucket), "object_key", F.col("last_modified").cast("string"))).alias("version_id"),
        F.lit(bucket).alias("bucket"),
        "object_key", "etag", "size", "last_modified",
        F.lit(None).cast("string").alias("content_type"),
        F.lit(None).cast("string").alias("uploaded_by"),
        "body", "part",
    )


def _escape_regex(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch)
    return "".join(out)
