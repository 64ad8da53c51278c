"""Streaming jobs over the notification table, each run to the end of the
available input and then once more on the same checkpoint, which must add
nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvtide.operators import events as ev_ops
from csvtide.operators import inventory
from csvtide.operators import register as reg
from csvtide.operators import reports
from csvtide.plans.notification_jobs import DECODED_CTES
from csvtide.session import new_work_dir, run_tag
from csvtide.sources import tables
from csvtide.streaming import jobs as sj
from csvtide.streaming.sources import notification_stream

FANOUT_CONSUMERS = ["load", "register", "archive"]


def stream_events_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notification decoded by a restartable stream into an exactly-once file sink."""
    work = new_work_dir(spark, "decode-stream")
    for _ in range(2):
        sj.decode_to_files(notification_stream(spark, tables_dir), f"{work}/events", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/events")


def stream_register_etags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register after streaming every notification into it, starting from the given register."""
    work = new_work_dir(spark, "register-stream")
    table = f"r{run_tag()}_register.etags"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]} LOCATION '{work}/catalog'")
    reg.ensure_register(spark, table, f"{work}/catalog/etags")
    tables.register(spark, tables_dir).select("etag").write.insertInto(table)
    for _ in range(2):
        sj.register_from_stream(spark, notification_stream(spark, tables_dir), table, f"{work}/checkpoint")
    return spark.table(table)


def notifications_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery handed to each of three independent consumers, each with its own progress."""
    work = new_work_dir(spark, "fanout")
    archive_dir = f"{work}/archive"
    register_table = f"r{run_tag()}_fanout.etags"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {register_table.split('.')[0]} LOCATION '{work}/catalog'")
    reg.ensure_register(spark, register_table, f"{work}/catalog/etags")

    def load(batch: DataFrame) -> object:
        return ev_ops.admitted(ev_ops.decode(batch)).count()

    def register(batch: DataFrame) -> object:
        return reg.append_new_etags(spark, ev_ops.decode(batch), register_table)

    def archive(batch: DataFrame) -> object:
        batch.select("delivery_id", "received_at", "body").write.mode("append").parquet(archive_dir)

    callbacks = {"load": load, "register": register, "archive": archive}

    def make_stream() -> DataFrame:
        return notification_stream(spark, tables_dir)

    for _ in range(2):
        sj.fanout(spark, make_stream, callbacks, work)
    return sj.delivered(spark, work, FANOUT_CONSUMERS)


def notifications_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of a message collapsed by a stream whose state never expires."""
    work = new_work_dir(spark, "dedup-stream")
    for _ in range(2):
        sj.dedup_stream(notification_stream(spark, tables_dir), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(sj.latest_version(spark, f"{work}/table")).drop("digest")


def latest_notified_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest notified upload of every key, kept by upserting each micro-batch."""
    work = new_work_dir(spark, "latest-per-key")
    for _ in range(2):
        sj.latest_per_key_stream(notification_stream(spark, tables_dir), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(sj.latest_version(spark, f"{work}/table")).select(
        "bucket", "object_key", "etag", "event_time", "size", "delivery_id", "notices"
    )


def inventory_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory table built by upserting each listing snapshot in time order.

    A listed version is inserted or updated; one a snapshot lacks keeps its
    row.  Snapshot times are few, so the driver walks them in order; each
    upsert is a distributed merge of the snapshot into the stored table.
    """
    listing = inventory.distinct_listing(tables.store_listing(spark, tables_dir))
    work = new_work_dir(spark, "inventory")
    table_dir = f"{work}/inventory"
    times = [r["listed_at"] for r in listing.select("listed_at").distinct().orderBy("listed_at").collect()]
    cols = ["version_id", "bucket", "object_key", "etag", "size", "last_modified"]

    def merge(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
        joined = stored.alias("s").join(snapshot.alias("n"), "version_id", "full_outer")
        pick = {c: F.coalesce(F.col(f"n.{c}"), F.col(f"s.{c}")).alias(c) for c in cols if c != "version_id"}
        return joined.select(
            "version_id", *pick.values(),
            F.coalesce(F.col("s.first_seen"), F.col("n.first_seen")).alias("first_seen"),
            F.coalesce(F.col("n.last_seen"), F.col("s.last_seen")).alias("last_seen"),
        )

    for i, ts in enumerate(times):
        snapshot = listing.filter(F.col("listed_at") == F.lit(ts)).select(
            *cols, F.col("listed_at").alias("first_seen"), F.col("listed_at").alias("last_seen")
        )
        sj.upsert_by_key(spark, snapshot, table_dir, ["version_id"], i, merge=merge)
    final = spark.read.parquet(sj.latest_version(spark, table_dir))
    return final.select(
        "version_id", "bucket", "object_key", "etag", "size", "first_seen", "last_seen",
        (F.col("last_seen") == F.lit(times[-1])).alias("present"),
    )


def upload_counts_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly uploads and bytes per dataset from a stream that never drops late messages."""
    work = new_work_dir(spark, "hourly-stream")
    for _ in range(2):
        stream = notification_stream(spark, tables_dir)
        uploads = reports.admitted_uploads(stream, one_per_body=False).dropDuplicates(["digest"])
        counts = reports.upload_counts_hourly(uploads)

        def upsert(batch: DataFrame, batch_id: int) -> None:
            sj.upsert_by_key(spark, batch, f"{work}/table", ["dataset", "window_start"], batch_id)

        query = (
            counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return spark.read.parquet(sj.latest_version(spark, f"{work}/table"))


# Reference SQL (DuckDB, tables as views) for the queries above that SQL can state.

NOTIFICATIONS_DEDUP_SQL = """
SELECT min(delivery_id) AS first_delivery, count(*) AS copies, min(received_at) AS first_received
FROM notifications GROUP BY body
"""

INVENTORY_MERGE_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT ON (listed_at, version_id) * FROM store_listing),
     f AS (SELECT max(listed_at) AS final FROM store_listing),
     r AS (SELECT *, row_number() OVER (PARTITION BY version_id ORDER BY listed_at DESC) AS rn,
                  min(listed_at) OVER (PARTITION BY version_id) AS first_seen,
                  max(listed_at) OVER (PARTITION BY version_id) AS last_seen
           FROM d)
SELECT version_id, bucket, object_key, etag, size, first_seen, last_seen, last_seen = f.final AS present
FROM r, f WHERE rn = 1
"""

LATEST_NOTIFIED_PER_KEY_SQL = "WITH" + DECODED_CTES + """,
k AS (SELECT *, json_extract_string(body, '$.Records[0].s3.object.sequencer') AS sequencer,
             count(*) OVER (PARTITION BY bucket, src_file_path) AS notices FROM a)
SELECT bucket, src_file_path AS object_key, etag, event_time, size, delivery_id, notices FROM k
QUALIFY row_number() OVER (PARTITION BY bucket, src_file_path
                           ORDER BY event_time DESC NULLS LAST, sequencer DESC NULLS LAST, delivery_id DESC) = 1
"""

STREAM_REGISTER_ETAGS_SQL = "WITH" + DECODED_CTES + """
SELECT etag FROM register
UNION ALL
SELECT DISTINCT etag FROM d
WHERE reject_reason IS NULL AND length(etag) <= 50
  AND NOT EXISTS (SELECT 1 FROM register WHERE register.etag = d.etag)
"""

STREAM_EVENTS_DECODE_SQL = "WITH" + DECODED_CTES + """
SELECT delivery_id, "user", bucket, etag, src_file_path, full_file_path, reject_reason FROM d
"""

NOTIFICATIONS_FANOUT_SQL = """
SELECT 'load' AS consumer, delivery_id FROM notifications
UNION ALL SELECT 'register' AS consumer, delivery_id FROM notifications
UNION ALL SELECT 'archive' AS consumer, delivery_id FROM notifications
"""
