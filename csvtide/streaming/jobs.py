"""Streaming consumers of the notification stream.

Each consumer is a Structured Streaming query with its own checkpoint, so
consumers progress, fail and restart independently.  Sinks are either the
exactly-once Parquet file sink or ``foreachBatch`` writers whose output is
keyed by micro-batch id, so a replayed batch never lands twice.  Every
consumer stops after what is available now unless it is given a trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvtide.operators import events as ev_ops
from csvtide.operators import publish as pub
from csvtide.operators import register as reg
from csvtide.operators import reports
from csvtide.streaming.sources import consume, run_to_end


def decode_to_files(notifications: DataFrame, sink_dir: str, checkpoint: str, trigger: dict | None = None):
    """Decode every notification into the flat event form; the file sink commits each batch once."""
    return consume(ev_ops.decoded_events(notifications).writeStream.format("parquet")
                   .option("path", sink_dir).option("checkpointLocation", checkpoint), trigger)


def register_from_stream(spark: SparkSession, notifications: DataFrame, register_table: str, checkpoint: str,
                         trigger: dict | None = None):
    """Keep the register current: each micro-batch appends the eTags it adds.

    The register table is the state; it never forgets, and the anti join
    against it makes a replayed batch add nothing.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        reg.append_new_etags(spark, ev_ops.decode(batch), register_table)

    return consume(notifications.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), trigger)


def fanout(spark: SparkSession, make_stream: Callable[[], DataFrame], consumers: dict[str, Callable[[DataFrame], object]],
           work_dir: str, trigger: dict | None = None) -> dict[str, object]:
    """Give every notification to each consumer, each with its own checkpoint.

    Before a consumer's callback sees a micro-batch, the delivery ids it is
    handed are appended to that consumer's delivery log, keyed by batch id.
    A failing or blocked callback stops only its own query; the others run on.
    Returns the failure of each consumer that failed.  With a ``trigger`` the
    consumers keep running, and the query of each is returned.
    """
    failures: dict[str, object] = {}
    queries = {}
    for name, callback in consumers.items():
        log_dir = f"{work_dir}/delivered/{name}"

        def handle(batch: DataFrame, batch_id: int, name=name, callback=callback, log_dir=log_dir) -> None:
            seen = pub.path_exists(spark, log_dir) and spark.read.parquet(log_dir).filter(
                F.col("batch_id") == batch_id).limit(1).count() > 0
            if not seen:
                batch.select(F.lit(name).alias("consumer"), "delivery_id", F.lit(batch_id).alias("batch_id")).write.mode(
                    "append").parquet(log_dir)
            callback(batch)

        queries[name] = (
            make_stream().writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{work_dir}/checkpoints/{name}")
            .trigger(**(trigger or {"availableNow": True})).start()
        )
    if trigger:
        return queries
    for name, query in queries.items():  # all run by now, so none waits for another
        try:
            run_to_end(query)
        except Exception as exc:
            failures[name] = exc
    return failures


def delivered(spark: SparkSession, work_dir: str, consumers: list[str]) -> DataFrame:
    """Deliveries each consumer has been handed, one row per (consumer, delivery)."""
    frames = [
        spark.read.parquet(f"{work_dir}/delivered/{name}")
        for name in consumers if pub.path_exists(spark, f"{work_dir}/delivered/{name}")
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select("consumer", "delivery_id").dropDuplicates(["consumer", "delivery_id"])


def dedup_stream(notifications: DataFrame, sink_table: str, checkpoint: str, trigger: dict | None = None):
    """Collapse copies of a message as a stream whose state never expires.

    The aggregate per body digest runs in update mode; each micro-batch
    upserts its changed groups into ``sink_table`` (a Parquet folder rewritten
    by batch id), so the sink always holds the current collapsed view.
    """
    state = notifications.groupBy(reports.body_digest(F.col("body")).alias("digest")).agg(
        F.min("delivery_id").alias("first_delivery"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
    )
    spark = notifications.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(spark, batch, sink_table, ["digest"], batch_id)

    return consume(state.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", checkpoint), trigger)


def upsert_by_key(spark: SparkSession, batch: DataFrame, table_dir: str, keys: list[str], batch_id: int,
                  merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Upsert ``batch`` into the key table stored under ``table_dir``.

    Each batch writes the merged table to a new version folder
    ``v{batch_id}-{attempt}``; readers take the newest complete version
    (one with ``_SUCCESS``).  A replayed batch that finds its complete
    version does nothing, and an interrupted attempt is simply ignored.
    Without ``merge`` a batch row replaces the stored row of its key.
    """
    done = [v for v in complete_versions(spark, table_dir) if v.startswith(f"v{batch_id:012d}-")]
    if done:
        return
    previous = latest_version(spark, table_dir)
    if previous is None:
        merged = batch
    elif merge is not None:
        merged = merge(spark.read.parquet(previous), batch)
    else:
        kept = spark.read.parquet(previous).join(batch.select(*keys), keys, "left_anti")
        merged = kept.unionByName(batch)
    merged.write.mode("errorifexists").parquet(f"{table_dir}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete version folders of a key table, oldest first."""
    if not pub.path_exists(spark, table_dir):
        return []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    p, fs = pub.hadoop_path(spark, table_dir)
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith("v") and fs.exists(jvm_path(s.getPath(), "_SUCCESS"))
    )


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version of a key table, or None."""
    versions = complete_versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def latest_per_key_stream(notifications: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep the newest notified upload of every key, upserted per micro-batch.

    A batch's candidates are merged with the stored row of each key by the
    same order (event time, then sequencer, then delivery id), so a late
    message never replaces a newer one; notice counts add up.
    """
    spark = notifications.sparkSession
    order_cols = ["event_time", "sequencer", "delivery_id"]

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        both = stored.unionByName(batch)
        order = F.struct(F.col("event_time").isNotNull(), "event_time", F.col("sequencer").isNotNull(), "sequencer", "delivery_id")
        return both.groupBy("bucket", "object_key").agg(
            F.max_by(F.struct("etag", *order_cols, "size"), order).alias("b"), F.sum("notices").alias("notices")
        ).select("bucket", "object_key", "b.*", "notices")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        uploads = reports.admitted_uploads(batch, one_per_body=False)
        order = F.struct(F.col("event_time").isNotNull(), "event_time", F.col("sequencer").isNotNull(), "sequencer", "delivery_id")
        per_key = uploads.groupBy("bucket", F.col("src_file_path").alias("object_key")).agg(
            F.max_by(F.struct("etag", *order_cols, "size"), order).alias("b"), F.count(F.lit(1)).alias("notices")
        ).select("bucket", "object_key", "b.*", "notices")
        upsert_by_key(spark, per_key, table_dir, ["bucket", "object_key"], batch_id, merge=merge)

    return consume(notifications.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), trigger)
