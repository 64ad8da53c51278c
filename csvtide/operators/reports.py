"""Monitoring reports over decoded notifications.

Every report is an aggregate with map-side partial aggregation, so a hot
key (one feed may carry a large share of all deliveries) is reduced inside
each task before anything is shuffled.  Copies of a message are recognised
by the SHA-256 of its body, so shuffles move a 32-byte digest rather than
kilobytes of JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from csvtide.operators import events as ev_ops
from csvtide.operators import routing
from csvtide.session import cut_lineage

LATE_MS = 3_600_000
SESSION_GAP_MINUTES = 30


def body_digest(body) -> F.Column:
    """Identity of a message for copy detection: SHA-256 of its exact bytes."""
    return F.sha2(body, 256)


def whole_ms_between(earlier, later) -> F.Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    return (F.timestamp_diff("MICROSECOND", earlier, later) / 1000).cast("bigint")


def admitted_uploads(notifications: DataFrame, one_per_body: bool) -> DataFrame:
    """Admitted deliveries with dataset and digest; optionally one row per distinct body.

    When several deliveries share a body, the one with the smallest
    delivery id represents it.  Deduplication is an aggregate keyed by the
    digest, which partial aggregation collapses per task first.
    """
    routed = routing.with_targets(ev_ops.admitted(ev_ops.decode(notifications)))
    cols = routed.select(
        "delivery_id", "received_at", "user", "bucket", "etag", "src_file_path", "event_time", "size",
        "sequencer", "dataset", body_digest(F.col("body")).alias("digest"),
    )
    if not one_per_body:
        return cols
    firsts = cols.groupBy("digest").agg(F.min_by(F.struct(*[c for c in cols.columns if c != "digest"]), F.col("delivery_id")).alias("r"))
    return firsts.select("digest", "r.*")


def upload_counts_hourly(uploads: DataFrame) -> DataFrame:
    """Uploads and bytes per dataset and UTC hour of event time."""
    return (
        uploads.groupBy("dataset", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("uploads"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
        .select("dataset", F.col("w.start").alias("window_start"), "uploads", "bytes")
    )


def uploads_by_principal(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy("user").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.count_distinct("bucket", "src_file_path").alias("distinct_keys"),
        F.min("event_time").alias("first_upload"),
        F.max("event_time").alias("last_upload"),
    )


def dataset_daily_volume(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy("dataset", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("bucket", "src_file_path").alias("objects"),
        F.count_distinct("etag").alias("etags"),
        F.sum("size").cast("bigint").alias("bytes"),
    )


def upload_sessions(uploads: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per-user activity sessions; a gap longer than ``gap_minutes`` starts a new one.

    Uploads are first bucketed into ``gap_minutes``-wide time slots.  Two
    uploads in one slot are always in one session, so boundaries can only
    fall between occupied slots.  Uploads are reduced to one row per (user,
    slot, key) by a partial aggregate; sessions are found on the per-(user,
    slot) summary of that, whose size is bounded by the time span rather
    than by the upload count, and the reduced rows are then summed per
    session.  Both uses read the same shuffle, so the notifications are
    decoded once, and a prolific uploader never lands in one task.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("event_time"))
    with_slot = uploads.filter(F.col("event_time").isNotNull()).withColumn("slot", F.floor(micros / gap_us))
    per_key = with_slot.groupBy("user", "slot", "src_file_path").agg(
        F.min("event_time").alias("lo"), F.max("event_time").alias("hi"), F.count(F.lit(1)).alias("n"))
    slots = per_key.groupBy("user", "slot").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    by_user = Window.partitionBy("user").orderBy("slot")
    prev_hi = F.lag("hi").over(by_user)
    starts = F.when(
        prev_hi.isNull() | (F.timestamp_diff("MICROSECOND", prev_hi, F.col("lo")) > gap_us), F.lit(1)
    ).otherwise(F.lit(0))
    slot_sessions = slots.withColumn("starts", starts).withColumn(
        "session_no", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, 0))
    ).select("user", "slot", "session_no")
    joined = per_key.join(slot_sessions, ["user", "slot"])
    return joined.groupBy("user", "session_no").agg(
        F.min("lo").alias("session_start"),
        F.max("hi").alias("session_end"),
        F.sum("n").cast("bigint").alias("uploads"),
        F.count_distinct("src_file_path").alias("keys"),
    ).drop("session_no")


def arrival_lags(notifications: DataFrame) -> DataFrame:
    """Admitted deliveries with a broker arrival time, copies included, and their lag."""
    uploads = admitted_uploads(notifications, one_per_body=False).filter(
        F.col("received_at").isNotNull() & F.col("event_time").isNotNull()
    )
    return uploads.withColumn("lag_ms", whole_ms_between(F.col("event_time"), F.col("received_at")))


def arrival_lag_stats(lags: DataFrame) -> DataFrame:
    return lags.groupBy("dataset", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("lag_ms") > LATE_MS, 1)).alias("late"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
    )


def arrival_lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of lag per dataset; rank error at most n / accuracy."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dataset", "n",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def distinct_etags_approx(uploads: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct eTags per dataset and day from a mergeable HLL sketch of fixed size.

    The sketch counts exactly while a group is small and switches to a
    2**lg_config_k-register estimate (about 0.8% standard error) after that.
    """
    return uploads.groupBy("dataset", F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("etag", lg_config_k)).alias("approx_etags")
    )


def late_arrivals(notifications: DataFrame, threshold_ms: int = LATE_MS, chunk: int = 1 << 16) -> DataFrame:
    """Deliveries whose event time lies more than ``threshold_ms`` behind the
    greatest event time of all deliveries that arrived before them.

    The running maximum over the whole arrival order is computed in two
    levels so no task holds the full stream: a running maximum inside each
    block of ``chunk`` consecutive delivery ids, then a prefix maximum over
    the few block maxima.  The narrow rows both levels read are saved
    once, so the notifications are decoded once.
    """
    decoded = ev_ops.decode(notifications).filter(F.col(ev_ops.JSON_OK) & F.col("event_time").isNotNull())
    rows = cut_lineage(decoded.select(
        "delivery_id", "routing_key", "event_time", F.floor(F.col("delivery_id") / chunk).alias("block")))
    in_block = Window.partitionBy("block").orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    windowed = rows.withColumn("in_block_max", F.max("event_time").over(in_block))
    blocks = windowed.groupBy("block").agg(F.max("event_time").alias("block_max"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("block", F.max("block_max").over(before).alias("prior_blocks_max"))
    with_frontier = windowed.join(prefix, "block")
    frontier = F.greatest("in_block_max", "prior_blocks_max")
    behind = whole_ms_between(F.col("event_time"), frontier)
    return with_frontier.select(
        "delivery_id", F.col("event_time"), "routing_key", behind.alias("behind_ms")
    ).filter(F.col("behind_ms") > threshold_ms)


def redelivery_report(notifications: DataFrame) -> DataFrame:
    """Per arrival day: deliveries, broker-flagged redeliveries, and extra copies.

    A copy is extra when an earlier delivery carried the same body.  Each
    distinct body contributes one first delivery to its day, so extra copies
    per day are deliveries minus first deliveries.  Deliveries are reduced
    per (digest, day) by a partial aggregate; the first day of a digest is
    a window over its few day rows, so one pass yields all three counts.
    """
    rows = notifications.select(
        "delivery_id", F.to_date("received_at").alias("day"), "redelivered", body_digest(F.col("body")).alias("digest")
    )
    per_digest_day = rows.groupBy("digest", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("redelivered"), 1)).alias("flagged"),
        F.min("delivery_id").alias("first_id"),
    )
    first_id = F.min("first_id").over(Window.partitionBy("digest"))
    marked = per_digest_day.withColumn("is_first", F.col("first_id") == first_id)
    return marked.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        (F.sum("n") - F.count(F.when(F.col("is_first"), 1))).cast("bigint").alias("extra_copies"),
    )


def hot_keys_topk(notifications: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routing keys with the most deliveries and their share of all deliveries."""
    total = notifications.select(F.count(F.lit(1))).scalar()
    counts = notifications.groupBy("routing_key").agg(F.count(F.lit(1)).alias("deliveries"))
    top = counts.orderBy(F.col("deliveries").desc(), F.col("routing_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("deliveries").desc(), F.col("routing_key").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "routing_key", "deliveries", (F.col("deliveries") / total).alias("share")
    )


def delete_events_report(notifications: DataFrame) -> DataFrame:
    decoded = ev_ops.decode(notifications).filter(
        F.col(ev_ops.JSON_OK) & F.col("event_name").startswith("s3:ObjectRemoved:")
    )
    return decoded.groupBy(F.col("bucket"), F.col("src_file_path").alias("object_key")).agg(
        F.count(F.lit(1)).alias("deletes"), F.max("event_time").alias("last_delete")
    )


def notifications_dedup(notifications: DataFrame) -> DataFrame:
    """One row per distinct body: first delivery, number of copies, earliest arrival."""
    return (
        notifications.groupBy(body_digest(F.col("body")).alias("digest"))
        .agg(
            F.min("delivery_id").alias("first_delivery"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
        )
        .drop("digest")
    )


def latest_notified_per_key(notifications: DataFrame) -> DataFrame:
    """Newest notified upload per (bucket, key): greatest event time, then
    sequencer, then delivery id; plus the number of admitted deliveries."""
    uploads = admitted_uploads(notifications, one_per_body=False)
    order = F.struct(
        F.col("event_time").isNotNull(), "event_time", F.col("sequencer").isNotNull(), "sequencer", "delivery_id"
    )
    best = F.max_by(F.struct("etag", "event_time", "size", "delivery_id"), order)
    return uploads.groupBy("bucket", F.col("src_file_path").alias("object_key")).agg(
        best.alias("b"), F.count(F.lit(1)).alias("notices")
    ).select(
        "bucket", "object_key", "b.etag", F.col("b.event_time").alias("event_time"), "b.size", "b.delivery_id", "notices"
    )


def register_growth_daily(notifications: DataFrame, register: DataFrame) -> DataFrame:
    """Per UTC day of event time: eTags first seen that day that the register lacks,
    and the register size at the end of the day.

    Each contributed eTag is reduced to its first sighting (a partial
    aggregate), then anti-joined with the register; the running size is a
    window over the few day rows.
    """
    decoded = ev_ops.admitted(ev_ops.decode(notifications)).filter(
        F.col("etag").isNotNull() & (F.length("etag") <= 50) & F.col("event_time").isNotNull())
    first_seen = decoded.groupBy("etag").agg(F.min("event_time").alias("first_seen"))
    fresh = first_seen.join(register.select("etag").distinct(), "etag", "left_anti")
    daily = fresh.groupBy(F.to_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_etags"))
    base = register.select(F.count(F.lit(1))).scalar()
    running = F.sum("new_etags").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("day", "new_etags", (running + base).alias("register_size"))


def uploader_rejections(notifications: DataFrame) -> DataFrame:
    """Per uploader and reason: rejected deliveries and their share of the uploader's deliveries.

    Only deliveries whose uploader can be read are counted; admitted ones
    contribute to the total but produce no row.  One aggregate per (user,
    reason) serves both counts; a user's total is a window over its few
    reason rows.
    """
    checked = routing.routed_and_validated(notifications).filter(F.col("user").isNotNull())
    per_reason = checked.groupBy("user", F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("rejected"))
    total = F.sum("rejected").over(Window.partitionBy("user")).cast("bigint")
    return per_reason.withColumn("deliveries", total).filter(F.col("reason").isNotNull()).select(
        "user", "reason", "rejected", "deliveries", (F.col("rejected") / F.col("deliveries")).alias("share"))
