"""What changed between the versions of a CSV object, as records inserted and deleted.

Versions are compared as collections of records: the order of records or
columns, delimiters and line endings do not matter, and repeated records count.
Every record is sent, once, to where the same record of the object's other versions
is, and its copies are compared with those in the versions before and after.

The records of a small version travel as one array, which takes far less room
than a row for each with its names.  An object of many records is dealt over
several tasks by the records' hashes, so no task has to hold a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from csvtide.functions import csvtext as ct
from csvtide.operators import csvfiles as cf
from csvtide.operators.frames import materialize

KEY = ["bucket", "object_key"]
TOGETHER = 200_000  # records compared in one task


def with_aligned(batches: DataFrame, own: str) -> DataFrame:
    """``batches`` with each record's values in the order of ``columns``; null for those that its version, with the names ``own``, lacks."""
    placed = materialize(batches, places=F.transform("columns", lambda name: (F.array_position(own, name) - 1).cast("int")))
    values = lambda fields: F.transform("places", lambda at: F.when(at >= 0, ct.unquote(F.get(fields, at))))
    return materialize(placed.withColumnRenamed("records", "raw"), records=F.transform("raw", values)).drop("raw", "places")


def shares(records: Column) -> Column:
    """The number of tasks that so many records are dealt over."""
    return F.ceil((records + 1) / TOGETHER)


def dealt(batches: DataFrame, *names: str) -> DataFrame:
    """One row per record of ``batches``, with those of equal ``names`` in one task, or in as many as their column ``shares`` says.

    Arrays of ``records`` are taken apart behind the shuffle, and before it only for objects of several shares.
    Equal records have an equal ``share``; nulls do not count, so a record keeps its share when its object gets new columns."""
    def share(record: Column) -> Column:
        return F.pmod(F.xxhash64(record), "shares")

    def part(number: Column, records: Column) -> Column:
        return F.struct(number.cast("bigint").alias("share"), records.alias("records"))

    records, numbers = F.col("records"), F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)
    parts = F.when(F.col("shares") == 1, F.array(part(F.lit(0), records))).when(
        F.size(records) == 1, F.array(part(share(records[0]), records))).otherwise(
        F.transform(numbers, lambda i: part(i, F.filter(records, lambda record: share(record) == i))))
    others = [c for c in batches.columns if c not in ("records", "shares")]
    return batches.select(*others, F.inline(parts)).repartition(*names, "share").select(*others, "share", F.explode("records").alias("record"))


def readable_versions(objects: DataFrame, files: DataFrame) -> DataFrame:
    """``version_id, bucket, object_key, last_modified, own, row_count``: each readable version with its lower-case column names."""
    own = files.where("reason is null").select("version_id", F.transform("column_names", F.lower).alias("own"), "row_count")
    return objects.select("version_id", *KEY, "last_modified").join(own, "version_id")


def in_order(versions: DataFrame) -> DataFrame:
    """``versions`` with their ``place`` in their object's history, the versions ``before`` and ``after``, and all ``columns`` the object ever had."""
    by_key = Window.partitionBy(*KEY)
    order, version = by_key.orderBy("last_modified", "version_id"), F.struct("version_id", "last_modified", "own")
    return versions.select(
        *KEY, "version_id", "last_modified", "own", F.row_number().over(order).alias("place"), F.lag(version).over(order).alias("before"),
        F.lead(version).over(order).alias("after"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("own").over(by_key)))).alias("columns"),
        shares(F.sum("row_count").over(by_key)).alias("shares"))


def record_copies(ordered: DataFrame, batches: DataFrame, *version: str) -> DataFrame:
    """``copies`` of each record, over all columns, in each version that holds it, with the columns ``version`` of ``ordered``.

    Every record is moved once, to where the same record of other versions is."""
    found = with_aligned(batches.join(ordered, "version_id"), "own").select(*KEY, "records", "place", *version, "shares")
    return dealt(found, *KEY).groupBy(*KEY, "share", "record", "place", *version).agg(F.count(F.lit(1)).alias("copies"))


def record_changes(versions: DataFrame, batches: DataFrame) -> DataFrame:
    """The records that each version inserts into the one before, or deletes from it.

    ``versions`` is a small table as of :func:`readable_versions`,
    and ``batches`` holds ``version_id`` and arrays of the raw ``records``.
    """
    def shared_with(other: str) -> Column:
        both = F.array_union("own", f"{other}.own")
        return F.transform(F.filter("columns", lambda name: F.array_contains(both, name)), lambda name: (F.array_position("columns", name) - 1).cast("int"))

    ordered = in_order(versions).withColumns({
        "prev_id": F.col("before.version_id"), "next_id": F.col("after.version_id"), "prev_columns": shared_with("before"), "next_columns": shared_with("after")})
    copies = record_copies(ordered, batches, "version_id", "prev_id", "next_id", "prev_columns", "next_columns")
    same = Window.partitionBy(*KEY, "share", "record").orderBy("place")
    before = F.when(F.lag("place").over(same) == F.col("place") - 1, F.lag("copies").over(same))
    found = copies.withColumns({
        "more": F.col("copies") - F.coalesce(before, F.lit(0)), "gone": F.coalesce(F.lead("place").over(same) != F.col("place") + 1, F.lit(True))})

    def change(version: str, prev: str, columns: str, copies: Column) -> Column:
        return F.struct(
            F.col(version).alias("version_id"), F.col(prev).alias("prev_version_id"), F.when(copies > 0, "insert").otherwise("delete").alias("change"),
            F.transform(columns, lambda at: F.get("record", at)).alias("record"), F.abs(copies).alias("copies"))

    return found.select(*KEY, F.inline(F.array_compact(F.array(
        F.when(F.col("prev_id").isNotNull() & (F.col("more") != 0), change("version_id", "prev_id", "prev_columns", F.col("more"))),
        F.when(F.col("next_id").isNotNull() & F.col("gone"), change("next_id", "version_id", "next_columns", -F.col("copies")))))))


def record_history(versions: DataFrame, batches: DataFrame) -> DataFrame:
    """Each record's spans of versions that hold the same number of copies of it.

    Records are compared over all columns their object ever had.  ``versions``
    is small.  Only the versions in which a record occurs are looked at, by record,
    so an object of many versions or records is spread over many tasks.
    """
    ordered = in_order(versions).withColumn("next", F.col("after.last_modified"))
    counted = record_copies(ordered, batches, "version_id", "last_modified", "next")
    # Within a run of neighbouring versions with equal copies, the place rises by one each.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*KEY, "share", "record", "copies").orderBy("place"))
    spans = counted.withColumn("run", run).groupBy(*KEY, "share", "record", "copies", "run")
    return spans.agg(
        F.min_by("version_id", "place").alias("from_version"), F.min_by("last_modified", "place").alias("valid_from"),
        F.max_by("next", "place").alias("valid_to")).drop("run", "share")


def extended_history(history: DataFrame, earlier: DataFrame, later: DataFrame, batches: DataFrame) -> DataFrame:
    """``history`` after one more version of some of its objects.

    ``earlier`` lists the versions that ``history`` covers and ``later`` at most
    one newer version an object (see :func:`readable_versions`), whose records
    ``batches`` holds.  Records get a null for each column that is new.  A span ends
    where the new version holds another number of copies; all others stay.
    """
    known = earlier.groupBy(*KEY).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("own")))).alias("old"), F.sum("row_count").alias("old_rows"))
    newer = later.join(known, KEY, "left").withColumn("old", F.coalesce("old", F.array().cast("array<string>"))).withColumns({
        "columns": F.array_sort(F.array_union("old", "own")), "shares": shares(F.col("row_count") + F.coalesce("old_rows", F.lit(0)))})
    moved = F.transform("columns", lambda name: F.when(F.array_contains("old", name), F.get("record", (F.array_position("old", name) - 1).cast("int"))))
    kept = history.join(newer.select(*KEY, "old", "columns", "shares", F.col("last_modified").alias("uploaded_at")), KEY, "left").select(
        *KEY, F.when(F.col("uploaded_at").isNotNull(), moved).otherwise(F.col("record")).alias("record"),
        "copies", "from_version", "valid_from", "valid_to", "uploaded_at", "shares")
    over = kept.where("valid_to is not null or uploaded_at is null").drop("uploaded_at", "shares")

    ended = kept.where("valid_to is null and uploaded_at is not null").select(
        *KEY, F.array("record").alias("records"), "shares", "uploaded_at", F.struct("copies", "from_version", "valid_from").alias("was"),
        F.lit(None).cast("string").alias("version_id"), F.lit(None).cast("bigint").alias("added"))
    begun = with_aligned(batches.join(newer, "version_id"), "own").select(
        *KEY, "records", "shares", F.col("last_modified").alias("uploaded_at"),
        F.lit(None).alias("was"), "version_id", F.lit(1).cast("bigint").alias("added"))
    both = dealt(ended.unionByName(begun), *KEY).groupBy(*KEY, "share", "record").agg(
        F.max("was").alias("was"), F.sum("added").alias("copies"), F.max("version_id").alias("from_version"), F.max("uploaded_at").alias("uploaded_at"))
    same = F.coalesce(F.col("was.copies") == F.col("copies"), F.lit(False))
    spans = F.array_compact(F.array(
        F.when(F.col("was").isNotNull(), F.struct("was.*", F.when(~same, F.col("uploaded_at")).alias("valid_to"))),
        F.when(F.col("copies").isNotNull() & ~same, F.struct(
            "copies", "from_version", F.col("uploaded_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")))))
    return over.unionByName(both.select(*KEY, "record", F.inline(spans)))
