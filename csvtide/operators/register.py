"""The register of seen eTags: incremental append, audits and orphan checks.

The register is an append-only table with one ``etag`` column.  A new batch
of notifications adds each eTag it carries that the register lacks; that is
a distinct followed by a left anti join, so replaying a batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvtide.operators import events as ev_ops

MAX_ETAG_LENGTH = 50


def contributed_etags(decoded: DataFrame) -> DataFrame:
    """eTags that admitted deliveries contribute: non-null and at most 50 characters."""
    return (
        ev_ops.admitted(decoded)
        .select("etag")
        .filter(F.col("etag").isNotNull() & (F.length("etag") <= MAX_ETAG_LENGTH))
    )


def new_etags(decoded: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct contributed eTags that the register does not hold (exact comparison).

    Both sides are reduced to distinct eTags before the anti join; the
    register side is the only one that grows without bound, and Spark
    chooses between broadcasting and a sort-merge join from its size.
    """
    candidates = contributed_etags(decoded).distinct()
    known = register.select("etag").filter(F.col("etag").isNotNull()).distinct()
    return candidates.join(known, "etag", "left_anti")


def ensure_register(spark, register_table: str, location: str | None = None) -> None:
    """Create the register table if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {register_table} (etag STRING) USING parquet{where}")


def append_new_etags(spark, decoded: DataFrame, register_table: str, count: bool = False) -> int | None:
    """Append the batch's new eTags to the register; with ``count``, return how many were added.

    The anti join reads the register's current files when the write is
    planned, so the eTags appended by this write are never read back by it.
    With a single writer per register, running the same batch twice adds
    nothing the second time.  Counting reads only Parquet footers.
    """
    before = spark.table(register_table).count() if count else None
    new_etags(decoded, spark.table(register_table)).write.insertInto(register_table)
    spark.catalog.refreshTable(register_table)
    if count:
        return spark.table(register_table).count() - before
    return None


def duplicates_audit(register: DataFrame) -> DataFrame:
    """eTags stored more than once, empty, too long, or padded with white space."""
    counted = register.groupBy("etag").agg(F.count(F.lit(1)).alias("copies"))
    issue = (
        F.when(F.col("copies") > 1, F.lit("duplicate"))
        .when(F.length("etag") > MAX_ETAG_LENGTH, F.lit("too_long"))
        .when(F.col("etag") == "", F.lit("empty"))
        .when(F.col("etag").rlike(r"^\s|\s\z"), F.lit("whitespace"))
    )
    return counted.select("etag", "copies", issue.alias("issue")).filter(F.col("issue").isNotNull())


def orphans(register: DataFrame, store_objects: DataFrame) -> DataFrame:
    """Registered eTags that no stored version carries, with their register row count."""
    stored = store_objects.select("etag").distinct()
    counted = register.groupBy("etag").agg(F.count(F.lit(1)).alias("copies"))
    return counted.join(stored, "etag", "left_anti")
