"""Publish data that arrives as folders of Parquet files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvtide.functions import typerules as tr
from csvtide.operators import publish as pub
from csvtide.session import run_tag


def publish_parquet_folders(spark: SparkSession, catalog: pub.Catalog, folders: dict[str, str],
                            namespace: str = "mounted") -> DataFrame:
    """Publish each folder (by table name) as one table and return a profile of every published column.

    A folder is mounted as a table over its own files, so nothing is copied
    before the columns are converted to publishable types.  The mount is
    dropped after the write, also when it fails; the files stay.
    """
    profiles = []
    for name, folder in folders.items():
        mount = f"`csvtide_mount_{run_tag()}`"
        spark.sql(f"CREATE TABLE {mount} USING parquet LOCATION '{folder}'")
        target = f"{namespace}.{name}"
        try:
            pub.create_table(spark, catalog, tr.conformed(spark.table(mount)), target, f"{namespace}/{name}", run_tag())
        finally:
            spark.sql(f"DROP TABLE {mount}")
        profiles.append(column_profile(spark.table(catalog.identifier(target))).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, non-null and distinct values and, for text, the least and greatest value.

    Each value is counted under its column first, so a frequent value is
    combined where it is read.
    """
    def text(field):
        column = F.col(f"`{field.name}`")
        return (column + F.lit(0.0) if field.dataType.typeName() == "double" else column).cast("string")  # -0.0 equals 0.0

    fields = table.schema.fields
    values = table.select(F.posexplode(F.array(*[text(f) for f in fields])).alias("at", "value"))
    counted = values.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("at").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.count("value").alias("distinct_values"), F.min("value").alias("least"), F.max("value").alias("greatest"))
    schema = table.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)], "at int, column_name string, published_type string")
    zero, is_text = F.lit(0).cast("bigint"), F.col("published_type") == "string"
    return schema.join(found, "at", "left").select(
        (F.col("at") + 1).alias("position"), "column_name", "published_type",
        *[F.coalesce(name, zero).alias(name) for name in ["row_count", "non_null", "distinct_values"]],
        F.when(is_text, F.col("least")).alias("min_value"), F.when(is_text, F.col("greatest")).alias("max_value"))
