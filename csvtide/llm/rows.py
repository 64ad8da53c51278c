"""Reading tables of documents, and a key for rows whose ids may be missing or repeated."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import csvtide
from csvtide.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as its files are split, for jobs whose tasks may run this package's Python functions."""
    find_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver program found it, unless they were told otherwise.

    Workers serve one task after another and share the machine's memory with
    Spark, so they also give back what a task has freed.
    """
    environment = spark.sparkContext.environment
    environment.setdefault("PYTHONPATH", str(Path(csvtide.__file__).parents[1]))
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    environment.setdefault("MALLOC_TRIM_THRESHOLD_", str(1 << 20))
    environment.setdefault("MALLOC_MMAP_THRESHOLD_", str(1 << 18))


def row_key() -> Column:
    """A hash of a row's id and text.  Only rows that agree in both share it."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.length("text"), "text")
