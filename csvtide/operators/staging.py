"""Typed Parquet copies of CSV files, one folder each.

A folder costs Spark's own writer a few files, each moved into place by the
driver, which bounds how many small files can be staged.  Here the task that
has parsed a file writes its copy, so any number of files and of schemas takes
one job and the driver handles none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvtide.functions import csvtext as ct
from csvtide.functions import typerules as tr
from csvtide.operators.frames import materialize


def typed_arrays() -> Column:
    """The columns of a parsed file, each as its name, its type and its values in the field named after that type."""

    def values(type_name: str, i: Column) -> Column:
        return F.transform("rows", lambda r: tr.typed_value(type_name, ct.unquote(F.get(r, i))))

    return F.transform("columns", lambda c, i: F.struct(
        c["final_name"].alias("name"), c["data_type"].alias("type"),
        *[F.when(c["data_type"] == t, values(t, i)).alias(t) for t in tr.TYPE_ORDER]))


def write_copies(typed: DataFrame, root: str, row_group: int) -> DataFrame:
    """Write a Snappy Parquet copy of every readable file to its ``folder`` below ``root``, a URI.

    ``typed`` has ``version_id``, ``folder``, ``malformed_reason``, ``rows``
    and ``columns``.  Returns ``version_id, folder, row_count``, without a count
    for files that cannot be read.  A copy gets its final name when it is
    complete, and a repeated task writes the same names again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        files, base = FileSystem.from_uri(root)
        for batch in batches:
            for folder, columns in zip(batch["folder"].to_pylist(), batch["data"]):
                number += 1
                if not columns.is_valid:
                    continue
                found = columns.values
                names, types = found.field("name").to_pylist(), found.field("type").to_pylist()
                table = pa.table([found.field(t)[i].values for i, t in enumerate(types)], names=names)
                path = f"{base}/{folder}"
                files.create_dir(path)
                name = f"part-{task:05d}-{number}.parquet"
                pq.write_table(table, f"{path}/_{name}", filesystem=files, compression="snappy", row_group_size=row_group)
                files.move(f"{path}/_{name}", f"{path}/{name}")
            yield batch.select(["version_id", "folder", "row_count"])

    ok = F.col("malformed_reason").isNull()
    parsed = materialize(typed, data=F.when(ok, typed_arrays())).select(
        "version_id", "folder", F.when(ok, F.size("rows")).cast("bigint").alias("row_count"), "data")
    return parsed.mapInArrow(write, "version_id string, folder string, row_count bigint")
