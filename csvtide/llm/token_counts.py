"""Document lengths from flat token files that have no index.

A flat file is a run of token ids in which an end id closes each document.
It arrives as blocks (file, block, ids) that were cut without regard to
documents.  Each block is searched for end ids at once; a running sum over
one small row per block then gives every block its place in the file and
the place where the document it begins in was opened.

Ids after a file's last end id form an unclosed document, reported with
``closed`` false.  Null or empty blocks hold no ids.  A block stored twice
counts once, by its first copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from csvtide.session import cut_lineage

SUMMARY = pa.schema([("file", pa.int64()), ("block", pa.int64()), ("length", pa.int64()), ("ends", pa.list_(pa.int64()))])


def document_lengths(blocks: DataFrame, end_id: int, id_bytes: int = 4) -> DataFrame:
    """(file, document, start, n_tokens, closed) of each document, numbered from 0 in each file.

    ``ids`` hold little-endian unsigned integers of ``id_bytes`` bytes, 2 or
    4; ``n_tokens`` counts the end id.
    """

    def find_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file, block, data in zip(*(batch[name].to_pylist() for name in ("file", "block", "ids"))):
                ids = np.frombuffer(data or b"", f"<u{id_bytes}")
                rows.append({"file": file, "block": block, "length": len(ids), "ends": (np.flatnonzero(ids == end_id) + 1).tolist()})
            yield pa.RecordBatch.from_pylist(rows, SUMMARY)

    found = blocks.select("file", "block", "ids").mapInArrow(find_ends, "file bigint, block bigint, length bigint, ends array<bigint>")
    found = cut_lineage(found.dropDuplicates(["file", "block"]))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = found.select("file", "block", "length", F.size("ends").alias("n_ends"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    placed = rows.withColumn("at", F.coalesce(F.sum("length").over(before), F.lit(0)))
    last_end = F.col("at") + F.col("last")
    opened = placed.select(
        F.col("file").alias("in_file"), F.col("block").alias("in_block"), "at",
        F.coalesce(F.max(last_end).over(before), F.lit(0)).alias("open"),
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("document"),
    )
    # The end positions themselves stay out of the running sums, which one task makes for each file.
    joined = found.join(opened, F.col("file").eqNullSafe(F.col("in_file")) & F.col("block").eqNullSafe(F.col("in_block")))
    ends = joined.select("file", "document", "open", F.transform("ends", lambda e: F.col("at") + e).alias("ends"))
    closed = ends.select("file", "document", "open", "ends", F.posexplode("ends").alias("i", "end")).select(
        "file",
        (F.col("document") + F.col("i")).alias("document"),
        F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1)).alias("start"),
        "end",
        F.lit(True).alias("closed"),
    )
    totals = placed.groupBy("file").agg(
        F.sum("n_ends").alias("document"), F.coalesce(F.max(last_end), F.lit(0)).alias("start"), F.sum("length").alias("end")
    )
    unclosed = totals.where("end > start").select("file", "document", "start", "end", F.lit(False).alias("closed"))
    return closed.unionAll(unclosed).select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
