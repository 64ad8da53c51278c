"""Token files: documents as bit-packed token ids that can be read from any place.

A token file is a Parquet folder with one row per block:

``shard, block``   place of the block; shards and blocks ascend in document order
``first``          ids of the shard before this block
``packed``         the block's ids, each in ``width`` bits, lowest bit first
``width``          bits an id needs in the tokenizer's vocabulary
``doc_ids``        the documents in the block
``offsets``        their first ids within the block, and the block's length

A block ends with the document that fills it, so a document is read from one
row, and any id by seeking to its bit.  Parquet's writer keeps files whole
when a task is lost or runs twice.

A null text is an empty document of just the end id.  Documents are in
ascending order of id, those without one first, and repeated ids in the order
of a hash of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from csvtide.llm.tokenizing import piece_tokenizer

BLOCK_IDS = 1 << 16
BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("width", pa.int32()), ("packed", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
])
DOCUMENT = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
BLOCK_TYPE = "shard int, block int, first bigint, width int, packed binary, doc_ids array<bigint>, offsets array<bigint>"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids as ``width`` bits each, lowest bit first, without gaps."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, : width // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids from place ``start`` up to ``end``; only their own bytes are read."""
    first = start * width // 8
    part = np.frombuffer(packed, np.uint8)[first : -(-end * width // 8)]
    if width % 8 == 0:
        out = np.zeros((end - start, 4), np.uint8)
        out[:, : width // 8] = part.reshape(-1, width // 8)
        return out.view("<u4").ravel()
    bits = np.unpackbits(part, bitorder="little")[start * width - 8 * first :][: (end - start) * width]
    out = np.zeros((end - start, 32), np.uint8)
    out[:, :width] = bits.reshape(-1, width)
    return np.packbits(out, axis=1, bitorder="little").view("<u4").ravel()


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Tokenize ``docs`` (doc_id, text), add ``end_id`` to each and write them to ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokenizer(tokenizer)
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        end = np.array([end_id], "<u4").tobytes()
        row = {"shard": TaskContext.get().partitionId(), "block": 0, "first": 0, "width": width}
        doc_ids, parts, offsets = [], [], [0]

        def finished() -> pa.RecordBatch:
            packed = pack_bits(np.frombuffer(b"".join(parts), "<u4"), width)
            return pa.RecordBatch.from_pylist([row | {"packed": packed, "doc_ids": doc_ids, "offsets": offsets}], BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text) + end)
                offsets.append(offsets[-1] + len(parts[-1]) // 4)
                if offsets[-1] >= block_ids:
                    yield finished()
                    row |= {"block": row["block"] + 1, "first": row["first"] + offsets[-1]}
                    doc_ids, parts, offsets = [], [], [0]
        if doc_ids:
            yield finished()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, BLOCK_TYPE).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a token file.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_TYPE).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, first, width, packed, doc_ids, offsets = (batch[name][i].as_py() for name in columns)
                ids = unpack_bits(packed, width, 0, offsets[-1]).tobytes()
                yield pa.RecordBatch.from_pylist([
                    {"shard": shard, "doc_id": doc_id, "start": first + a, "n_tokens": b - a, "ids": ids[4 * a : 4 * b]}
                    for doc_id, a, b in zip(doc_ids, offsets, offsets[1:])
                ], DOCUMENT)

    columns = ["shard", "first", "width", "packed", "doc_ids", "offsets"]
    found = blocks.select(columns).mapInArrow(documents, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    # One row per shard: as many as the writing job had tasks.
    shards = blocks.groupBy("shard").agg(F.max(F.col("first") + F.element_at("offsets", -1)).alias("length"))
    before = F.coalesce(F.sum("length").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = F.broadcast(shards.select("shard", before.alias("before")))
    return found.join(bases, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")

