"""Removal of long passages that repeat anywhere in a corpus.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also
starts anywhere else, in another document or the same one.  Sorting every
suffix of a large corpus would move many times its size between machines, so
only the suffixes that can matter are sorted:

1. Every string of ``LENGTH`` bytes has an anchor, the ``ANCHOR`` bytes in it
   with the smallest hash, so equal strings have equal anchors.  Neighbouring
   strings mostly share theirs and form a run; runs whose anchor occurs once
   in the corpus are done with.
2. Equal runs repeat as a whole.  What remains are runs with the same anchor
   in different surroundings, mostly at the ends of repeated passages.
3. One of each of these runs is sent to the task of its anchor, which sorts
   their suffixes by the difference-cover algorithm and compares neighbours.
   An anchor with more than ``GROUP`` different runs is spread over all tasks
   instead, and its strings are counted by their hashes.

Texts are taken as UTF-8; a null text has no bytes.  Repeated rows are copies
of each other, so all of their long passages go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvtide.llm.rows import row_key
from csvtide.llm.suffix_array import repeated_starts
from csvtide.session import cut_lineage

LENGTH = 200
ANCHOR = 64
GROUP = 4096
PIECE = 1 << 17  # starts looked at together; a place within a piece takes 18 bits
BLOCK = 1 << 18  # bytes whose suffixes are sorted together

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(PIECE + 4096, _BASE, np.uint64)])
_INVERSES = np.multiply.accumulate(np.r_[np.uint64(1), np.full(PIECE + 4096, pow(_BASE, -1, 2**64), np.uint64)])


class Hashes:
    """Hashes of any part of some bytes, from running sums."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_VALUES[text] * _POWERS[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * _INVERSES[start]
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    rows = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    rows.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def runs_of(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, end, anchor, whole) of the runs of starts that share an anchor; ``whole`` is a hash of all their bytes."""
    anchor = min(ANCHOR, length)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, PIECE):
        part = data[at : at + PIECE + length - 1]
        hashes = Hashes(part)
        places = np.arange(len(part) - anchor + 1)
        grams = hashes.of(places, places + anchor)
        # The place in the low bits settles ties the same way in equal strings.
        least = sliding_least(grams & ~np.uint64(2**18 - 1) | places.astype(np.uint64), length - anchor + 1)
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        start, end = np.r_[0, cuts], np.r_[cuts, len(least)]
        name = grams[least[start] & np.uint64(2**18 - 1)]
        yield at + start, at + end, name.view(np.int64), hashes.of(start, end + length - 1).view(np.int64)


RUN = "key bigint, start bigint, end bigint, anchor bigint, whole bigint"
PART = "anchor bigint, whole bigint, first bigint, last bigint, string bigint"


def compressed(text: str) -> Column:
    """A text column as compressed bytes: joins move every text to its marks, which costs most of the disk."""

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(3).compress
        return pd.Series([None if t is None else compress(t.encode()) for t in texts], dtype=object)

    return run(text)


def expanded(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (np.full(len(run[0]), key), *run)
                for key, text in zip(batch["key"].to_pylist(), batch["text"]) if text.is_valid
                for run in runs_of(text.as_buffer().to_pybytes(), length)
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], schema=_schema(RUN))

    return docs.select(row_key().alias("key"), "text").mapInArrow(find, RUN)


def sort_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the runs in ``contexts`` (anchor, whole, crowded, text).

    Rows without ``string`` give the starts, from ``first`` up to ``last``
    within a run, that repeat; the others give a hash for each start of runs
    whose anchor is crowded.
    """

    def flush(rows: list[dict]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(r["text"] for r in rows), np.uint8)
        ends = np.cumsum([len(r["text"]) for r in rows])
        begins = np.r_[0, ends[:-1]]
        starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(begins, ends)])
        found = repeated_starts(text, starts, length)
        first = found[np.r_[True, np.diff(found) > 1][: len(found)]]
        last = found[np.r_[np.diff(found) > 1, True][: len(found)]] + 1
        # A stretch of repeated starts never spans two runs: each run's last bytes start no string.
        own = np.searchsorted(ends, first, "right")
        names = [np.array([r[c] for r in rows], np.int64)[own] for c in ("anchor", "whole")]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*names, first - begins[own], last - begins[own])] + [pa.nulls(len(own), pa.int64())], schema=_schema(PART))

    def count(row: dict) -> pa.RecordBatch:
        starts = np.arange(len(row["text"]) - length + 1)
        strings = Hashes(np.frombuffer(row["text"], np.uint8)).of(starts, starts + length).view(np.int64)
        same = [np.full(len(starts), row[c]) for c in ("anchor", "whole")]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, starts, starts + 1, strings)], schema=_schema(PART))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["crowded"]:
                    yield count(row)
                    continue
                if size > BLOCK and row["anchor"] != rows[-1]["anchor"]:
                    yield flush(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["text"])
        if rows:
            yield flush(rows)

    spread = F.when(F.col("crowded"), F.col("whole")).otherwise(0)
    return contexts.repartition("anchor", spread).sortWithinPartitions("anchor").mapInArrow(compare, PART)


def find_contexts(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of one run each for ``places`` (key, runs array<struct<start, end, anchor, whole, crowded>>)."""
    schema = pa.schema([("anchor", pa.int64()), ("whole", pa.int64()), ("crowded", pa.bool_()), ("text", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch["text"], batch["runs"]):
                data = expanded(text.as_py())
                yield pa.RecordBatch.from_pylist(
                    [{**run, "text": data[run["start"] : run["end"] + length - 1]} for run in runs.as_py()], schema
                )

    texts = docs.select(row_key().alias("key"), compressed("text").alias("text")).join(places, "key").select("text", "runs")
    return texts.mapInArrow(cut, "anchor bigint, whole bigint, crowded boolean, text binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, spans array<struct<start, end>>): the starts of repeated strings in each document that has any."""
    runs = find_runs(docs, length)
    often = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    runs = cut_lineage(runs.join(often, "anchor", "left_semi"))
    names = ["anchor", "whole"]
    kinds = cut_lineage(runs.groupBy(names).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "end")).alias("place")))

    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    run = F.struct("place.start", "place.end", "anchor", "whole", (F.col("n") > GROUP).alias("crowded"))
    places = kinds.join(mixed, "anchor").groupBy("place.key").agg(F.collect_list(run).alias("runs"))
    parts = cut_lineage(sort_contexts(find_contexts(docs, places, length), length))
    counted = parts.where("string is not null")
    again = counted.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    stretches = parts.where("string is null").unionByName(counted.join(again, ["anchor", "string"], "left_semi")).select(*names, "first", "last")

    whole = kinds.where("copies > 1").select(*names, F.lit(0).cast("bigint").alias("first"), F.lit(None).cast("bigint").alias("last"))
    single = stretches.join(kinds.where("copies = 1").select(names), names, "left_semi")
    end = F.coalesce(F.col("start") + F.col("last"), F.col("end"))
    spans = runs.join(whole.unionAll(single), names).select("key", F.struct((F.col("start") + F.col("first")).alias("start"), end.alias("end")).alias("span"))
    return spans.groupBy("key").agg(F.collect_set("span").alias("spans"))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of each document; ``kept`` are the bytes left."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # so that few texts are expanded at a time
                rows = []
                part = batch.slice(at, 1000)
                for doc_id, text, spans in zip(part["doc_id"].to_pylist(), part["text"], part["spans"]):
                    data = expanded(text.as_py()) if text.is_valid else b""
                    kept, cuts = without_spans(data, spans.as_py() or [], length)
                    rest = b"".join(kept)
                    rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(rest), "n_spans": cuts, "kept": rest})
                yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.select("doc_id", row_key().alias("key"), compressed("text").alias("text"))
    found = texts.join(repeated_spans(docs, length), "key", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def without_spans(data: bytes, spans: list[dict], length: int) -> tuple[list[bytes], int]:
    """The parts of ``data`` outside the strings that start in ``spans``, and the number of cuts."""
    kept, at, cuts = [], 0, 0
    for start, end in sorted((s["start"], s["end"] + length - 1) for s in spans):
        if start > at or not cuts:
            kept.append(data[at:start])
            cuts += 1
        at = max(at, end)
    return [*kept, data[at:]], cuts


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without passages that repeat, and without documents of which only white space is left.

    Characters that a cut would leave in part are removed whole.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = [
            data and b"".join(without_spans(expanded(data), [] if found is None else found, length)[0]).decode(errors="ignore")
            for data, found in zip(texts, spans)
        ]
        return pd.Series(kept, dtype=object)

    spans = repeated_spans(docs, length).withColumnsRenamed({"key": "__key", "spans": "__spans"})
    texts = docs.withColumn("__key", row_key()).withColumn("text", compressed("text"))
    found = texts.join(spans, "__key", "left").withColumn("text", cut("text", "__spans"))
    return found.where(F.col("__spans").isNull() | F.col("text").rlike("[^ \\t-\\r]")).select(docs.columns)
