"""Benchmark decontamination: find and remove test passages in training text.

The test items' word n-grams form a hash set that every task holds.  A task
walks over each document's words, looks up only those windows whose words
all occur in the benchmark, and a window counts as a hit when the set holds
the very same words (the set compares the words, not only their hashes).

Words are runs of digits, ASCII letters (lower-cased) and non-ASCII
characters.  An item shorter than the window length is one window; an item
without words is ignored, and so is an item id that is null.  A null or
empty document has no words and no hits.  Repeated documents each get their
own result, and other columns pass through unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvtide.session import cut_lineage

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
BLOCK_BYTES = 32 << 20
HITS = "__benchmark_hits"
HITS_TYPE = "n_words: bigint, first_word: array<int>, end_word: array<int>, items: array<string>, rest: string"


class WindowSet:
    """The windows of some test items, each with the ids of its items."""

    def __init__(self, window: int):
        self.window = window
        self.words: set[bytes] = set()
        self.items: dict[bytes, set[str | None]] = {}
        self.lengths: set[int] = set()

    def add(self, item_id: str | None, text: str | None) -> None:
        words = normal_words(text)
        if not words:
            return
        length = min(self.window, len(words))
        self.lengths.add(length)
        self.words.update(words)
        for i in range(len(words) - length + 1):
            self.items.setdefault(b" ".join(words[i : i + length]), set()).add(item_id)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows of the set, and the items they come from."""
        strange = np.zeros(len(words) + 1, np.int64)
        np.cumsum(~np.fromiter(map(self.words.__contains__, words), bool, len(words)), out=strange[1:])
        ranges, found = [], set()
        for length in self.lengths:
            for i in np.flatnonzero(strange[length:] == strange[:-length]).tolist() if length <= len(words) else ():
                if items := self.items.get(b" ".join(words[i : i + length])):
                    ranges.append((i, i + length))
                    found |= items
        return ranges, found - {None}


def normal_words(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if text else []


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def window_sets(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[WindowSet]:
    """Window sets of at most ``block_bytes`` of item text each (one longer item makes its own)."""
    block, size = WindowSet(window), 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        length = len(row.text or "")
        if size and size + length > block_bytes:
            yield block
            block, size = WindowSet(window), 0
        block.add(row.item_id, row.text)
        size += length
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, cut: bool = False) -> DataFrame:
    """Add a struct column named by ``HITS`` to ``docs``: word count, covered word ranges and item ids.

    With ``cut``, its field ``rest`` is the text without those ranges.

    A benchmark larger than ``block_bytes`` is applied block after block,
    so what a task holds stays bounded however large the benchmark is.
    """
    spark = docs.sparkSession
    found = docs.withColumn(HITS, F.lit(None).cast(f"struct<{HITS_TYPE}>"))
    for number, block in enumerate(window_sets(benchmark, window, block_bytes)):
        shared = spark.sparkContext.broadcast(block)

        @F.pandas_udf(HITS_TYPE)
        def scan(texts: pd.Series, first: pd.Series, end: pd.Series, items: pd.Series) -> pd.DataFrame:
            rows = []
            for text, *before in zip(texts, first, end, items):
                words = normal_words(text)
                ranges, ids = shared.value.scan(words)
                if before[0] is not None:
                    ranges += zip(before[0], before[1])
                    ids |= set(before[2])
                ranges = merge_ranges(ranges)
                rest = without_ranges(text, ranges) if cut else None
                rows.append((len(words), [a for a, _ in ranges], [b for _, b in ranges], sorted(ids), rest))
            return pd.DataFrame(rows, columns=["n_words", "first_word", "end_word", "items", "rest"])

        if number:
            found = cut_lineage(found)
        found = found.withColumn(HITS, scan("text", f"{HITS}.first_word", f"{HITS}.end_word", f"{HITS}.items"))
    return found


def without_ranges(text: str | None, ranges: list[tuple[int, int]]) -> str | None:
    """The text without the words in the given ranges; a space stands for each cut."""
    if not text or not ranges:
        return text
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data.lower())]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(data[at : words[start][0]])
        at = words[end - 1][1]
    return b" ".join([*kept, data[at:]]).decode()


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages, or without the documents that hold any."""
    found = find_benchmark_text(docs, benchmark, window, cut=not whole_documents)
    if whole_documents:
        return found.where(F.size(f"{HITS}.items") + F.size(f"{HITS}.first_word") == 0).select(docs.columns)
    return found.withColumn("text", F.col(f"{HITS}.rest")).select(docs.columns)
