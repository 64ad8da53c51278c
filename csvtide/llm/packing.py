"""Packing documents into training sequences by vector bin packing.

An example uses up several things a sequence has little of: tokens, segments
and tokens that bear loss.  A sequence is filled step by step with the
waiting example whose needs point most in the direction of what the sequence
has left (the largest dot product of the two, each as shares of the limits).
When none fits whole, the best one is cut and its rest waits for another
sequence, so a sequence has room left only when its segments run out.

Each task packs its own documents, with at most ``WAITING`` examples, and as
many sequences' worth of tokens, waiting at a time.  Its last tokens fill no sequence; they are cut into sequences
whose lengths are powers of two, which need no padding.

A null text is an empty document: just the end id.  Repeated documents are
packed each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvtide.llm.tokenizing import piece_tokenizer

WAITING = 512
PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("prompt_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
PIECE_TYPE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, prompt_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Packer:
    """Fills sequences from a bounded pool of waiting examples."""

    def __init__(self, limits: Limits, waiting: int = WAITING):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting = waiting
        self.needs = np.zeros((0, 3))  # tokens, segments, loss-bearing tokens of each waiting example
        self.examples: list[tuple] = []

    def add(self, example: tuple, tokens: int, loss_from: int = 0) -> None:
        """Let an example wait; its tokens from place ``loss_from`` on bear loss."""
        self.examples.append((example, 0))
        self.needs = np.vstack([self.needs, [tokens, 1, max(0, tokens - loss_from)]])

    def full(self) -> bool:
        """Whether it is time to take a sequence: too many examples wait, or too many tokens."""
        tokens = self.needs[:, 0].sum()
        return tokens >= self.limits[0] * (1 if len(self.examples) > self.waiting else self.waiting)

    def take(self, most: int | None = None) -> list[tuple[tuple, int, int]]:
        """The pieces (example, start, length) of one sequence, of at most ``most`` tokens."""
        left, pieces = self.limits.copy(), []
        left[0] = most or left[0]
        while len(self.examples) and left.min() >= 1:
            fit = self.needs @ (left / self.limits**2)
            whole = (self.needs <= left).all(1)
            best = int(np.argmax(np.where(whole, fit, -1) if whole.any() else fit))
            example, start = self.examples[best]
            tokens, _, loss = self.needs[best]
            free = tokens - loss
            length = int(tokens if whole.any() else min(tokens, left[0], free + left[2]))
            borne = max(0, length - free)
            pieces.append((example, start, length))
            left -= [length, 1, borne]
            if length < tokens:
                self.examples[best] = (example, start + length)
                self.needs[best] = [tokens - length, 1, loss - borne]
            else:
                self.examples[best] = self.examples[-1]
                self.needs[best] = self.needs[-1]
                self.examples.pop()
                self.needs = self.needs[:-1]
        return pieces

    def rest(self) -> Iterator[list[tuple[tuple, int, int]]]:
        """Sequences of what still waits: full ones, then lengths that are powers of two."""
        while total := int(self.needs[:, 0].sum()):
            most = int(self.limits[0])
            yield self.take(most if total >= most else 1 << total.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and pack them; one row per piece.

    For instruction data, ``prompt`` names the column with the text that comes
    before the answer in ``text``: its tokens, the document's first
    ``prompt_tokens``, bear no loss.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's; ``ids`` are little-endian unsigned 32-bit integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        packer, sequence = Packer(limits), TaskContext.get().partitionId() << 33

        def rows(pieces: list[tuple[tuple, int, int]]) -> Iterator[dict]:
            offset = 0
            for (doc_id, ids, asked), start, length in pieces:
                yield {
                    "doc_id": doc_id, "start": start, "length": length, "doc_tokens": len(ids) // 4, "prompt_tokens": asked,
                    "sequence_id": sequence, "offset": offset, "ids": ids[4 * start : 4 * (start + length)],
                }
                offset += length

        ready: list[dict] = []
        for batch in batches:
            for doc_id, question, text in zip(*[batch[name].to_pylist() for name in ("doc_id", "question", "text")]):
                asked = encoder.encode(question)
                ids = asked + encoder.encode(text) + end
                packer.add((doc_id, ids, len(asked) // 4), len(ids) // 4, len(asked) // 4)
                while packer.full():
                    ready.extend(rows(packer.take()))
                    sequence += 1
                if len(ready) > 4096:
                    yield pa.RecordBatch.from_pylist(ready, PIECE)
                    ready = []
        for pieces in packer.rest():
            ready.extend(rows(pieces))
            sequence += 1
            if len(ready) > 4096:
                yield pa.RecordBatch.from_pylist(ready, PIECE)
                ready = []
        yield pa.RecordBatch.from_pylist(ready, PIECE)

    question = F.col(prompt) if prompt else F.lit(None)
    return docs.select("doc_id", question.cast("string").alias("question"), "text").mapInArrow(pack, PIECE_TYPE)
