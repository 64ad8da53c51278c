"""Token ids piece by piece equal those of whole texts; packing wastes little on short texts and knows prompts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from csvtide.llm import packing, tokenizing
from csvtide.llm.queries import tokenizer_file

# Capitals with several lower-case forms, combining marks, contractions, names of special tokens, and other scripts.
PARTS = [
    "İ", "ı", "ß", "ẞ", "Σ", "ς", "É", "é", "́", "K", "Å", "ǆ", "ﬁ", "µ", "ª", "don", "DON", "'s", "'LL", "'", "´", "<|endoftext|>", "<|ENDOFTEXT|>",
    "<|", "|>", ".", ",!", "…", "—", "«", "12", "٣", "²", " ", "  ", "\n", "\t", " ", " ", "‍", "\x00", "\x1c", "日本", "привет", "ПРИВЕТ", "שלום", "नमस्ते", "🙂", "ab", "Über",
]


@pytest.mark.parametrize("plain", [False, True])
def test_random_texts_equal_whole_encoding(plain, monkeypatch):
    monkeypatch.setattr(tokenizing, "KEPT_PIECES", 50)
    found, rng = tokenizing.PieceTokenizer(tokenizer_file(), plain), random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 7)))
        whole = found.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found.encode(text), "<u4").tolist() == whole, repr(text)


@pytest.mark.parametrize("words", [0, 1, 4, 9, 19])
def test_short_texts_leave_little_padding(spark, words):
    docs = spark.range(0, 6000, numPartitions=2).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the "), words).alias("text"))
    lengths = packing.pack_documents(docs, tokenizer_file(), 1).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    room = sum(row.n if row.n & (row.n - 1) == 0 else 2048 for row in lengths)
    assert sum(row.n for row in lengths) == 6000 * (words + 1) >= 0.99 * room


def test_prompts_bear_no_loss(spark):
    table = [(i, "what is this " * (i % 7), "an answer " * (1 + i % 40)) for i in range(400)] + [(400, None, None)]
    docs = spark.createDataFrame(table, "doc_id bigint, question string, text string").coalesce(1)
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=100)
    pieces = packing.pack_documents(docs, tokenizer_file(), 1, limits, prompt="question").collect()
    assert {(p.doc_id, p.prompt_tokens, p.doc_tokens) for p in pieces} == {(i, 3 * (i % 7), 3 * (i % 7) + 2 * (1 + i % 40) + 1) for i in range(400)} | {(400, 0, 1)}
    held = {}
    for p in pieces:
        held.setdefault(p.sequence_id, []).append(max(0, p.start + p.length - max(p.start, p.prompt_tokens)))
    assert all(sum(loss) <= 100 and len(loss) <= 8 for loss in held.values())
