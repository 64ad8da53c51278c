"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter trigrams, weighted by log count and inverse
document frequency and scaled to length one.  Each language is described by
the centres of a few clusters of such vectors, and a text gets the language
of the centre with the largest cosine.  A text that is close to no centre is
rejected as ``und``; so is one without letters, whose vector is empty.

Trigrams are taken over the text's UTF-8 bytes in lower case, with everything
in ASCII that is no letter read as white space, and counted in ``DIMENSIONS``
slots.  The centres are fitted on at most ``PER_LANGUAGE`` texts of each
language, drawn at random with a fixed seed; null languages and texts are left
out.  With nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 4096
PER_LANGUAGE = 300
CLUSTERS = 3
UNKNOWN = "und"
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed letter trigrams; all zero for a text without letters."""
    if not text or not any(map(str.isalpha, text)):
        return np.zeros(DIMENSIONS, np.float32)
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    codes = codes[data[1:-1] != 32]
    slots = codes * np.uint32(2654435761) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    return np.bincount(slots, minlength=DIMENSIONS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the slots, and the centres with their languages."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]

    def predict(self, texts: list[str | None], least: float) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        names, scores = [], []
        for at in range(0, len(texts), 256):
            counts = np.array([trigram_counts(t) for t in texts[at : at + 256]])
            cosines = unit(np.log1p(counts) * self.weights) @ self.centres.T
            best, score = cosines.argmax(1), np.clip(cosines.max(1), 0, 1)
            names += [self.languages[b] if s > least else UNKNOWN for b, s in zip(best, score)]
            scores.append(score)
        return names, np.concatenate(scores) if scores else np.zeros(0)


def cluster_centres(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centres of unit vectors by k-means on the cosine, begun from vectors far from one another."""
    centres = rows[:1]
    while len(centres) < min(clusters, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = unit(np.array([rows[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)]))
    return centres


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from labelled texts (text, lang)."""
    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    # Tasks pass on about twice what is needed, however many texts there are.
    fractions = {r.lang: min(1.0, (2 * per_language + 50) / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), F.length("text")))
    sample = labelled.sampleBy("lang", fractions, seed=0).withColumn("rank", rank).where(F.col("rank") <= per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [trigram_counts(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(counts, pa.binary())], ["lang", "counts"])

    rows = sample.select("lang", "text").mapInArrow(count, "lang string, counts binary").collect()
    counts = np.array([np.frombuffer(r.counts, np.float32) for r in rows]).reshape(-1, DIMENSIONS)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = unit(np.log1p(counts) * weights)
    centres, languages = [np.zeros((0, DIMENSIONS), np.float32)], []
    for language in sorted({r.lang for r in rows}):
        own = vectors[[r.lang == language for r in rows]]
        own = own[own.any(1)]
        if len(own):
            centres.append(cluster_centres(own, clusters))
            languages += [language] * len(centres[-1])
    return LanguageModel(weights, np.vstack(centres).astype(np.float32), languages)


def identify(model: LanguageModel, text: str | Column, spark, least: float = 0.0) -> Column:
    """Struct column (lang, score): the nearest language, or ``und`` where the cosine is at most ``least``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang: string, score: double")
    def run(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist(), least)
        return pd.DataFrame({"lang": names, "score": scores.astype(float)})

    return run(text)
