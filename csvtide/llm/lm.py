"""Text scoring with a log-bilinear neural language model.

The model predicts a word's class from the words before it and the word from
its class.  The most frequent words are classes of their own, ``OWN_CLASSES``
times the 0.15th power of the number of distinct words, so that a larger corpus
gives a larger model; all other words share ``ENDINGS`` classes by their last
three bytes, so words never seen in training have a class too.  Each preceding
word's class gives a vector, its products with the vectors of all classes plus
their biases give scores, and a softmax over them probabilities; those that the
``WEIGHTS`` nearest words give are averaged with these weights.  The vectors are
trained in numpy by noise-contrastive estimation.  As there are few classes, the
estimate uses the counts of all pairs of classes in the corpus, and the expected
noise in place of drawn samples.

Word counts and class pairs are counted over the whole training corpus by
Spark.  Each task holds the ``HEAD`` most frequent words with their counts;
rarer words of the scored texts meet their counts in a join.

Words are separated by ASCII white space, with A-Z lower-cased; an end token
closes every text.  A null text has just the end token.  Repeated documents
each get their own score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvtide.session import cut_lineage

END = b" "  # no word holds a space
HEAD = 200_000
OWN_CLASSES = 70
WEIGHTS = (0.6, 0.4)  # of the word before, and of the one before that
ENDINGS = 256
SIZE = 32
NOISE = 10
STEPS = 300
KEPT_COUNTS = 500_000

COUNT = pa.schema([("word", pa.binary()), ("n", pa.int64())])
PAIR = pa.schema([("apart", pa.int32()), ("before", pa.int32()), ("after", pa.int32()), ("n", pa.int64())])
PART = pa.schema([
    ("row", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
    ("known", pa.int64()), ("counts", pa.float64()), ("model", pa.float64()),
])
PART_TYPE = "row bigint, word binary, n bigint, doc_id bigint, n_tokens bigint, known bigint, counts double, model double"


def words_of(text: str | None) -> list[bytes]:
    return [*text.encode().lower().split(), END] if text else [END]


@dataclass
class Vocabulary:
    """The most frequent words, their counts, and what the whole corpus adds up to."""

    words: list[bytes]
    counts: np.ndarray
    own: int  # words that are classes of their own
    tokens: int
    distinct: int
    class_totals: np.ndarray  # of each class: tokens + (distinct words + 1) / 2
    places: dict[bytes, int] = field(init=False, repr=False)
    classes: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.places = {w: i for i, w in enumerate(self.words)}
        self.classes = np.array([i if i < self.own else self.ending_class(w) for i, w in enumerate(self.words)], np.int32)

    def ending_class(self, word: bytes) -> int:
        return self.own + zlib.crc32(word[-3:]) % ENDINGS

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the vocabulary (-1: not there) and classes of the words."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int32, len(words))
        classes = self.classes[places] if self.words else np.zeros(len(words), np.int32)
        for i in np.flatnonzero(places < 0).tolist():
            classes[i] = self.ending_class(words[i])
        return places, classes


def before(classes: np.ndarray, apart: int) -> np.ndarray:
    """The class so many places before each of a text's; a text, which closes with an end token, also begins after such."""
    return np.concatenate([np.full(apart, classes[-1]), classes])[: len(classes)]


@dataclass(frozen=True)
class LogBilinearModel:
    vocabulary: Vocabulary
    weights: tuple[float, ...]
    vectors: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # context, target and bias by distance, from 1

    def probabilities(self) -> list[np.ndarray]:
        """By distance, the weighted probability of each class (column) after each class (row)."""
        found = []
        for weight, (context, target, bias) in zip(self.weights, self.vectors):
            scores = context @ target.T + bias
            odds = np.exp(scores - scores.max(1, keepdims=True))
            found.append((weight * odds / odds.sum(1, keepdims=True)).astype(np.float32))
        return found


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(sums), pa.binary()), pa.array(list(sums.values()), pa.int64())], schema=COUNT)
        for batch in batches:
            for text in batch["text"]:
                sums.update(words_of(text.as_py()))
                if len(sums) > KEPT_COUNTS:
                    yield flush()
                    sums.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def class_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """By distance, how often each class follows each other one in all texts."""
    shared, classes, distances = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.own + ENDINGS, len(WEIGHTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((distances, classes * classes), np.int64)
        for batch in batches:
            found = [shared.value.look_up(words_of(text.as_py()))[1] for text in batch["text"]]
            for apart in range(distances if found else 0):
                codes = np.concatenate([before(after, apart + 1) * classes + after for after in found])
                sums[apart] += np.bincount(codes, minlength=classes * classes)
        for apart, counts in enumerate(sums):
            seen = np.flatnonzero(counts)
            columns = [np.full(len(seen), apart), seen // classes, seen % classes]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int32()) for c in columns], pa.array(counts[seen])], schema=PAIR)

    pairs = docs.select("text").mapInArrow(count, "apart int, before int, after int, n bigint")
    found = pairs.groupBy("apart", "before", "after").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((distances, classes, classes))
    out[tuple(found[name].to_numpy() for name in ("apart", "before", "after"))] = found["n"].to_numpy()
    return out


def train(pairs: np.ndarray, size: int = SIZE, steps: int = STEPS, noise: int = NOISE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context vectors, target vectors and biases by noise-contrastive estimation, with Adam steps."""
    draw = np.random.default_rng(0)
    total = max(pairs.sum(), 1)
    share = (pairs.sum(0) + 0.5) / (total + 0.5 * len(pairs))
    true, false = pairs / total, noise * np.outer(pairs.sum(1) / total, share)
    values = [draw.normal(0, 0.1, (len(pairs), size)), draw.normal(0, 0.1, (len(pairs), size)), np.log(share)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        context, target, bias = values
        odds = np.clip(context @ target.T + bias - np.log(noise * share), -30, 30)
        from_data = 1 / (1 + np.exp(-odds))
        slope = true * (1 - from_data) - false * from_data
        for value, m, v, g in zip(values, first, second, (slope @ target, slope.T @ context, slope.sum(0))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value += 0.03 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return tuple(values)


def frequent_words(counts: DataFrame) -> pa.Table:
    """The ``HEAD`` most frequent words at most, those of equal count all or none, with the most frequent first."""
    words_by_count = sorted(counts.groupBy("n").count().collect(), reverse=True)  # as many rows as there are different counts
    reached = np.cumsum([row["count"] for row in words_by_count])
    least = max((row["n"] for row, total in zip(words_by_count, reached) if total > HEAD), default=0)
    return counts.where(F.col("n") > least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def fit(docs: DataFrame) -> tuple[LogBilinearModel, DataFrame]:
    """The model of all texts in ``docs``, and the table of their word counts."""
    counts = cut_lineage(word_counts(docs))
    head = frequent_words(counts)
    words, n = head["word"].to_pylist(), head["n"].to_numpy()
    ending = F.crc32(F.expr("substring(word, -3, 3)")) % ENDINGS
    sums = counts.groupBy(ending.alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    tokens, distinct = sum(r.n for r in sums), sum(r.words for r in sums)
    own = min(int(OWN_CLASSES * distinct**0.15), len(words))
    vocabulary = Vocabulary(words, n, own, tokens, distinct, np.full(own + ENDINGS, 0.5))
    totals = vocabulary.class_totals
    for r in sums:
        totals[own + r["class"]] += r.n + 0.5 * r.words
    for i, word in enumerate(words[:own]):
        totals[vocabulary.ending_class(word)] -= n[i] + 0.5
        totals[i] = n[i] + 0.5
    return LogBilinearModel(vocabulary, WEIGHTS, [train(pairs) for pairs in class_pairs(docs, vocabulary)]), counts


def score(docs: DataFrame, model: LogBilinearModel, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each document.

    ``score`` is the model's log10 probability of the text; ``base_score``
    that of its words alone, by their smoothed counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, following = shared.value.vocabulary, shared.value.probabilities()
        logs, totals = np.log10(vocabulary.counts + 0.5), np.log10(vocabulary.class_totals)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = words_of(text.as_py())
                places, classes = vocabulary.look_up(words)
                known = places[places >= 0]
                likely = sum(table[before(classes, apart), classes] for apart, table in enumerate(following, start=1))
                rows.append({
                    # A word of its own gives the document's row a place of its own in the join.
                    "row": row, "word": END + str(row).encode(), "n": 0, "doc_id": doc_id, "n_tokens": len(words), "known": len(known),
                    "counts": float(logs[known].sum()), "model": float((np.log10(likely, dtype=float) - totals[classes]).sum()),
                })
                rare = Counter(words[i] for i in np.flatnonzero(places < 0).tolist())
                rows.extend({"row": row, "word": w, "n": n} for w, n in rare.items())
                row += 1
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_pylist(rows, PART)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, PART)

    parts = docs.select("doc_id", "text").mapInArrow(scan, PART_TYPE)
    found = parts.join(counts.withColumnRenamed("n", "seen"), "word", "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    sums = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (total("known") + total(F.when(F.col("seen").isNotNull(), F.col("n")))).alias("n_known"),
        (total("counts") + total(F.col("n") * F.log10(F.coalesce("seen", F.lit(0)) + 0.5))).alias("counts"),
        F.max("model").alias("model"),
    )
    vocabulary = model.vocabulary
    spread = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return sums.select(
        "doc_id", "n_tokens", "n_known",
        (F.col("counts") - F.col("n_tokens") * spread).alias("base_score"), (F.col("counts") + F.col("model")).alias("score"),
    )
