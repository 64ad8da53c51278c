"""The language model's scores against a computation word by word, and its growth."""

import math

import numpy as np

from csvtide.llm import lm


def made(seed, texts, words):
    rng = np.random.default_rng(seed)
    return [(i, " ".join(f"w{int(n)}" for n in rng.zipf(1.3, rng.integers(0, 60)) % words)) for i in range(texts)]


def test_scores_word_by_word(spark, docs_of):
    train, rows = made(1, 300, 900), [*made(2, 30, 1500), (100, None), (101, "w1"), (102, "never seen WORDS w1")]
    model, counts = lm.fit(docs_of(*train))
    seen = {bytes(r["word"]): r["n"] for r in counts.collect()}
    vocabulary, softmax = model.vocabulary, []
    for context, target, bias in model.vectors:
        odds = np.exp(context @ target.T + bias)
        softmax.append(odds / odds.sum(1, keepdims=True))
    class_of = {word: i for i, word in enumerate(vocabulary.words[: vocabulary.own])}
    sizes = {}  # of each class: the smoothed counts of its words, and half a count for an unseen one
    for word, n in seen.items():
        group = class_of.get(word, vocabulary.ending_class(word))
        sizes[group] = sizes.get(group, 0 if word in class_of else 0.5) + n + 0.5
    for row in lm.score(docs_of(*rows), model, counts).collect():
        words = lm.words_of(dict(rows)[row["doc_id"]])
        classes = [class_of.get(w, vocabulary.ending_class(w)) for w in words]
        padded, total = [classes[-1]] * len(model.weights) + classes, 0
        for i, (word, group) in enumerate(zip(words, classes)):
            likely = sum(weight * table[padded[i + len(model.weights) - apart], group] for apart, (weight, table) in enumerate(zip(model.weights, softmax), start=1))
            total += math.log10(likely * (seen.get(word, 0) + 0.5) / sizes.get(group, 0.5))
        assert abs(total - row["score"]) < 1e-3 * len(words)


def test_a_larger_corpus_gives_a_larger_model(docs_of):
    sizes = [len(lm.fit(docs_of(*made(3, texts, words)))[0].vectors[0][0]) for texts, words in ((50, 200), (2000, 60_000))]
    assert sizes[0] < sizes[1]


def test_most_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 3)
    counts = spark.createDataFrame([(b"a", 5), (b"b", 2), (b"c", 2), (b"d", 9), (b"e", 2)], "word binary, n bigint")
    assert lm.frequent_words(counts)["word"].to_pylist() == [b"d", b"a"]
    assert lm.frequent_words(counts.where("n > 2"))["word"].to_pylist() == [b"d", b"a"]
