"""Whitened embeddings against numpy on all vectors at once."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from csvtide.llm import queries, whitening


def whole(vectors, count_copies=False):
    """Deviation, whitened components (without signs) and shares for each usable vector, by its rounded form."""
    usable = [tuple(math.floor(256 * c) for c in v) for v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(usable if count_copies else sorted(set(usable)))
    mean = fit.mean(0)
    values, basis = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, basis = values[::-1], basis[:, ::-1]
    return usable, {
        x: (sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(0))), np.abs((x - mean) @ basis[:, :4]) / np.sqrt(values[:4]), values[:4] / values.sum())
        for x in set(usable)}


def compare(found, vectors, count_copies=False):
    usable, known = whole(vectors, count_copies)
    found, got = found.orderBy("vec_id", "component").collect(), {}
    for row in found:
        got.setdefault(row["vec_id"], []).append(row)
    assert len(got) == len(usable) and {len(rows) for rows in got.values()} == {4}
    for (_, rows), x in zip(sorted(got.items()), usable):
        deviation, whitened, explained = known[x]
        assert {int(row["deviation"]) for row in rows} == {deviation}
        assert np.allclose([abs(row["whitened"]) for row in rows], whitened, atol=1e-6)
        assert np.allclose([row["explained"] for row in rows], explained)
    assert {row["n"] for row in found} == {len(usable) if count_copies else len(set(usable))} and found[0]["identity_error"] < 1e-8


def test_all_embeddings(spark, tables_dir):
    table = sorted(pq.read_table(f"{tables_dir}/embeddings.parquet").to_pylist(), key=lambda row: row["vec_id"])
    compare(queries.whitened_embeddings(spark, tables_dir), [row["embedding"] for row in table])


@pytest.mark.parametrize("count_copies", [False, True])
def test_frequent_and_odd_vectors(spark, count_copies):
    rng = np.random.default_rng(5)
    vectors = [[float(c) for c in v] for v in rng.normal(size=(60, 5))]
    vectors += [vectors[0]] * 40 + [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [0.5, 0.25, 0.0, 0.0, 0.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, part int")
    compare(whitening.whiten(table, count_copies=count_copies), vectors, count_copies)


def test_without_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).isEmpty()
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).isEmpty()
    # One direction of variance gives one component; a missing entry counts as zero.
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0]), (None, [3.0])], schema)).collect()
    assert [(row["component"], abs(row["whitened"])) for row in line] == [(1, 1.0), (1, 1.0)]
