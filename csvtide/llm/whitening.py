"""Whitening of embeddings: rotated and scaled so that their leading components are uncorrelated with variance one.

Vectors are rounded down to multiples of 1/``SCALE`` and kept as whole
numbers, so equal ones can be found.  Each distinct vector is fitted and
whitened once, with the number of its copies or just one as its weight, and
joined back to the rows that hold it.

Rows whose vector is null or holds a null, infinite or undefined entry are left
out.  Where lengths differ, missing entries count as zero.  Components without
variance give no rows; a table of equal vectors has none.  Repeated ids are rows
each.

The driver holds one matrix of (vector length)² numbers and never a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvtide.llm.rows import find_package
from csvtide.session import new_work_dir

SCALE = 256
SPREAD = 1000  # parts that rows are dealt in when one vector has them all


def whiten(vectors: DataFrame, column: str = "embedding", row_id: str = "vec_id", components: int = 4, count_copies: bool = False) -> DataFrame:
    """One row per usable row of ``vectors`` and component, the first being that of the largest variance.

    ``n`` is the total weight of the fit and ``deviation`` the squared distance
    of n times the rounded vector from the weighted sum of all.  ``explained`` is
    the component's share of the variance.  ``identity_error`` tells how far the
    covariance of the whitened vectors is from the identity, at most.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    find_package(spark)
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rounded = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE))
    rows = vectors.where(F.col(column).isNotNull() & usable).select(F.col(row_id).alias("id"), rounded.alias("x"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    total, n = distinct.agg(F.sum("copies"), F.sum("weight")).first()
    sums = _sums(distinct, "x")
    covariance = _covariance(distinct, "x", sums / (n or 1))
    values, basis = np.linalg.eigh(covariance)
    found = [i for i in np.argsort(-values)[:components] if values[i] > values.max(initial=0) * len(values) * np.finfo(float).eps]
    scaled, shares = basis[:, found] / np.sqrt(values[found]), values[found] / max(np.trace(covariance), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], len(sums), np.int64)
            apart = n * x - sums
            exact = apart if np.abs(apart).max(initial=0) < 2**31 / max(len(sums), 1) ** 0.5 else apart.astype(object)
            deviation = pa.array([Decimal(int(d)) for d in (exact * exact).sum(1)], pa.decimal128(38, 0))
            whitened = pa.array(list((x - sums / n) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["copies"], batch["weight"], deviation, whitened], ["x", "copies", "weight", "deviation", "whitened"])

    distinct.mapInArrow(project, "x array<bigint>, copies bigint, weight bigint, deviation decimal(38,0), whitened array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    after = _covariance(whitened, "whitened", _sums(whitened, "whitened") / (n or 1))
    error = float(np.abs(after - np.eye(len(after))).max(initial=0))

    # Rows of a frequent vector are dealt to several tasks; fewer than SPREAD vectors need that.
    key = F.sha2(F.array_join("x", ",").cast("binary"), 256).alias("key")
    parts = F.ceil(F.col("copies") * SPREAD / (total or 1)).alias("parts")
    frequent = F.broadcast(whitened.select(key, parts).where("parts > 1"))
    dealt = rows.select("id", key, F.monotonically_increasing_id().alias("row")).join(frequent, "key", "left").select(
        "id", "key", F.coalesce(F.col("row") % F.col("parts"), F.lit(0)).alias("part"))
    copies = whitened.select(key, "deviation", "whitened", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    explained = F.array(*[F.lit(float(share)) for share in shares]).cast("array<double>")
    return dealt.join(copies, ["key", "part"]).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(row_id), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def _matrix(lists: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """Lists as the rows of a matrix, filled up with zeros."""
    values, ends = lists.flatten().to_numpy(zero_copy_only=False).astype(kind), np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
    if len(values) == width * len(lists):
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width), kind)
    for row, (a, b) in zip(out, zip(ends, ends[1:])):
        row[: b - a] = values[a:b]
    return out


def _sums(vectors: DataFrame, column: str) -> np.ndarray:
    """The weighted sum of all vectors; exact for whole numbers."""
    entries = vectors.select("weight", F.posexplode(column).alias("at", "value"))
    return np.array([row["total"] for row in entries.groupBy("at").agg(F.sum(F.col("weight") * F.col("value")).alias("total")).orderBy("at").collect()])


def _covariance(vectors: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """The weighted covariance, from products of centred vectors.

    Each task multiplies its own vectors; the tasks' matrices are added line by line.
    """
    width = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = np.zeros((width, width)), 0
        for batch in batches:
            centred, weights = _matrix(batch[column], width, float) - mean, batch["weight"].to_numpy()
            total += (centred * weights[:, None]).T @ centred
            weight += int(weights.sum())
        if weight:
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array([weight] * width, pa.int64()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "weight", "total"])

    def add(key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        total = _matrix(lines["total"].combine_chunks(), width, float).sum(0) / sum(lines["weight"].to_pylist())
        return pa.table({"line": [key[0]], "total": pa.array([total], pa.list_(pa.float64()))})

    parts = vectors.select(column, "weight").mapInArrow(products, "line int, weight bigint, total array<double>")
    lines = parts.groupBy("line").applyInArrow(add, "line int, total array<double>").collect()
    return np.array([row["total"] for row in sorted(lines)]).reshape(width, width)
