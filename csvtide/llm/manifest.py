"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of one partition value, in order of their id,
form a binary tree; its top is the partition's digest.  The partitions' tops,
in order of their values, form one more tree, whose top is the root.  A row's
proof lists what its digest is joined with on the way to the root.

Only every ``LEVELS``-th level of a tree is stored.  Each stored level is made
from blocks of at most 2**LEVELS nodes of the one below.  For proofs, a task
computes the levels between again from a block's stored nodes, passes on what
each node is joined with, and forgets them.

Null values differ from empty ones.  Rows without an id come first, rows with
equal ids follow the order of their digests, and repeated rows are leaves each.
An empty table has no root.  Columns other than those named are ignored.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from csvtide.llm.rows import find_package
from csvtide.session import new_work_dir

LEVELS = 9


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows read alike."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)).cast("binary"), 256)


def fold(digest: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def prove_rows(docs: DataFrame, columns: list[str], partition: str = "lang", order: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's ``order`` column, the ``keep`` columns, ``leaf, subroot, root`` and its proof.

    The proof is ``before`` and ``after``: per level, the digests that stand
    left and right of the row's own branch, empty where there is none.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "manifest")
    find_package(spark)
    # A mark before each value keeps the null partition apart from the empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(order).alias("id"), row_digest(*map(F.col, columns)).alias("digest"), F.struct(F.lit(0), *keep).alias("kept"))
    trees = _store_levels(spark, _number(spark, leaves, ["id", "digest"], f"{folder}/leaves"), f"{folder}/trees")
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.struct(F.lit(0)).alias("kept"))
    above = _store_levels(spark, _number(spark, tops, ["id"], f"{folder}/tops"), f"{folder}/above")

    none = F.array().cast("array<string>")
    root = above[-1].select("tree", "at", F.struct(F.lit("").alias("subroot"), F.col("digest").alias("root")).alias("tops"), none.alias("before"), none.alias("after"))
    proofs = _descend(above, root).select(
        F.col("id").alias("tree"), F.lit(0).cast("bigint").alias("at"),
        F.struct(F.col("digest").alias("subroot"), F.col("tops.root").alias("root")).alias("tops"), "before", "after")
    return _descend(trees, proofs).select(
        F.col("id").alias(order), *[F.col("kept")[name].alias(name) for name in keep], F.col("digest").alias("leaf"), "tops.*", "before", "after")


def _number(spark: SparkSession, rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their place ``at`` in their tree and its ``size``.

    Rows are sorted over all tasks; a tree that spans many of them is numbered
    from the counts of its rows in each.
    """
    rows.write.parquet(f"{path}/rows")
    ordered = spark.read.parquet(f"{path}/rows").repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/ordered")
    ordered = spark.read.parquet(f"{path}/ordered").withColumn("task", F.shiftright("row", 33))
    counts = ordered.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    places = counts.select("tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return ordered.join(places, ["tree", "task"]).select(*rows.columns, "size", (F.col("row") + F.col("shift")).alias("at"))


def _blocks(level: DataFrame, *more: str) -> DataFrame:
    """The nodes of each aligned subtree, at most 2**LEVELS, in one row."""
    nodes = F.sort_array(F.collect_list(F.struct("at", "digest", *more)))
    return level.groupBy("tree", "size", F.shiftright("at", LEVELS).alias("block")).agg(nodes.alias("nodes"))


def _steps() -> Column:
    """How many levels lie between a tree's nodes and the next stored level, or its top if that is nearer."""
    return F.when(F.col("size") > 1, F.least(F.length(F.bin(F.col("size") - 1)), F.lit(LEVELS))).otherwise(0)


def _between(nodes: list[str], steps: int) -> list[list[str]]:
    """The levels from a block's nodes up to the one ``steps`` above."""
    levels = [nodes]
    for _ in range(steps):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _block_digest(nodes: pa.Array, steps: pa.Array) -> pa.Array:
    return pa.array([_between(*block)[-1][0] for block in zip(nodes.to_pylist(), steps.to_pylist())], pa.string())


def _siblings(nodes: pa.Array, steps: pa.Array) -> pa.Array:
    """What each of a block's nodes is joined with below the next stored level."""
    before, after, ends = [], [], [0]
    for block in zip(nodes.to_pylist(), steps.to_pylist()):
        levels = [[*level, ""] for level in _between(*block)[:-1]]
        for i in range(len(block[0])):
            before.append([level[(i >> step) - 1] if i >> step & 1 else "" for step, level in enumerate(levels)])
            after.append(["" if i >> step & 1 else level[(i >> step) + 1] for step, level in enumerate(levels)])
        ends.append(len(before))
    texts = pa.list_(pa.string())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(before, texts), pa.array(after, texts)], ["before", "after"]))


def _store_levels(spark: SparkSession, leaves: DataFrame, path: str) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to the level where each has one node."""
    digest = F.arrow_udf(_block_digest, "string")
    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        size = F.ceil(F.col("size") / (1 << LEVELS)).alias("size")
        _blocks(levels[-1]).select("tree", size, F.col("block").alias("at"), digest("nodes.digest", _steps()).alias("digest")).write.parquet(
            f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        largest = -(-largest >> LEVELS)
    return levels


def _descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Carry the proofs of the trees' tops (``tree, at, tops, before, after``) down to their leaves."""
    siblings = F.arrow_udf(_siblings, "array<struct<before: array<string>, after: array<string>>>")
    for number, level in reversed(list(enumerate(levels[:-1]))):
        more = [] if number else ["id", "kept"]
        blocks = _blocks(level, *more).withColumn("siblings", siblings("nodes.digest", _steps()))
        found = blocks.join(proofs.withColumnRenamed("at", "block"), ["tree", "block"]).select(
            "tree", "tops", "before", "after", F.explode(F.arrays_zip("nodes", "siblings")).alias("node"))
        proofs = found.select(
            "tree", "node.nodes.*", "tops", *[F.concat(f"node.siblings.{side}", side).alias(side) for side in ("before", "after")])
    return proofs if len(levels) > 1 else levels[0].join(proofs, ["tree", "at"])
