"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvtide.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate: each hangs a node's neighbours
    on the smallest of them, until every node hangs on its component's
    smallest.  Links stay distributed, and each round starts from a table
    saved in the shared checkpoint folder.
    """
    edges = cut_lineage(_downward(links))
    state = None
    while state != (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _downward(large.unionAll(least.select("a", F.col("low").alias("b"))))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(_downward(small.unionAll(lowest.select("a", F.col("low").alias("b")))))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller end, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
