"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint bit is the majority vote of the document's shingle hashes.
Two fingerprints are linked when they differ in at most ``radius`` bits.
Candidates come from covering hash tables: every bit position i carries a
label m(i) of radius + 1 bits, and table v keeps the bits for which m(i) and
v share an odd number of ones.  The labels of up to ``radius`` differing bits
always leave some v that misses them all, so every such pair shares a bucket
of that table: no pair within the radius is lost, whatever the data.

Equal fingerprints are first reduced to one.  A bucket yields links to the
first member of each of its groups, never all pairs.  A bucket with more than
``BUCKET`` members is dealt out again by covering tables over the bits that
its members may still differ in, which bounds what one task compares.

A null or blank text has fingerprint zero and is linked like any other.
Documents without an id are linked too; a component's id is its smallest
non-null document id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvtide.llm.graph import connected_components
from csvtide.llm.rows import row_key
from csvtide.session import cut_lineage

SHINGLE = 3
RADIUS = 3
SEED = 42
BUCKET = 1000


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint column as a signed bigint (the same 64 bits)."""

    @F.pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return run(text)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions such that any ``radius`` of them are all missed by some mask."""
    labels = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, labels + 1):
        mask = sum(1 << bit for i, bit in enumerate(bits) if ((i % labels + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def group_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(member, first member of its group) for groups joined by chains of close members."""
    left, links = np.sort(members), []
    while len(left):
        root, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count(left ^ todo.pop()) <= radius
            todo.extend(left[near])
            links.extend((int(x), int(root)) for x in left[near])
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``radius`` bits into components."""
    masks = covering_masks(list(range(64)), radius)
    finer = [covering_masks([i for i in range(64) if not mask >> i & 1], radius) for mask in masks]
    keyed = prints.select(
        "fingerprint",
        F.inline(F.array(*[
            F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(masks)
        ])),
    )
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["table", "key"])

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([group_links(np.asarray(g, np.int64).view(np.uint64), radius) for g in groups]).map(
            lambda pairs: [tuple(np.array(p, np.uint64).view(np.int64).tolist()) for p in pairs]
        )

    small = shared.where(F.col("size") <= bucket).groupBy("table", "key")
    finer_masks = F.lit(finer)[F.col("table")]
    large = (
        shared.where(F.col("size") > bucket)
        .select("table", "key", "fingerprint", F.posexplode(finer_masks).alias("second", "mask"))
        .groupBy("table", "key", "second", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    groups = [g.agg(F.collect_list("fingerprint").alias("members")).select("members") for g in (small, large)]
    together = groups[0].unionAll(groups[1]).where(F.size("members") > 1)
    return together.select(F.inline(links("members"))).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, row_key (a hash of id and text), fingerprint (bigint) and component_id."""
    prints = cut_lineage(docs.select("doc_id", row_key().alias("row_key"), fingerprint("text", shingle).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.join(first, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    Documents without an id come last; ties go to the smallest hash of id and
    text, and of repeated rows of the document kept, one stays.
    """
    found = near_duplicates(docs, shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = found.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias("__row_key"))
    keyed = docs.withColumn("__row_key", row_key())
    return keyed.join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"]).select(docs.columns)
