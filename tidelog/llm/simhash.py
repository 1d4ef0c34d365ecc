"""SimHash near-duplicates through deletion-variant signatures.

A text's fingerprint has 64 bits; two fingerprints link when they differ in at
most three. Cut in two halves, one half of such a pair differs in at most one
bit. So each half is indexed under 32 variants, each with one bit masked out;
linked pairs share a variant, and an equality join finds them. Equal texts, and
other equal fingerprints, are one node, so copies never multiply pairs.

Null and empty texts have fingerprint 0 and link like any other. Repeated rows
are in one class; a class whose ids are all null has a null ``component_id``.
An empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import connected_components, materialize, read_texts

SEED = 42
HALF = 32
VARIANTS = 2 * HALF
# Stands for a missing id.
LOWEST = -(1 << 63)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words split at ASCII white space; a text of fewer
    words than ``shingle`` is one shingle, and one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), ">u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, text_hash, bits``: the fingerprint of every text as a signed long."""
    @F.pandas_udf("long")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype=np.int64)
    return docs.select("doc_id", text_hash().alias("text_hash"), marks("text").alias("bits"))


def text_hash() -> Column:
    """Tells apart rows of one ``doc_id`` with different texts."""
    return F.xxhash64("text")


def links(bits: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in 1 to ``distance`` bits (at most 3)."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one masked bit each find distances up to 3")
    place = F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1)))
    variants = (bits.select("bits", place.alias("place"))
                    .withColumn("half", F.when(F.col("place") < HALF, F.col("bits").bitwiseAND(0xFFFFFFFF))
                                         .otherwise(F.shiftrightunsigned("bits", HALF)))
                    .select("bits", "place", F.expr("half & ~shiftleft(1L, place % 32)").alias("rest")))
    left, right = variants.alias("l"), variants.alias("r")
    differing = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits")))
    # The planner takes the variants for no larger than the fingerprints and might broadcast them.
    return (left.join(right.hint("merge"), (F.col("l.place") == F.col("r.place")) & (F.col("l.rest") == F.col("r.rest"))
                      & (F.col("l.bits") < F.col("r.bits")) & (differing <= distance))
                .select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Class of every document: ``doc_id, text_hash, bits, component, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints
    that differ in at most ``distance`` bits, and ``component`` the smallest
    fingerprint.
    """
    marked = materialize(fingerprints(docs, shingle))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    joined = connected_components(nodes.select(F.col("bits").alias("node")), links(nodes.select("bits"), distance))
    # Merged, as these tables grow with the documents and a broadcast passes through the driver.
    first = joined.join(nodes.hint("merge"), joined.node == nodes.bits).select("bits", "component", "first")
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = first.join(smallest.hint("merge"), "component").select("bits", "component", "component_id")
    return marked.join(classes.hint("merge"), "bits").select("doc_id", "text_hash", "bits", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each class, one with the smallest ``doc_id``; all columns kept."""
    classes = near_duplicates(docs, shingle, distance)
    identity = [F.coalesce("doc_id", F.lit(LOWEST)).alias("_id"), F.col("text_hash").alias("_hash")]
    first = (classes.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                    .groupBy("component").agg(F.min(F.struct(*identity)).alias("kept")).select("kept.*"))
    # Join and removal of repeated rows use the same keys, so texts are shuffled once.
    keyed = docs.select("*", identity[0], text_hash().alias("_hash"))
    return keyed.join(first.hint("merge"), ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).drop("_id", "_hash")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: fingerprint and smallest linked document."""
    found = near_duplicates(read_texts(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
