"""Order-independent document fingerprints by homomorphic multiset hashing.

A text is the multiset of its paragraphs (lines). Each paragraph hashes to a
wide vector, and a fingerprint is the sum of these vectors modulo powers of
two, so adding or removing a paragraph adds or subtracts one vector and the
order of paragraphs does not matter. The vector has two parts: four 64-bit
sums over all paragraphs decide equality; sums of 32 bits, each over the
paragraphs that hash to its level and place, tell how much two texts share. Half
of all paragraphs are on the first level, a quarter on the second and so on, so
long texts are compared by a sample that leaves some of the 64 places empty.

A null text counts as empty, which is one empty paragraph.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.common import read_table

WIDE = 4
PLACES = 64
LEVELS = 16
# Stands for a missing id.
LOWEST = -(1 << 63)


def paragraph_vectors(paragraphs: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the paragraphs' vectors: ``(wide, places)``."""
    digests = b"".join([hashlib.blake2b(p.encode("utf-8", "surrogatepass"), digest_size=40).digest() for p in paragraphs])
    rows = np.frombuffer(digests, "<u8").reshape(-1, WIDE + 1)
    places = np.zeros((LEVELS, PLACES), np.uint32)
    # The lowest set bit above those of the place gives the level.
    coins = (rows[:, WIDE] // PLACES % (1 << LEVELS - 1)).astype(np.int64) | 1 << LEVELS - 1
    level = np.log2(coins & -coins).astype(np.int64)
    np.add.at(places, (level, (rows[:, WIDE] % PLACES).astype(np.int64)), (rows[:, WIDE] >> np.uint64(32)).astype(np.uint32))
    return rows[:, :WIDE].sum(0, dtype=np.uint64), places


def fingerprint(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of a text."""
    return paragraph_vectors((text or "").split("\n"))


def updated(mark: tuple[np.ndarray, np.ndarray], added: Iterable[str] = (), removed: Iterable[str] = ()):
    """The fingerprint after inserting and deleting paragraphs, without the text."""
    (wide, places), (wide_in, places_in), (wide_out, places_out) = mark, paragraph_vectors(added), paragraph_vectors(removed)
    return wide + wide_in - wide_out, places + places_in - places_out


def as_hex(mark: tuple[np.ndarray, np.ndarray]) -> str:
    """Both parts as hex digits, wide sums first, without the empty levels at the end."""
    levels = 1 + max(np.flatnonzero(mark[1].any(1)), default=0)
    return mark[0].astype(">u8").tobytes().hex() + mark[1][:levels].astype(">u4").tobytes().hex()


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Estimated share of common paragraphs among the different ones of both texts; 1 exactly for equal fingerprints.

    A paragraph is common if both texts hold it equally often. The first level is
    taken from which on at most three quarters of the places are used. The shares
    of places that are used, and that differ, give the numbers of paragraphs, as
    several can fall on one place.
    """
    if (a[0] == b[0]).all():
        return 1.0
    for level in range(LEVELS):
        x, y = (mark[1][level:].sum(0, dtype=np.uint32) for mark in (a, b))
        used = np.count_nonzero(x | y)
        if 4 * used <= 3 * PLACES:
            break
    if not used:
        return 0.0
    differ, every = (np.log1p(-min(n, PLACES - 0.5) / PLACES) for n in (np.count_nonzero(x != y), used))
    return float(min(1 - differ / every, 1 - 1 / PLACES))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text with that of the next document by descending id.

    After the last comes the first. Documents are cut into ranges of ids, so
    texts are shuffled once; the first document of each range is also sent to
    the range before it, where a window over the range can see it. Documents
    with equal ids follow each other by text; those without an id come last.
    What is broadcast has two numbers for each range, four ranges to a shuffle
    partition.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(LOWEST)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    cut = Bucketizer(splits=[-inf, *sorted({0.0, *cuts}), inf], inputCol="at", outputCol="range")
    ranged = cut.transform(docs.withColumn("at", F.col("place").cast("double"))).drop("at")
    # One row per range: its first document, and the range before it.
    heads = [tuple(r) for r in ranged.groupBy("range").agg(F.max("place")).sort(F.desc("range")).collect()]
    before = spark.createDataFrame([(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)], "place long, before double")
    own, also = F.struct("range", F.lit(0).alias("sent")), F.struct(F.col("before").alias("range"), F.lit(1).alias("sent"))
    sent = (ranged.join(F.broadcast(before), "place", "left")
                  .select("doc_id", "place", "text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, also))).alias("to"))
                  .select("doc_id", "place", "text", "to.range", "to.sent"))
    order = Window.partitionBy("range").orderBy("sent", F.desc("place"), "text")
    return (sent.withColumn("next_text", F.lead("text").over(order)).where("sent = 0")
                .select("doc_id", "text", "next_text"))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy that ends like the next document.

    ``near_edited`` and ``near_next`` compare the document's fingerprint with
    those of its edited copy and of the next document.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, following in batch.itertuples(index=False):
                changed = edited(text, following)
                own, new, other = fingerprint(text), fingerprint(changed), fingerprint(following)
                rows.append((doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                             as_hex(own), as_hex(new), likeness(own, new), likeness(own, other)))
            yield pd.DataFrame(rows, columns=names)
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [c.split()[0] for c in schema.split(", ")]
    return with_next_text(read_table(spark, tables_dir, "documents")).mapInPandas(run, schema)
