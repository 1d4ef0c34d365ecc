"""Text quality by logistic regression over hashed word n-grams.

Words and runs of symbols, and pairs of neighbours, are hashed into a fixed
number of weights, learnt by follow-the-regularised-leader updates. A text's
score is one sparse dot product. Immediate repeats of a word share one hash,
so a text that repeats itself looks alike whatever the word.

Null and empty texts have no n-grams and get the score of the bias alone.
Labels that are null are not learnt from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import about, held_out, read_table, read_texts

BITS = 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEAT = 0x9E3779B1
CACHED_WORDS = 500_000
THRESHOLD = 0.3
TRAINING_ROWS = 6000


class WordHashes(dict):
    """CRC-32 of words, remembered up to a bounded number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashed places of a text's words and word pairs, repeats included."""
    words = TOKEN.findall(text or "")
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(own) > 1:
        own[1:][own[1:] == own[:-1]] = REPEAT
    pairs = own[:-1] * np.uint64(31) + own[1:] * np.uint64(0x85EBCA77) + np.uint64(7)
    mixed = np.concatenate([own, pairs]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 0.3,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (the last is the bias) from ``(places, values, label)`` rows."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            places, values, label = rows[i]
            w = weights(z[places], n[places])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            step = (np.sqrt(n[places] + gradient ** 2) - np.sqrt(n[places])) / alpha
            z[places] += gradient - step * w
            n[places] += gradient ** 2
    return weights(z, n).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from about ``rows`` labelled documents outside the held-out fifth.

    The sample is drawn from the labels, so its size is known and it may be
    broadcast; each sampled text comes to the driver as at most ``2**BITS``
    counts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    sample = about(known, "doc_id", rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            counted = [np.unique(features(t, hashes), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({"places": [p.astype(np.int32).tobytes() for p, _ in counted],
                                "counts": [c.astype(np.int32).tobytes() for _, c in counted], "label": batch["label"]})

    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
                 .mapInPandas(count, "places binary, counts binary, label int").collect())
    return train_ftrl([with_bias(np.frombuffer(p, np.int32), np.frombuffer(c, np.int32), y)
                       for p, c, y in sorted(map(tuple, found))])


def with_bias(places: np.ndarray, counts: np.ndarray, label: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A training row: counts scaled by the root of their sum, and the bias."""
    return np.append(places, 1 << BITS), np.append(counts / np.sqrt(max(1, counts.sum())), 1.0), label


def scores(spark: SparkSession, weights: np.ndarray) -> Column:
    """Probability of label 1 for the column ``text``."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w, hashes = shared.value, WordHashes()
        for texts in batches:
            found = (features(t, hashes) for t in texts)
            margins = np.array([w[f].sum() / np.sqrt(max(1, len(f))) for f in found], float) + w[-1]
            yield pd.Series(1 / (1 + np.exp(-margins)))
    return scored("text")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, which replaces a column of that name."""
    return docs.withColumn("score", scores(docs.sparkSession, weights))


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that reach ``threshold``, all columns kept."""
    return docs.where(scores(docs.sparkSession, weights) >= threshold)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out fifth marked."""
    weights = fit(read_texts(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return (score(read_texts(spark, tables_dir).select("doc_id", "text"), weights)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
