"""Exact ranked search of texts for a set of queries, by sparse ball trees.

Every document is a sparse vector of term weights that depend on the term's
count and the document's length; a query is a vector of the rarity of its terms,
and a document's score is their inner product, in whole numbers. Each task
builds ball trees over its documents: subtrees hold similar documents and know
their centroid and radius, which bound the score of everything below. A query
goes through a tree best bound first, scores the documents of each leaf it
reaches, and stops when no bound reaches its worst result so far. Bounds are
rounded up, so no result is lost. The best results of all tasks are then merged.

Queries come in groups of bounded size, each searched for in all documents. A
null text has no terms. Equal scores go by ascending document id, missing ids
last. Repeated rows are documents of their own, repeated queries are queries of
their own. No queries or no documents give an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.common import materialize, read_table, read_texts

TOP = 50
# Text of the queries searched for together, in bytes.
QUERY_BYTES = 1 << 21
# Documents in one tree, and at most in one leaf.
TREE = 8192
LEAF = 512
# Tasks whose results are merged in one group of the first merge.
MERGED = 1000
# No term adds more than this times its rarity to a score.
HIGHEST = 1_000_000
NO_ID = (1 << 63) - 1
# ASCII bytes outside terms become spaces, A to Z lower case; bytes of longer characters stay.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: number of all terms, and the counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                found = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                ids, counts = np.unique(found[found >= 0], return_counts=True)
                rows.append((doc_id, len(words), ids, counts.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


class Ball:
    """A set of documents with a bound on the inner product of each with any query."""

    def __init__(self, vectors: "Vectors", rows: np.ndarray):
        self.rows = rows
        self.starts, self.terms, self.values = vectors.take(rows)
        self.centroid = np.bincount(self.terms, self.values, vectors.width) / len(rows)
        # |x - c|^2 = |x|^2 - 2xc + |c|^2
        inner = vectors.sums(self.starts, self.values * (self.values - 2 * self.centroid[self.terms]))
        self.radius = math.sqrt(max(0.0, inner.max() + self.centroid @ self.centroid))
        self.parts: list[Ball] = []

    def sort_terms(self) -> None:
        """Put a leaf's entries in the order of their terms, each with its document."""
        order = np.argsort(self.terms, kind="stable")
        self.documents = np.repeat(np.arange(len(self.rows)), np.diff(self.starts))[order]
        self.terms, self.values, self.starts = self.terms[order], self.values[order], None

    def scores(self, query: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact inner product of a leaf's documents with a query."""
        first = np.searchsorted(self.terms, query)
        sizes = np.searchsorted(self.terms, query, "right") - first
        places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        products = np.repeat(weights, sizes) * self.values[places]
        if int(weights.sum()) * HIGHEST < 1 << 53:  # whole numbers that doubles add exactly
            return np.bincount(self.documents[places], products, len(self.rows)).astype(np.int64)
        totals = np.zeros(len(self.rows), np.int64)
        np.add.at(totals, self.documents[places], products)
        return totals


class Vectors:
    """Sparse rows of whole numbers: row ``i`` holds the entries from ``ends[i]`` to ``ends[i + 1]``."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.ends, self.terms, self.values, self.width = np.concatenate([[0], np.cumsum(sizes)]), terms, values, width

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = self.ends[rows + 1] - self.ends[rows]
        starts = np.cumsum(sizes) - sizes
        places = np.repeat(self.ends[rows] - starts, sizes) + np.arange(sizes.sum())
        return np.append(starts, len(places)), self.terms[places], self.values[places]

    @staticmethod
    def sums(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum of the entries of each row."""
        return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[starts])

    def tree(self) -> Ball:
        """Halve the documents by which of two far ones they resemble, down to leaves."""
        root = Ball(self, np.arange(len(self.ends) - 1))
        open_balls = [root]
        while open_balls:
            ball = open_balls.pop()
            if len(ball.rows) <= LEAF or not ball.radius:
                ball.sort_terms()
                continue
            far = self.alike(ball, int(self.alike(ball, 0).argmin()))
            other = self.alike(ball, int(far.argmin()))
            order = np.argsort(far - other, kind="stable")
            ball.parts = [Ball(self, np.sort(ball.rows[half])) for half in np.array_split(order, 2)]
            ball.starts = ball.terms = ball.values = None
            open_balls += ball.parts
        return root

    def alike(self, ball: Ball, row: int) -> np.ndarray:
        """Inner product of the ball's documents with one of them, as directions."""
        one = np.zeros(self.width)
        own = slice(ball.starts[row], ball.starts[row + 1])
        one[ball.terms[own]] = ball.values[own]
        length = np.sqrt(self.sums(ball.starts, ball.values.astype(float) ** 2)) + 1
        return self.sums(ball.starts, ball.values * one[ball.terms]) / length


class Best:
    """The best results of one query so far."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still get in."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = scores >= self.least()
        if fit.any():
            scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
            order = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[order], ids[order]


def search_tree(root: Ball, ids: np.ndarray, query: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the documents of a tree to ``best``, subtrees with the highest bound first.

    ``query`` holds the query's terms and ``weights`` their weights. The margin
    covers the rounding of sums of doubles.
    """
    length = math.sqrt(float(weights @ weights))

    def bound(ball: Ball) -> float:
        return (float(ball.centroid[query] @ weights) + length * ball.radius) * (1 + 1e-9) + 1
    waiting = [(-bound(root), 0, root)]
    pushed = 0
    while waiting and -waiting[0][0] >= best.least():
        ball = heapq.heappop(waiting)[2]
        if not ball.parts:
            best.add(ball.scores(query, weights), ids[ball.rows])
        for part in ball.parts:
            pushed += 1
            heapq.heappush(waiting, (-bound(part), pushed, part))


def best_within(found: DataFrame, top: int, *groups: str) -> DataFrame:
    """The ``top`` best results of each group, with their ``rank`` from 1."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_group(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """``query, rank, doc_id, score`` for the queries ``texts``, numbered from 0."""
    wanted = [sorted(set(terms(t))) for t in texts]
    vocabulary = {term: i for i, term in enumerate(sorted({t for w in wanted for t in w}))}
    vectors = materialize(term_counts(docs, vocabulary))
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, documents in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = documents
    n_docs, n_terms = map(int, totals)
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    queries = [np.array([vocabulary[t] for t in w], np.int64) for w in wanted]
    shared = docs.sparkSession.sparkContext.broadcast((rarity, queries))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rarity, queries = shared.value
        best = [Best(top) for _ in queries]
        for batch in batches:
            batch = batch[batch["terms"].map(len) > 0]
            for at in range(0, len(batch), TREE):
                part = batch[at:at + TREE]
                sizes = part["terms"].map(len).to_numpy()
                length = 50 + 50 * part["n"].to_numpy() * n_docs // n_terms
                counts = np.concatenate(part["counts"].to_list()).astype(np.int64)
                values = 1000 * HIGHEST * counts // (1000 * counts + 20 * np.repeat(length, sizes))
                root = Vectors(sizes, np.concatenate(part["terms"].to_list()), values, len(rarity)).tree()
                for query, results in zip(queries, best):
                    search_tree(root, part["doc_id"].to_numpy(), query, rarity[query], results)
        yield pd.DataFrame({"query": np.repeat(np.arange(len(best)), [len(b.scores) for b in best]),
                            "doc_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})
    found = vectors.mapInPandas(run, "query int, doc_id long, score long")
    some = best_within(found.withColumn("part", F.spark_partition_id() % MERGED), top, "query", "part")
    return best_within(some.drop("rank", "part"), top, "query").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def search(docs: DataFrame, queries: DataFrame, key: str, top: int = TOP) -> DataFrame:
    """``key, rank, doc_id, score``: the ``top`` documents with the highest scores above 0 for each query."""
    spark = docs.sparkSession
    texts = queries.select(key, "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // QUERY_BYTES + 1
    results = []
    for group in range(groups):
        rows = texts.where(F.pmod(F.xxhash64(key, "text"), F.lit(groups)) == group).collect()
        if rows:
            names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], f"query int, {key} {texts.schema[key].dataType.simpleString()}")
            found = search_group(docs, [row[1] for row in rows], top)
            results.append(found.join(F.broadcast(names), "query").select(key, "rank", "doc_id", "score"))
    if not results:
        return texts.select(key, F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, results)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), "item_id")
