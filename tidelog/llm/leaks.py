"""Benchmark items that occur in training texts.

The items form an inverted index with BM25 impacts, each item's summing to 1
over its own words. Every text is cut into overlapping passages, and each is a
query: blocks of postings whose best impacts cannot reach the threshold are
skipped (block-max WAND), and every item above it is retrieved. An item counts
as leaked if enough word n-grams of both its question and its answer (the last
sentence) stand in the passage.

Null and empty texts and items match nothing. The index goes to every task, so
benchmark tables over a stated size are refused.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import read_table, read_texts

# A-Z become a-z, other ASCII that is neither letter nor digit separates words, all else stays.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
MOST_ITEM_BYTES = 64 << 20
K1, B = 1.2, 0.75
BLOCK = 2


def words(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's words, cut before its last sentence or, if there is one only, in the middle."""
    sentences = [w for w in map(words, re.split(r"(?<=[.!?])\s+", text)) if w]
    found = [w for s in sentences for w in s]
    cut = len(found) - len(sentences[-1]) if len(sentences) > 1 else len(found) // 2
    return found[:cut], found[cut:]


class PostingLists:
    """Postings ``(place, impact)`` of every term, end to end in two arrays."""

    def __init__(self, lists: list[list[tuple[int, float]]]):
        self.counts = np.array([len(x) for x in lists], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.places = np.array([i for x in lists for i, _ in x], np.int64)
        self.impacts = np.array([v for x in lists for _, v in x], float)

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Postings of several terms: which of ``terms`` each belongs to, its place and its impact."""
        counts = self.counts[terms]
        which = np.repeat(np.arange(len(terms)), counts)
        at = np.arange(len(which)) + np.repeat(self.starts[terms] - (np.cumsum(counts) - counts), counts)
        return which, self.places[at], self.impacts[at]


class ItemIndex:
    """Inverted index of benchmark items, with the best impact of each block of postings."""

    def __init__(self, items: list[tuple[int, str]], ngram: int = 3):
        self.parts = [(item, *question_and_answer(text)) for item, text in sorted(items) if words(text)]
        self.ngram = ngram
        bags = [Counter(q + a) for _, q, a in self.parts]
        lengths = [sum(b.values()) for b in bags]
        self.longest = max(lengths, default=0)
        seen = Counter(w for b in bags for w in b)
        mean = sum(lengths) / max(1, len(bags))
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for i, bag in enumerate(bags):
            norm = K1 * (1 - B + B * lengths[i] / mean)
            impact = {w: math.log(1 + (len(bags) - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in bag.items()}
            for w, x in impact.items():
                postings.setdefault(w, []).append((i, x / sum(impact.values())))
        self.terms = {w: i for i, w in enumerate(postings)}
        self.items = PostingLists(list(postings.values()))
        blocks = []
        for posting in postings.values():
            best: dict[int, float] = {}
            for i, x in posting:
                best[i // BLOCK] = max(x, best.get(i // BLOCK, 0.0))
            blocks.append(list(best.items()))
        self.blocks = PostingLists(blocks)
        self.n_blocks = len(bags) // BLOCK + 1

    def above(self, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, dict[int, float]]]:
        """Items that reach ``threshold`` in each passage of a text: ``(first cell, item: score)``.

        ``terms`` are the text's words, -1 for those in no item. A passage is two
        neighbouring cells, each as long as the longest item, so it holds any item
        whole. Blocks of items whose best impacts fall short are passed over.
        """
        known = np.flatnonzero(terms >= 0)
        if not len(known):
            return
        cells = np.unique(known // self.longest * len(self.terms) + terms[known])
        cell, term = cells // len(self.terms), cells % len(self.terms)
        n_cells = int(cell[-1]) + 2
        which, block, best = self.blocks.of(term)
        bounds = np.bincount(cell[which] * self.n_blocks + block, best, n_cells * self.n_blocks).reshape(n_cells, -1)
        open_blocks = bounds[:-1] + bounds[1:] >= threshold
        for at in np.flatnonzero(open_blocks.any(1)):
            query = np.unique(term[np.searchsorted(cell, at):np.searchsorted(cell, at + 2)])
            _, item, impact = self.items.of(query)
            live = open_blocks[at][item // BLOCK]
            scores = np.bincount(item[live], impact[live])
            found = np.flatnonzero(scores >= threshold)
            if len(found):
                yield int(at), {int(i): float(scores[i]) for i in found}

    def overlap(self, part: list[bytes], grams: set[tuple[bytes, ...]]) -> float:
        """Share of a part's n-grams found in a passage; a shorter part is one gram."""
        size = min(self.ngram, len(part))
        own = [tuple(part[i:i + size]) for i in range(len(part) - size + 1)] if size else []
        return sum(g in grams for g in own) / len(own) if own else 1.0

    def leaks(self, text: str | None, threshold: float, agreement: float) -> dict[int, tuple[float, float, float, int]]:
        """Items that stand in a text: score, question and answer overlap, first word of the passage."""
        found = words(text)
        terms = np.fromiter(map(self.terms.get, found, repeat(-1)), np.int64, len(found))
        result: dict[int, tuple[float, float, float, int]] = {}
        for cell, retrieved in self.above(terms, threshold):
            start = cell * self.longest
            passage = found[start:start + 2 * self.longest]
            grams = {tuple(passage[i:i + n]) for n in range(1, self.ngram + 1) for i in range(len(passage) - n + 1)}
            for i, score in retrieved.items():
                item, question, answer = self.parts[i]
                q, a = self.overlap(question, grams), self.overlap(answer, grams)
                if min(q, a) >= agreement and score > result.get(item, (0.0,))[0]:
                    result[item] = (score, q, a, start)
        return result


def build_index(items: DataFrame) -> ItemIndex:
    """The index of a benchmark table (``item_id, text``), after a check of its size."""
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the items hold {size} bytes of text; an index sent to every task may hold {MOST_ITEM_BYTES}")
    return ItemIndex([tuple(r) for r in items.select("item_id", "text").where("item_id is not null and text is not null").collect()])


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, agreement: float = 0.5) -> DataFrame:
    """One row per text and item that it leaks: ``doc_id, item_id, score, question_overlap, answer_overlap, first_word``."""
    index = build_index(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc_id, item, *found) for doc_id, text in zip(batch["doc_id"], batch["text"])
                                for item, found in sorted(index.leaks(text, threshold, agreement).items())],
                               columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long")


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, agreement: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text leaks no item, all columns kept."""
    index = build_index(items)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.leaks(t, threshold, agreement) for t in texts], dtype=bool)
    return docs.where(clean("text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
