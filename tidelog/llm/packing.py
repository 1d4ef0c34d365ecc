"""Packing token sequences of bounded length with minimum bin slack.

Texts become token ids plus an end id; longer ones are cut. For one bin at a
time a subset-sum over the lengths still available, kept as the bits of one
integer, finds the fullest combination that holds the longest remaining piece.
The combination is taken as often as the counts allow, so the work depends on
the number of different lengths and not on the number of pieces. Pieces then
take their places by their rank among those of equal length.

A null text counts as empty and has only the end id.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import materialize, once_per_process, rank_within, read_texts

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 1_000_000
# Texts whose words are looked up together.
TOGETHER = 1024
# An ASCII letter or digit and the punctuation after it.
WORD_END = r"([0-9a-z])([!-/:-@\[-`{-~])"
VOCABULARY = "word_bpe_49k.json"


class WordTokens(dict):
    """Token ids of words as bytes, remembered up to a bounded number.

    A text's ids are those of its words, one after the other, as long as no
    token spans two. So the vocabulary must drop white space, ignore case, and
    part letters and digits from the punctuation that follows. Texts that hold a
    special mark such as an end-of-text token are tokenised whole, as the mark
    is one token there.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.marks = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")

    def learn(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, new ones tokenised together."""
        if len(self) > CACHED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[word] = array("I", found.ids).tobytes()
        return list(map(self.__getitem__, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Only different words are handled one by one."""
        marked = [i for i, text in enumerate(texts) if self.marks.search(text)]
        if marked:
            found = self.encode(["" if self.marks.search(text) else text for text in texts])
            for i in marked:
                found[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            return found
        plain = pc.ascii_lower(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "))
        split = pc.split_pattern(pc.replace_substring_regex(plain, WORD_END, r"\1 \2"), " ")
        coded = split.flatten().dictionary_encode()
        known = self.learn(coded.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(known), np.uint32)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        words = coded.indices.to_numpy()
        lengths = sizes[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat((np.cumsum(sizes) - sizes)[words] - ends[:-1], lengths) + np.arange(ends[-1])
        return np.split(ids[places], ends[split.offsets.to_numpy()[1:-1]])


def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, kept with its words for all tasks of a worker process."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return once_per_process(f"tokens of {path}", lambda: WordTokens(Tokenizer.from_file(path)))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: token ids as little-endian unsigned 32-bit numbers.

    The tokenizer's file is sent to every executor. Its vocabulary must
    suit :class:`WordTokens`.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for at in range(0, len(batch), TOGETHER):
                texts = [t or "" for t in batch["text"][at:at + TOGETHER]]
                for doc_id, found in zip(batch["doc_id"][at:at + TOGETHER], tokens.encode(texts)):
                    ids = np.append(found, np.uint32(END_ID))
                    rows += [(doc_id, i // capacity, i, len(ids[i:i + capacity]), ids[i:i + capacity].tobytes())
                             for i in range(0, len(ids), capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, piece int, start long, length long, ids binary")


def fullest(first: int, counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest combination of at most ``capacity`` that contains one piece of length ``first``.

    ``counts`` has the available pieces by length. Bit ``n`` of a state is set
    if some subset of the lengths seen so far sums to ``n``.
    """
    room = capacity - first
    mask, states, sums = (1 << room + 1) - 1, [], 1
    for length in sorted(counts, reverse=True):
        left = counts[length] - (length == first)
        if length > room or left <= 0:
            continue
        copies = min(left, room // length)
        states.append((length, copies, sums))
        part = 1
        while copies:
            part = min(part, copies)
            sums |= sums << part * length & mask
            copies, part = copies - part, 2 * part
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {first: 1}
    for length, copies, before in reversed(states):
        used = next(k for k in range(copies + 1) if total >= k * length and before >> total - k * length & 1)
        if used:
            taken[length] = taken.get(length, 0) + used
        total -= used * length
    return taken


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: ``(length, first rank, per bin, bins, first bin, offset)``."""
    counts, seen, places, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        taken = fullest(max(counts), counts, capacity)
        times, offset = min(counts[n] // k for n, k in taken.items()), 0
        for length, k in taken.items():
            places.append((length, seen[length], k, times, bins, offset))
            seen[length] += k * times
            counts[length] -= k * times
            offset += k * length
            if not counts[length]:
                del counts[length]
        bins += times
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length`` and others).

    Only the number of pieces per length comes to the driver, at most
    ``capacity`` rows.
    """
    ranked = rank_within(pieces, "length", "doc_id", "piece")
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    places = np.array(sorted(combinations(counts, capacity)), np.int64).reshape(-1, 6)
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = shared.value
        # One ascending key for (length, rank): ranks stay below 2**48.
        at = np.searchsorted((table[:, 0] << 48) + table[:, 1], (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        _, start, per_bin, _, first_bin, offset = table[at].T
        turn = rank.to_numpy() - start
        return pd.DataFrame({"sequence_id": first_bin + turn // per_bin, "offset": offset + turn % per_bin * length.to_numpy()})
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack the tokens of all texts and describe each piece: its place and the CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(pieces))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    The tokenizer is read from the folder in ``TOKENIZER_DIR``.
    """
    return pack_texts(read_texts(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
