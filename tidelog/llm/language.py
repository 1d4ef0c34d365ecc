"""Languages of a text as a mixture, by expectation-maximisation.

Each language has a table of log-likelihoods of byte trigrams over lower-cased
letters. A text is cut into short stretches; expectation-maximisation finds
the share of stretches that each language explains, and languages whose
removal costs less likelihood than a penalty per language are left out.

Texts that are null or have no letter are ``und`` with score 0. If nothing is
labelled, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import about, held_out, read_texts

BITS = 16
STRETCH = 24
PENALTY = 6.0
TRAINING_ROWS = 6000
# ASCII bytes that are not letters become spaces; bytes of longer characters stay.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter of some script; number signs are none."""
    return any(map(str.isalpha, text))


def trigrams(text: str) -> np.ndarray:
    """Hashed places of the byte trigrams; 0 is kept for those of spaces only."""
    b = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "surrogatepass").translate(LETTERS), np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    places = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)) | np.uint32(1)
    places[code == 0x202020] = 0
    return places


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-likelihoods, from about ``rows`` labelled texts
    outside the held-out fifth. Each task sends one table of counts per language."""
    known = docs.select("doc_id", "lang").where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    sample = about(known, "doc_id", rows).select("doc_id", F.col("lang").alias("known"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["known"]):
                tables.setdefault(lang, np.zeros(1 << BITS, np.int64))
                tables[lang] += np.bincount(trigrams(text or ""), minlength=1 << BITS)
        if tables:
            yield pd.DataFrame({"lang": list(tables), "counts": [t.tobytes() for t in tables.values()]})

    total: dict[str, np.ndarray] = {}
    sampled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "known").repartition(16)
    for lang, counts in sampled.mapInPandas(count, "lang string, counts binary").toLocalIterator():
        total[lang] = total.get(lang, 0) + np.frombuffer(counts, np.int64)
    langs = sorted(total)
    table = np.stack([total[x] for x in langs], 1) + 0.5 if langs else np.zeros((1 << BITS, 0))
    table[0] = 0
    likelihood = np.log(np.maximum(table, 1e-9) / np.maximum(table.sum(0), 1))
    likelihood[0] = 0
    return langs, likelihood.astype(np.float32)


def expectation_maximisation(evidence: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the columns of ``evidence`` (log-likelihoods per stretch) and the total log-likelihood."""
    top = evidence.max(1, keepdims=True)
    scaled = np.exp(evidence - top)
    shares = np.full(evidence.shape[1], 1 / evidence.shape[1])
    for _ in range(steps if len(shares) > 1 else 0):
        weighted = scaled * shares
        shares = (weighted / weighted.sum(1, keepdims=True)).mean(0)
    return shares, float(np.log(scaled @ shares + 1e-300).sum() + top.sum())


def mixture(text: str | None, likelihood: np.ndarray) -> np.ndarray:
    """Share of each language in a text: 0 for languages that are left out."""
    places = trigrams(text or "")
    shares = np.zeros(likelihood.shape[1])
    evidence = np.add.reduceat(likelihood[places], np.arange(0, len(places), STRETCH), 0).astype(float)
    chosen = np.arange(len(shares))
    found, fit_now = expectation_maximisation(evidence)
    while len(chosen) > 1:
        weakest = int(found.argmin())
        fewer = np.delete(chosen, weakest)
        shares_fewer, fit_fewer = expectation_maximisation(evidence[:, fewer])
        if fit_now - fit_fewer > PENALTY + 0.5 * np.log(len(evidence)):
            break
        chosen, found, fit_now = fewer, shares_fewer, fit_fewer
    shares[chosen] = found
    return shares


def identify(docs: DataFrame, langs: list[str], likelihood: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score, mixture``: main language, its share, and all shares."""
    shared = docs.sparkSession.sparkContext.broadcast(likelihood)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shares = mixture(text, shared.value) if langs and has_letter(text or "") else np.zeros(0)
                best = int(shares.argmax()) if len(shares) else -1
                rows.append((doc_id, langs[best] if len(shares) else UNKNOWN, min(1.0, float(shares[best])) if len(shares) else 0.0,
                             [(langs[i], float(shares[i])) for i in np.flatnonzero(shares)]))
            yield pd.DataFrame(rows, columns=["doc_id", "lang_pred", "score", "mixture"])
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double, mixture array<struct<lang: string, share: double>>")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, with the held-out fifth marked."""
    docs = read_texts(spark, tables_dir)
    return (identify(docs, *fit(docs)).withColumn("held_out", held_out(F.col("doc_id")))
            .select("doc_id", "held_out", "lang_pred", "score", "mixture"))
