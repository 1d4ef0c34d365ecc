"""Personal data found by a semi-Markov conditional random field.

Words with digits, ``@``, ``=`` or ``:`` and names of secrets are places to
look. Every segment of bounded length that holds one is scored by features of
the whole span (its shape, size, digits, checksum and the text before it), and
a dynamic programme chooses boundaries and kinds together. Spans fixed by exact rules (e-mail and
IP addresses, payment cards, phone numbers) always stand: the programme fills
in the rest. Weights are learnt from written-out examples of each kind.

A null text counts as empty and has no spans.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import read_texts

# The first two also match a run of letters or digits that starts no address, so that
# a long run is read once and not again from each of its places; ``passes`` drops these.
RULES = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
    "ip": re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = [*RULES, "secret", "key"]
WORD = re.compile(r"\S+")
SECRETS = ["password", "passwd", "token", "secret", "api_key", "apikey", "access_token", "pwd"]
# Names of secrets are tried only at their first letters, which makes the search several times faster.
HINT = re.compile(rf"[0-9@=:]|[aApPsStT](?i:{'|'.join(name[1:] for name in SECRETS)})")
TOLD = re.compile(rf"""["']?(?:{'|'.join(SECRETS)})\b""", re.I)
ODD = re.compile(r"[^\W\d_][A-Z0-9]|[0-9][^\W\d_]")
MOST_WORDS = 4
# Spans that the field adds need this much more score than plain text.
MARGIN = 1.0
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the checksum of payment cards holds."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes(kind: str, found: str) -> bool:
    """The checks a rule's match must pass besides its pattern."""
    if kind == "email":
        return "@" in found
    if kind == "ip" and "." not in found:
        return False
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def fixed_spans(text: str) -> list[Span]:
    """Spans that the exact rules find, by start and then kind."""
    needs = {"email": "@", "ip": ".", "phone": "+", "card": ""}
    found = [(m.start(), m.end(), kind) for kind, rule in RULES.items() if needs[kind] in text
             for m in rule.finditer(text) if passes(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def span_features(before: str, span: str) -> list[str]:
    """Features of a whole candidate span and the text before it."""
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    upper = span.isupper() and letters > 0
    name = re.sub(r"[^a-z_]", "", re.split(r"[=:]", span)[0].lower()) if re.search(r"[=:]", span) else ""
    mixed = digits >= 2 and letters >= 2 and re.fullmatch(r"[A-Za-z0-9+/_-]{16,}", span) is not None
    # Whether a secret's name leads, and whether digits or capitals stand within the last word.
    told = TOLD.match(span) is not None, ODD.search(re.split(r"[=:\s]", span)[-1]) is not None
    checked = str(luhn(re.sub(r"[^0-9]", "", span))) if digits >= 12 else ""
    return ["bias", "checksum " + checked, f"no address {shape == '9.9.9.9' and not passes('ip', span)}",
            "shape " + shape[:12], f"digits {min(digits, 20)}", f"words {span.count(' ')}", f"named {name[-12:]}",
            f"long {min(len(span) // 8, 6)}", f"token {mixed} {upper}", "edge " + re.sub(r"\w", "a", span[:1] + span[-1:]),
            f"told {told}", "value " + str(bool(re.search(r"""[=:]\s*["']?[A-Za-z0-9+/_-]{8,}["']?$""", span))), "before " + before[-1:]]


def covered(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that ``spans``, sorted by start, cover: apart and in order."""
    apart: list[tuple[int, int]] = []
    for start, end, _ in spans:
        if apart and start < apart[-1][1]:
            start, end = apart[-1][0], max(apart.pop()[1], end)
        apart.append((start, end))
    return apart


def candidates(text: str, words: list[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Segments ``(first word, end word, start, end)`` free of taken stretches, without outer punctuation."""
    for i in range(len(words)):
        after = bisect_right(taken, words[i][0], key=itemgetter(1))
        free = taken[after][0] if after < len(taken) else len(text)
        for j in range(i + 1, min(len(words), i + MOST_WORDS) + 1):
            start, end = words[i][0], words[j - 1][1]
            while end > start and text[end - 1] in ".,;:!?)#&$%*":
                end -= 1
            if end > free:
                break
            if end > start and HINT.search(text, start, end):
                yield i, j, start, end


def lattice(text: str, words: list[tuple[int, int]], taken: list[tuple[int, int]], weights: dict[tuple[str, str], float]):
    """Scored segments by end word: ``(first word, score, kind, start, end, features)``."""
    by_end: list[list] = [[] for _ in range(len(words) + 1)]
    for i, j, start, end in candidates(text, words, taken):
        found = span_features(text[max(0, start - 1):start], text[start:end])
        for kind in KINDS:
            by_end[j].append((i, sum(weights.get((kind, f), 0.0) for f in found), kind, start, end, found))
    return by_end


def decode(text: str, words: list[tuple[int, int]], taken: list[tuple[int, int]], weights: dict[tuple[str, str], float]) -> list[Span]:
    """The segmentation of best total score; words outside segments score 0."""
    best: list[tuple[float, Span | None, int]] = [(0.0, None, 0)]
    for j, ending in enumerate(lattice(text, words, taken, weights)[1:], 1):
        options = [(best[j - 1][0], None, j - 1)]
        options += [(best[i][0] + score - MARGIN, (start, end, kind), i) for i, score, kind, start, end, _ in ending]
        best.append(max(options, key=lambda o: o[0]))
    spans, j = [], len(words)
    while j:
        _, span, before = best[j]
        spans += [span] if span else []
        j = before
    return spans[::-1]


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def train(examples: list[tuple[str, list[Span]]], epochs: int = 6, rate: float = 0.3, decay: float = 1e-3) -> dict[tuple[str, str], float]:
    """Maximise the conditional likelihood of the examples' segmentations."""
    weights: dict[tuple[str, str], float] = {}
    for epoch in range(epochs):
        for text, gold in random.Random(epoch).sample(examples, len(examples)):
            words = [m.span() for m in WORD.finditer(text)]
            ends = lattice(text, words, [], weights)
            forward = [0.0]
            for j in range(1, len(ends)):
                forward.append(log_sum([forward[j - 1], *(forward[i] + s for i, s, *_ in ends[j])]))
            backward = [0.0] * len(ends)
            parts: list[list[float]] = [[] for _ in ends]
            for j in range(len(ends) - 1, -1, -1):
                backward[j] = log_sum(parts[j] + [backward[j + 1]]) if j + 1 < len(ends) else 0.0
                for i, s, *_ in ends[j]:
                    parts[i].append(s + backward[j])
            change: Counter = Counter()
            for j, ending in enumerate(ends):
                for i, s, kind, start, end, found in ending:
                    wanted = ((start, end, kind) in gold) - math.exp(forward[i] + s + backward[j] - forward[-1])
                    if abs(wanted) > 1e-4:
                        for f in found:
                            change[kind, f] += wanted
            for f, x in change.items():
                weights[f] = weights.get(f, 0.0) * (1 - decay) + rate * x
    return weights


def examples(count: int = 500, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Made-up sentences that hold personal data of each kind, or numbers that are none."""
    r = random.Random(seed)
    some = lambda chars, n: "".join(r.choice(chars) for _ in range(n))
    digits, hexa, low = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    mixed = low + low.upper() + digits

    def secret() -> str:
        quote = r.choice(["", "", '"', "'"])
        sign = r.choice(["=", "=", " = ", ": ", " "])
        chars = r.choice([hexa, mixed, low + low.upper()] + [low] * (sign != " "))
        return r.choice(SECRETS) + sign + quote + some(chars, r.randint(12, 40)) + quote

    def card(valid: bool = True) -> str:
        return next(n for n in iter(lambda: some("456", 1) + some(digits, 15), "") if luhn(n) == valid)
    kinds = {
        "email": lambda: f"{some(low, 6)}.{some(digits, 2)}@{some(low, 5)}.example.com",
        "ip": lambda: ".".join(str(r.randint(1, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: f"+{r.randint(1, 99)} ({some(digits, 3)}) {some(digits, 3)}-{some(digits, 4)}",
        "secret": secret,
        "key": lambda: r.choice(["AKIA", "ASIA"]) + some(low.upper() + "234567", 16),
        "": lambda: r.choice([card(False), card(False), f"10.{r.randint(0, 9)}.{r.randint(256, 999)}.{r.randint(1, 999)}", some("123456789", r.randint(1, 6)), f"{r.randint(1, 9)}.{r.randint(0, 9)}", f"{r.randint(1, 28)}/{r.randint(1, 12)}/20{some('012', 1)}{some(digits, 1)}",
                              f"x={r.randint(1, 99)}", f"a{r.randint(1, 9)}", f"version {r.randint(1, 9)}.", f"@{some(low, 5)}", f"{some(low, 4)}={some(low, 5)}",
                              *(f"{r.choice(SECRETS)}{mark} {some(low, r.randint(2, 9))}" for mark in ("", ":")), f"{some(low, 6)}: {some(low, r.randint(2, 14))}", f"https://{some(low, 7)}.example.org/{some(low, 5)}"]),
    }
    made = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(r.randint(1, 3)):
            text += " ".join(some(low, r.randint(2, 9)) for _ in range(r.randint(1, 3))) + " "
            kind = r.choice([*kinds, ""])
            found = kinds[kind]()
            if kind:
                spans.append((len(text), len(text) + len(found), kind))
            text += found + r.choice([" ", ". ", ", "])
        made.append((text, spans))
    return made


@cache
def trained_weights() -> dict[tuple[str, str], float]:
    """Weights learnt once per process from the written-out examples."""
    return {f: round(x, 4) for f, x in train(examples()).items() if abs(x) > 0.01}


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words as ``(start, end)``. Every segment with a hint lies within one run."""
    words = [m.span() for m in WORD.finditer(text)]
    starts = [start for start, _ in words]
    first = last = at = 0
    while hint := HINT.search(text, at):
        word = bisect_right(starts, hint.start()) - 1
        at = words[word][1]
        if word - MOST_WORDS >= last:
            if last:
                yield words[first:last]
            first = word - MOST_WORDS + 1
        last = word + MOST_WORDS
    if last:
        yield words[first:last]


def find_spans(text: str | None, weights: dict[tuple[str, str], float]) -> tuple[list[Span], list[Span]]:
    """Spans fixed by rules, and all spans by start."""
    text = text or ""
    if not HINT.search(text):
        return [], []
    fixed = fixed_spans(text)
    every, taken = list(fixed), covered(fixed)
    for words in stretches(text):
        every += decode(text, words, taken, weights)
    return fixed, sorted(every, key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders, all columns kept."""
    weights = trained_weights()

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, find_spans(t, weights)[1]) for t in texts], dtype=object)
    return docs.withColumn("text", run("text"))


def detect(docs: DataFrame) -> DataFrame:
    """``doc_id, fixed, spans``: spans of the exact rules, and all spans, of every text."""
    weights = trained_weights()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(t, weights) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fixed": [f for f, _ in found], "spans": [s for _, s in found]})
    span = "array<struct<start: int, end: int, kind: string>>"
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, fixed {span}, spans {span}")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each fixed kind in every document, a digest of those spans, and all spans as text."""
    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return detect(read_texts(spark, tables_dir)).select(
        "doc_id", *map(number, RULES), F.sha2(joined("fixed"), 256).alias("base_sha256"), joined("spans").alias("spans"))
