"""Ranked search, removal of common lines and manifests against brute-force versions on made-up rows."""

import hashlib
import math
import os
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tidelog.llm import line_dedup, manifest, ranked_search

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWERED = str.maketrans(UPPER, UPPER.lower())
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def save(spark, folder, name, rows, schema, files=1):
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts():
    """Texts with repeated words, frequent lines, copies, and null, empty and blank ones."""
    r = np.random.default_rng(11)
    words = ["The", "the", "Été", "été", "x1", "don't", "a_b", "naïve", *[f"w{i}" for i in range(200)]]
    lines = [" ".join(r.choice(words, r.integers(1, 9))) for _ in range(60)]
    made = ["\n".join(r.choice(lines, r.integers(1, 12))) for _ in range(300)]
    made += [t.upper() + " \t" for t in made[:15]] + made[:20] + [None, "", "\n\n", " \n", "ends\n", "É\né", "\x85kept\xa0"]
    return [*made, "long " * 20_000 + "\n" + lines[0]]


def counts(text):
    return Counter(TERM.findall((text or "").translate(LOWERED)))


def test_search_equals_scoring_every_text(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 8)  # deep trees
    items = [(1, "the x1 W5 w6 w7"), (2, "naïve ÉTÉ don"), (3, None), (4, "nowhere"), (5, texts[0]), (6, "w1 w1 w1")]
    save(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string", 3)
    save(spark, tmp_path, "benchmark", items, "item_id long, text string")
    docs = [counts(t) for t in texts]
    n_docs, n_terms = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    holding = Counter(t for d in docs for t in d)
    expected = []
    for item, text in items:
        found = []
        for doc_id, d in enumerate(docs):
            m = 50 + 50 * sum(d.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * d[t] // (1000 * d[t] + 20 * m))
                        for t in counts(text) if t in d)
            found += [(-score, doc_id)] * (score > 0)
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:50], 1)]
    assert sorted(map(tuple, ranked_search.rank_documents(spark, str(tmp_path)).collect())) == sorted(expected)


def test_similar_documents_are_pruned(monkeypatch):
    """Of two groups of near-equal documents, a query for one never scores the other."""
    monkeypatch.setattr(ranked_search, "LEAF", 8)
    terms = np.repeat([[0, 1], [2, 3]], 64, 0).ravel()
    root = ranked_search.Vectors(np.full(128, 2), terms, np.full(256, 1000) + np.arange(256) % 7, 4).tree()
    scored = []
    real = ranked_search.Ball.scores
    monkeypatch.setattr(ranked_search.Ball, "scores", lambda ball, *a: scored.extend(ball.rows) or real(ball, *a))
    best = ranked_search.Best(5)
    ranked_search.search_tree(root, np.arange(128), np.array([0, 1]), np.array([9, 9]), best)
    assert len(best.ids) == 5 and max(scored) < 64


def test_common_lines_equal_counting_them(spark, texts, tmp_path):
    save(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string", 7)

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWERED)
    split = [(t or "").split("\n") for t in texts]
    documents = Counter(k for lines in split for k in {key(x) for x in lines})
    expected = []
    for doc_id, lines in enumerate(split):
        kept = [x for x in lines if not key(x) or documents[key(x)] < 10]
        expected.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sum(e[2] for e in expected) > 100
    assert sorted(map(tuple, line_dedup.drop_common_lines(spark, str(tmp_path)).collect())) == expected


def test_runs_merge_into_levels_and_leave_settled_keys_out(spark):
    index = line_dedup.LineRuns(min_documents=3)
    batch = spark.createDataFrame([("often\nonce",), ("often",), ("Often ",)], "text string")
    for documents in (3, 3, 3, 3):
        index.add(batch)
        assert index.common().select("documents").collect() == [(documents,)] or index.common().count() == 2
    assert [len(level) for level in index.levels] == [0, 0, 1]
    assert sorted(x["documents"] for x in index.common().collect()) == [3, 4]  # "often" once, "once" four times


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of hashes, and for each the siblings to the left and right, level by level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = nodes[place // 2 * 2:place // 2 * 2 + 2]
            path.append((run[:place % 2], run[place % 2 + 1:]))
        places = [p // 2 for p in places]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("digits", [1, 3, 8])
def test_manifest_equals_a_tree_built_in_memory(spark, tmp_path, monkeypatch, digits):
    monkeypatch.setattr(manifest, "BLOCK_DIGITS", digits)
    monkeypatch.setattr(manifest.leaf_proofs, "__defaults__", (digits,))
    langs = ["en"] * 37 + ["é"] + [None] * 8 + ["z"] * 5 + ["de"] * 2
    rows = [(3 * i, None if i % 9 == 4 else f"täxt {i}", lang, None if i % 5 == 0 else "s", None if i % 4 == 0 else i)
            for i, lang in enumerate(langs)]
    save(spark, tmp_path, "documents", rows, "doc_id long, text string, lang string, source string, n_chars long", 3)

    def leaf(doc_id, text, lang, source, n_chars):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])
    order = sorted(set(langs), key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: [r for r in rows if r[2] == x] for x in order}
    below = {x: tree([leaf(*r) for r in groups[x]]) for x in order}
    root, above = tree([below[x][0] for x in order])
    expected = []
    for x, upper in zip(order, above):
        for row, path in zip(groups[x], below[x][1]):
            altered = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
            folded = leaf(*row[:4], row[4] + 1) if altered else leaf(*row)
            for left, right in path + upper:
                folded = digest(*left, folded, *right)
            proof = digest(*[s for step in path + upper for side in step for s in side])
            expected.append((row[0], leaf(*row), below[x][0], root, proof, folded, not altered))
    assert sorted(map(tuple, manifest.document_manifest(spark, str(tmp_path)).collect())) == sorted(expected)


def test_operators_run_on_workers_without_the_package(tmp_path):
    """The driver finds the package by its own path, which workers do not get."""
    script = f"""
import os, sys
sys.path.insert(0, {str(Path(__file__).resolve().parents[2])!r})
from pyspark.sql import SparkSession, functions as F
from tidelog.llm import html_text, packing, personal_data, ranked_search
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(1, "write to ann@example.org"), (2, None)], "doc_id long, text string")
pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
assert html_text.extract(pages).count() == 2
assert packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).count() == 2
assert personal_data.detect(docs).where("size(fixed) = 1").count() == 1
assert ranked_search.search(docs, docs.withColumnRenamed("doc_id", "item_id"), "item_id").count() == 1
"""
    path = tmp_path / "job.py"
    path.write_text(script)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(path)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
