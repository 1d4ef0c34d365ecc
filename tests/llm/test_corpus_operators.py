"""Every text-corpus operator on small rows that are made up here, odd ones included."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidelog.llm import (common, fingerprints, html_text, language, leaks, licences, line_dedup, manifest, packing,
                         personal_data, quality, ranked_search, shards, simhash)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, rank string"
LONG = "word " * 30_000


def docs(spark, texts, langs=None):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, t, langs[i] if langs else "en", "s", 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n ", "one", "a b", LONG, "Same text here", "Same text here", "\x00é\U0001F600 x"]


def odd_docs(spark, texts):
    """Documents with one row repeated, one row without an id, and one id with two texts."""
    table = docs(spark, texts)
    more = [(5, LONG), (None, "no id"), (3, "another text")] if texts else []
    rows = [(i, t, None, None, None, "x", "y") for i, t in more]
    return table.union(spark.createDataFrame(rows, SCHEMA)), len(texts) + len(more)


@pytest.mark.parametrize("texts", [[], ODD])
def test_every_operator_takes_odd_and_no_rows(spark, texts):
    table, n = odd_docs(spark, texts)
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, None), (2, ""), (None, "x y")], "item_id long, text string")
    assert simhash.near_duplicates(table).count() == n
    assert licences.find_licences(table).count() == n
    assert personal_data.detect(table).count() == n
    assert personal_data.mask(table).columns == table.columns
    assert quality.score(table, quality.fit(table, labels)).where("score between 0 and 1").count() == n
    assert language.identify(table, *language.fit(table)).count() == n
    assert leaks.find_leaks(table, items).count() == 0
    assert leaks.without_leaks(table, items).count() == n
    assert shards.balanced_shards(table, 4).count() == n
    assert fingerprints.with_next_text(table).where("next_text is not null").count() == n
    found = {x[0]: x[1] for x in ranked_search.search(table, items, "item_id").groupBy("item_id").count().collect()}
    assert found == ({None: 1} if n else {})  # "x y" has one text with an x
    runs = line_dedup.LineRuns(min_documents=2)
    runs.add(table)
    assert line_dedup.drop_lines(table, runs.common()).count() == n
    leaves = table.withColumn("leaf", manifest.leaf_hash(F.col("doc_id"), F.col("text")))
    proofs = manifest.manifest(leaves, "lang", "doc_id", "leaf", F.struct("doc_id"))
    assert proofs.where(manifest.fold(F.col("node"), F.col("path")) == F.col("root")).count() == n
    pages = table.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    assert html_text.extract(pages).where("text is not null").count() == n


def test_stages_keep_columns_and_lose_no_different_text(spark, tmp_path):
    import corpus_pipeline as stages

    table, n = odd_docs(spark, ODD)
    spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None), (2, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in stages.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).schema == table.schema
        assert stage(spark, table.limit(0), str(tmp_path)).count() == 0
    good = stages.keep_good_texts(spark, table, str(tmp_path))
    assert good.count() == n and good.where("score = 'x'").count() == n
    single = stages.keep_one_of_each(spark, table, str(tmp_path)).select("doc_id", "text").collect()
    # Null, empty and blank texts are copies, and so are the equal texts.
    expected = [(0, None), (3, "one"), (4, "a b"), (5, LONG), (6, "Same text here"), (8, ODD[8]), (None, "no id"), (3, "another text")]
    assert sorted(map(repr, map(tuple, single))) == sorted(map(repr, expected))
    assert stages.pack_sequences(spark, table, str(tmp_path)).where("start = 0").count() == n


def test_near_duplicates_equal_brute_force(spark):
    r = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(r.choice(words, 300)) for _ in range(30)]
    texts += [t.replace(" w1", " w2", 1) for t in texts[:20]] + texts[:5] + [None, "", "Ab  c", "aB\tC"]

    def mark(text):
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    marks = [mark(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {x["doc_id"]: (x["bits"] % 2 ** 64, x["component_id"]) for x in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (marks[i], component[i]) for i in range(len(texts))}


def test_links_find_every_pair_within_three_bits(spark):
    r = np.random.default_rng(2)
    base = [int(x) for x in r.integers(0, 2 ** 63, 40)]
    marks = sorted({b ^ sum(1 << int(p) for p in r.choice(63, k, replace=False)) for b in base for k in (0, 1, 2, 3, 4)})
    table = spark.createDataFrame([(m,) for m in marks], "bits long")
    expected = {(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3}
    found = simhash.links(table.distinct(), 3)
    assert {tuple(x) for x in found.collect()} == expected
    # Each fingerprint has 64 variants: too many to pass through the driver.
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().toString()


def test_components_of_a_long_chain(spark):
    nodes = spark.range(60).select(F.col("id").alias("node"))
    edges = spark.range(49).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = common.connected_components(nodes, edges)
    assert {x["node"]: x["component"] for x in found.collect()} == {i: 0 if i < 50 else i for i in range(60)}
    # The planner's estimate must not multiply from round to round.
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 60


def test_fingerprints_are_order_free_and_incremental(spark):
    a, b = fingerprints.fingerprint("x\ny\nz"), fingerprints.fingerprint("z\nx\ny")
    assert fingerprints.as_hex(a) == fingerprints.as_hex(b) != fingerprints.as_hex(fingerprints.fingerprint("x\ny\ny\nz"))
    assert fingerprints.as_hex(fingerprints.updated(a, ["new"], ["y"])) == fingerprints.as_hex(fingerprints.fingerprint("x\nz\nnew"))
    texts = [f"text {i}" for i in range(50)] + [None]
    got = {x["doc_id"]: x["next_text"] for x in fingerprints.with_next_text(docs(spark, texts)).collect()}
    assert got == {i: texts[i - 1] or "" for i in range(len(texts))}


@pytest.mark.parametrize("lines", [10, 100, 1000, 20_000])
def test_likeness_holds_for_texts_of_any_length(lines):
    def near(i):
        a, b = ("\n".join(f"{i} {n}" for n in range(start, start + lines)) for start in (0, lines // 2))
        return fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    assert np.mean([near(i) for i in range(30)]) == pytest.approx(1 / 3, abs=0.06)


def test_packing_is_complete_and_nearly_full(spark):
    texts = [("alpha beta " * int(n)) for n in np.random.default_rng(3).integers(1, 3000, 60)] + ODD + ["a <|endoftext|> b"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces = packing.pack(common.materialize(packing.token_pieces(docs(spark, texts), path))).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == len(by_doc.get(p["doc_id"], b"")) // 4
        by_doc[p["doc_id"]] = by_doc.get(p["doc_id"], b"") + bytes(p["ids"])
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert by_doc[i] == np.array(ids, "<u4").tobytes()
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    assert len(by_sequence) <= 1 + -(-sum(p["length"] for p in pieces) // packing.CAPACITY)


def test_fullest_combination_equals_exhaustive_search():
    from itertools import product

    r = np.random.default_rng(4)
    for _ in range(60):
        counts = {int(n): int(r.integers(1, 4)) for n in r.integers(1, 40, 5)}
        first = max(counts)
        taken = packing.fullest(first, counts, 60)
        assert all(k <= counts[n] for n, k in taken.items()) and taken[first] >= 1
        sums = [sum(n * k for n, k in zip(counts, ks)) for ks in product(*(range(c + 1) for c in counts.values())) if ks[list(counts).index(first)]]
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= 60)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"t{i}" for i in range(150)] + [f"c{i // 4}" for i in range(120)] + ["hot"] * 130
    rows = shards.balanced_shards(docs(spark, texts), 8).collect()
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        by_text.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        assert r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) and r["size"] == len(texts[r["doc_id"]]) + 16
    assert sorted(map(len, by_shard.values())) == [50] * 8
    assert all(sorted(s) == list(range(50)) for s in by_shard.values())
    copies = [len(s) for t, s in by_text.items() if t[0] == "c"]
    assert sum(copies) / len(copies) < 1.6  # spread at random, four copies lie in 3.3 shards on average


def test_shards_keep_many_pairs_together(spark):
    rows = shards.balanced_shards(docs(spark, [f"p{i // 2}" for i in range(10_000)] + [f"t{i}" for i in range(10_000)]), 40).collect()
    place = {r["doc_id"]: r["shard"] for r in rows}
    assert np.mean([place[i] == place[i + 1] for i in range(0, 10_000, 2)]) > 0.95


def test_leaks_find_items_that_stand_in_texts(spark):
    r = np.random.default_rng(5)
    words = [f"w{i}" for i in range(900)]
    say = lambda n: " ".join(r.choice(words, n))
    items = [(i, f"{say(20)}. {say(8)}.") for i in range(40)]
    texts = [f"{say(int(r.integers(0, 400)))} {t} {say(50)}" for _, t in items[:20]] + [say(300) for _ in range(30)]
    texts.append(items[3][1].split(". ")[0])  # the question without its answer
    found = leaks.find_leaks(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x["doc_id"], x["item_id"]) for x in found} == {(i, i) for i in range(20)}


def test_index_scores_equal_plain_bm25():
    index = leaks.ItemIndex([(i, t) for i, t in enumerate(["a b c d", "b c x y z", "q r a", "d d d e"])])
    terms = np.array([index.terms[w] for w in (b"a", b"b", b"d")])
    _, item, impact = index.items.of(terms)
    plain = np.bincount(item, impact, 4)
    assert dict(next(index.above(terms, 0.3))[1]) == pytest.approx({i: s for i, s in enumerate(plain) if s >= 0.3})


def test_licence_phrases_and_statements(spark):
    texts = ["MIT License, and the Apache\nLicense!", "Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License v2.1",
             "cc by-nc 4.0", "submit licenses", None, "mit license mit license"]
    got = {x["doc_id"]: x for x in licences.find_licences(docs(spark, texts)).collect()}
    assert [got[i]["n_words"] for i in range(7)] == [6, 8, 7, 5, 2, 0, 4]
    phrases = {i: [(m["first"], m["label"]) for m in got[i]["phrases"]] for i in got}
    assert phrases == {0: [(0, "mit"), (4, "apache")], 1: [(3, "apache")], 2: [(2, "gpl")], 3: [], 4: [], 5: [], 6: [(0, "mit"), (2, "mit")]}
    labels = {i: {m["label"] for m in got[i]["statements"]} for i in got}
    assert labels[1] == {"apache-2.0"} and labels[2] == {"lgpl-2.1"} and labels[3] == {"cc-by-nc-4.0"} and labels[4] == set()


def test_personal_data_rules_and_added_spans():
    # Made-up addresses, numbers and a made-up password.
    text = 'Mail a.b@x.example.org, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111, +1 (555) 555-0100. password=ab12cd34ef56ab78 end 42'
    fixed, spans = personal_data.find_spans(text, personal_data.trained_weights())
    assert [(k, text[s:e]) for s, e, k in fixed] == [("email", "a.b@x.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert {(k, text[s:e]) for s, e, k in set(spans) - set(fixed)} == {("secret", "password=ab12cd34ef56ab78")}
    assert "4111" not in personal_data.masked(text, spans) and personal_data.masked(text, spans).endswith("<secret> end 42")


@pytest.mark.parametrize("text, secret", [
    # Made-up passwords and tokens.
    ("password: aBcDeFgHiJkLmNoP", "password: aBcDeFgHiJkLmNoP"),
    ("user=bob password: ab12cd34ef56ab78", "password: ab12cd34ef56ab78"),
    ("the token aBcDeFgHiJkLmNoP is new", "token aBcDeFgHiJkLmNoP"),
    ("A new password: required for token users", None),
])
def test_secrets_of_letters_and_beside_other_settings(text, secret):
    _, spans = personal_data.find_spans(text, personal_data.trained_weights())
    assert [(k, text[s:e]) for s, e, k in spans] == ([("secret", secret)] if secret else [])


def test_windows_lose_no_span_of_the_whole_text():
    text = "a b c d e f x=1 g h i j k l m 2 n o p q r s t u token = ab12cd34ef56ab78 v w y z"
    words, weights = [m.span() for m in personal_data.WORD.finditer(text)], personal_data.trained_weights()
    inside = [set(run) for run in personal_data.stretches(text)]
    for i, j, _, _ in personal_data.candidates(text, words, []):
        assert any(set(words[i:j]) <= run for run in inside)
    assert personal_data.find_spans(text, weights)[1] == personal_data.decode(text, words, [], weights)


def test_decoding_equals_exhaustive_search():
    text = "x token = ab12cd34ef56ab78 7 y"
    words, weights = [m.span() for m in personal_data.WORD.finditer(text)], personal_data.trained_weights()
    ends = personal_data.lattice(text, words, [], weights)

    def best(j):
        return 0.0 if j == 0 else max([best(j - 1), *(best(i) + s - personal_data.MARGIN for i, s, *_ in ends[j])])
    chosen = personal_data.decode(text, words, [], weights)
    total = sum(next(s for e in ends for _, s, k, a, b, _ in e if (a, b, k) == span) - personal_data.MARGIN for span in chosen)
    assert total == pytest.approx(best(len(words)))


def test_quality_and_language_on_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = common.read_table(spark, tables, "labels")
    scored = quality.score_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([x["predicted"] == x["quality"] for x in scored]) > 0.95
    langs = common.read_table(spark, tables, "documents").select("doc_id", "lang")
    found = language.identify_languages(spark, tables).join(langs, "doc_id").where("held_out").collect()
    assert np.mean([x["lang_pred"] == x["lang"] for x in found]) > 0.97


def test_mixture_gives_both_languages():
    spec = {"aa": "kato lemi ", "bb": "xyrr zzuq "}
    table = np.stack([np.bincount(language.trigrams(t * 200), minlength=1 << language.BITS) + 0.5 for t in spec.values()], 1)
    likelihood = np.log(table / table.sum(0))
    likelihood[0] = 0
    assert language.mixture(spec["aa"] * 70 + spec["bb"] * 30, likelihood) == pytest.approx([0.7, 0.3], abs=0.05)
    assert language.mixture(spec["bb"] * 9, likelihood) == pytest.approx([0, 1])


def test_main_text_of_a_page():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/x">Home</a><li><a href="/y">News</a></ul></nav>
      <div class="ad">Buy now.</div><article><h1>The title</h1><p>First &amp; <b>bo</b>ld<br>line.<p>Second    paragraph of the story.</article>
      <section class="comments"><p>A reader says something.</p></section><footer>&copy; someone</footer></body></html>"""
    assert html_text.main_texts([page, None, "<p"], html_text.trained_network())[:2] == ["The title First & bold line. Second paragraph of the story.", ""]


def test_rows_pass_whole_texts_to_hashes():
    assert fingerprints.edited("abcdef", "xy") == "abcxy" and fingerprints.edited("a", "b") == "a"
    assert hashlib.sha256(fingerprints.edited("abcd", "wxyz").encode()).hexdigest() == hashlib.sha256(b"abwx").hexdigest()


def test_personal_data_rules_equal_plain_patterns_and_long_texts_stay_quick():
    """The exact rules find what their plain patterns find; time grows with the text and not its square."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    r = random.Random(4)
    for _ in range(3000):
        text = "".join(r.choice(["a", "b@", "@c.d", "1", ".", "2.3.", "+1", "4 5", " ", "-"]) for _ in range(r.randint(1, 25)))
        found = [s for s in personal_data.fixed_spans(text) if s[2] in plain]
        wanted = [(m.start(), m.end(), kind) for kind, rule in plain.items() for m in re.finditer(rule, text)
                  if kind != "ip" or all(int(part) <= 255 for part in m[0].split("."))]
        assert sorted(found) == sorted(wanted), text
    weights = personal_data.trained_weights()
    start = time.monotonic()
    fixed, _ = personal_data.find_spans("x" * 300_000 + " @ " + "host 10.0.0.7 up\n" * 30_000, weights)
    assert len(fixed) == 30_000 and time.monotonic() - start < 20


def test_main_text_in_containers_without_telling_names():
    """Pages made up for this test: an article in plain containers stands out from menus, notices, adverts and comments."""
    said = ["River levels", "The river rose by two metres after a week of heavy rain in the hills.",
            "Farmers moved their cattle to higher ground, and the old bridge was closed to all traffic.", "Engineers expect the water to fall again by the end of the month."]
    check_page_parts(said)
    check_page_parts([said[0], said[1], said[3]])


def check_page_parts(said):
    """An article of a heading and paragraphs is found whole and alone beside other parts of a page."""
    article = f"<h1>{said[0]}</h1>" + "".join(f"<p>{p}</p>" for p in said[1:])
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul>'
    notice = "<div>We use cookies on this site. Accept them or change your settings.</div>"
    advert = "<div>Sponsored: buy two pairs of shoes and get free shipping today!</div>"
    comments = "<div><p>3 replies</p><p>Thanks for this, I had no idea it was so bad.</p><p>My uncle lives there and says the same.</p></div>"
    pages = [before + box + article + "</div>" + after for box in ("<div>", '<div class="zq81 kappa">', "<div don't>")
             for before, after in ((menu, ""), (notice, ""), ("", advert), ("", comments), (menu + notice, advert + comments))]
    assert html_text.main_texts(pages, html_text.trained_network()) == [" ".join(said)] * len(pages)


def test_tags_with_stray_quotes():
    """A quote opens a value only after an equals sign; many unclosed ones take time that grows with the page."""
    def texts(page):
        return [text for _, text, _ in html_text.blocks(page)]
    assert texts("<p don't>one</p><p title=\"a>b\">two<p x='>'>three") == ["one", "two", "three"]
    assert texts('one<p class="never closed>two</p>') == ["one"]
    assert texts("a<!-->b<!-- x --!>c</ y>d<script>no</script >e") == ["abcd", "e"]
    start = time.monotonic()
    for part in ('<p class="x>a</p>', "<a '", "<p a='>", "<"):
        html_text.blocks(part * 100_001)
    assert time.monotonic() - start < 20
