import collections

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidelog.functions.text import words
from tidelog.operators.scan import BUCKET, arrival_splits, with_arrival_bucket
from tidelog.plans import words as W
from tidelog.sources.topics import read_topic, topic_path

from .conftest import topic_rows
from .models import java_split, word_updates


def test_java_split_rules(spark):
    lines = ["A  b", " a", "b  ", "", "   ", "a\tb,", None]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r.w for r in df.select(words(df.v).alias("w")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["b"], [""], [], ["a\tb,"], None]


def test_unicode_lower_case(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İx ﬁ",)], "v string")
    assert df.select(words(df.v).alias("w")).first().w == ["οδος", "i̇x", "ﬁ"]


def test_fixture_word_counts(spark):
    lines = ["A  b", " a", "b  ", "", "   ", "a\tb,"]
    df = topic_rows(spark, [(None, v, 0, i, i) for i, v in enumerate(lines)])
    got = {r.word: r["count"] for r in W.count_words(df).collect()}
    assert got == {"a": 2, "b": 2, "": 3, "a\tb,": 1}


def test_three_equal_words_give_one_two_three(spark):
    df = topic_rows(spark, [(None, "asd asd asd", 0, 0, 0), (None, "asd asd asd", 0, 0, 0)])
    rows = W.running_word_counts(df).orderBy("position").collect()
    assert [(r.word, r["count"]) for r in rows] == [("asd", 1), ("asd", 2), ("asd", 3)]


def test_word_count_matches_model(spark, data_dir):
    tables = f"{data_dir}/odd"
    pdf = pd.read_parquet(topic_path(tables, "text_lines"))
    expected = collections.Counter()
    for v in pdf.drop_duplicates(["kafka_partition", "kafka_offset"]).msg_value.dropna():
        expected.update(java_split(v.lower()))
    got = {r.word: r["count"] for r in W.word_count(spark, tables).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("rows_per_bucket", [10**9, 40])
def test_running_counts_match_model_with_any_bucketing(spark, data_dir, rows_per_bucket):
    tables = f"{data_dir}/odd"
    lines = read_topic(spark, topic_path(tables, "text_lines"))
    splits = arrival_splits(lines, rows_per_bucket=rows_per_bucket)
    assert (len(splits) > 5) == (rows_per_bucket == 40)
    got = sorted(tuple(r) for r in W.running_word_counts(lines, splits).collect())
    expected = sorted(word_updates(pd.read_parquet(topic_path(tables, "text_lines"))))
    assert got == expected


def test_buckets_hold_equal_numbers_of_tokens(spark):
    # Made-up lines: the first ten are much longer than the others.
    rows = [(None, "a b " * (500 if i < 10 else 1), 0, i, i) for i in range(100)] + [(None, None, 0, 100, 100)]
    lines = topic_rows(spark, rows)
    splits = W.token_splits(lines, rows_per_bucket=1100)
    found = with_arrival_bucket(W.tokens(lines), splits).groupBy(BUCKET).count().collect()
    assert len(found) > 5 and max(r["count"] for r in found) <= 2200
    assert W.running_word_counts(lines, splits).agg({"count": "max"}).first()[0] == 5090


def test_line_tokens_row_count_equals_total_words(spark, data_dir):
    tables = f"{data_dir}/odd"
    total = W.word_count(spark, tables).agg({"count": "sum"}).first()[0]
    toks = W.line_tokens(spark, tables)
    assert toks.columns == ["kafka_partition", "kafka_offset", "kafka_ts", "position", "token"]
    assert toks.count() == total


def test_wire_round_trip_and_format(spark):
    counts = spark.createDataFrame([("", 3), ("straße", 1), ("x", 2**40), ("neg", -3)], "word string, count bigint")
    wire = W.encode_word_counts(counts)
    rows = {bytes(r.msg_key): bytes(r.msg_value) for r in wire.collect()}
    assert rows[b""] == bytes([0, 0, 0, 0, 0, 0, 0, 3])
    assert rows["straße".encode()] == (1).to_bytes(8, "big")
    assert rows[b"neg"] == (-3).to_bytes(8, "big", signed=True)
    back = {(r.word, r["count"]) for r in W.decode_word_counts(wire).collect()}
    assert back == {(r.word, r["count"]) for r in counts.collect()}


def test_decode_skips_bad_records(spark):
    bad = spark.createDataFrame([(None, bytes(8)), (b"a", b"\x01"), (b"b", bytes(7) + b"\x05")],
                                "msg_key binary, msg_value binary")
    assert [(r.word, r["count"]) for r in W.decode_word_counts(bad).collect()] == [("b", 5)]


def test_distinct_estimate_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = W.word_count(spark, tables).count()
    est = W.distinct_word_estimate(spark, tables).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_guarantees(spark, data_dir):
    tables = f"{data_dir}/odd"
    exact = {r.word: r["count"] for r in W.word_count(spark, tables).collect()}
    n = sum(exact.values())
    got = {r.word: r.count_estimate for r in W.frequent_words_approx(spark, tables).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0009 * n and abs(exact[w] - c) <= 0.0001 * n for w, c in got.items())


def test_heavy_hitter_sketch_under_tight_memory(spark):
    # Few counters per task force the Misra-Gries reduction step to run.
    from tidelog.operators.sketches import heavy_hitters

    items = ["hot"] * 300 + ["warm"] * 120 + [f"w{i}" for i in range(600)]
    df = spark.createDataFrame([(x,) for x in items], "token string").repartition(3)
    got = {r.item: r.count_estimate for r in heavy_hitters(df, "token", 0.1, 0.02).collect()}
    assert set(got) == {"hot", "warm"}
    assert 300 - 0.02 * len(items) <= got["hot"] <= 300


def test_kafka_layout_round_trip(spark):
    import datetime as dt

    from tidelog.sources.kafka import as_kafka_records, as_topic_rows

    kafka = spark.createDataFrame(
        [(None, "A  b".encode(), "t", 0, 7, dt.datetime(2026, 3, 1), 1)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    lines = as_topic_rows(kafka)
    assert lines.columns == ["msg_key", "msg_value", "topic", "kafka_partition", "kafka_offset", "kafka_ts",
                             "kafka_ts_type"]
    counts = W.count_words(lines)
    out = {bytes(r.key): bytes(r.value) for r in
           as_kafka_records(counts, "word", W.encode_long(F.col("count"))).collect()}
    assert out == {b"a": (1).to_bytes(8, "big"), b"": (1).to_bytes(8, "big"), b"b": (1).to_bytes(8, "big")}


def test_custom_splitter(spark):
    df = topic_rows(spark, [(None, "A,b  a", 0, 0, 0)])
    got = {r.word: r["count"] for r in W.count_words(df, splitter=lambda t: F.split(t, "[, ]+")).collect()}
    assert got == {"a": 2, "b": 1}


def test_line_tokens_match_model(spark, data_dir):
    tables = f"{data_dir}/odd"
    pdf = pd.read_parquet(topic_path(tables, "text_lines")).drop_duplicates(["kafka_partition", "kafka_offset"])
    expected = collections.Counter()
    for r in pdf.itertuples():
        if r.msg_value is not None:
            for pos, w in enumerate(java_split(r.msg_value.lower())):
                expected[(r.kafka_partition, r.kafka_offset, pos, w)] += 1
    got = collections.Counter((r.kafka_partition, r.kafka_offset, r.position, r.token)
                              for r in W.line_tokens(spark, tables).collect())
    assert got == expected
