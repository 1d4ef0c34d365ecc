import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidelog.operators.scan import arrival_splits
from tidelog.plans import votes as V
from tidelog.sources.topics import read_topic, topic_path

from .conftest import topic_rows
from .models import current_vote_changes, delimited_kept, keyed_kept, running_colour


def counts(df):
    return {r.color: r["count"] for r in df.collect()}


def test_keyed_fixture(spark):
    rows = [("Alex", "red"), ("Gogo", "blue"), ("Rrr", "green"), ("KOKO", "asd"), ("KOKO", "red"),
            ("Alex", "RED"), (None, "red"), ("Bo", " red"), ("Bo", "ｒｅｄ"), ("Bo", None), ("Bo", "green\n")]
    df = topic_rows(spark, [(k, v, 0, i, i) for i, (k, v) in enumerate(rows)])
    assert counts(V.count_by_colour(V.kept_keyed_votes(df))) == {"red": 3, "blue": 1, "green": 1}
    reasons = {r.kafka_offset: r.reason for r in V.keyed_rejects(df).collect()}
    assert reasons == {3: "colour_not_allowed", 6: "null_key", 7: "colour_not_allowed",
                       8: "colour_not_allowed", 9: "null_value", 10: "colour_not_allowed"}


def test_delimited_fixture(spark):
    good = ["Mark,red", "Alex,blue", "Bob,asd", "Steve,red"]
    bad = ["a,RED", "a, red", "a,b,c", "é,red", "a,red\n", ",red", "a red", None]
    df = topic_rows(spark, [(None, v, 0, i, i) for i, v in enumerate(good + bad)])
    assert counts(V.count_by_colour(V.kept_delimited_votes(df))) == {"red": 2, "blue": 1}
    reasons = {r.kafka_offset: r.reason for r in V.delimited_rejects(df).collect()}
    assert reasons == {2: "colour_not_allowed", 4: "colour_not_allowed", 5: "bad_format", 6: "bad_format",
                       7: "bad_format", 8: "bad_format", 9: "bad_format", 10: "bad_format",
                       11: "null_value"}


def test_current_votes_fixture_with_retraction_and_zero_row(spark):
    values = ["Mark,red", "Alex,blue", "Bob,red", "Mark,green", "Alex,pink", "Bob,red", "Alex,green"]
    df = topic_rows(spark, [(None, v, 0, i + 1, i) for i, v in enumerate(values)])
    kept = V.kept_delimited_votes(df)
    assert counts(V.current_counts(kept)) == {"red": 1, "green": 2, "blue": 0}
    updates = sorted((r.kafka_offset, r.color, r["count"]) for r in V.running_current_counts(V.vote_deltas(kept)).collect())
    assert updates == [(1, "red", 1), (2, "blue", 1), (3, "red", 2), (4, "green", 1), (4, "red", 1),
                       (7, "blue", 0), (7, "green", 2)]


@pytest.mark.parametrize("rows_per_bucket", [10**9, 100])
def test_vote_jobs_match_model(spark, data_dir, rows_per_bucket):
    tables = f"{data_dir}/odd"
    keyed = read_topic(spark, topic_path(tables, "keyed_votes"))
    lines = read_topic(spark, topic_path(tables, "vote_lines"))
    k_model = keyed_kept(pd.read_parquet(topic_path(tables, "keyed_votes")))
    d_model = delimited_kept(pd.read_parquet(topic_path(tables, "vote_lines")))

    ks = arrival_splits(keyed, rows_per_bucket=rows_per_bucket)
    got = sorted(tuple(r) for r in V.running_colour_counts(V.kept_keyed_votes(keyed), ks).collect())
    assert got == sorted(running_colour(k_model))

    ds = arrival_splits(lines, rows_per_bucket=rows_per_bucket)
    kept = V.kept_delimited_votes(lines)
    deltas, updates, final = current_vote_changes(d_model)
    got_deltas = sorted(tuple(r) for r in V.vote_deltas(kept, ds)
                        .select("kafka_partition", "kafka_offset", "voter", "color", "delta").collect())
    assert got_deltas == sorted(deltas)
    got_updates = sorted(tuple(r) for r in V.running_current_counts(V.vote_deltas(kept, ds), ds).collect())
    assert got_updates == sorted(updates)
    assert counts(V.current_counts(kept)) == final


def test_latest_vote_is_case_sensitive_per_voter(spark):
    df = topic_rows(spark, [(None, "Ab1,red", 0, 0, 0), (None, "ab1,blue", 0, 1, 1), (None, "Ab1,green", 1, 0, 1)])
    latest = {r.voter: r.color for r in V.latest_votes(V.kept_delimited_votes(df)).collect()}
    assert latest == {"Ab1": "green", "ab1": "blue"}


def test_colour_voters_estimate(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    kept = V.kept_keyed_votes(read_topic(spark, topic_path(tables, "keyed_votes")))
    exact = {r.color: r.n for r in kept.groupBy("color").agg(F.count_distinct("voter").alias("n")).collect()}
    est = {r.color: r.voters for r in V.colour_voters_approx(spark, tables).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_vote_count_wire_includes_zero_rows(spark):
    df = spark.createDataFrame([("blue", 0), ("red", 3)], "color string, count bigint")
    rows = {bytes(r.msg_key): bytes(r.msg_value) for r in V.encode_colour_counts(df).collect()}
    assert rows == {b"blue": bytes(8), b"red": bytes(7) + b"\x03"}
