"""The bucketed running scan against a sequential model, on random inputs."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelog.operators.scan import arrival_splits, running
from tidelog.plans.profiles import profile_periods

from .conftest import BASE_TS, topic_rows

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),   # key, one of them hot
              st.integers(0, 40),                                 # broker second (ties allowed)
              st.one_of(st.none(), st.integers(-5, 5))),          # value, sometimes null
    min_size=1, max_size=60)


def model(rows):
    """Per key, in (ts, offset) order: running sum, last non-null, last non-null before."""
    out, state = {}, {}
    for off, (key, ts, v) in sorted(enumerate(rows), key=lambda r: (r[1][1], r[0])):
        total, last = state.get(key, (0, None))
        before = last
        total += v or 0
        last = v if v is not None else last
        state[key] = (total, last)
        out[off] = (total, last, before)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, rows_per_bucket=st.sampled_from([1, 3, 10, 10**6]))
def test_running_matches_sequential_model(spark, rows, rows_per_bucket):
    start = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame(
        [(k, start + dt.timedelta(seconds=ts), 0, off, v) for off, (k, ts, v) in enumerate(rows)],
        "k string, kafka_ts timestamp, kafka_partition int, kafka_offset bigint, v int")
    splits = arrival_splits(df, rows_per_bucket=rows_per_bucket)
    out = running(df, ["k"], ["kafka_ts", "kafka_partition", "kafka_offset"], splits,
                  sums={"s": F.coalesce(F.col("v"), F.lit(0))},
                  lasts={"l": F.col("v")}, prior_lasts={"p": F.col("v")})
    got = {r.kafka_offset: (r.s, r.l, r.p) for r in out.collect()}
    assert got == model(rows)


EVENTS = st.lists(
    st.tuples(st.sampled_from(["change", "purchase"]),
              st.sampled_from(["u1", "u1", "u2", "u1 ", None]),      # hot user, a trailing-space key, null
              st.one_of(st.none(), st.sampled_from(["", "v1", "v2"])),
              st.integers(0, 15)),                                    # broker second (ties allowed)
    min_size=1, max_size=50)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=EVENTS, rows_per_bucket=st.sampled_from([1, 4, 10**6]))
def test_asof_lookup_matches_sequential_model(spark, events, rows_per_bucket):
    from tidelog.plans.enrichment import purchases_asof

    changes = [(k, v, 0, i, s) for i, (kind, k, v, s) in enumerate(events) if kind == "change"]
    purchases = [(k, v, 1, i, s) for i, (kind, k, v, s) in enumerate(events) if kind == "purchase"]
    merged = sorted([(s, 0, 0, i, k, v) for k, v, _, i, s in changes] +
                    [(s, 1, 1, i, k, v) for k, v, _, i, s in purchases])
    live, expected = {}, {}
    for _, side, _, i, k, v in merged:
        if side == 0 and k is not None:
            live[k] = v
        elif side == 1 and k is not None and v is not None:
            expected[i] = live.get(k)
    p_df, c_df = topic_rows(spark, purchases, "p"), topic_rows(spark, changes, "c")
    splits = arrival_splits(p_df.select("kafka_ts").union(c_df.select("kafka_ts")), rows_per_bucket=rows_per_bucket)
    got = {r.kafka_offset: r.profile for r in purchases_asof(p_df, c_df, splits).collect()}
    assert got == expected


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1000])
def test_profile_periods_end_with_the_next_record(spark, rows_per_bucket):
    changes = topic_rows(spark, [("a", "1", 0, 1, 5), ("a", "1", 0, 1, 5), ("a", None, 1, 0, 9), ("a", "", 0, 2, 9),
                                 ("a", "2", 0, 3, 12), ("a ", "x", 0, 4, 1), (None, "y", 0, 5, 2)])
    found = profile_periods(changes, rows_per_bucket).collect()
    at = lambda t: t and (t - BASE_TS).total_seconds()
    assert sorted((r.user, r.profile, at(r.valid_from), at(r.valid_to)) for r in found) == [
        ("a", "", 9.0, 9.0), ("a", "1", 5.0, 9.0), ("a", "2", 12.0, None), ("a ", "x", 1.0, None)]
