import pandas as pd
import pytest

from tidelog.operators.scan import arrival_splits
from tidelog.plans import enrichment as E
from tidelog.plans import profiles as P
from tidelog.sources.topics import read_topic, topic_path

from .conftest import topic_rows
from .models import enrich as enrich_model
from .models import live_users

# The twelve sends of the enrichment demo, in order: (log, key, value).
DEMO = [("user", "u1", "v1"), ("purchase", "u1", "p1"), ("purchase", "u2", "p2"), ("user", "u1", "v2"),
        ("purchase", "u1", "p3"), ("purchase", "u3", "p4"), ("user", "u3", "v3"), ("purchase", "u3", "p5"),
        ("user", "u3", None), ("user", "u4", "v4"), ("user", "u4", None), ("purchase", "u4", "p6")]


def demo_logs(spark):
    users = [(k, v, 0, i, i) for i, (log, k, v) in enumerate(DEMO) if log == "user"]
    purchases = [(k, v, 1, i, i) for i, (log, k, v) in enumerate(DEMO) if log == "purchase"]
    return topic_rows(spark, purchases, "purchases"), topic_rows(spark, users, "users")


def test_demo_as_of_arrival(spark):
    purchases, users = demo_logs(spark)
    left = {r.msg_value for r in E.enrich(E.purchases_asof(purchases, users), inner=False).collect()}
    assert left == {"Purchase=p1,UserInfo=[v1]", "Purchase=p2,UserInfo=null", "Purchase=p3,UserInfo=[v2]",
                    "Purchase=p4,UserInfo=null", "Purchase=p5,UserInfo=[v3]", "Purchase=p6,UserInfo=null"}
    assert E.enrich(E.purchases_asof(purchases, users), inner=True).count() == 3


def test_demo_final_snapshot(spark):
    purchases, users = demo_logs(spark)
    left = {r.msg_value for r in E.enrich(E.purchases_snapshot(purchases, users), inner=False).collect()}
    assert left == {"Purchase=p1,UserInfo=[v2]", "Purchase=p2,UserInfo=null", "Purchase=p3,UserInfo=[v2]",
                    "Purchase=p4,UserInfo=null", "Purchase=p5,UserInfo=null", "Purchase=p6,UserInfo=null"}
    assert E.enrich(E.purchases_snapshot(purchases, users), inner=True).count() == 2


def test_ties_empty_profiles_and_exact_keys(spark):
    users = topic_rows(spark, [("a", "", 0, 0, 5), ("b ", "x", 0, 1, 5)], "users")
    purchases = topic_rows(spark, [("a", "p", 0, 0, 5), ("b", "q", 0, 1, 5), (None, "r", 0, 2, 5), ("a", None, 0, 3, 5)])
    got = {r.msg_key: r.msg_value for r in E.enrich(E.purchases_asof(purchases, users), inner=False).collect()}
    assert got == {"a": "Purchase=p,UserInfo=[]", "b": "Purchase=q,UserInfo=null"}


@pytest.mark.parametrize("rows_per_bucket", [10**9, 150])
def test_enrichment_matches_model(spark, data_dir, rows_per_bucket):
    tables = f"{data_dir}/odd"
    purchases = read_topic(spark, topic_path(tables, "purchase_log"))
    changes = read_topic(spark, topic_path(tables, "profile_changes"))
    splits = arrival_splits(purchases.select("kafka_ts").union(changes.select("kafka_ts")),
                            rows_per_bucket=rows_per_bucket)
    model = enrich_model(pd.read_parquet(topic_path(tables, "purchase_log")),
                         pd.read_parquet(topic_path(tables, "profile_changes")))
    got = {(r.kafka_partition, r.kafka_offset): (r.msg_key, r.msg_value, r.profile)
           for r in E.purchases_asof(purchases, changes, splits).collect()}
    assert got == {rid: (k, v, prof) for rid, (k, v, prof, _) in model.items()}
    snap = {(r.kafka_partition, r.kafka_offset): r.profile for r in E.purchases_snapshot(purchases, changes).collect()}
    assert snap == {rid: final for rid, (_, _, _, final) in model.items()}


def test_user_table_delete_and_recreate(spark):
    changes = topic_rows(spark, [("a", "v1", 0, 0, 0), ("a", None, 0, 1, 1), ("a", "v2", 0, 2, 2),
                                 ("b", "w", 0, 3, 3), ("b", None, 0, 4, 4), ("c ", "", 0, 5, 5),
                                 (None, "z", 0, 6, 6), ("b", None, 0, 4, 4)])
    snap = {r.user: r.profile for r in P.user_snapshot(changes).collect()}
    assert snap == {"a": "v2", "c ": ""}
    hist = {r.user: (r.changes, r.deletes, r.live) for r in P.version_history(changes).collect()}
    assert hist == {"a": (3, 1, True), "b": (2, 1, False), "c ": (1, 0, True)}


def test_user_table_matches_model(spark, data_dir):
    tables = f"{data_dir}/odd"
    model = live_users(pd.read_parquet(topic_path(tables, "profile_changes")))
    got = {r.user: (r.profile, r.kafka_partition, r.kafka_offset) for r in P.user_table_snapshot(spark, tables).collect()}
    assert got == {k: (r.msg_value, r.kafka_partition, r.kafka_offset) for k, r in model.items()}
