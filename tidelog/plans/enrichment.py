"""Purchase enrichment with the user-profile changelog.

Purchases with a null key or value are dropped; profile changes with a null
key are ignored; each distinct record counts once. A hit reads
``Purchase=<purchase>,UserInfo=[<profile>]`` (an empty profile gives
``UserInfo=[]``); a miss reads ``Purchase=<purchase>,UserInfo=null``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.changelog import live_table
from tidelog.operators.joins import asof_lookup, snapshot_lookup
from tidelog.operators.scan import DEFAULT_ROWS_PER_BUCKET, arrival_splits
from tidelog.sources.topics import RECORD_ID, distinct_records, read_topic, topic_path

PURCHASE_TOPIC = "purchase_log"
PROFILE_TOPIC = "profile_changes"


def kept_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct purchases with a key and a value."""
    return distinct_records(
        purchases.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()),
        ["msg_key", "msg_value", "kafka_ts"])


def profile_records(changes: DataFrame) -> DataFrame:
    """Profile changes with a key. Copies are identical, so they need no removal."""
    return changes.where(F.col("msg_key").isNotNull()).select(
        "msg_key", "msg_value", "kafka_ts", *RECORD_ID)


def enriched_text(purchase, profile, hit):
    return F.when(hit, F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))) \
            .otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))


def enrich(looked_up: DataFrame, inner: bool, extra: Sequence[str] = ()) -> DataFrame:
    """Format looked-up purchases as enriched records (inner drops misses), with ``extra`` columns."""
    rows = looked_up.where(F.col("hit")) if inner else looked_up
    return rows.select(*RECORD_ID, *extra, "msg_key",
                       enriched_text(F.col("msg_value"), F.col("profile"), F.col("hit")).alias("msg_value"))


def purchases_asof(purchases: DataFrame, changes: DataFrame,
                   splits: list[float] | None = None) -> DataFrame:
    return asof_lookup(kept_purchases(purchases), profile_records(changes), splits=splits)


def purchases_snapshot(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    return snapshot_lookup(kept_purchases(purchases), profile_records(changes))


def miss_summary(asof: DataFrame, live_users: DataFrame) -> DataFrame:
    """Per user: purchases, hits at arrival, hits against the final table.

    A user's purchases all hit the final table or none do, so the final hits
    need only the set of live users (``live_users.msg_key``), not a second
    lookup of every purchase.
    """
    at_arrival = asof.groupBy(F.col("msg_key").alias("user")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("hit").cast("bigint")).alias("hits_asof"))
    live = live_users.select(F.col("msg_key").alias("user"), F.lit(True).alias("_live"))
    return (at_arrival.join(live, "user", "left")
            .select("user", "purchases", "hits_asof",
                    F.when(F.col("_live"), F.col("purchases")).otherwise(F.lit(0).cast("bigint"))
                     .alias("hits_final")))


# ------------------------------------------------------------------- queries

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_topic(spark, topic_path(tables_dir, PURCHASE_TOPIC)),
            read_topic(spark, topic_path(tables_dir, PROFILE_TOPIC)))


def _asof(spark: SparkSession, tables_dir: str, rows_per_bucket: int) -> DataFrame:
    purchases, changes = _inputs(spark, tables_dir)
    both = purchases.select("kafka_ts").unionByName(changes.select("kafka_ts"))
    return purchases_asof(purchases, changes, arrival_splits(both, rows_per_bucket=rows_per_bucket))


def purchase_enrich_inner(spark: SparkSession, tables_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Purchases enriched with the profile live at arrival; misses dropped."""
    return enrich(_asof(spark, tables_dir, rows_per_bucket), inner=True)


def purchase_enrich_left(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Purchases enriched with the profile live at arrival; misses marked."""
    return enrich(_asof(spark, tables_dir, rows_per_bucket), inner=False)


def purchase_enrich_inner_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases enriched with the final profile table; misses dropped."""
    return enrich(purchases_snapshot(*_inputs(spark, tables_dir)), inner=True)


def purchase_enrich_left_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases enriched with the final profile table; misses marked."""
    return enrich(purchases_snapshot(*_inputs(spark, tables_dir)), inner=False)


def purchase_profile_asof(spark: SparkSession, tables_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Typed table: each purchase with the raw profile live at arrival and a hit flag."""
    return _asof(spark, tables_dir, rows_per_bucket).select(
        *RECORD_ID, "kafka_ts", F.col("msg_key").alias("user"),
        F.col("msg_value").alias("purchase"), "profile", "hit")


def enrichment_miss_summary(spark: SparkSession, tables_dir: str,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user, purchases and how many found a profile at arrival and in the end."""
    purchases, changes = _inputs(spark, tables_dir)
    both = purchases.select("kafka_ts").unionByName(changes.select("kafka_ts"))
    profiles = profile_records(changes)
    at_arrival = asof_lookup(kept_purchases(purchases), profiles,
                             splits=arrival_splits(both, rows_per_bucket=rows_per_bucket))
    return miss_summary(at_arrival, live_table(profiles).select("msg_key"))
