"""User-table jobs over the profile changelog.

The changelog's latest record per user is the current profile; a null value
deletes the user and a later change creates them again. An empty text is a
valid profile. Keys compare exactly (a trailing space makes another user);
null keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.changelog import compact, latest_per_key
from tidelog.operators.scan import DEFAULT_ROWS_PER_BUCKET, arrival_splits, running
from tidelog.sources.topics import RECORD_ID, arrival_key, distinct_records, read_topic, topic_path

PROFILE_TOPIC = "profile_changes"


def user_snapshot(changes: DataFrame) -> DataFrame:
    """Live users: ``user, profile, kafka_partition, kafka_offset, kafka_ts``."""
    latest = latest_per_key(changes, "msg_key", ["msg_value", *RECORD_ID, "kafka_ts"])
    return (latest.where(F.col("msg_value").isNotNull())
                  .select(F.col("msg_key").alias("user"), F.col("msg_value").alias("profile"),
                          *RECORD_ID, "kafka_ts"))


def version_history(changes: DataFrame) -> DataFrame:
    """Per user: changes, deletes, first and last change time, and liveness now.

    Two aggregations, both with map-side pre-aggregation: first one row per
    record (removing copies), then one row per user, so a user with a huge
    history never forms a single large group.
    """
    records = distinct_records(
        changes.where(F.col("msg_key").isNotNull())
               .withColumn("is_delete", F.col("msg_value").isNull()),
        ["msg_key", "kafka_ts", "is_delete"])
    return (records.groupBy(F.col("msg_key").alias("user"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.sum(F.col("is_delete").cast("bigint")).alias("deletes"),
                 F.min("kafka_ts").alias("first_ts"),
                 F.max("kafka_ts").alias("last_ts"),
                 (~F.max_by("is_delete", arrival_key())).alias("live")))


def profile_periods(changes: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each profile version with the time from which and until which it was live.

    A version ends with the user's next record. That is the last one before it
    when the log is scanned backwards, so times are mirrored and the running
    scan keeps users with very long histories spread over many tasks.
    """
    keyed = changes.where(F.col("msg_key").isNotNull()).withColumn("_back", F.timestamp_micros(-F.unix_micros("kafka_ts")))
    records = distinct_records(keyed, ["msg_key", "msg_value", "kafka_ts", "_back"])
    ended = running(records, ["msg_key"], ["_back", -F.col("kafka_partition"), -F.col("kafka_offset")],
                    arrival_splits(keyed.select("_back"), "_back", rows_per_bucket), "_back",
                    prior_lasts={"valid_to": F.col("kafka_ts")})
    return (ended.where(F.col("msg_value").isNotNull())
                 .select(*RECORD_ID, F.col("msg_key").alias("user"), F.col("msg_value").alias("profile"),
                         F.col("kafka_ts").alias("valid_from"), "valid_to"))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(tables_dir, PROFILE_TOPIC))


def user_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live user table built from the profile changelog."""
    return user_snapshot(_changes(spark, tables_dir))


def user_changelog_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog compacted to its last record per key, delete markers kept."""
    return compact(_changes(spark, tables_dir).where(F.col("msg_key").isNotNull()))


def user_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's change counts, time span and current liveness."""
    return version_history(_changes(spark, tables_dir))


def user_profile_periods(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """History of profile versions with their periods, for point-in-time joins."""
    return profile_periods(_changes(spark, tables_dir), rows_per_bucket)
