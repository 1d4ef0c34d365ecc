"""Streaming user table, and purchase enrichment against it as loaded so far.

* ``start_user_table`` merges each micro-batch's latest profile records into the
  user table: a changed user replaces the earlier row, and only the parts of the
  table that changed are written. Copies and late records change nothing, as the
  last arrival wins, so no memory of seen records is needed. Deleted users keep a
  row without a profile, which an older change that lands later cannot revive.
* ``start_live_enrichment`` enriches each purchase micro-batch against the
  user table as loaded so far by ``start_user_table`` -- the replicated-table
  lookup of a live deployment, where what a purchase sees depends on how far
  the table has loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.plans.enrichment import enrich
from tidelog.sources.topics import ARRIVAL, RECORD_ID
from tidelog.streaming.common import StreamOptions, start, start_on_new_records, topic_stream
from tidelog.streaming.keyed_table import KeyedTable
from tidelog.streaming.sinks import write_batch

USER_SCHEMA = "user string, profile string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"

# ------------------------------------------------------------------ user table


def user_table(spark: SparkSession, folder: str) -> KeyedTable:
    """One row per user; ``last`` is the last change's place in arrival order and its profile."""
    return KeyedTable(spark, folder, ["user"], [F.max("last").alias("last")])


def start_user_table(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                     options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Maintain the user table from the profile changelog stream (upserts and deletes)."""
    changes = topic_stream(spark, input_dir, options).where(F.col("msg_key").isNotNull())
    last = F.struct(*ARRIVAL, F.col("msg_value").alias("profile")).alias("last")
    table = user_table(spark, output_dir)
    writer = changes.select(F.col("msg_key").alias("user"), last).writeStream.foreachBatch(table.merge)
    return start(writer, checkpoint, options, "user_table")


def live_users(spark: SparkSession, output_dir: str) -> DataFrame:
    """Users whose latest change is a profile (deleted users removed)."""
    users = user_table(spark, output_dir).read()
    if users is None:
        return spark.createDataFrame([], USER_SCHEMA)
    return (users.select("user", "last.profile", *[f"last.{c}" for c in (*RECORD_ID, "kafka_ts")])
                 .where(F.col("profile").isNotNull()))


# ----------------------------------------------------------------- enrichment

def _write_live(spark: SparkSession, user_table_dir: str, inner_dir: str, left_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        users = live_users(spark, user_table_dir).select(
            F.col("user").alias("_k"), F.col("profile"))
        looked_up = (batch.join(users, batch["msg_key"] == users["_k"], "left").drop("_k")
                     .withColumn("hit", F.col("profile").isNotNull()))
        looked_up.persist()
        try:
            for out, inner in ((inner_dir, True), (left_dir, False)):
                write_batch(enrich(looked_up, inner=inner), out, batch_id)
        finally:
            looked_up.unpersist()
    return write


def start_live_enrichment(spark: SparkSession, purchases_dir: str, user_table_dir: str,
                          inner_dir: str, left_dir: str, checkpoint: str,
                          options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Enrich each purchase batch against the user table as loaded so far."""
    purchases = (topic_stream(spark, purchases_dir, options)
                 .where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()))
    return start_on_new_records(purchases, _write_live(spark, user_table_dir, inner_dir, left_dir),
                                checkpoint, options, "purchase_enrichment_live")
