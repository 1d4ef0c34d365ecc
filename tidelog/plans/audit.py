"""Ingest audit of landed topic tables.

Before jobs run, each landed topic is checked: total rows, distinct records,
re-delivered copies, records with a null key or value, and the arrival-time
range. Each table is audited in one pass with two aggregation steps (per
record, then per table), both pre-aggregating on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.sources.topics import RECORD_ID, TOPIC_COLUMNS, TOPIC_TABLES, read_topic, topic_path

SAMPLE_SIZE = 1000


def audit_topic(df: DataFrame, name: str) -> DataFrame:
    """One audit row for one topic table."""
    per_record = df.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("msg_key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("msg_value").isNull().cast("int")).alias("null_value"),
        F.min("kafka_ts").alias("min_ts"),
        F.max("kafka_ts").alias("max_ts"))
    return per_record.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("null_key").cast("bigint").alias("null_keys"),
        F.sum("null_value").cast("bigint").alias("null_values"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    ).select(F.lit(name).alias("table_name"),
             F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
             F.col("records").cast("bigint").alias("records"),
             (F.coalesce(F.col("rows"), F.lit(0)) - F.col("records")).cast("bigint").alias("repeated_rows"),
             F.coalesce(F.col("null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
             F.coalesce(F.col("null_values"), F.lit(0)).cast("bigint").alias("null_values"),
             "min_ts", "max_ts")


def audit_topics(tables: dict[str, DataFrame]) -> DataFrame:
    """Audit rows for several topic tables, unioned."""
    return reduce(DataFrame.unionByName, [audit_topic(df, name) for name, df in tables.items()])


def ingest_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the six landed topics."""
    return audit_topics({name: read_topic(spark, topic_path(tables_dir, name)) for name in TOPIC_TABLES})


def with_audit_metrics(df: DataFrame, name: str):
    """Attach the audit figures that need no shuffle as observed metrics.

    Returns ``(df, observation)``: the rows are unchanged, and once an action
    on ``df`` finishes, ``observation.get`` holds rows, null keys and values,
    and the time range for the run (a side output, like a tap on the stream).
    Distinct-record counts need a shuffle and come from :func:`audit_topic`.
    """
    from pyspark.sql import Observation

    observation = Observation(f"audit_{name}")
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("msg_key").isNull().cast("bigint")).alias("null_key_rows"),
        F.sum(F.col("msg_value").isNull().cast("bigint")).alias("null_value_rows"),
        F.min("kafka_ts").alias("min_ts"),
        F.max("kafka_ts").alias("max_ts"))
    return observed, observation


def sample_records(df: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """``size`` different records of a topic, or all if there are fewer; the same on every run.

    These are the records with the smallest hashes of their ids, so samples of
    parts of a topic merge into a sample of the whole. Only hashes below a bound
    are sorted; the bound is raised until enough records lie below it.
    """
    draw = F.pmod(F.xxhash64(F.lit("sample"), *RECORD_ID), F.lit(1 << 40))
    drawn = df.select(*TOPIC_COLUMNS, draw.alias("_draw"))
    share = 4 * size / max(1, df.count())
    while share < 1:
        low = drawn.where(F.col("_draw") < int(share * (1 << 40)))
        if low.select(*RECORD_ID).distinct().count() >= size:
            drawn = low
            break
        share *= 8
    return drawn.distinct().orderBy("_draw", *RECORD_ID).limit(size).drop("_draw")


def topic_record_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A small random sample of each landed topic, to look at what passes through the jobs."""
    samples = [sample_records(read_topic(spark, topic_path(tables_dir, name))) for name in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, samples).select(
        "topic", *RECORD_ID, "msg_key", "msg_value", "kafka_ts", "kafka_ts_type")


def run_ingest_audit(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, dict]:
    """Write the audit to ``<output>/counts`` and, beside it, what was seen on the way.

    ``<output>/metrics`` holds the figures observed while the topics were read and
    ``<output>/sample`` some records of each. Returns the observed figures by topic.
    """
    out = output_dir.rstrip("/")
    watched = {name: with_audit_metrics(read_topic(spark, topic_path(tables_dir, name)), name) for name in TOPIC_TABLES}
    audit_topics({name: df for name, (df, _) in watched.items()}).write.parquet(f"{out}/counts")
    metrics = {name: observation.get for name, (_, observation) in watched.items()}
    spark.createDataFrame([(name, *m.values()) for name, m in metrics.items()],
                          "table_name string, rows long, null_key_rows long, null_value_rows long, min_ts timestamp, max_ts timestamp"
                          ).write.parquet(f"{out}/metrics")
    topic_record_sample(spark, tables_dir).write.parquet(f"{out}/sample")
    return metrics


def hot_keys(tables: dict[str, DataFrame], min_share: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of a topic's distinct records.

    Columns: ``table_name, key, records, share, rank`` (rank 1 = most records;
    a null key is reported as a key of its own). At most ``1 / min_share``
    keys per table can qualify, so the final ranking window is bounded; the
    counting before it is a grouped aggregate with map-side pre-aggregation.
    """
    from pyspark.sql import Window

    per_key = reduce(DataFrame.unionByName, [
        df.select(*RECORD_ID, "msg_key").distinct()
          .groupBy("msg_key").agg(F.count(F.lit(1)).alias("records"))
          .select(F.lit(name).alias("table_name"), F.col("msg_key").alias("key"), "records")
        for name, df in tables.items()])
    totals = per_key.groupBy("table_name").agg(F.sum("records").alias("total"))
    # One row per table: a bounded, explicit broadcast.
    shares = (per_key.join(F.broadcast(totals), "table_name")
              .withColumn("share", F.col("records") / F.col("total"))
              .where(F.col("share") >= min_share))
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("records"), F.asc("key")))
    return shares.select("table_name", "key", "records", "share", rank.alias("rank"))


def hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with at least 0.1% of a landed topic's records, per topic, ranked."""
    return hot_keys({name: read_topic(spark, topic_path(tables_dir, name)) for name in TOPIC_TABLES})
