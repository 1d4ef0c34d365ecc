"""Reading and writing topics through Spark's Kafka connector.

Spark's Kafka source yields ``key, value`` as bytes plus ``topic, partition,
offset, timestamp, timestampType``. ``as_topic_rows`` maps that layout to the
landed-topic layout every job reads (keys and values decoded as UTF-8), so a
job can run on a live topic as well as on landed files. ``as_kafka_records``
goes the other way for publishing results with the Kafka sink. The connector
package (``spark-sql-kafka``) must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.wire import decode_text, encode_text


def as_topic_rows(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source columns -> ``msg_key, msg_value, topic, kafka_partition, ...``."""
    return kafka_rows.select(
        decode_text(F.col("key")).alias("msg_key"),
        decode_text(F.col("value")).alias("msg_value"),
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("timestampType").cast("int").alias("kafka_ts_type"))


def as_kafka_records(df: DataFrame, key: Column | str, value: Column) -> DataFrame:
    """Rows for the Kafka sink: ``key`` as UTF-8 bytes (null stays null), ``value`` as given.

    ``value`` may be text (encoded as UTF-8) or already bytes, such as a
    count from :func:`tidelog.functions.wire.encode_long`.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(encode_text(key_col).alias("key"), value.alias("value"))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """A live topic as a stream in the topic layout, from the earliest offset."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return as_topic_rows(raw)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key, value`` rows to a topic (batch). The Kafka sink is at-least-once;
    counts are published as absolute totals, so a repeated record is harmless."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
