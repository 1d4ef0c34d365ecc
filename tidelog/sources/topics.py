"""Landed topic tables: schema, readers and record identity.

A topic table is a copy of a message log in the column layout a stream reader
gets. A record is named by ``(topic, kafka_partition, kafka_offset)``; the copy
was delivered at least once, so one record may appear as several identical
rows. Arrival order is ascending ``(kafka_ts, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("kafka_ts_type", T.IntegerType()),
])

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# Columns that name one record inside a single-topic table.
RECORD_ID = ["kafka_partition", "kafka_offset"]

# Arrival order of records.
ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]

TOPIC_TABLES = ("text_lines", "keyed_votes", "vote_lines", "ledger_tx",
                "profile_changes", "purchase_log")


def topic_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet copy of topic ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic with its explicit schema (no inference)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed topic files as a stream, oldest file first."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def arrival_key(*prefix: Column) -> Column:
    """A struct that sorts rows in arrival order (for ``max_by``/``min_by``)."""
    return F.struct(*prefix, *[F.col(c) for c in ARRIVAL])


def utc_day(ts: str = "kafka_ts") -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86_400).cast("int"))


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record, keeping ``RECORD_ID`` plus ``columns``.

    Re-delivered copies of a record are identical rows, so a ``distinct`` over
    the projected columns keeps exactly one of them. It runs as a hash
    aggregate with a map-side pre-aggregation, and the shuffle it needs is
    spread evenly because offsets are unique within a partition. Projecting
    first keeps the shuffle as narrow as the job allows.
    """
    keep = list(RECORD_ID)
    for c in columns or []:
        if c not in keep:
            keep.append(c)
    return df.select(*keep).distinct()


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over at least as many tasks as the cluster has cores.

    A log landed as a few large files (or one row group) is read by a few
    tasks; for CPU-heavy per-record work such as JSON parsing or tokenising,
    a round-robin redistribution first lets every core work. On large inputs
    the scan already has more splits than cores and this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
