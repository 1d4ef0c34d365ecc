"""New words of the text log, announced when they first appear.

The words of all earlier history are counted as known by a batch job, so the
stream starts with them without reading the history itself. Known words lie in a
:class:`~tidelog.streaming.keyed_table.KeyedTable`; each micro-batch announces its
other words with the first record that has them, and adds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.text import words
from tidelog.sources.topics import ARRIVAL, RECORD_ID
from tidelog.streaming.common import StreamOptions, start, topic_stream
from tidelog.streaming.keyed_table import HISTORY, KeyedTable
from tidelog.streaming.sinks import read_updates, write_batch

ANNOUNCED = ["word", *RECORD_ID, "kafka_ts"]


def first_uses(lines: DataFrame) -> DataFrame:
    """``word, first``: each word with the place of its first record in arrival order."""
    used = lines.where(F.col("msg_value").isNotNull()).select(F.explode(words(F.col("msg_value"))).alias("word"), *ARRIVAL)
    return used.groupBy("word").agg(F.min(F.struct(*ARRIVAL)).alias("first"))


def start_new_words(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                    options: StreamOptions = StreamOptions(), history: DataFrame | None = None) -> StreamingQuery:
    """Write each word once that no record before had; ``history`` holds the records before the stream."""
    root = checkpoint.rstrip("/")
    known = KeyedTable(spark, f"{root}/known", ["word"], [F.min("first").alias("first")])
    if history is not None:
        known.merge(first_uses(history), HISTORY)

    def write(lines: DataFrame, batch_id: int) -> None:
        used, before = first_uses(lines), known.read(before=batch_id)
        new = used if before is None else used.join(before, "word", "left_anti")
        write_batch(new.select("word", *[f"first.{c}" for c in ANNOUNCED[1:]]), output_dir, batch_id)
        known.merge(used, batch_id)
    return start(topic_stream(spark, input_dir, options).writeStream.foreachBatch(write), root, options, "new_words")


def read_new_words(spark: SparkSession, output_dir: str) -> DataFrame:
    """All announcements so far."""
    return read_updates(spark, output_dir).select(ANNOUNCED)
