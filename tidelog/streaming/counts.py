"""Streaming counts: words and colour votes, updated per trigger.

Each micro-batch is counted like a batch job and merged with the totals so far,
which lie in a :class:`~tidelog.streaming.keyed_table.KeyedTable` beside the
checkpoint. After every trigger the output gets one row per key touched in that
trigger with its new total. The final table is the latest row per key
(:func:`tidelog.streaming.sinks.read_latest`), which equals the batch job's result
whatever the batch boundaries and restarts were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.text import words
from tidelog.functions.votes import is_allowed, is_delimited_vote, keyed_colour, vote_colour
from tidelog.sources.topics import RECORD_ID
from tidelog.streaming.common import StreamOptions, start_on_new_records, topic_stream
from tidelog.streaming.keyed_table import KeyedTable
from tidelog.streaming.sinks import read_latest, write_batch


def start_counts(stream: DataFrame, key: str, values: Column, output_dir: str, checkpoint: str,
                 options: StreamOptions, name: str) -> StreamingQuery:
    """Count the elements of the array ``values`` over all records; updates go to ``output_dir``."""
    totals = KeyedTable(stream.sparkSession, f"{checkpoint.rstrip('/')}/totals", [key], [F.sum("count").alias("count")])

    def handle(records: DataFrame, batch_id: int) -> None:
        counted = records.select(F.explode("_values").alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
        totals.merge(counted, batch_id)
        write_batch(totals.read(before=batch_id + 1).join(counted, key, "left_semi"), output_dir, batch_id)
    return start_on_new_records(stream.select(*RECORD_ID, values.alias("_values")), handle, checkpoint, options, name)


def start_word_count(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                     options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Continuously count words of the text topic; updates go to ``output_dir``."""
    lines = topic_stream(spark, input_dir, options).where(F.col("msg_value").isNotNull())
    return start_counts(lines, "word", words(F.col("msg_value")), output_dir, checkpoint, options, "word_count")


def start_keyed_vote_count(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                           options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Continuously count keyed colour votes."""
    colour = keyed_colour(F.col("msg_value"))
    votes = topic_stream(spark, input_dir, options).where(
        F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull() & is_allowed(colour))
    return start_counts(votes, "color", F.array(colour), output_dir, checkpoint, options, "keyed_vote_count")


def start_delimited_vote_count(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                               options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Continuously count valid delimited colour votes."""
    value = F.col("msg_value")
    votes = topic_stream(spark, input_dir, options).where(is_delimited_vote(value) & is_allowed(vote_colour(value)))
    return start_counts(votes, "color", F.array(vote_colour(value)), output_dir, checkpoint, options, "delimited_vote_count")


def latest_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, "word", ["count"])


def latest_colour_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, "color", ["count"])
