"""Word jobs over the text log.

Each distinct record counts once, its key is ignored, and a null value yields
nothing. Words follow :mod:`tidelog.functions.text`: full Unicode lower-case,
split on U+0020 only, leading and inner empty pieces kept as the empty word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import lower_text, split_on_spaces
from tidelog.functions.wire import decode_long, decode_text, encode_long, encode_text
from tidelog.operators.scan import DEFAULT_ROWS_PER_BUCKET, arrival_splits, running
from tidelog.operators.sketches import heavy_hitters
from tidelog.sources.topics import ARRIVAL, distinct_records, read_topic, spread, topic_path

TEXT_TOPIC = "text_lines"


def tokens(lines: DataFrame, with_ts: bool = True,
           splitter: Callable[[Column], Column] = split_on_spaces,
           with_position: bool = True) -> DataFrame:
    """One row per token of every distinct record, with its 0-based position.

    Columns: ``kafka_partition, kafka_offset[, kafka_ts], position, token``.
    Records with no words (null or all-space values) give no rows.
    ``splitter`` maps the lower-cased text to an array of tokens; any
    array-valued Column expression (or vectorised UDF) can replace the
    default space rule. ``with_position=False`` drops the position column
    (a plain ``explode``) for consumers that only count tokens.
    """
    extra = ["kafka_ts"] if with_ts else []
    records = distinct_records(lines.where(F.col("msg_value").isNotNull()), [*extra, "msg_value"])
    # Lower-case once in a projection; the split rule reads the result three
    # times, which inside the generator would repeat the lower-casing.
    lowered = records.select("kafka_partition", "kafka_offset", *extra,
                             lower_text(F.col("msg_value")).alias("text"))
    if not with_position:
        return lowered.select("kafka_partition", "kafka_offset", *extra,
                              F.explode(splitter(F.col("text"))).alias("token"))
    return lowered.select(
        "kafka_partition", "kafka_offset", *extra,
        F.posexplode(splitter(F.col("text"))).alias("position", "token"))


def count_words(lines: DataFrame, splitter: Callable[[Column], Column] = split_on_spaces) -> DataFrame:
    """All-time count per word: ``word, count``."""
    return (tokens(lines, with_ts=False, splitter=splitter, with_position=False)
            .groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def running_word_counts(lines: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """The count of each word after every token, in arrival order.

    Columns: ``kafka_partition, kafka_offset, position, word, count``; along
    arrival order the counts of one word run 1, 2, 3, ...
    """
    toks = tokens(lines).withColumnRenamed("token", "word")
    out = running(toks, ["word"], [*ARRIVAL, "position"], splits,
                  sums={"count": F.lit(1).cast("bigint")})
    return out.select("kafka_partition", "kafka_offset",
                      F.col("position").cast("int").alias("position"), "word", "count")


def token_splits(lines: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> list[float]:
    """Arrival boundaries between equal numbers of tokens, however many a line holds."""
    held = F.coalesce(F.size(split_on_spaces(F.col("msg_value"))), F.lit(0))
    return arrival_splits(lines, rows_per_bucket=rows_per_bucket, weight=F.greatest(held, F.lit(0)))


def encode_word_counts(counts: DataFrame) -> DataFrame:
    """Word counts in the wire format: UTF-8 key bytes, 8-byte big-endian count."""
    return counts.select(encode_text(F.col("word")).alias("msg_key"),
                         encode_long(F.col("count")).alias("msg_value"))


def decode_word_counts(records: DataFrame) -> DataFrame:
    """Read wire-format count records back; bad lengths and null keys give no row."""
    return (records.where(F.col("msg_key").isNotNull() & (F.octet_length("msg_value") == 8))
                   .select(decode_text(F.col("msg_key")).alias("word"),
                           decode_long(F.col("msg_value")).alias("count")))


def estimate_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words.

    Repeated records cannot change a distinct count, so no de-duplication
    shuffle is needed: words are sketched straight from the scan.
    """
    lowered = spread(lines.where(F.col("msg_value").isNotNull())).select(
        lower_text(F.col("msg_value")).alias("text"))
    toks = lowered.select(F.explode(split_on_spaces(F.col("text"))).alias("word"))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def frequent_words(lines: DataFrame, support: float = 0.001, epsilon: float = 0.00005) -> DataFrame:
    """Words holding at least ``support`` of all tokens, with approximate counts."""
    toks = tokens(lines, with_ts=False, with_position=False)
    return (heavy_hitters(toks, "token", support, epsilon)
            .select(F.col("item").alias("word"), "count_estimate"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(tables_dir, TEXT_TOPIC))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count per word of the text log."""
    return count_words(_lines(spark, tables_dir))


def word_count_updates(spark: SparkSession, tables_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running count of each word after every token, in arrival order."""
    lines = _lines(spark, tables_dir)
    return running_word_counts(lines, token_splits(lines, rows_per_bucket))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table: one row per token with record id, arrival time and position."""
    return (tokens(_lines(spark, tables_dir))
            .withColumn("position", F.col("position").cast("int")))


def word_count_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final word counts encoded for publishing to a topic."""
    return encode_word_counts(word_count(spark, tables_dir))


def distinct_word_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct words, in small fixed memory."""
    return estimate_distinct_words(_lines(spark, tables_dir))


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter words (>= 0.1% of tokens) with approximate counts."""
    return frequent_words(_lines(spark, tables_dir))
