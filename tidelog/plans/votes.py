"""Colour-vote jobs: keyed votes, delimited votes and current (changeable) votes.

* Keyed votes: the key is the voter, the value a colour typed freely. A vote
  counts when key and value are non-null and the lower-cased value is exactly
  red, green or blue. Every vote counts, not distinct voters.
* Delimited votes: the value is ``voter,colour``; it must be ASCII word
  characters, one comma, ASCII word characters, and the colour must be one of
  the three exactly (case-sensitive).
* Current votes: each voter counts once, for the colour of their last valid
  vote; a changed vote leaves the old colour, which stays listed at 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.votes import (
    ALLOWED_COLOURS, is_allowed, is_delimited_vote, keyed_colour, vote_colour, vote_voter,
)
from tidelog.functions.wire import encode_long, encode_text
from tidelog.operators.changelog import latest_per_key
from tidelog.operators.scan import DEFAULT_ROWS_PER_BUCKET, arrival_splits, running
from tidelog.sources.topics import ARRIVAL, RECORD_ID, arrival_key, distinct_records, read_topic, topic_path, utc_day

KEYED_TOPIC = "keyed_votes"
DELIMITED_TOPIC = "vote_lines"


# ---------------------------------------------------------------- keyed votes

VOTE_DETAIL = ("kafka_ts", "voter")


def kept_keyed_votes(votes: DataFrame, detail: tuple[str, ...] = VOTE_DETAIL) -> DataFrame:
    """Distinct counted keyed votes: ``kafka_partition, kafka_offset, [kafka_ts, voter,] color``.

    The filter runs before de-duplication (copies are identical, so the
    result is the same) to shrink the shuffle to counted votes only; pass
    ``detail=()`` when only the colour is needed to narrow it further.
    """
    colour = keyed_colour(F.col("msg_value"))
    kept = votes.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull() & is_allowed(colour))
    fields = {"kafka_ts": F.col("kafka_ts"), "voter": F.col("msg_key").alias("voter")}
    return kept.select(*RECORD_ID, *[fields[d] for d in detail], colour.alias("color")).distinct()


def count_by_colour(kept: DataFrame) -> DataFrame:
    return kept.groupBy("color").agg(F.count(F.lit(1)).alias("count"))


def running_colour_counts(kept: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Colour total after each counted vote: ``kafka_partition, kafka_offset, color, count``."""
    out = running(kept, ["color"], ARRIVAL, splits, sums={"count": F.lit(1).cast("bigint")})
    return out.select(*RECORD_ID, "color", "count")


def keyed_rejects(votes: DataFrame) -> DataFrame:
    """Keyed votes the count drops, with the first reason that applies."""
    records = distinct_records(votes, ["msg_key", "msg_value"])
    reason = (F.when(F.col("msg_key").isNull(), F.lit("null_key"))
               .when(F.col("msg_value").isNull(), F.lit("null_value"))
               .when(~is_allowed(keyed_colour(F.col("msg_value"))), F.lit("colour_not_allowed")))
    return (records.withColumn("reason", reason).where(F.col("reason").isNotNull())
                   .select(*RECORD_ID, "msg_key", "msg_value", "reason"))


def distinct_voters_by_colour(votes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct voters per counted colour.

    Copies of a record carry the same voter, so no de-duplication is needed.
    """
    colour = keyed_colour(F.col("msg_value"))
    kept = votes.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull() & is_allowed(colour))
    return (kept.groupBy(colour.alias("color"))
                .agg(F.approx_count_distinct("msg_key", rsd).cast("double").alias("voters")))


# ------------------------------------------------------------ delimited votes

def kept_delimited_votes(lines: DataFrame, detail: tuple[str, ...] = VOTE_DETAIL,
                         distinct: bool = True) -> DataFrame:
    """Valid delimited votes: ``kafka_partition, kafka_offset, [kafka_ts, voter,] color``.

    One row per record by default; ``distinct=False`` keeps re-delivered
    copies for consumers that are indifferent to them (the latest vote per
    voter), which saves the de-duplication shuffle.
    """
    value = F.col("msg_value")
    kept = lines.where(is_delimited_vote(value) & is_allowed(vote_colour(value)))
    fields = {"kafka_ts": F.col("kafka_ts"), "voter": vote_voter(value).alias("voter")}
    rows = kept.select(*RECORD_ID, *[fields[d] for d in detail], vote_colour(value).alias("color"))
    return rows.distinct() if distinct else rows


def delimited_rejects(lines: DataFrame) -> DataFrame:
    """Delimited votes that are not counted, with the first reason that applies."""
    records = distinct_records(lines, ["msg_value"])
    value = F.col("msg_value")
    reason = (F.when(value.isNull(), F.lit("null_value"))
               .when(~is_delimited_vote(value), F.lit("bad_format"))
               .when(~is_allowed(vote_colour(value)), F.lit("colour_not_allowed")))
    return (records.withColumn("reason", reason).where(F.col("reason").isNotNull())
                   .select(*RECORD_ID, "msg_value", "reason"))


# -------------------------------------------------------------- current votes

def latest_votes(kept: DataFrame) -> DataFrame:
    """Each voter's colour of their last valid vote: ``voter, color, kafka_ts``.

    Copies of a vote are identical, so ``kept`` may still contain them.
    """
    return latest_per_key(kept, "voter", ["color", "kafka_ts"])


def latest_and_held(kept: DataFrame, *keys: Column | str) -> DataFrame:
    """Per group of votes: ``last``, the colour of the latest, and ``held``, all colours voted for."""
    held = F.array(*[F.max(F.when(F.col("color") == c, c)) for c in ALLOWED_COLOURS])
    return kept.groupBy(*keys).agg(F.max_by("color", arrival_key()).alias("last"), F.array_compact(held).alias("held"))


def current_counts(kept: DataFrame) -> DataFrame:
    """Voters per colour by latest vote; a colour ever held but emptied shows 0.

    One pass: each voter counts 1 for their latest colour and 0 for the others
    they have held, which gives the rows of emptied colours.
    """
    return (latest_and_held(kept, "voter").select("last", F.explode("held").alias("color"))
            .groupBy("color").agg(F.sum((F.col("last") == F.col("color")).cast("bigint")).alias("count")))


def daily_standings(kept: DataFrame) -> DataFrame:
    """``day, color, count``: current votes as they stood at the end of each UTC day with votes.

    A voter's votes of a day come down to one row, which moves the voter from
    the colour of their previous such row. The moves of a day come down to one
    row per colour, so the running totals are over a few small rows.
    """
    days = latest_and_held(kept.withColumn("day", utc_day()), "voter", "day")
    moves = days.withColumn("before", F.lag("last").over(Window.partitionBy("voter").orderBy("day")))

    def total(colour: str) -> Column:
        change = (F.col("last") == colour).cast("bigint") - F.coalesce((F.col("before") == colour).cast("bigint"), F.lit(0))
        return F.struct(F.lit(colour).alias("color"), F.sum(change).alias("change"),
                        F.max(F.array_contains("held", colour)).alias("held"))

    changes = moves.groupBy("day").agg(F.array(*map(total, ALLOWED_COLOURS)).alias("totals")).select("day", F.inline("totals"))
    so_far = Window.partitionBy("color").orderBy("day")
    return (changes.select("day", "color", F.sum("change").over(so_far).alias("count"), F.max("held").over(so_far).alias("held"))
                   .where("held").select("day", "color", "count"))


def vote_deltas(kept: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """+1/-1 colour changes of every vote that moves its voter.

    Columns: ``kafka_partition, kafka_offset, kafka_ts, voter, color, delta``.
    The voter's colour before each vote is the last earlier valid vote (a
    skew-safe scan, so a voter with millions of votes is still spread out).
    """
    with_prev = running(kept, ["voter"], ARRIVAL, splits, prior_lasts={"prev": F.col("color")})
    moved = with_prev.where(F.col("prev").isNull() | (F.col("prev") != F.col("color")))
    changes = F.array(
        F.struct(F.col("color").alias("c"), F.lit(1).alias("d")),
        F.when(F.col("prev").isNotNull(), F.struct(F.col("prev").alias("c"), F.lit(-1).alias("d"))))
    return (moved.select(*RECORD_ID, "kafka_ts", "voter", F.explode(changes).alias("ch"))
                 .where(F.col("ch").isNotNull())
                 .select(*RECORD_ID, "kafka_ts", "voter", F.col("ch.c").alias("color"),
                         F.col("ch.d").cast("int").alias("delta")))


def running_current_counts(deltas: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """Voters on a colour just after each change: ``kafka_partition, kafka_offset, color, count``."""
    out = running(deltas, ["color"], ARRIVAL, splits, sums={"count": F.col("delta").cast("bigint")})
    return out.select(*RECORD_ID, "color", "count")


def encode_colour_counts(counts: DataFrame) -> DataFrame:
    return counts.select(encode_text(F.col("color")).alias("msg_key"),
                         encode_long(F.col("count")).alias("msg_value"))


# ------------------------------------------------------------------- queries

def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(tables_dir, KEYED_TOPIC))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(tables_dir, DELIMITED_TOPIC))


def keyed_vote_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted keyed vote per colour (case-insensitive colours)."""
    return count_by_colour(kept_keyed_votes(_keyed(spark, tables_dir), detail=()))


def keyed_vote_updates(spark: SparkSession, tables_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running colour total after each counted keyed vote."""
    votes = _keyed(spark, tables_dir)
    return running_colour_counts(kept_keyed_votes(votes, detail=("kafka_ts",)), arrival_splits(votes, rows_per_bucket=rows_per_bucket))


def keyed_vote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of keyed votes the count drops."""
    return keyed_rejects(_keyed(spark, tables_dir))


def colour_voters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct voters per counted colour."""
    return distinct_voters_by_colour(_keyed(spark, tables_dir))


def delimited_vote_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid delimited vote per colour (case-sensitive)."""
    return count_by_colour(kept_delimited_votes(_lines(spark, tables_dir), detail=()))


def delimited_vote_updates(spark: SparkSession, tables_dir: str,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running colour total after each valid delimited vote."""
    lines = _lines(spark, tables_dir)
    return running_colour_counts(kept_delimited_votes(lines, detail=("kafka_ts",)), arrival_splits(lines, rows_per_bucket=rows_per_bucket))


def vote_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of delimited votes that fail validation or the allow-list."""
    return delimited_rejects(_lines(spark, tables_dir))


def vote_changelog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned voter-to-colour changelog, one row per valid vote."""
    return kept_delimited_votes(_lines(spark, tables_dir)).select(
        "voter", "color", "kafka_partition", "kafka_offset", "kafka_ts")


def latest_vote_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each voter's current colour and the arrival time of that vote."""
    return latest_votes(kept_delimited_votes(_lines(spark, tables_dir), distinct=False))


def current_vote_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voters per colour by their latest valid vote, emptied colours at 0."""
    return current_counts(kept_delimited_votes(_lines(spark, tables_dir), distinct=False))


def current_vote_daily_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the current-vote count stood at the end of each day."""
    return daily_standings(kept_delimited_votes(_lines(spark, tables_dir), distinct=False))


def vote_change_deltas(spark: SparkSession, tables_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The +1/-1 colour changes of each vote that moves a voter."""
    lines = _lines(spark, tables_dir)
    deltas = vote_deltas(kept_delimited_votes(lines), arrival_splits(lines, rows_per_bucket=rows_per_bucket))
    return deltas.select(*RECORD_ID, "voter", "color", "delta")


def current_vote_updates(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Colour counts just after each vote that moves a voter, old colour included."""
    lines = _lines(spark, tables_dir)
    splits = arrival_splits(lines, rows_per_bucket=rows_per_bucket)
    return running_current_counts(vote_deltas(kept_delimited_votes(lines), splits), splits)


def vote_count_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-vote counts encoded for the vote output topic."""
    return encode_colour_counts(current_vote_count(spark, tables_dir))


def run_current_vote_count(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the cleaned voter changelog, read it back, and write the colour counts.

    Outputs (new folders): ``<output>/changelog`` (one row per valid vote) and
    ``<output>/counts``. The written changelog also cuts the lineage: the
    counts are computed from it, not from the raw topic. Returns the counts.
    """
    changelog_dir, counts_dir = f"{output_dir.rstrip('/')}/changelog", f"{output_dir.rstrip('/')}/counts"
    kept_delimited_votes(_lines(spark, tables_dir)).write.mode("errorifexists").parquet(changelog_dir)
    counts = current_counts(spark.read.parquet(changelog_dir))
    counts.write.mode("errorifexists").parquet(counts_dir)
    return spark.read.parquet(counts_dir)
