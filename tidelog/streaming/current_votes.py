"""Streaming current-vote count: voters per colour by latest vote, with retraction.

Two streaming steps with the cleaned changelog staged between them:

1. ``start_vote_changelog``: validate delimited votes, drop re-delivered
   copies, and append one ``voter, color`` record per valid vote to a Parquet
   changelog folder (the file sink is exactly-once).
2. ``start_current_vote_count``: each micro-batch finds its voters' latest votes
   and compares them with the table of current votes: a voter who moved counts +1
   for the new colour and -1 for the old one. A vote read after a newer one moves
   nothing, so the counts do not depend on the order in which files are read. A
   colour emptied by changes keeps its row with 0.

``start_current_vote_updates`` reads the same changelog and writes a colour's
count after each single change; that needs arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.votes import is_allowed, is_delimited_vote, vote_colour, vote_voter
from tidelog.operators.scan import arrival_splits, running
from tidelog.sources.topics import ARRIVAL, RECORD_ID
from tidelog.streaming.common import StreamOptions, drop_redelivered, start, topic_stream
from tidelog.streaming.keyed_table import KeyedTable
from tidelog.streaming.running import RunningTotals, require_order
from tidelog.streaming.sinks import read_latest, write_batch

CHANGELOG_SCHEMA = ("voter string, color string, kafka_partition int, kafka_offset bigint, "
                    "kafka_ts timestamp")


def start_vote_changelog(spark: SparkSession, input_dir: str, changelog_dir: str, checkpoint: str,
                         options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Stage the cleaned voter-to-colour changelog as Parquet files."""
    value = F.col("msg_value")
    lines = topic_stream(spark, input_dir, options)
    kept = drop_redelivered(lines.where(is_delimited_vote(value) & is_allowed(vote_colour(value))))
    changes = kept.select(vote_voter(value).alias("voter"), vote_colour(value).alias("color"), *RECORD_ID, "kafka_ts")
    writer = changes.writeStream.format("parquet").option("path", changelog_dir).outputMode("append")
    return start(writer, checkpoint, options, "vote_changelog")


def _changelog_stream(spark: SparkSession, changelog_dir: str, options: StreamOptions) -> DataFrame:
    return (spark.readStream.schema(CHANGELOG_SCHEMA)
            .option("maxFilesPerTrigger", str(options.max_files_per_trigger or 64))
            .parquet(changelog_dir))


def voter_table(spark: SparkSession, folder: str) -> KeyedTable:
    """One row per voter; ``last`` is the latest vote's place in arrival order and its colour."""
    return KeyedTable(spark, folder, ["voter"], [F.max("last").alias("last")])


def counted(votes: DataFrame, colour: str, number: int) -> DataFrame:
    """``number`` voters for the colour of each row."""
    return votes.select(F.col(colour).alias("color"), F.lit(number).cast("bigint").alias("count"))


def start_current_vote_count(spark: SparkSession, changelog_dir: str, output_dir: str, checkpoint: str,
                             options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Maintain voters per colour from the staged changelog; updates go to ``output_dir``."""
    root = checkpoint.rstrip("/")
    voters = voter_table(spark, f"{root}/voters")
    colours = KeyedTable(spark, f"{root}/colours", ["color"], [F.sum("count").alias("count")])

    def write(votes: DataFrame, batch_id: int) -> None:
        latest = votes.groupBy("voter").agg(F.max(F.struct(*ARRIVAL, "color")).alias("last"))
        before = voters.read(before=batch_id)
        if before is None:
            before = latest.limit(0)
        moved = (latest.join(before.withColumnRenamed("last", "old"), "voter", "left")
                       .where(F.col("old").isNull() | (F.col("last") > F.col("old"))))
        # The last part lists colours that were left again within the batch.
        colours.merge(counted(moved, "last.color", 1).unionByName(counted(moved.where("old is not null"), "old.color", -1))
                      .unionByName(counted(votes, "color", 0)), batch_id)
        voters.merge(latest, batch_id)
        write_batch(colours.read(before=batch_id + 1), output_dir, batch_id)
    return start(_changelog_stream(spark, changelog_dir, options).writeStream.foreachBatch(write),
                 root, options, "current_vote_count")


def latest_current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, "color", ["count"])


def start_current_vote_updates(spark: SparkSession, changelog_dir: str, output_dir: str, checkpoint: str,
                               options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Voters on a colour just after each change, from the staged changelog."""
    root = checkpoint.rstrip("/")
    voters = voter_table(spark, f"{root}/voters")
    totals = RunningTotals(spark, f"{root}/totals", "color", ARRIVAL)

    def write(votes: DataFrame, batch_id: int) -> None:
        before = voters.read(before=batch_id)
        place = F.struct(*ARRIVAL, "color")
        require_order(votes.groupBy("voter").agg(F.min(place).alias("earliest")), before, "voter")
        chained = running(votes, ["voter"], ARRIVAL, arrival_splits(votes), prior_lasts={"old": F.col("color")})
        if before is not None:
            chained = (chained.join(before.select("voter", F.col("last.color").alias("held")), "voter", "left")
                              .withColumn("old", F.coalesce("old", "held")))
        moved = chained.where(F.col("old").isNull() | (F.col("old") != F.col("color"))).select(*ARRIVAL, "color", "old").persist()
        try:
            deltas = (moved.select(*ARRIVAL, "color", F.lit(1).alias("delta"))
                           .unionByName(moved.where("old is not null").select(*ARRIVAL, F.col("old").alias("color"), F.lit(-1).alias("delta"))))
            updates = totals.extend(deltas, F.col("delta").cast("bigint"), batch_id)
            write_batch(updates.select(*RECORD_ID, "color", F.col("total").alias("count")), output_dir, batch_id)
        finally:
            moved.unpersist()
        voters.merge(votes.select("voter", place.alias("last")), batch_id)
    return start(_changelog_stream(spark, changelog_dir, options).writeStream.foreachBatch(write),
                 root, options, "current_vote_updates")
