"""Shards of near-equal row counts that keep linked documents together.

Balanced label propagation: every document starts in a shard; in each round a
group of linked documents pulls its members towards the shard that most of
them are in. How many may move from one shard to another is a quota that keeps
every shard within a tolerance of the mean. A last step evens the counts
exactly by moving documents without links first.

Null texts count as empty, so they are linked to each other. Repeated rows and
rows without an id take a place each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.common import materialize, rank_within, read_table

# A group that holds more than one in HOT_SHARE rows counts as large; there are at most HOT_SHARE of them.
HOT_SHARE = 1000


def quotas(flows: np.ndarray, sizes: np.ndarray, most: float) -> np.ndarray:
    """Share of each wanted move (from, to) to allow, so that no shard grows past ``most``."""
    allowed = np.ones_like(flows, dtype=float)
    for _ in range(50):
        moving = flows * allowed
        after = sizes + moving.sum(0) - moving.sum(1)
        over = np.maximum(after - np.maximum(most, sizes), 0)
        if over.max(initial=0) < 0.5:
            break
        arriving = moving.sum(0)
        allowed *= np.where(arriving > 0, np.maximum(0, 1 - over / np.maximum(arriving, 1)), 1)
    return allowed


def with_group_target(members: DataFrame, targets: DataFrame, large: DataFrame) -> DataFrame:
    """Join each member to its group's target. Members of large groups, which are
    few groups, take it from a broadcast table, so no task gets a whole group."""
    few = F.broadcast(targets.join(F.broadcast(large), "group", "left_semi"))
    return (members.join(F.broadcast(large), "group", "left_semi").join(few, "group")
            .unionByName(members.join(F.broadcast(large), "group", "left_anti").join(targets, "group")))


def propagate(docs: DataFrame, shards: int, rounds: int = 4, tolerance: float = 0.1) -> DataFrame:
    """Add ``shard`` to ``docs`` (``row, doc_id, group, linked``); ``linked`` rows share their group with others."""
    total = docs.count()
    large = materialize(docs.groupBy("group").count().where(F.col("count") > total / HOT_SHARE).select("group"))
    placed = materialize(docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")))
    # Documents without links stay where they are, so only the others go through the rounds.
    loose, members = placed.where("not linked"), placed.where("linked")
    fixed = np.zeros(shards)
    for a, n in loose.groupBy("shard").count().collect():
        fixed[a] = n
    for step in range(rounds):
        members = materialize(members)
        votes = members.groupBy("group", "shard").count()
        # Shards tie for every split pair. A hash spreads the ties evenly, and anew in each round, so a refused pair can meet elsewhere.
        targets = votes.groupBy("group").agg(F.max_by("shard", F.struct("count", F.xxhash64("group", "shard", F.lit(step)))).alias("target"))
        wanted = with_group_target(members, targets, large).where("target <> shard")
        flows, sizes = np.zeros((shards, shards)), fixed.copy()
        for a, b, n in wanted.groupBy("shard", "target").count().collect():
            flows[a, b] = n
        for a, n in members.groupBy("shard").count().collect():
            sizes[a] += n
        if not flows.any():
            break
        share = quotas(flows, sizes, (1 + tolerance) * total / shards)
        allowed = F.array(*[F.lit(float(x)) for x in share.ravel()])
        luck = F.pmod(F.xxhash64("doc_id", F.lit(step)), F.lit(1 << 20)) / float(1 << 20)
        moves = (wanted.where(luck < F.element_at(allowed, F.col("shard") * shards + F.col("target") + 1))
                       .select("row", "target"))
        members = members.join(moves, "row", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target")
    return loose.unionByName(members)


def even_out(placed: DataFrame, shards: int) -> DataFrame:
    """Make row counts at most one apart and add ``slot``, the gapless place in the shard.

    Rows ranked past their shard's share, unlinked ones first, take the open
    places of the others. Only counts per shard are gathered.
    """
    ranked = materialize(rank_within(placed.withColumn("loose", ~F.col("linked")), "shard", "loose", "group", "doc_id", "row"))
    sizes = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    total = sum(sizes.values())
    share = [total // shards + (i < total % shards) for i in range(shards)]
    session = placed.sparkSession
    extra, opened, rows = 0, 0, []
    for i in range(shards):
        size = sizes.get(i, 0)
        rows.append((i, share[i], extra, min(size, share[i]), opened))
        extra, opened = extra + max(0, size - share[i]), opened + max(0, share[i] - size)
    plan = session.createDataFrame(rows, "shard int, share long, extra long, filled long, opened long")
    over = ranked.join(F.broadcast(plan.select("shard", "share", "extra")), "shard")
    stay = over.where(F.col("rank") < F.col("share")).withColumnRenamed("rank", "slot").drop("share", "extra")
    gaps = plan.where("filled < share").select(F.col("shard").alias("to"), "filled", "opened", (F.col("opened") + F.col("share") - F.col("filled")).alias("until"))
    move = over.where(F.col("rank") >= F.col("share")).withColumn("turn", F.col("extra") + F.col("rank") - F.col("share"))
    moved = (move.join(F.broadcast(gaps), (F.col("turn") >= F.col("opened")) & (F.col("turn") < F.col("until")))
                 .withColumn("shard", F.col("to")).withColumn("slot", F.col("filled") + F.col("turn") - F.col("opened")))
    return stay.unionByName(moved.select(*stay.columns)).drop("loose")


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: equal texts are linked and kept together where counts allow."""
    text = F.coalesce("text", F.lit(""))
    narrow = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                     F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")))
    groups = narrow.groupBy("group").agg((F.count("*") > 1).alias("target"))
    total = narrow.count()
    large = materialize(narrow.groupBy("group").count().where(F.col("count") > total / HOT_SHARE).select("group"))
    linked = with_group_target(narrow, groups, large).withColumnRenamed("target", "linked")
    return even_out(propagate(linked, shards), shards).drop("row", "group", "linked")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts are at most one apart."""
    placed = balanced_shards(read_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
