"""Helpers shared by the text-corpus operators: reading, cutting lineage,
bounded samples, exact ranks and connected components without large tasks."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable
from itertools import count
from types import ModuleType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.session import shared_folder
from tidelog.sources.topics import spread
from tidelog.streaming.sinks import delete

# monotonically_increasing_id puts the partition number above bit 33.
PARTITION_BITS = 33


def once_per_process(name: str, make: Callable[[], Any]) -> Any:
    """``make()``, computed once in each Python process under ``name``.

    Functions reach workers by value, so a module variable or a cache decorator
    would start anew, or not be found, in each task there.
    """
    kept = vars(sys.modules.setdefault("kept_between_tasks", ModuleType("kept_between_tasks")))
    if name not in kept:
        kept[name] = make()
    return kept[name]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A table of texts, spread over all cores for per-text work."""
    return spread(read_table(spark, tables_dir, name))


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``. Where it is unset, a session
    on one machine gets a new temporary folder, and a cluster an error."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        unset = not spark.conf.get("spark.checkpoint.dir", None)
        alone = context.master.split("[")[0] == "local"
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-") if unset and alone else shared_folder(spark))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def about(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def rank_within(df: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``rank``, the gapless place from 0 of each row in its ``group`` by ``order``.

    Rows are range-partitioned by ``(group, order)``, so one large group spans
    many tasks. Only the row count per (partition, group) is gathered: at most
    one row per partition and group. The result is materialized.
    """
    placed = materialize(df.repartitionByRange(F.col(group), *[F.col(c) for c in order])
                         .sortWithinPartitions(group, *order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", PARTITION_BITS)
    pieces = placed.groupBy(F.col(group), part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return (placed.withColumn("_part", part).join(starts, [group, "_part"])
                  .withColumn("rank", F.col("_start") + F.col("_at") - F.col("_first"))
                  .drop("_part", "_at", "_first", "_start"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node, component``.

    ``nodes`` has ``node``; ``edges`` has ``a, b`` in either direction. Only
    nodes with edges take part in the rounds: each round every node takes the
    smallest label among itself and its neighbours, then the label of that
    label (pointer jumping), until nothing changes.

    The driver's memory does not depend on the number of nodes or rounds: joins
    are by merging, as each broadcast table would pass through the driver, and
    labels are read back from files, as the planner's size estimate of a
    checkpointed table multiplies with every join before it.
    """
    spark = nodes.sparkSession
    links = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component")))
    folder = f"{checkpoint_folder(spark)}/components-{uuid.uuid4()}"
    for step in count():
        near = (links.join(labels.hint("merge"), links.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
                     .withColumnRenamed("a", "node"))
        moved = (labels.join(near.hint("merge"), "node")
                       .select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid")))
        above = labels.select(F.col("node").alias("mid"), F.col("component").alias("top"))
        stepped = (moved.join(above.hint("merge"), "mid", "left")
                        .select("node", "old", F.least("mid", "top").alias("component")))
        stepped.write.parquet(f"{folder}/{step}")
        stepped = spark.read.schema(stepped.schema).parquet(f"{folder}/{step}")
        labels = stepped.drop("old")
        if step:
            delete(spark, f"{folder}/{step - 1}")
        if stepped.where("old <> component").isEmpty():
            break
    labels = materialize(labels)
    delete(spark, folder)
    return nodes.join(labels.hint("merge"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
