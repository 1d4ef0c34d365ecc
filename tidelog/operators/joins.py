"""Lookups of a stream of events into a changing table.

Two readings of "join each event to the table":

* **as of arrival** -- each event sees the table version live when it arrived:
  the last change with the same key before it in the merged arrival order
  (a change sorts before an event on an equal timestamp). A delete (null
  value) is a miss until the key is created again.
* **snapshot** -- every event sees the final table (all changes applied).

The as-of lookup is a union of both logs and a skew-safe carry-forward scan
per key (:func:`tidelog.operators.scan.running`), so a hot key is spread over
arrival buckets rather than landing in one task. The snapshot lookup is an
equi-join; adaptive execution broadcasts the live table when its measured
size is under the broadcast threshold and otherwise keeps a shuffle join,
splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.changelog import live_table
from tidelog.operators.scan import running

# Side tags in the merged order: table changes before events on equal time.
CHANGE_SIDE = 0
EVENT_SIDE = 1


def asof_lookup(events: DataFrame, changes: DataFrame, key: str = "msg_key",
                value: str = "msg_value", splits: list[float] | None = None,
                out: str = "profile") -> DataFrame:
    """Attach to each event the value live for its key when it arrived.

    ``events`` and ``changes`` are topic-shaped (key, value, partition, offset,
    ts); changes with a null key must already be removed. Returns the event
    columns plus ``out`` (null on a miss) and ``hit``.
    """
    event_cols = events.columns
    ev = events.select(
        F.col(key).alias("_k"), F.col("kafka_ts"), F.lit(EVENT_SIDE).alias("_side"),
        F.col("kafka_partition"), F.col("kafka_offset"),
        F.struct(*[F.col(c) for c in event_cols]).alias("_event"),
        F.lit(None).cast(f"struct<v:{_type(changes, value)}>").alias("_change"))
    ch = changes.select(
        F.col(key).alias("_k"), F.col("kafka_ts"), F.lit(CHANGE_SIDE).alias("_side"),
        F.col("kafka_partition"), F.col("kafka_offset"),
        F.lit(None).cast(ev.schema["_event"].dataType.simpleString()).alias("_event"),
        F.struct(F.col(value).alias("v")).alias("_change"))
    merged = ev.unionByName(ch)
    order = ["kafka_ts", "_side", "kafka_partition", "kafka_offset"]
    scanned = running(merged, ["_k"], order, splits, lasts={"_live": F.col("_change")})
    hits = scanned.where(F.col("_side") == EVENT_SIDE)
    live = F.col("_live.v")
    return hits.select(*[F.col(f"_event.{c}").alias(c) for c in event_cols],
                       live.alias(out), live.isNotNull().alias("hit"))


def snapshot_lookup(events: DataFrame, changes: DataFrame, key: str = "msg_key",
                    value: str = "msg_value", out: str = "profile") -> DataFrame:
    """Attach to each event its key's value in the final table (null if absent)."""
    table = live_table(changes, key, value).select(
        F.col(key).alias("_k"), F.col(value).alias(out))
    joined = events.join(table, events[key] == table["_k"], "left").drop("_k")
    return joined.withColumn("hit", F.col(out).isNotNull())


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
