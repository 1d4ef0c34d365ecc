"""Changelog tables: the latest record per key, deletes and compaction.

A changelog is a log whose latest record per key is the current value; a null
value (a tombstone) deletes the key. The latest record is found with a
``max_by`` aggregate ordered by arrival, which pre-aggregates on the map side,
so a key with a huge history costs one small partial row per map task instead
of one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.sources.topics import ARRIVAL


def latest_per_key(df: DataFrame, key: str, columns: list[str],
                   order: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: ``columns`` of its last record by ``order``.

    Copies of a record are identical rows, so this needs no prior
    de-duplication. Tombstones are kept (filter afterwards, never before, or a
    deleted key would fall back to its previous value).
    """
    order = order or ARRIVAL
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(last.alias("_last"))
              .select(key, *[F.col(f"_last.{c}").alias(c) for c in columns if c != key]))


def live_table(changes: DataFrame, key: str = "msg_key", value: str = "msg_value",
               extra: list[str] | None = None) -> DataFrame:
    """The live table of a changelog: latest value per key, deleted keys removed."""
    cols = [value, *(extra or [])]
    return latest_per_key(changes, key, cols).where(F.col(value).isNotNull())


def compact(changes: DataFrame, key: str = "msg_key") -> DataFrame:
    """Log compaction: every column of the last record per key, tombstones kept."""
    cols = changes.columns
    out = latest_per_key(changes, key, cols)
    return out.select(*cols)
