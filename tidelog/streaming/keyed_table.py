"""Tables that a stream maintains: one row per key, rewritten only where it changes.

A :class:`KeyedTable` is split into parts by a hash of the key. Micro-batch ``n``
merges its changes with the parts they fall in and writes these parts anew under
``<folder>/version=<n>``; the other parts stay where they are. A small file
``<folder>/_versions/<n>`` then names the current version of each part, which
commits the batch. A reader opens the newest of these files and sees one row per
key, however many batches there were.

A batch always starts from the version before its own, so a batch replayed after
a crash gives the same table, or finds it committed and leaves it alone. History
that a batch job merges as version ``HISTORY`` is what batch 0 starts from. Versions
that are no longer current are removed if the same run wrote them.

:class:`SeenRecords` is such a table with one bitmap for each stretch of 32,768
offsets, so telling copies from new records takes a few bits per record.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.streaming.sinks import delete, load_text, newest_version, save_text

PART = "_part"
# The version under which a batch job loads what came before the stream.
HISTORY = -1
# Versions that stay readable while a newer one is written.
KEPT_VERSIONS = 3
# Offsets in one bitmap, as ``bitmap_construct_agg`` makes it.
STRETCH = 32_768


class KeyedTable:
    """One row per key at ``folder``.

    ``combine`` gives the aggregate that merges the rows of a key for each other
    column, named like the column.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], combine: list[Column]):
        self.spark, self.folder, self.keys, self.combine = spark, folder.rstrip("/"), keys, combine
        # The parts of each version that this object wrote and has not removed.
        self.written: dict[int, dict[str, int]] = {}

    def merge(self, changes: DataFrame, version: int) -> None:
        """Merge the rows of ``changes`` as ``version``, unless that version is committed."""
        if load_text(self.spark, self._commit(version)):
            return
        before = json.loads(load_text(self.spark, self._commit(version - 1)) or "{}")
        split = before.get("split") or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64(*self.keys), F.lit(split)).cast("int").alias(PART)
        changes = changes.groupBy(*self.keys).agg(*self.combine).select("*", part).persist()
        try:
            schema = changes.drop(PART).schema
            touched = {str(row[0]) for row in changes.select(PART).distinct().collect()}
            parts = before.get("parts", {})
            if touched:
                old = self._read({p: v for p, v in parts.items() if p in touched}, schema).select("*", part)
                merged = changes.unionByName(old).repartition(len(touched), PART).groupBy(PART, *self.keys).agg(*self.combine)
                # Without its commit file, such a folder is this job's own interrupted attempt.
                merged.write.mode("overwrite").partitionBy(PART).parquet(self._data(version))
            parts = parts | dict.fromkeys(touched, version)
            save_text(self.spark, self._commit(version), json.dumps({"split": split, "schema": schema.json(), "parts": parts}))
        finally:
            changes.unpersist()
        self.written[version] = parts
        self._tidy(version)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the one that batch ``before`` starts from; null if there is none."""
        version = newest_version(self.spark, f"{self.folder}/_versions") if before is None else before - 1
        state = None if version is None else load_text(self.spark, self._commit(version))
        if not state:
            return None
        found = json.loads(state)
        return self._read(found["parts"], T.StructType.fromJson(json.loads(found["schema"])))

    def _commit(self, version: int) -> str:
        return f"{self.folder}/_versions/{version}"

    def _data(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _read(self, parts: dict[str, int], schema: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._data(v)}/{PART}={p}" for p, v in sorted(parts.items())])

    def _tidy(self, version: int) -> None:
        """Remove versions that this object wrote and that no recent version refers to."""
        recent = [v for v in self.written if v > version - KEPT_VERSIONS]
        needed = {v for r in recent for v in self.written[r].values()}
        for old in [v for v in self.written if v not in recent]:
            delete(self.spark, self._commit(old))
            if old not in needed:
                delete(self.spark, self._data(old))
                del self.written[old]


class SeenRecords:
    """Which records a stream has taken, as bitmaps over stretches of offsets."""

    def __init__(self, spark: SparkSession, folder: str, by_topic: bool = False):
        self.log = ["topic", "kafka_partition"] if by_topic else ["kafka_partition"]
        self.table = KeyedTable(spark, folder, [*self.log, "stretch"], [F.bitmap_or_agg("seen").alias("seen")])

    def new(self, batch: DataFrame, version: int) -> DataFrame:
        """The records of ``batch`` that no earlier batch has taken, each once.

        Copies are looked for within a stretch, so the records move once, to where
        the bitmap of their stretch is joined.
        """
        place = [*self.log, "stretch"]
        records = batch.withColumn("stretch", stretch()).repartition(*place).dropDuplicates([*place, "kafka_offset"])
        seen = self.table.read(before=version)
        if seen is None:
            return records.select(batch.columns)
        octet = F.conv(F.hex(F.expr(f"substring(seen, cast(kafka_offset % {STRETCH} div 8 as int) + 1, 1)")), 16, 10).cast("int")
        held = F.floor(octet / F.pow(F.lit(2), F.col("kafka_offset") % 8)) % 2 == 1
        return records.join(seen, place, "left").where(F.col("seen").isNull() | ~held).select(batch.columns)

    def add(self, batch: DataFrame, version: int) -> None:
        """Remember the records of ``batch``."""
        bits = (batch.groupBy(*self.log, stretch().alias("stretch"))
                     .agg(F.bitmap_construct_agg(F.col("kafka_offset") % STRETCH).alias("seen")))
        self.table.merge(bits, version)


def stretch() -> Column:
    return F.floor(F.col("kafka_offset") / STRETCH)
