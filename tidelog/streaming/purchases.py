"""Streaming purchase enrichment with the profile live when each purchase arrived.

Purchases and profile changes are read as one stream. Each micro-batch takes
all files that have landed, so neither topic runs ahead of the other, and
writes the records that are still open to ``<checkpoint>/open/batch_id=<n>``:
purchases and the profile changes that they or later purchases may need. The
as-of lookup over that folder is an ordinary batch job, so a busy user is spread
over many tasks, and a replayed batch finds the same records again.

``start_held_enrichment`` also takes a table of files that have landed or are
expected (``topic, from_ts, until_ts, landed_ts``). A purchase is held until
every file with earlier profile changes has landed.

Only the newest folder of open records is read. Older ones may be removed while
the job is stopped.
"""

from __future__ import annotations

import heapq
import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.joins import asof_lookup
from tidelog.operators.scan import BUCKET, arrival_splits, with_arrival_bucket
from tidelog.plans.enrichment import enrich
from tidelog.sources.topics import ARRIVAL, arrival_key
from tidelog.streaming.common import StreamOptions, drop_redelivered, start, topic_stream
from tidelog.streaming.sinks import batch_folder, write_batch

RECORD = ["msg_key", "msg_value", *ARRIVAL]
PURCHASES, CHANGES = "purchase-events", "profile-changes"

# A landed or expected file: first time, end time and landing time, in microseconds.
File = tuple[int, int, int]


def both_topics(spark: SparkSession, purchases_dir: str, profiles_dir: str, options: StreamOptions) -> DataFrame:
    """Purchases, each once, and profile changes as one stream that takes all landed files."""
    every = replace(options, max_files_per_trigger=None)
    purchases = topic_stream(spark, purchases_dir, every).where("msg_key is not null and msg_value is not null")
    changes = topic_stream(spark, profiles_dir, every).where("msg_key is not null")
    return (drop_redelivered(purchases).select(F.lit(True).alias("is_purchase"), *RECORD)
            .unionByName(changes.select(F.lit(False).alias("is_purchase"), *RECORD)))


def read_files(spark: SparkSession, path: str) -> dict[str, list[File]]:
    """The table of landed and expected files by topic."""
    files: dict[str, list[File]] = {PURCHASES: [], CHANGES: []}
    times = [F.unix_micros(c) for c in ("from_ts", "until_ts", "landed_ts")]
    for topic, *file in spark.read.parquet(path).select("topic", *times).collect():
        files.setdefault(topic, []).append(tuple(file))
    return files


def landing_steps(files: list[File]) -> list[tuple[int, int | None]]:
    """When records of each time land: ``(start, landing)`` until the next start; None where no file has them."""
    waiting, covering, steps = sorted(files), [], []
    at = 0
    for cut in sorted({t for file in files for t in file[:2]}):
        while at < len(waiting) and waiting[at][0] <= cut:
            heapq.heappush(covering, (waiting[at][2], waiting[at][1]))
            at += 1
        while covering and covering[0][1] <= cut:
            heapq.heappop(covering)
        steps.append((cut, covering[0][0] if covering else None))
    return steps


def awaited_steps(files: list[File]) -> list[tuple[int, int]]:
    """When everything up to each time has landed: ``(start, landing)``."""
    latest: dict[int, int] = {}
    last = 0
    for first, _, landed in sorted(files):
        latest[first] = last = max(last, landed)
    return list(latest.items())


def with_step(records: DataFrame, steps: list[tuple[int, int | None]], name: str) -> DataFrame:
    """Add the value of the last step at or before each record's broker time; null before the first."""
    values = records.sparkSession.createDataFrame([(i, v) for i, (_, v) in enumerate(steps, 1)], f"{BUCKET} int, {name} long")
    return with_arrival_bucket(records, [float(t) for t, _ in steps]).join(values, BUCKET, "left").drop(BUCKET)


def needed_changes(changes: DataFrame, since: int | None) -> DataFrame:
    """Profile changes that purchases from ``since`` on may need: later ones, and each user's last one before."""
    if since is None:
        return changes
    since_ts = F.timestamp_micros(F.lit(since))
    last = F.max_by(F.struct("msg_value", *ARRIVAL), arrival_key()).alias("last")
    before = changes.where(F.col("kafka_ts") < since_ts).groupBy("msg_key").agg(last).select("msg_key", "last.*")
    return before.where("msg_value is not null").unionByName(changes.where(F.col("kafka_ts") >= since_ts).select(RECORD))


def open_records(records: DataFrame, files: dict[str, list[File]] | None, landed_until: int) -> DataFrame:
    """Purchases, marked ``ready`` if no earlier profile change is missing, and the changes still needed."""
    purchases = records.where("is_purchase").select(RECORD)
    first = purchases.agg(F.unix_micros(F.min("kafka_ts"))).first()[0]
    if files is None:
        marked = purchases.withColumn("released_ts", F.lit(None).cast("timestamp")).withColumn("ready", F.lit(True))
        since = first
    else:
        landed = with_step(purchases, landing_steps(files[PURCHASES]), "landed").where("landed is not null")
        released = F.greatest("landed", "awaited")
        marked = with_step(landed, awaited_steps(files[CHANGES]), "awaited").select(
            *RECORD, F.timestamp_micros(released).alias("released_ts"), (released <= landed_until).alias("ready"))
        # Purchases still to come lie in files that have not landed, or after all known files.
        coming = [begin for begin, _, landing in files[PURCHASES] if landing > landed_until]
        end = max((until for _, until, _ in files[PURCHASES]), default=None)
        since = min((t for t in (first, end, *coming) if t is not None), default=None)
    changes = needed_changes(records.where("not is_purchase").select(RECORD), since)
    return (marked.withColumn("is_purchase", F.lit(True))
            .unionByName(changes.withColumn("is_purchase", F.lit(False)), allowMissingColumns=True))


def look_up_ready(opened: DataFrame) -> DataFrame:
    """Ready purchases with the profile live when each arrived."""
    ready = opened.where("is_purchase and ready").select(*RECORD, "released_ts")
    changes = opened.where("not is_purchase").select(RECORD)
    return asof_lookup(ready, changes, splits=arrival_splits(opened))


def _start(spark: SparkSession, purchases_dir: str, profiles_dir: str, checkpoint: str, options: StreamOptions,
           write_outputs, name: str, files_path: str | None = None, landed_until: int | None = None) -> StreamingQuery:
    root = checkpoint.rstrip("/")
    # Files that landed before this moment are seen by the next micro-batch.
    seen_until = landed_until or time.time_ns() // 1000

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal seen_until
        session = batch.sparkSession
        write_batch(batch, f"{root}/read", batch_id)
        records = session.read.parquet(batch_folder(f"{root}/read", batch_id))
        if batch_id:
            earlier = session.read.parquet(batch_folder(f"{root}/open", batch_id - 1))
            records = records.unionByName(earlier.where("not is_purchase or not ready").select(records.columns))
        files = read_files(session, files_path) if files_path else None
        write_batch(open_records(records, files, seen_until), f"{root}/open", batch_id)
        write_outputs(look_up_ready(session.read.parquet(batch_folder(f"{root}/open", batch_id))), batch_id)
        seen_until = landed_until or time.time_ns() // 1000

    stream = both_topics(spark, purchases_dir, profiles_dir, options)
    return start(stream.writeStream.outputMode("append").foreachBatch(write), f"{root}/query", options, name)


def start_purchase_enrichment(spark: SparkSession, purchases_dir: str, profiles_dir: str,
                              inner_dir: str, left_dir: str, checkpoint: str,
                              options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Enrich purchases as of arrival; one read of the purchase stream feeds both outputs."""
    def write_outputs(looked_up: DataFrame, batch_id: int) -> None:
        looked_up.persist()
        try:
            write_batch(enrich(looked_up, inner=True), inner_dir, batch_id)
            write_batch(enrich(looked_up, inner=False), left_dir, batch_id)
        finally:
            looked_up.unpersist()
    return _start(spark, purchases_dir, profiles_dir, checkpoint, options, write_outputs, "purchase_enrichment")


def start_held_enrichment(spark: SparkSession, purchases_dir: str, profiles_dir: str, files_path: str,
                          output_dir: str, checkpoint: str, options: StreamOptions = StreamOptions(),
                          landed_until: int | None = None) -> StreamingQuery:
    """Enrich each purchase once all earlier profile changes have landed, and tell when that was.

    ``landed_until`` (microseconds) is for replays of old landings: files that
    landed later count as missing. By default it follows the clock.
    """
    def write_outputs(looked_up: DataFrame, batch_id: int) -> None:
        write_batch(enrich(looked_up, inner=False, extra=["released_ts"]), output_dir, batch_id)
    return _start(spark, purchases_dir, profiles_dir, checkpoint, options, write_outputs, "purchase_enrichment_held",
                  files_path, landed_until)
