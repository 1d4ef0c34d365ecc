"""Shared pieces of the streaming jobs: source, de-duplication, triggers.

Every streaming job reads a folder of landed topic files from the earliest
file, with the explicit topic schema, keeps its state and progress in its own
checkpoint folder (which must be on shared storage), and can run either
continuously or as one ``availableNow`` pass that processes everything landed
so far and stops. Stopping and starting again resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidelog.sources.topics import RECORD_ID, read_topic_stream
from tidelog.streaming.keyed_table import SeenRecords


@dataclass(frozen=True)
class StreamOptions:
    """How a streaming job runs.

    ``once`` processes everything available and stops (a restartable batch
    catch-up, still cut into bounded micro-batches); otherwise the query runs
    with ``interval`` between triggers. ``max_files_per_trigger`` bounds each
    micro-batch, so a backfill of a long log is worked through in pieces.
    """

    once: bool = True
    interval: str = "10 seconds"
    max_files_per_trigger: int | None = 64


def topic_stream(spark: SparkSession, path: str, options: StreamOptions) -> DataFrame:
    """The landed topic at ``path`` as a stream, with per-batch ingest metrics.

    The metrics (rows, null keys and values, arrival-time range) are observed
    as the batch passes -- they appear under ``observedMetrics`` in each
    query progress, named ``ingest_<folder>`` -- and change no row.
    """
    stream = read_topic_stream(spark, path, options.max_files_per_trigger)
    name = "ingest_" + "".join(ch if ch.isalnum() else "_" for ch in path.rstrip("/").rsplit("/", 1)[-1])
    return stream.observe(
        name,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("msg_key").isNull().cast("bigint")).alias("null_keys"),
        F.sum(F.col("msg_value").isNull().cast("bigint")).alias("null_values"),
        F.min("kafka_ts").alias("min_ts"),
        F.max("kafka_ts").alias("max_ts"))


def drop_redelivered(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a record, however late a copy or a first delivery comes.

    For queries that must stay one streaming plan, such as those with a file
    sink: the state store keeps every record id. Others use
    :func:`start_on_new_records`, which needs a few bits per record. There is no
    watermark: it would drop first deliveries from files that land out of time
    order.
    """
    return stream.dropDuplicates(RECORD_ID)


def start(writer: DataStreamWriter, checkpoint: str, options: StreamOptions,
          name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if options.once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval)
    return writer.start()


def start_on_new_records(stream: DataFrame, handle: Callable[[DataFrame, int], DataFrame | None], checkpoint: str,
                         options: StreamOptions, name: str, by_topic: bool = False, keep: bool = True,
                         split: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Hand the new records of each micro-batch to ``handle``, with the batch's number.

    Copies are dropped however late they come. A batch may be replayed after a
    crash; ``handle`` then gets the same records again and must write them under
    the same number. With ``by_topic`` the stream holds records of several topics.
    ``keep=False`` is for handlers that read their records once: they are not kept
    in memory meanwhile. Such a handler best returns the records as it stored them,
    so that remembering them does not read the whole batch again.

    ``split`` lets a second output share the read: it gets each whole micro-batch,
    takes its own rows and returns those for ``handle``. The batch waits on disk
    meanwhile.
    """
    seen = SeenRecords(stream.sparkSession, f"{checkpoint.rstrip('/')}/seen", by_topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        if split is None:
            hand_over(batch, batch_id, seen, handle, keep)
            return
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            hand_over(split(batch, batch_id), batch_id, seen, handle, keep)
        finally:
            batch.unpersist()
    return start(stream.writeStream.outputMode("append").foreachBatch(write), checkpoint, options, name)


def hand_over(batch: DataFrame, batch_id: int, seen: SeenRecords, handle: Callable[[DataFrame, int], DataFrame | None],
              keep: bool) -> None:
    """Hand the records of ``batch`` that are not in ``seen`` to ``handle``, then remember them.

    If ``handle`` returns the records as it stored them, their ids are read from
    there; else the batch may have to be read again for them.
    """
    records = seen.new(batch, batch_id)
    if keep:
        records.persist()
    try:
        stored = handle(records, batch_id)
        if stored is None:
            stored = records if keep else batch
        seen.add(stored, batch_id)
    finally:
        if keep:
            records.unpersist()


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
