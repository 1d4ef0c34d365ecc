"""The whole history of landed topics as one clean record table.

One stream reads all topic folders, whatever order their files land in, and
appends each record once. Copies are recognised by topic, partition and offset
however late they come; nothing else is left out. A replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelog.sources.topics import RECORD_ID
from tidelog.streaming.common import StreamOptions, start_on_new_records, topic_stream
from tidelog.streaming.sinks import batch_folder, read_updates, write_batch

RECORD_COLUMNS = ["topic", *RECORD_ID, "msg_key", "msg_value", "kafka_ts", "kafka_ts_type"]


def start_topic_backfill(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                         options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Append every record of the topic folders in ``input_dir`` to the table ``output_dir``."""
    records = topic_stream(spark, f"{input_dir.rstrip('/')}/*", options).select(*RECORD_COLUMNS)

    def handle(new: DataFrame, batch_id: int) -> DataFrame:
        write_batch(new, output_dir, batch_id, stateful=False)
        return spark.read.schema(new.schema).parquet(batch_folder(output_dir, batch_id))
    return start_on_new_records(records, handle, checkpoint, options, "topic_backfill", by_topic=True, keep=False)


def read_backfill(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every record read so far."""
    return read_updates(spark, output_dir).select(RECORD_COLUMNS)
