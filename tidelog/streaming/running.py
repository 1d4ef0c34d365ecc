"""Per-record running results on a stream.

The batch ``*_updates`` jobs emit, after every record, the key's running count
(and sum). On a stream each micro-batch runs the same scan
(:func:`tidelog.operators.scan.running`), which spreads a busy key over many
tasks, and adds what the key had reached before from a table of totals. The rows
equal the batch job's whatever the batch boundaries are.

Running values need arrival order. If files land so late that a key's record
arrives before one already counted, the job stops with
:class:`OutOfOrderError` instead of writing wrong values.

``fold_stream`` applies a caller's own fold, one key's rows at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidelog.functions.text import lower_text, split_on_spaces
from tidelog.functions.transactions import with_parsed_transaction
from tidelog.functions.votes import is_allowed, is_delimited_vote, keyed_colour, vote_colour
from tidelog.operators.scan import DEFAULT_ROWS_PER_BUCKET, arrival_splits, running
from tidelog.sources.topics import ARRIVAL, RECORD_ID
from tidelog.streaming.common import StreamOptions, start_on_new_records
from tidelog.streaming.keyed_table import KeyedTable
from tidelog.streaming.sinks import write_batch

# Functions of ``fold_stream`` run inside Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OutOfOrderError(RuntimeError):
    """A record arrived before one that its key's running result already holds."""


def require_order(earliest: DataFrame, before: DataFrame | None, key: str) -> None:
    """Raise if a key's ``earliest`` place in arrival order is before its ``last`` one in ``before``."""
    if before is None:
        return
    late = earliest.select(key, "earliest").join(before.select(key, "last"), key).where(F.col("earliest") < F.col("last")).first()
    if late:
        raise OutOfOrderError(
            f"{key} {late[key]!r} has a record from {late['earliest'][0]}, but records up to {late['last'][0]} are counted. "
            "Let each trigger take all files that land together (max_files_per_trigger), or run the batch job.")


class RunningTotals:
    """Running ``count`` and ``total`` per key over the micro-batches of a stream."""

    def __init__(self, spark: SparkSession, folder: str, key: str, order: list[str],
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
        self.key, self.order, self.rows_per_bucket = key, order, rows_per_bucket
        self.table = KeyedTable(spark, folder, [key], [F.sum("count").alias("count"), F.sum("total").alias("total"),
                                                       F.max("last").alias("last")])

    def extend(self, rows: DataFrame, value: Column, batch_id: int) -> DataFrame:
        """Add ``count`` and ``total`` as they stand after each of ``rows``, and remember where they end."""
        before = self.table.read(before=batch_id)
        place = F.struct(*self.order)
        ends = rows.groupBy(self.key).agg(F.count(F.lit(1)).alias("count"), F.sum(value).alias("total"),
                                          F.min(place).alias("earliest"), F.max(place).alias("last"))
        require_order(ends, before, self.key)
        self.table.merge(ends.drop("earliest"), batch_id)
        local = running(rows, [self.key], self.order, arrival_splits(rows, rows_per_bucket=self.rows_per_bucket),
                        sums={"count": F.lit(1).cast("bigint"), "total": value})
        if before is None:
            return local
        carried = before.select(self.key, F.col("count").alias("_count"), F.col("total").alias("_total"))
        return (local.join(carried, self.key, "left")
                     .withColumn("count", F.col("count") + F.coalesce("_count", F.lit(0)))
                     .withColumn("total", F.col("total") + F.coalesce("_total", F.lit(0))).drop("_count", "_total"))


def start_running_updates(stream: DataFrame, key: str, output: list[str | Column], output_dir: str, checkpoint: str,
                          options: StreamOptions, name: str, explode: Column | None = None,
                          value: Column | None = None) -> StreamingQuery:
    """Write ``output`` columns for each record after adding its key's running ``count`` and ``total``.

    With ``explode`` (an array column) each element is a row of its own, named
    ``key`` and numbered by ``position``.
    """
    order = [*ARRIVAL, *(["position"] if explode is not None else [])]
    totals = RunningTotals(stream.sparkSession, f"{checkpoint.rstrip('/')}/totals", key, order)

    def handle(records: DataFrame, batch_id: int) -> None:
        rows = records if explode is None else records.select(*ARRIVAL, F.posexplode(explode).alias("position", key))
        updates = totals.extend(rows, F.lit(0).cast("bigint") if value is None else value, batch_id)
        write_batch(updates.select(*output), output_dir, batch_id)
    return start_on_new_records(stream, handle, checkpoint, options, name)


def start_keyed_vote_updates(stream: DataFrame, output_dir: str, checkpoint: str,
                             options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Colour total after each counted keyed vote, as a stream."""
    colour = keyed_colour(F.col("msg_value"))
    kept = stream.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull() & is_allowed(colour))
    return start_running_updates(kept.select(*ARRIVAL, colour.alias("color")), "color", [*RECORD_ID, "color", "count"],
                                 output_dir, checkpoint, options, "keyed_vote_updates")


def start_delimited_vote_updates(stream: DataFrame, output_dir: str, checkpoint: str,
                                 options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Colour total after each valid delimited vote, as a stream."""
    value = F.col("msg_value")
    kept = stream.where(is_delimited_vote(value) & is_allowed(vote_colour(value)))
    return start_running_updates(kept.select(*ARRIVAL, vote_colour(value).alias("color")), "color",
                                 [*RECORD_ID, "color", "count"], output_dir, checkpoint, options, "delimited_vote_updates")


def start_word_count_updates(stream: DataFrame, output_dir: str, checkpoint: str,
                             options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Count of each word after every token, as a stream."""
    lines = stream.where(F.col("msg_value").isNotNull()).select(*ARRIVAL, "msg_value")
    output = [*RECORD_ID, F.col("position").cast("int").alias("position"), "word", "count"]
    return start_running_updates(lines, "word", output, output_dir, checkpoint, options, "word_count_updates",
                                 explode=split_on_spaces(lower_text(F.col("msg_value"))))


def start_balance_updates(stream: DataFrame, output_dir: str, checkpoint: str,
                          options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Each account's count, balance and last time after every accepted transaction, as a stream."""
    accepted = with_parsed_transaction(stream).where(F.col("tx_reason").isNull()).select(
        *ARRIVAL, F.col("msg_key").alias("name"), "amount", F.col("time").alias("lastTransactionTime"))
    output = [*RECORD_ID, "name", "count", F.col("total").alias("balance"), "lastTransactionTime"]
    return start_running_updates(accepted, "name", output, output_dir, checkpoint, options, "account_balance_updates",
                                 value=F.col("amount"))


def _custom_fold(order: list[str], fold: Callable, initial: tuple):
    def apply(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
        new_state, out = fold(key, state.get if state.exists else initial, rows)
        state.update(tuple(new_state))
        yield out
    return apply


def fold_stream(rows: DataFrame, key: str, order: list[str],
                fold: Callable[[tuple, tuple, pd.DataFrame], tuple[tuple, pd.DataFrame]],
                initial: tuple, state_schema: str, output_schema: str) -> DataFrame:
    """Apply a user-defined, order-sensitive fold per key to a stream.

    ``fold(key, state, rows)`` receives the key, its state so far (``initial``
    for a new key) and the key's new rows sorted by ``order``, and returns the
    new state and the rows to emit (matching ``output_schema``). An exact
    sequential fold cannot be split across tasks, so it runs here, where each
    call sees one key's rows of one bounded micro-batch; run it with
    ``availableNow`` to fold a whole landed log in bounded pieces.
    """
    return rows.groupBy(key).applyInPandasWithState(
        _custom_fold(order, fold, initial), output_schema, state_schema, "append",
        GroupStateTimeout.NoTimeout)
