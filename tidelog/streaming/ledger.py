"""Streaming account balances with exactly-once effect.

Each micro-batch's new transactions are folded per account (count, sum, and the
time of the last arrival) and merged with the balance table, so a changed account
replaces its earlier row and only the parts of the table that changed are
written. A batch replayed after a crash finds its version committed and adds
nothing; re-delivered copies are dropped before the fold. Records that cannot be
applied go to a quarantine folder, each once, from the same read of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.transactions import with_parsed_transaction
from tidelog.sources.topics import ARRIVAL, RECORD_ID
from tidelog.streaming.common import StreamOptions, hand_over, start_on_new_records, topic_stream
from tidelog.streaming.keyed_table import HISTORY, KeyedTable, SeenRecords
from tidelog.streaming.sinks import read_updates, write_batch

QUARANTINE_COLUMNS = [*RECORD_ID, "msg_key", "msg_value", "reason"]


def balance_table(spark: SparkSession, folder: str) -> KeyedTable:
    """One row per account; ``last`` is the last-arrived transaction's place in arrival order and its time."""
    return KeyedTable(spark, folder, ["name"], [F.sum("count").alias("count"), F.sum("balance").alias("balance"),
                                                F.max("last").alias("last")])


def changes(accepted: DataFrame) -> DataFrame:
    """What each accepted transaction adds to the balance table."""
    return accepted.select("name", F.lit(1).cast("bigint").alias("count"), F.col("amount").alias("balance"),
                           F.struct(*ARRIVAL, "time").alias("last"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("tx_reason").isNull()).select(*ARRIVAL, F.col("msg_key").alias("name"), "amount", "time")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("tx_reason").isNotNull()).select(
        *RECORD_ID, "msg_key", "msg_value", F.col("tx_reason").alias("reason"))


def load_balance_history(spark: SparkSession, history: DataFrame, output_dir: str, checkpoint: str) -> None:
    """Fold the log up to now in batch, before the first :func:`start_account_balance`.

    The stream goes on from these balances. It may read records of ``history``
    again: they are remembered like those of earlier micro-batches.
    """
    seen = SeenRecords(spark, f"{checkpoint.rstrip('/')}/balances/seen")
    records = seen.new(accepted(with_parsed_transaction(history)), HISTORY)
    balance_table(spark, output_dir).merge(changes(records), HISTORY)
    seen.add(records, HISTORY)


def start_transaction_quarantine(spark: SparkSession, input_dir: str, quarantine_dir: str, checkpoint: str,
                                 options: StreamOptions = StreamOptions(),
                                 balances: KeyedTable | None = None) -> StreamingQuery:
    """Write each record that cannot be applied to ``quarantine_dir`` once, with its reason.

    With ``balances`` the same query folds all other records into that table, so
    the log is read and parsed once for both. Each output then has a folder of its
    own in ``checkpoint``, where it remembers its records.
    """
    parsed = with_parsed_transaction(topic_stream(spark, input_dir, options))

    def quarantine(records: DataFrame, batch_id: int) -> None:
        write_batch(records, quarantine_dir, batch_id, stateful=False)
    if balances is None:
        return start_on_new_records(rejected(parsed), quarantine, checkpoint, options, "transaction_quarantine")

    folder = checkpoint.rstrip("/")
    quarantined = SeenRecords(spark, f"{folder}/quarantine/seen")

    def split(batch: DataFrame, batch_id: int) -> DataFrame:
        hand_over(rejected(batch), batch_id, quarantined, quarantine, keep=False)
        return accepted(batch)

    def fold(records: DataFrame, batch_id: int) -> None:
        balances.merge(changes(records), batch_id)
    # Only the quarantine needs the text of a message.
    text = F.when(F.col("tx_reason").isNotNull(), F.col("msg_value")).alias("msg_value")
    return start_on_new_records(parsed.select(*ARRIVAL, "msg_key", text, "tx_reason", "amount", "time"), fold,
                                f"{folder}/balances", options, "account_balance", split=split)


def start_account_balance(spark: SparkSession, input_dir: str, output_dir: str, quarantine_dir: str,
                          checkpoint: str, options: StreamOptions = StreamOptions()) -> list[StreamingQuery]:
    """Start the balance fold, which also writes the quarantine; returns its query."""
    return [start_transaction_quarantine(spark, input_dir, quarantine_dir, checkpoint, options,
                                         balances=balance_table(spark, output_dir))]


def latest_balances(spark: SparkSession, output_dir: str) -> DataFrame:
    """The balance table: ``name, count, balance, lastTransactionTime``."""
    return balance_table(spark, output_dir).read().select(
        "name", "count", "balance", F.col("last.time").alias("lastTransactionTime"))


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All records that could not be applied, with the reason."""
    return read_updates(spark, quarantine_dir).select(QUARANTINE_COLUMNS)
