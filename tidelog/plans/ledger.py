"""Account-balance jobs over the JSON transaction log.

Each distinct record is applied once. A record is accepted when its key and
value are non-null and the value is a JSON object with ``amount`` and ``time``
fields (either may be JSON null); see :mod:`tidelog.functions.transactions`
for the coercion rules. An account's balance is the fold of its accepted
transactions: a count, a 64-bit sum of amounts and the time text of the
last-arrived transaction -- not the latest stated time, since sender clocks
and arrival order may disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.transactions import instant_key, with_parsed_transaction
from tidelog.operators.scan import DEFAULT_ROWS_PER_BUCKET, arrival_splits, running
from tidelog.sources.topics import ARRIVAL, RECORD_ID, arrival_key, read_topic, spread, topic_path, utc_day

LEDGER_TOPIC = "ledger_tx"

INT32_SPAN = 2 ** 32
INT32_MIN = 2 ** 31


def accepted_transactions(ledger: DataFrame, distinct: bool = True) -> DataFrame:
    """Accepted transactions, typed, one row per record.

    Columns: ``kafka_partition, kafka_offset, kafka_ts, account, name, amount,
    time, time_is_null``. Parsing happens before de-duplication so the
    shuffle carries the narrow typed row instead of the JSON text.
    ``distinct=False`` keeps re-delivered copies, for consumers indifferent to
    them (maxima and latest values), saving the shuffle.
    """
    # Null keys and values are rejected anyway; filtered here, every use of the
    # rows has the same plan and shares one scan and one parse.
    filled = ledger.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())
    parsed = with_parsed_transaction(spread(filled.select("msg_key", "msg_value", *ARRIVAL)))
    rows = (parsed.where(F.col("tx_reason").isNull())
                  .select(*RECORD_ID, "kafka_ts", F.col("msg_key").alias("account"),
                          F.col("payload_name").alias("name"), "amount", "time", "time_is_null"))
    return rows.distinct() if distinct else rows


def rejected_transactions(ledger: DataFrame) -> DataFrame:
    """Distinct records that cannot be applied, with the first reason that applies."""
    parsed = with_parsed_transaction(spread(ledger.select(*RECORD_ID, "msg_key", "msg_value")))
    return (parsed.where(F.col("tx_reason").isNotNull())
                  .select(*RECORD_ID, "msg_key", "msg_value", F.col("tx_reason").alias("reason"))
                  .distinct())


def fold_balances(accepted: DataFrame) -> DataFrame:
    """``name, count, balance, lastTransactionTime`` per account.

    One grouped aggregate with map-side partial aggregation, so a hot account
    costs one partial row per map task. The last time is picked by arrival
    order (``max_by``), never by comparing the time texts.
    """
    return (accepted.groupBy(F.col("account").alias("name"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("amount").alias("balance"),
                 F.max_by("time", arrival_key()).alias("lastTransactionTime")))


def fold_balances_int32(accepted: DataFrame) -> DataFrame:
    """As :func:`fold_balances` with 32-bit wrapping of the balance and count.

    The exact sum is taken as a 38-digit decimal (it cannot overflow), then
    mapped into -2^31 .. 2^31-1 modulo 2^32.
    """
    exact = F.sum(F.col("amount").cast("decimal(38,0)"))
    wrapped = (F.pmod(exact + F.lit(INT32_MIN), F.lit(INT32_SPAN)) - F.lit(INT32_MIN)).cast("int")
    count = (F.pmod(F.count(F.lit(1)) + F.lit(INT32_MIN), F.lit(INT32_SPAN)) - F.lit(INT32_MIN)).cast("int")
    return (accepted.groupBy(F.col("account").alias("name"))
            .agg(count.alias("count"), wrapped.alias("balance"),
                 F.max_by("time", arrival_key()).alias("lastTransactionTime")))


def running_balances(accepted: DataFrame, splits: list[float] | None = None, copies: bool = False) -> DataFrame:
    """Each account's state just after every accepted transaction.

    The last-arrived time after a transaction is that transaction's own time,
    so only count and balance need a running scan. With ``copies``, ``accepted``
    still holds re-delivered copies, which the scan drops in its own shuffle.
    """
    if copies:
        # Columns that only tell copies from other rows move as a hash, where they say anything new.
        usual = F.col("name").eqNullSafe(F.col("account")) & ~F.col("time_is_null")
        accepted = accepted.select(*ARRIVAL, "account", "amount", "time",
                                   F.when(~usual, F.xxhash64("name", "time_is_null")).alias("_other"))
    out = running(accepted, ["account"], ARRIVAL, splits, copies=copies,
                  sums={"count": F.lit(1).cast("bigint"), "balance": F.col("amount")})
    return out.select(*RECORD_ID, F.col("account").alias("name"), "count", "balance",
                      F.col("time").alias("lastTransactionTime"))


def daily_statements(accepted: DataFrame) -> DataFrame:
    """Per account and UTC day of arrival: opening balance, money in and out, closing balance.

    Transactions are first summed per account and day, so the running balance
    is over at most one row per day, however busy the account.
    """
    amount = F.col("amount")
    days = accepted.groupBy(F.col("account").alias("name"), utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.greatest(amount, F.lit(0))).alias("credits"),
        F.sum(F.least(amount, F.lit(0))).alias("debits"))
    closing = F.sum(F.col("credits") + F.col("debits")).over(Window.partitionBy("name").orderBy("day"))
    return (days.withColumn("closing_balance", closing)
                .select("name", "day", "transactions", "credits", "debits",
                        (F.col("closing_balance") - F.col("credits") - F.col("debits")).alias("opening_balance"), "closing_balance"))


def balance_records(balances: DataFrame) -> DataFrame:
    """Balance-topic messages: key = account, value = compact JSON account."""
    body = F.struct("name", "count", "balance", "lastTransactionTime")
    return balances.select(F.col("name").alias("msg_key"), F.to_json(body).alias("msg_value"))


def canonical_transactions(accepted: DataFrame) -> DataFrame:
    """Accepted transactions re-encoded as compact JSON with integer amounts."""
    time = F.when(~F.col("time_is_null"), F.col("time"))
    body = F.struct(F.col("account").alias("name"), F.col("amount"), time.alias("time"))
    return accepted.select(*RECORD_ID, F.col("account").alias("msg_key"),
                           F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"))


def time_disorder(accepted: DataFrame) -> DataFrame:
    """Accounts whose last-arrived time is unreadable or earlier than their latest stated time.

    Instants compare exactly, sub-microsecond digits included.
    """
    per_account = (accepted.groupBy(F.col("account").alias("name"))
                   .agg(F.max_by("time", arrival_key()).alias("last_time"),
                        F.max(instant_key(F.col("time"))).alias("max_key")))
    last_key = instant_key(F.col("last_time"))
    return (per_account.where(F.col("max_key").isNotNull()
                              & (last_key.isNull() | (last_key < F.col("max_key"))))
                       .select("name", "last_time", F.col("max_key.ts").alias("max_time")))


# ------------------------------------------------------------------- queries

def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(tables_dir, LEDGER_TOPIC))


def account_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, 64-bit balance and last-arrived time per account."""
    return fold_balances(accepted_transactions(_ledger(spark, tables_dir)))


def account_daily_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statement of every account."""
    return daily_statements(accepted_transactions(_ledger(spark, tables_dir)))


def account_balance_updates(spark: SparkSession, tables_dir: str,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each account's running state after every accepted transaction."""
    ledger = _ledger(spark, tables_dir)
    return running_balances(accepted_transactions(ledger, distinct=False),
                            arrival_splits(ledger, rows_per_bucket=rows_per_bucket), copies=True)


def account_balance_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances with 32-bit wrapping integer arithmetic."""
    return fold_balances_int32(accepted_transactions(_ledger(spark, tables_dir)))


def transaction_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, de-duplicated table of accepted transactions."""
    return accepted_transactions(_ledger(spark, tables_dir)).select(
        *RECORD_ID, "kafka_ts", "account", "name", "amount", "time")


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of ledger records that cannot be applied."""
    return rejected_transactions(_ledger(spark, tables_dir))


def balance_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final account states as balance-topic JSON messages."""
    return balance_records(account_balance(spark, tables_dir))


def transaction_json_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions as canonical compact JSON messages."""
    return canonical_transactions(accepted_transactions(_ledger(spark, tables_dir)))


def account_time_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts where arrival order and sender clocks disagree on the last time."""
    return time_disorder(accepted_transactions(_ledger(spark, tables_dir), distinct=False))


def ledger_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log with re-delivered copies removed, layout unchanged.

    Copies of a record are identical in all seven columns, so a ``distinct``
    keeps one of each (hash aggregate, evenly spread shuffle).
    """
    return _ledger(spark, tables_dir).distinct()


def run_account_balance(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Fold balances, quarantining records that cannot be applied.

    Outputs (new folders): ``<output>/balance`` (one JSON account message per
    account, keyed by account), ``<output>/quarantine`` (rejected records with
    a reason) and ``<output>/accounts`` (the typed balances). Returns the
    typed balances.
    """
    out = output_dir.rstrip("/")
    ledger = _ledger(spark, tables_dir)
    rejected_transactions(ledger).write.mode("errorifexists").parquet(f"{out}/quarantine")
    fold_balances(accepted_transactions(ledger)).write.mode("errorifexists").parquet(f"{out}/accounts")
    accounts = spark.read.parquet(f"{out}/accounts")
    balance_records(accounts).write.mode("errorifexists").parquet(f"{out}/balance")
    return accounts
