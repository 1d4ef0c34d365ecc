"""Streams that start from a batch result, folds over whole tables, audits and number texts."""

from pyspark.sql import functions as F

from tidelog.cli import main as cli_main
from tidelog.operators.fold import fold_table
from tidelog.operators.scan import arrival_splits
from tidelog.plans import audit
from tidelog.plans import ledger as L
from tidelog.sources.topics import TOPIC_TABLES, read_topic, topic_path
from tidelog.streaming import ledger, vocabulary
from tidelog.streaming.common import run_to_end

from .conftest import topic_rows
from .test_streaming import ONCE, account_fold, land, rows


def test_balances_go_on_from_history(spark, data_dir, tmp_path):
    table = read_topic(spark, topic_path(f"{data_dir}/odd", "ledger_tx"))
    middle = arrival_splits(table, rows_per_bucket=table.count() // 2)[0]
    early = F.unix_micros("kafka_ts") < int(middle)
    out = f"{tmp_path}/out"
    ledger.load_balance_history(spark, table.where(early), f"{out}/b", f"{tmp_path}/ck")
    # The stream also reads a part of the history again.
    land(table.where(~early | (F.col("kafka_offset") % 3 == 0)), f"{tmp_path}/in")
    run_to_end(ledger.start_account_balance(spark, f"{tmp_path}/in", f"{out}/b", f"{out}/q", f"{tmp_path}/ck", ONCE))
    expected = L.fold_balances(L.accepted_transactions(table))
    got = ledger.latest_balances(spark, f"{out}/b")
    assert rows(got.select(expected.columns)) == rows(expected)


def test_words_are_announced_once_and_history_never(spark, tmp_path):
    history = topic_rows(spark, [(None, "Old words", 0, 1, 0)])
    loads = [[(None, "old NEW", 0, 2, 10), (None, "new again", 0, 3, 11)], [(None, "again later", 0, 4, 12), (None, "old NEW", 0, 2, 10)]]
    for load in loads:
        land(topic_rows(spark, load), f"{tmp_path}/in")
        run_to_end([vocabulary.start_new_words(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck", ONCE, history)])
    found = vocabulary.read_new_words(spark, f"{tmp_path}/out").select("word", "kafka_offset").collect()
    assert sorted(map(tuple, found)) == [("again", 3), ("later", 4), ("new", 2)]


def merge_accounts(before, after):
    return before[0] + after[0], before[1] + after[1], after[2]


def test_fold_over_a_table_equals_running_balances(spark, data_dir):
    table = read_topic(spark, topic_path(f"{data_dir}/odd", "ledger_tx"))
    busy = ("AC0000000042", "AC0000000077")
    accepted = L.accepted_transactions(table.where(F.col("msg_key").isin(*busy)))
    given = accepted.select("kafka_partition", "kafka_offset", "kafka_ts", F.col("account").alias("msg_key"), "amount", "time")
    expected = rows(L.running_balances(accepted))
    for splits in ([], arrival_splits(table, rows_per_bucket=3000)):
        folded = fold_table(given, "msg_key", ["kafka_ts", "kafka_partition", "kafka_offset"], account_fold, merge_accounts, (0, 0, None),
                            "count bigint, balance bigint, last string",
                            "kafka_partition int, kafka_offset bigint, name string, count bigint, balance bigint, lastTransactionTime string",
                            splits)
        assert rows(folded) == expected


def test_audit_publishes_metrics_and_samples(spark, data_dir, tmp_path):
    tables, out = f"{data_dir}/odd", f"{tmp_path}/audit"
    assert cli_main(["run", "ingest_audit_counts", "--tables", tables, "--output", out]) == 0
    assert rows(spark.read.parquet(f"{out}/counts")) == rows(audit.ingest_audit_counts(spark, tables))
    metrics = {r.table_name: r.rows for r in spark.read.parquet(f"{out}/metrics").collect()}
    assert metrics == {name: read_topic(spark, topic_path(tables, name)).count() for name in TOPIC_TABLES}
    assert spark.read.parquet(f"{out}/sample").select("topic").distinct().count() == len(TOPIC_TABLES)


def test_sample_has_different_records_whatever_their_copies_and_order(spark):
    data = topic_rows(spark, [(None, f"v{i}", i % 3, i, i) for i in range(5000)])
    sample = audit.sample_records(data, 50)
    assert sample.count() == 50 and sample.join(data, data.columns[3:5], "left_semi").count() == 50
    copies = data.union(data.where("kafka_offset < 4000")).union(data.where("kafka_partition = 1")).repartition(7)
    assert rows(audit.sample_records(copies, 50)) == rows(sample)
    assert audit.sample_records(data.limit(9).union(data.limit(9)), 50).count() == 9


def test_numbers_keep_their_text(spark):
    values = {'{"amount":1,"time":5,"meta":{"time":7}}': (1, "5"), '{"meta":{"time":7},"amount":1,"time":5.0}': (1, "5.0"),
              '{"amount":1,"\\u0074ime":12}': (1, "12"), '{"amount":0.' + "9" * 44 + ',"time":"t"}': (0, "t"),
              '{"amount":-7.' + "9" * 44 + ',"time":1e3}': (-7, "1e3")}
    log = topic_rows(spark, [("k", v, 0, i, i) for i, v in enumerate(values)])
    got = {r.kafka_offset: (r.amount, r.time) for r in L.accepted_transactions(log).collect()}
    assert got == dict(enumerate(values.values()))
