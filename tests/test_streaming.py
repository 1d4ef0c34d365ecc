"""Streaming jobs: stream equals batch across landings, restarts and replays."""

import collections
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidelog.cli import main as cli_main
from tidelog.operators.scan import BUCKET, arrival_splits, with_arrival_bucket
from tidelog.plans import enrichment as E
from tidelog.plans import votes as V
from tidelog.plans import words as W
from tidelog.sources.topics import read_topic, topic_path
from tidelog.streaming import counts, current_votes, ledger, purchases as P, tables
from tidelog.streaming.backfill import start_topic_backfill
from tidelog.streaming.common import StreamOptions, run_to_end
from tidelog.streaming.sinks import read_updates

from .conftest import BASE_TS, topic_rows
from .test_enrichment import DEMO
from .test_ledger import tx

ONCE = StreamOptions(once=True)


@pytest.fixture(autouse=True)
def _no_empty_batches(spark):
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")


def land(df, folder):
    df.repartition(3).write.mode("append").parquet(folder)


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_current_votes_stream_retracts_across_restarts(spark, tmp_path):
    values = ["Mark,red", "Alex,blue", "Bob,red", "Mark,green", "Alex,pink", "Bob,red", "Alex,green"]
    data = [(None, v, 0, i + 1, i) for i, v in enumerate(values)]
    root = str(tmp_path)
    for chunk in (data[:2], data[2:5], data[5:]):
        land(topic_rows(spark, chunk + chunk[:1]), f"{root}/in")  # first row re-delivered
        run_to_end([current_votes.start_vote_changelog(spark, f"{root}/in", f"{root}/log", f"{root}/c1", ONCE)])
        run_to_end([current_votes.start_current_vote_count(spark, f"{root}/log", f"{root}/out", f"{root}/c2", ONCE)])
    got = {r.color: r["count"] for r in current_votes.latest_current_counts(spark, f"{root}/out").collect()}
    assert got == {"red": 1, "green": 2, "blue": 0}


def test_balance_stream_is_exactly_once_after_replay(spark, tmp_path):
    rows_in = [("John", tx("John", 50, "10:00")), ("Alice", tx("Alice", -100, "10:01")),
               ("John", tx("John", -80, "10:02")), ("Bob", "{not json"), ("John", tx("x", 99, "09:00"))]
    data = [(k, v, 0, i + 1, i) for i, (k, v) in enumerate(rows_in)]
    root = str(tmp_path)
    land(topic_rows(spark, data[:3] + data[:1]), f"{root}/in")
    run_to_end(ledger.start_account_balance(spark, f"{root}/in", f"{root}/out", f"{root}/q", f"{root}/ck", ONCE))
    # Lose the last commit record, as a crash after writing output would.
    commits = f"{root}/ck/balances/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    run_to_end(ledger.start_account_balance(spark, f"{root}/in", f"{root}/out", f"{root}/q", f"{root}/ck", ONCE))
    land(topic_rows(spark, data[3:]), f"{root}/in")
    run_to_end(ledger.start_account_balance(spark, f"{root}/in", f"{root}/out", f"{root}/q", f"{root}/ck", ONCE))
    got = {r.name: (r["count"], r.balance, r.lastTransactionTime)
           for r in ledger.latest_balances(spark, f"{root}/out").collect()}
    assert got == {"John": (3, 69, "2024-01-01T09:00:00Z"), "Alice": (1, -100, "2024-01-01T10:01:00Z")}
    quarantine = ledger.read_quarantine(spark, f"{root}/q").collect()
    assert [(r.msg_key, r.reason) for r in quarantine] == [("Bob", "not_json_object")]


def test_balances_and_quarantine_share_one_read(spark, tmp_path):
    """Odd rows, made up for the test: a copy, an id that holds two different records, missing keys and ids."""
    data = [("a", tx("a", 5, "10:00"), 0, 1, 1), ("a", tx("a", 5, "10:00"), 0, 1, 1), ("a", "[]", 0, 1, 1),
            (None, tx("b", 1, "10:00"), 0, 2, 2), ("b", None, 0, 3, 3), ("b", "", 0, 4, 4),
            ("c", tx("c", 7, "10:01"), None, None, 5), ("c", "{}", None, None, 5)]
    root, read = str(tmp_path), 0
    for landed in (data, data[:3]):  # the second files hold only copies
        land(topic_rows(spark, landed), f"{root}/in")
        queries = ledger.start_account_balance(spark, f"{root}/in", f"{root}/out", f"{root}/q", f"{root}/ck", ONCE)
        run_to_end(queries)
        read += sum(progress.numInputRows for query in queries for progress in query.recentProgress)
    assert read == len(data) + 3
    assert rows(ledger.latest_balances(spark, f"{root}/out").select("name", "count", "balance")) == {("a", 1, 5): 1, ("c", 1, 7): 1}
    assert rows(ledger.read_quarantine(spark, f"{root}/q").select("kafka_offset", "msg_key", "reason")) == {
        (1, "a", "not_json_object"): 1, (2, None, "null_key"): 1, (3, "b", "null_value"): 1, (4, "b", "not_json_object"): 1,
        (None, "c", "missing_amount"): 1}


def test_enrichment_stream_equals_as_of_batch(spark, tmp_path):
    users = [(k, v, 0, i, i) for i, (log, k, v) in enumerate(DEMO) if log == "user"]
    purchases = [(k, v, 1, i, i) for i, (log, k, v) in enumerate(DEMO) if log == "purchase"]
    root = str(tmp_path)
    for lo, hi in ((0, 4), (4, 8), (8, 12)):
        land(topic_rows(spark, [r for r in purchases if lo <= r[4] < hi] or purchases[:0], "p"), f"{root}/p")
        land(topic_rows(spark, [r for r in users if lo <= r[4] < hi], "u"), f"{root}/u")
        run_to_end([P.start_purchase_enrichment(spark, f"{root}/p", f"{root}/u", f"{root}/inner",
                                                     f"{root}/left", f"{root}/ck", ONCE)])
    batch_p, batch_u = topic_rows(spark, purchases, "p"), topic_rows(spark, users, "u")
    cols = ["kafka_partition", "kafka_offset", "msg_key", "msg_value"]
    for out, inner in (("inner", True), ("left", False)):
        expected = E.enrich(E.purchases_asof(batch_p, batch_u), inner=inner)
        assert rows(read_updates(spark, f"{root}/{out}").select(*cols)) == rows(expected)


def test_enrichment_keeps_topics_in_step(spark, tmp_path):
    """Many small purchase files against few profile files, in one catch-up."""
    users = [(f"u{i % 7}", None if i % 5 == 0 else f"v{i}", 0, i, 10 * i) for i in range(60)]
    purchases = [(f"u{i % 9}", f"p{i}", 1, i, 3 * i + 1) for i in range(200)]
    root = str(tmp_path)
    batch_p, batch_u = topic_rows(spark, purchases, "p"), topic_rows(spark, users, "u")
    batch_p.repartition(40).write.parquet(f"{root}/p")
    batch_u.repartition(3).write.parquet(f"{root}/u")
    few = StreamOptions(once=True, max_files_per_trigger=4)
    run_to_end([P.start_purchase_enrichment(spark, f"{root}/p", f"{root}/u", f"{root}/inner", f"{root}/left", f"{root}/ck", few)])
    expected = E.enrich(E.purchases_asof(batch_p, batch_u), inner=False)
    assert rows(read_updates(spark, f"{root}/left").drop("batch_id")) == rows(expected)


def test_purchases_wait_for_earlier_profile_changes(spark, tmp_path):
    """The second profile file lands last, and one purchase file lands after later ones."""
    root, start = str(tmp_path), int(BASE_TS.replace(tzinfo=dt.timezone.utc).timestamp())
    files = [(P.PURCHASES, 0, 100, 110), (P.PURCHASES, 100, 200, 410), (P.PURCHASES, 200, 300, 310),
             (P.CHANGES, 0, 100, 105), (P.CHANGES, 100, 200, 510), (P.CHANGES, 200, 300, 305)]
    spark.createDataFrame([(t, *[dt.datetime.fromtimestamp(start + x, dt.timezone.utc) for x in times]) for t, *times in files],
                          "topic string, from_ts timestamp, until_ts timestamp, landed_ts timestamp").write.parquet(f"{root}/files")
    logs = {P.PURCHASES: [("a", f"p{s}", 0, s, s) for s in (50, 99, 120, 180, 210, 290)],
            P.CHANGES: [("a", f"v{s}", 0, s, s) for s in (10, 60, 150, 200)] + [("a", None, 0, 280, 280)]}
    released, before = {}, 0
    for until in (110, 310, 410, 510):
        for topic, log in logs.items():
            ranges = [(a, b) for t, a, b, landed in files if t == topic and before < landed <= until]
            land(topic_rows(spark, [r for r in log if any(a <= r[4] < b for a, b in ranges)], topic), f"{root}/{topic}")
        run_to_end([P.start_held_enrichment(spark, f"{root}/{P.PURCHASES}", f"{root}/{P.CHANGES}", f"{root}/files", f"{root}/out",
                                            f"{root}/ck", ONCE, landed_until=(start + until) * 1_000_000)])
        released[until] = read_updates(spark, f"{root}/out").count()
        before = until
    assert released == {110: 2, 310: 2, 410: 2, 510: 6}
    found = read_updates(spark, f"{root}/out").select("kafka_offset", F.unix_seconds("released_ts") - start, "msg_value").collect()
    profile = {50: "[v10]", 99: "[v60]", 120: "[v60]", 180: "[v150]", 210: "[v200]", 290: "null"}
    assert sorted(map(tuple, found)) == [(s, 110 if s < 100 else 510, f"Purchase=p{s},UserInfo={x}") for s, x in profile.items()]


def _landed_in_chunks(spark, table, folder, chunks=3):
    splits = arrival_splits(table, rows_per_bucket=max(1, table.count() // chunks))
    bucketed = with_arrival_bucket(table, splits)
    for i in range(len(splits) + 1):
        yield land(bucketed.where(F.col(BUCKET) == i).drop(BUCKET), folder)


def test_word_and_vote_streams_equal_batch(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/odd"
    root = str(tmp_path)
    lines = read_topic(spark, topic_path(tables_dir, "text_lines"))
    for _ in _landed_in_chunks(spark, lines, f"{root}/text"):
        run_to_end([counts.start_word_count(spark, f"{root}/text", f"{root}/wc", f"{root}/ck1", ONCE)])
    assert rows(counts.latest_word_counts(spark, f"{root}/wc")) == rows(W.count_words(lines))
    keyed = read_topic(spark, topic_path(tables_dir, "keyed_votes"))
    for _ in _landed_in_chunks(spark, keyed, f"{root}/kv"):
        run_to_end([counts.start_keyed_vote_count(spark, f"{root}/kv", f"{root}/kvo", f"{root}/ck2", ONCE)])
    assert rows(counts.latest_colour_counts(spark, f"{root}/kvo")) == rows(V.count_by_colour(V.kept_keyed_votes(keyed)))


def test_user_table_stream_applies_deletes(spark, tmp_path):
    root = str(tmp_path)
    first = [("a", "v1", 0, 0, 0), ("b", "w", 0, 1, 1), ("c", "x", 0, 2, 2)]
    second = [("a", None, 0, 3, 3), ("b", "w2", 0, 4, 4), ("a", "v2", 0, 5, 5), ("c", None, 0, 6, 6)]
    for chunk in (first, second):
        land(topic_rows(spark, chunk), f"{root}/in")
        run_to_end([tables.start_user_table(spark, f"{root}/in", f"{root}/out", f"{root}/ck", ONCE)])
    got = {r.user: r.profile for r in tables.live_users(spark, f"{root}/out").collect()}
    assert got == {"a": "v2", "b": "w2"}


def test_command_line_batch_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert cli_main(["run", "keyed_vote_count", "--tables", f"{data_dir}/odd", "--output", out]) == 0
    assert rows(spark.read.parquet(out)) == rows(V.keyed_vote_count(spark, f"{data_dir}/odd"))


def test_running_updates_stream_equal_batch(spark, data_dir, tmp_path):
    from tidelog.plans import ledger as L
    from tidelog.sources.topics import read_topic_stream
    from tidelog.streaming import running

    tables_dir = f"{data_dir}/odd"
    root = str(tmp_path)
    cases = [
        ("keyed_votes", running.start_keyed_vote_updates,
         lambda t: V.running_colour_counts(V.kept_keyed_votes(t, detail=("kafka_ts",)))),
        ("text_lines", running.start_word_count_updates, W.running_word_counts),
        ("ledger_tx", running.start_balance_updates, lambda t: L.running_balances(L.accepted_transactions(t))),
    ]
    for topic, starter, batch_job in cases:
        table = read_topic(spark, topic_path(tables_dir, topic))
        for _ in _landed_in_chunks(spark, table, f"{root}/{topic}"):
            run_to_end([starter(read_topic_stream(spark, f"{root}/{topic}"), f"{root}/{topic}-out",
                                f"{root}/{topic}-ck", ONCE)])
        got = read_updates(spark, f"{root}/{topic}-out").drop("batch_id")
        assert rows(got) == rows(batch_job(table)), topic


def test_vote_update_streams_equal_batch(spark, data_dir, tmp_path):
    from tidelog.sources.topics import read_topic_stream
    from tidelog.streaming import running

    tables_dir = f"{data_dir}/odd"
    root = str(tmp_path)
    lines = read_topic(spark, topic_path(tables_dir, "vote_lines"))
    for _ in _landed_in_chunks(spark, lines, f"{root}/in"):
        run_to_end([running.start_delimited_vote_updates(read_topic_stream(spark, f"{root}/in"),
                                                         f"{root}/upd", f"{root}/ck0", ONCE)])
        run_to_end([current_votes.start_vote_changelog(spark, f"{root}/in", f"{root}/log", f"{root}/ck1", ONCE)])
        run_to_end([current_votes.start_current_vote_updates(spark, f"{root}/log", f"{root}/cur", f"{root}/ck2", ONCE)])
    kept = V.kept_delimited_votes(lines)
    assert rows(read_updates(spark, f"{root}/upd").drop("batch_id")) == rows(
        V.running_colour_counts(V.kept_delimited_votes(lines, detail=("kafka_ts",))))
    assert rows(read_updates(spark, f"{root}/cur").drop("batch_id")) == rows(
        V.running_current_counts(V.vote_deltas(kept)))


def test_command_line_stream_job_resumes(spark, tmp_path):
    root = str(tmp_path)
    args = ["stream", "user_table", "--input", f"{root}/in", "--output", f"{root}/out",
            "--checkpoint", f"{root}/ck", "--once"]
    land(topic_rows(spark, [("a", "v1", 0, 0, 0), ("b", "w", 0, 1, 1)]), f"{root}/in")
    assert cli_main(args) == 0
    land(topic_rows(spark, [("a", None, 0, 2, 2)]), f"{root}/in")
    assert cli_main(args) == 0
    assert {r.user: r.profile for r in tables.live_users(spark, f"{root}/out").collect()} == {"b": "w"}


def test_stream_publishes_ingest_metrics(spark, tmp_path):
    root = str(tmp_path)
    land(topic_rows(spark, [("a", "red", 0, 0, 0), (None, "blue", 0, 1, 1), ("b", None, 0, 2, 2)]), f"{root}/votes")
    query = counts.start_keyed_vote_count(spark, f"{root}/votes", f"{root}/out", f"{root}/ck", ONCE)
    run_to_end([query])
    metrics = query.lastProgress["observedMetrics"]["ingest_votes"]
    assert (metrics["rows"], metrics["null_keys"], metrics["null_values"]) == (3, 1, 1)


def account_fold(key, state, rows):
    """The account fold as a user function: count, balance, last-arrived time."""
    count, balance, _ = state
    counts = count + pd.Series(range(1, len(rows) + 1), dtype="int64")
    balances = balance + rows["amount"].astype("int64").cumsum()
    out = rows[["kafka_partition", "kafka_offset"]].assign(
        name=key[0], count=counts.values, balance=balances.values, lastTransactionTime=rows["time"].values)
    return (int(counts.iloc[-1]), int(balances.iloc[-1]), rows["time"].iloc[-1]), out


def test_user_fold_stream_equals_batch_balances(spark, data_dir, tmp_path):
    from tidelog.functions.transactions import with_parsed_transaction
    from tidelog.plans import ledger as L
    from tidelog.sources.topics import read_topic_stream
    from tidelog.streaming.common import drop_redelivered, start
    from tidelog.streaming.running import fold_stream
    from tidelog.streaming.sinks import batch_folder_writer

    tables_dir = f"{data_dir}/odd"
    root = str(tmp_path)
    table = read_topic(spark, topic_path(tables_dir, "ledger_tx"))
    for _ in _landed_in_chunks(spark, table, f"{root}/in"):
        parsed = with_parsed_transaction(drop_redelivered(read_topic_stream(spark, f"{root}/in")))
        accepted = parsed.where("tx_reason is null").select(
            "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "amount", "time")
        folded = fold_stream(accepted, "msg_key", ["kafka_ts", "kafka_partition", "kafka_offset"], account_fold,
                             (0, 0, None), "count bigint, balance bigint, last string",
                             "kafka_partition int, kafka_offset bigint, name string, count bigint, "
                             "balance bigint, lastTransactionTime string")
        writer = folded.writeStream.outputMode("append").foreachBatch(batch_folder_writer(f"{root}/out"))
        run_to_end([start(writer, f"{root}/ck", ONCE)])
    got = read_updates(spark, f"{root}/out").drop("batch_id")
    assert rows(got) == rows(L.running_balances(L.accepted_transactions(table)))


def test_command_line_staged_batch_jobs(spark, data_dir, tmp_path):
    from tidelog.plans import ledger as L

    tables_dir = f"{data_dir}/odd"
    out = str(tmp_path / "votes")
    assert cli_main(["run", "current_vote_count", "--tables", tables_dir, "--output", out]) == 0
    assert rows(spark.read.parquet(f"{out}/counts")) == rows(V.current_vote_count(spark, tables_dir))
    assert spark.read.parquet(f"{out}/changelog").count() == V.vote_changelog_table(spark, tables_dir).count()
    out = str(tmp_path / "ledger")
    assert cli_main(["run", "account_balance", "--tables", tables_dir, "--output", out]) == 0
    assert rows(spark.read.parquet(f"{out}/balance")) == rows(L.balance_json_records(spark, tables_dir))
    assert rows(spark.read.parquet(f"{out}/quarantine")) == rows(L.transaction_rejects(spark, tables_dir))


def test_compact_counts_from_command_line(spark, tmp_path):
    root = str(tmp_path)
    for value in ("a b a", "b c"):
        land(topic_rows(spark, [(None, value, 0, len(value), 0)]), f"{root}/in")
        run_to_end([counts.start_word_count(spark, f"{root}/in", f"{root}/out", f"{root}/ck", ONCE)])
    assert cli_main(["compact", "--output", f"{root}/out", "--key", "word", "--columns", "count", "--target", f"{root}/table"]) == 0
    assert rows(spark.read.parquet(f"{root}/table")) == {("a", 2): 1, ("b", 2): 1, ("c", 1): 1}


def test_write_user_table_from_command_line(spark, tmp_path):
    root = str(tmp_path)
    land(topic_rows(spark, [("a", "v1", 0, 0, 0), ("b", "w", 0, 1, 1), ("a", None, 0, 2, 2)]), f"{root}/in")
    run_to_end([tables.start_user_table(spark, f"{root}/in", f"{root}/out", f"{root}/ck", ONCE)])
    assert cli_main(["table", "user_table", "--output", f"{root}/out", "--target", f"{root}/table"]) == 0
    assert [(r.user, r.profile) for r in spark.read.parquet(f"{root}/table").collect()] == [("b", "w")]


def test_many_files_in_any_order_give_right_values_or_an_error(spark, tmp_path):
    """Files land shuffled; one trigger takes all of them, while several stop with an error."""
    from tidelog.sources.topics import read_topic_stream
    from tidelog.streaming import running

    data = topic_rows(spark, [(f"u{i}", ("red", "blue")[i % 3 == 0], 0, i, i) for i in range(600)])
    data.repartition(256, F.xxhash64("kafka_offset")).write.parquet(f"{tmp_path}/in")
    run_to_end([running.start_keyed_vote_updates(read_topic_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/ck", ONCE)])
    expected = rows(V.running_colour_counts(V.kept_keyed_votes(data, detail=("kafka_ts",))))
    assert rows(read_updates(spark, f"{tmp_path}/out").drop("batch_id")) == expected
    with pytest.raises(Exception, match="OutOfOrderError"):
        run_to_end([running.start_keyed_vote_updates(read_topic_stream(spark, f"{tmp_path}/in", 100),
                                                     f"{tmp_path}/out2", f"{tmp_path}/ck2", ONCE)])


def test_counts_do_not_depend_on_file_order(spark, tmp_path):
    """Newest votes land first, one file per trigger, with one copy a day later."""
    votes = [("Ann1,red", 0), ("Bob1,red", 90000), ("Ann1,blue", 180000), ("Bob1,green", 200000), ("Ann1,red", 300000)]
    data = [(None, v, 0, i, s) for i, (v, s) in enumerate(votes)]
    one = StreamOptions(once=True, max_files_per_trigger=1)
    root = str(tmp_path)
    for row in [*reversed(data), data[2]]:
        topic_rows(spark, [row]).coalesce(1).write.mode("append").parquet(f"{root}/in")
        run_to_end([current_votes.start_vote_changelog(spark, f"{root}/in", f"{root}/log", f"{root}/c1", one)])
        run_to_end([current_votes.start_current_vote_count(spark, f"{root}/log", f"{root}/out", f"{root}/c2", one)])
    got = {r["color"]: r["count"] for r in current_votes.latest_current_counts(spark, f"{root}/out").collect()}
    assert got == {"red": 1, "green": 1, "blue": 0}


def test_backfill_keeps_late_records_and_drops_late_copies(spark, tmp_path):
    root = str(tmp_path)
    loads = [[("k", "new", 0, 5, 900_000), ("k", None, 0, 6, 900_001)],
             [("k", "old", 0, 1, 0), ("k", "new", 0, 5, 900_000), (None, "", 1, 1, 5)]]
    for load in loads:
        land(topic_rows(spark, load, topic="a"), f"{root}/in/a")
        land(topic_rows(spark, load[:1], topic="b"), f"{root}/in/b")
        run_to_end([start_topic_backfill(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt")])
    found = sorted((r.topic, r.kafka_partition, r.kafka_offset, r.msg_value) for r in spark.read.parquet(f"{root}/out").collect())
    assert found == [("a", 0, 1, "old"), ("a", 0, 5, "new"), ("a", 0, 6, None), ("a", 1, 1, ""), ("b", 0, 1, "old"), ("b", 0, 5, "new")]


def test_backfill_reads_each_landed_record_once(spark, tmp_path):
    """Also when the first batch is replayed after its output was written. Odd rows, made up for the test."""
    root, read = str(tmp_path), 0
    data = [("k", "v", 0, 1, 1), ("k", "v", 0, 1, 1), (None, None, 0, 2, 2), ("k", "no id", None, None, 3)]
    for landed in (data, data[:2]):
        land(topic_rows(spark, landed, topic="a"), f"{root}/in/a")
        query = start_topic_backfill(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", ONCE)
        run_to_end([query])
        read += sum(progress.numInputRows for progress in query.recentProgress)
        if landed is data:
            for name in ("0", ".0.crc"):
                os.remove(f"{root}/ckpt/commits/{name}")
    assert read == len(data) + 2
    found = rows(read_updates(spark, f"{root}/out").select("kafka_offset", "msg_value"))
    assert found == {(1, "v"): 1, (2, None): 1, (None, "no id"): 1}
