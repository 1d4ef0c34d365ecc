import json

import pandas as pd
import pytest

from tidelog.functions.transactions import with_parsed_transaction
from tidelog.operators.scan import arrival_splits
from tidelog.plans import ledger as L
from tidelog.sources.topics import read_topic, topic_path

from .conftest import topic_rows
from .models import ledger as ledger_model


def tx(name, amount, time):
    body = {"name": name, "amount": amount, "time": f"2024-01-01T{time}:00Z"}
    return json.dumps(body, indent=2)


def test_fixture_balances_follow_arrival_not_clock(spark):
    rows = [("John", tx("John", 50, "10:00")), ("Alice", tx("Alice", -100, "10:01")),
            ("John", tx("John", -80, "10:02")), ("Bob", tx("Bob", 0, "10:03")),
            ("John", tx("someone else", 99, "09:00"))]
    df = topic_rows(spark, [(k, v, 0, i + 1, i) for i, (k, v) in enumerate(rows)])
    acc = L.accepted_transactions(df)
    got = {r.name: (r["count"], r.balance, r.lastTransactionTime) for r in L.fold_balances(acc).collect()}
    assert got == {"John": (3, 69, "2024-01-01T09:00:00Z"), "Alice": (1, -100, "2024-01-01T10:01:00Z"),
                   "Bob": (1, 0, "2024-01-01T10:03:00Z")}
    flagged = [(r.name, r.last_time) for r in L.time_disorder(acc).collect()]
    assert flagged == [("John", "2024-01-01T09:00:00Z")]
    updates = sorted((r.kafka_offset, r["count"], r.balance) for r in L.running_balances(acc).collect())
    assert updates == [(1, 1, 50), (2, 1, -100), (3, 2, -30), (4, 1, 0), (5, 3, 69)]


def test_amount_and_time_coercion(spark):
    # Made-up messages covering each coercion rule.
    values = ['{"amount": -12.9, "time": "t"}', '{"amount": "12", "time": null}',
              '{"amount": "12.9", "time": 5}', '{"amount": true, "time": true}',
              '{"amount": "x", "time": [1]}', '{"amount": null, "time": {"a": 1}}',
              '{"amount": [1], "time": "t"}', '{"time": "t"}', '{"amount": 1}',
              '[{"amount": 1, "time": "t"}]', '{"amount": 1, "time": "t"', None, '{"amount": "-3.5", "time": "t"}',
              '{"amount": 1, "amount": 5, "time": "t"}']
    df = topic_rows(spark, [("k", v, 0, i, i) for i, v in enumerate(values)])
    acc = {r.kafka_offset: (r.amount, r.time) for r in L.accepted_transactions(df).collect()}
    assert acc == {0: (-12, "t"), 1: (12, "null"), 2: (12, "5"), 3: (1, "true"), 4: (0, ""),
                   5: (0, ""), 6: (0, "t"), 12: (-3, "t"), 13: (5, "t")}
    rej = {r.kafka_offset: r.reason for r in L.rejected_transactions(df).collect()}
    assert rej == {7: "missing_amount", 8: "missing_time", 9: "not_json_object",
                   10: "not_json_object", 11: "null_value"}


def test_time_disorder_compares_nanoseconds(spark):
    # Made-up messages: the last arrival is 400 ns earlier than the latest stated time.
    values = ['{"amount": 1, "time": "2024-01-01T10:00:00.000000900Z"}',
              '{"amount": 1, "time": "2024-01-01T10:00:00.000000500Z"}',
              '{"amount": 1, "time": "2024-01-01T10:00:00.0000009Z"}']
    df = topic_rows(spark, [("a", values[0], 0, 0, 0), ("a", values[1], 0, 1, 1),
                            ("b", values[1], 0, 2, 2), ("b", values[2], 0, 3, 3)])
    flagged = {r.name: r.last_time for r in L.time_disorder(L.accepted_transactions(df)).collect()}
    assert flagged == {"a": "2024-01-01T10:00:00.000000500Z"}


def test_int32_wrapping(spark):
    values = ['{"amount": 2147483647, "time": "a"}', '{"amount": 1, "time": "b"}']
    df = topic_rows(spark, [("k", v, 0, i, i) for i, v in enumerate(values)])
    acc = L.accepted_transactions(df)
    assert L.fold_balances(acc).first().balance == 2147483648
    assert L.fold_balances_int32(acc).first().balance == -2147483648


def test_json_encodings(spark):
    values = ['{"name": "x", "amount": "7.9", "time": null}', '{"amount": 2, "time": "q\\"t"}']
    df = topic_rows(spark, [("a\"c", v, 0, i, i) for i, v in enumerate(values)])
    acc = L.accepted_transactions(df)
    canon = sorted(r.msg_value for r in L.canonical_transactions(acc).collect())
    assert canon == ['{"name":"a\\"c","amount":2,"time":"q\\"t"}', '{"name":"a\\"c","amount":7,"time":null}']
    rec = L.balance_records(L.fold_balances(acc)).first()
    assert rec.msg_key == 'a"c'
    assert json.loads(rec.msg_value) == {"name": 'a"c', "count": 2, "balance": 9, "lastTransactionTime": 'q"t'}
    assert list(json.loads(rec.msg_value)) == ["name", "count", "balance", "lastTransactionTime"]


@pytest.mark.parametrize("rows_per_bucket", [10**9, 300])
def test_ledger_jobs_match_model(spark, data_dir, rows_per_bucket):
    tables = f"{data_dir}/odd"
    raw = read_topic(spark, topic_path(tables, "ledger_tx"))
    balances, updates, rejects = ledger_model(pd.read_parquet(topic_path(tables, "ledger_tx")))
    acc = L.accepted_transactions(raw)
    got = {r.name: (r["count"], r.balance, r.lastTransactionTime) for r in L.fold_balances(acc).collect()}
    assert got == balances
    splits = arrival_splits(raw, rows_per_bucket=rows_per_bucket)
    got_updates = sorted(tuple(r) for r in L.running_balances(acc, splits).collect())
    assert got_updates == sorted(updates)
    got_rejects = {(r.kafka_partition, r.kafka_offset): r.reason for r in L.rejected_transactions(raw).collect()}
    assert got_rejects == rejects


def test_dedupe_keeps_one_row_per_record(spark, data_dir):
    tables = f"{data_dir}/odd"
    pdf = pd.read_parquet(topic_path(tables, "ledger_tx"))
    out = L.ledger_dedupe(spark, tables)
    assert out.count() == len(pdf.drop_duplicates(["kafka_partition", "kafka_offset"]))
    assert out.columns == list(pdf.columns)


def test_hot_key_report_matches_exact_shares(spark, data_dir):
    from tidelog.plans.audit import hot_key_report

    tables = f"{data_dir}/odd"
    pdf = pd.read_parquet(topic_path(tables, "ledger_tx")).drop_duplicates(["kafka_partition", "kafka_offset"])
    counts = pdf.msg_key.value_counts(dropna=False)
    expected = {k: n for k, n in counts.items() if n / len(pdf) >= 0.001}
    rows = hot_key_report(spark, tables).where("table_name = 'ledger_tx'").collect()
    got = {(None if r.key is None else r.key): r.records for r in rows}
    assert {(None if isinstance(k, float) else k): n for k, n in expected.items()} == got
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def _model_rows(tables):
    import datetime as dt
    import re

    from .models import distinct_in_order, parse_transaction

    pdf = distinct_in_order(pd.read_parquet(topic_path(tables, "ledger_tx")))
    accepted = []
    for r in pdf.itertuples():
        if r.msg_key is None or r.msg_value is None:
            continue
        reason, amount, text = parse_transaction(r.msg_value)
        if reason is None:
            body = json.loads(r.msg_value)
            accepted.append((r.kafka_partition, r.kafka_offset, r.msg_key, amount, text, body["time"] is None))
    iso = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z")

    def instant(t):
        if not iso.fullmatch(t):
            return None
        head, _, frac = t[:-1].partition(".")
        try:
            base = dt.datetime.fromisoformat(head)
        except ValueError:
            return None
        digits = (frac + "000000000")[:9]
        return base + dt.timedelta(microseconds=int(digits[:6])), int(digits[6:])
    return accepted, instant


def test_ledger_encodings_and_folds_match_model(spark, data_dir):
    tables = f"{data_dir}/odd"
    accepted, instant = _model_rows(tables)
    raw = read_topic(spark, topic_path(tables, "ledger_tx"))
    acc = L.accepted_transactions(raw)

    canon = {(r.kafka_partition, r.kafka_offset): json.loads(r.msg_value) for r in L.canonical_transactions(acc).collect()}
    assert canon == {(p, o): {"name": k, "amount": a, "time": None if is_null else t}
                     for p, o, k, a, t, is_null in accepted}

    last, count, total, latest = {}, {}, {}, {}
    for p, o, k, a, t, _ in accepted:
        last[k] = t
        count[k] = count.get(k, 0) + 1
        total[k] = total.get(k, 0) + a
        if instant(t) is not None:
            latest[k] = max(latest.get(k, instant(t)), instant(t))
    records = {r.msg_key: json.loads(r.msg_value) for r in L.balance_records(L.fold_balances(acc)).collect()}
    assert records == {k: {"name": k, "count": count[k], "balance": total[k], "lastTransactionTime": last[k]}
                       for k in count}
    wrapped = {r.name: (r["count"], r.balance) for r in L.fold_balances_int32(acc).collect()}
    assert wrapped == {k: (count[k], (total[k] + 2**31) % 2**32 - 2**31) for k in count}
    flagged = {r.name: (r.last_time, r.max_time) for r in L.time_disorder(acc).collect()}
    expected = {k: (last[k], m[0]) for k, m in latest.items() if instant(last[k]) is None or instant(last[k]) < m}
    assert flagged == expected
    job = {r.name: (r.last_time, r.max_time) for r in L.account_time_disorder(spark, tables).collect()}
    assert job == expected


def test_amounts_are_cut_and_text_after_the_object_is_rejected(spark):
    from tidelog.plans.ledger import accepted_transactions, rejected_transactions

    # Made-up messages: JSON object, then the amount and time it stands for.
    good = [('{"amount":0.9999999999,"time":"t"}', 0, "t"), ('{"amount":-3.99999999999,"time":1.0}', -3, "1.0"),
            ('{"amount":"1e3","time":1e3}', 1000, "1e3"), ('{"amount":true,"time":1.50}', 1, "1.50"),
            ('{"amount":"true","time":false}', 0, "false"), ('{"amount":".5","time":null}', 0, "null")]
    bad = ['{"amount":1,"time":"t"} trailing', '{"amount":1,"time":"t"} {"amount":1}', '{"amount":1,"time":"t"},{"amount":2}']
    values = [g[0] for g in good] + bad
    ledger = topic_rows(spark, [("AC1", v, 0, i, i) for i, v in enumerate(values)])
    got = {r["kafka_offset"]: (r["amount"], r["time"]) for r in accepted_transactions(ledger).collect()}
    assert got == {i: g[1:] for i, g in enumerate(good)}
    reasons = {r["kafka_offset"]: r["reason"] for r in rejected_transactions(ledger).collect()}
    assert reasons == {i + len(good): "not_json_object" for i in range(len(bad))}


def test_each_field_of_a_transaction_is_found_once(spark):
    parsed = with_parsed_transaction(topic_rows(spark, [("a", tx("a", 1, "10:00"), 0, 1, 0)]))
    plan = parsed.where("tx_reason is null").select("amount", "time")._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$[0].{field}") for field in ("amount", "time", "name")] == [1, 1, 0]
    rejects = parsed.where("tx_reason is not null").select("msg_value")._jdf.queryExecution().optimizedPlan().toString()
    assert "StringType" not in rejects  # no amount or time is read as text


@pytest.mark.parametrize("rows_per_bucket", [2, 1000])
def test_running_balances_count_copies_once(spark, tmp_path, rows_per_bucket):
    """Odd rows, made up for the test: copies, an id that holds several records, missing keys, values and ids."""
    data = [("a", tx("a", 5, "10:00"), 0, 1, 1)] * 3 + [
        ("a", tx("other", 5, "10:00"), 0, 1, 1), ("b", tx(None, 2, "10:01"), 0, 2, 2), ("b", tx("b", 2, "10:01"), 0, 2, 2),
        (None, tx("c", 1, "10:02"), 0, 3, 3), ("c", None, 0, 4, 4), ("c", "{}", 0, 5, 5),
        ("a", tx("a", -1, "10:03"), 0, 6, 6), ("c", tx("c", 7, "10:04"), None, None, 7), ("c", tx("c", 7, "10:04"), None, None, 7)]
    topic_rows(spark, data).write.parquet(f"{tmp_path}/{L.LEDGER_TOPIC}.parquet")
    found = L.account_balance_updates(spark, str(tmp_path), rows_per_bucket).select("kafka_offset", "name", "count", "balance")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "a", 1, 5), (1, "a", 2, 10), (6, "a", 3, 9), (2, "b", 1, 2), (2, "b", 2, 4), (None, "c", 1, 7)], key=str)
