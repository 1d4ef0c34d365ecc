"""Sequential single-machine models of the jobs, used as brute-force expectations.

Each model walks records one at a time in arrival order, the way a stream
application would, so it states the semantics independently of Spark.
"""

from __future__ import annotations

import collections
import decimal
import json
import re

import pandas as pd

COLOURS = ("red", "green", "blue")
DELIMITED = re.compile(r"[A-Za-z0-9_]+,[A-Za-z0-9_]+")


def distinct_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.drop_duplicates(["kafka_partition", "kafka_offset"])
    return pdf.sort_values(["kafka_ts", "kafka_partition", "kafka_offset"])


def java_split(text: str) -> list[str]:
    """``text.split(" ")`` as the JVM does it (trailing empty pieces dropped)."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def word_updates(pdf: pd.DataFrame) -> list[tuple]:
    counts = collections.Counter()
    out = []
    for r in distinct_in_order(pdf).itertuples():
        if r.msg_value is None:
            continue
        for pos, w in enumerate(java_split(r.msg_value.lower())):
            counts[w] += 1
            out.append((r.kafka_partition, r.kafka_offset, pos, w, counts[w]))
    return out


def keyed_kept(pdf: pd.DataFrame) -> list[tuple]:
    return [(r.kafka_partition, r.kafka_offset, r.msg_key, r.msg_value.lower())
            for r in distinct_in_order(pdf).itertuples()
            if r.msg_key is not None and r.msg_value is not None and r.msg_value.lower() in COLOURS]


def delimited_kept(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in distinct_in_order(pdf).itertuples():
        v = r.msg_value
        if v is None or not DELIMITED.fullmatch(v):
            continue
        voter, colour = v.split(",")
        if colour in COLOURS:
            out.append((r.kafka_partition, r.kafka_offset, voter, colour))
    return out


def running_colour(kept: list[tuple]) -> list[tuple]:
    counts = collections.Counter()
    out = []
    for p, o, _, colour in kept:
        counts[colour] += 1
        out.append((p, o, colour, counts[colour]))
    return out


def current_vote_changes(kept: list[tuple]) -> tuple[list[tuple], list[tuple], dict]:
    """(deltas, updates, final counts) of the current-vote job."""
    current: dict[str, str] = {}
    counts: dict[str, int] = {}
    deltas, updates = [], []
    for p, o, voter, colour in kept:
        prev = current.get(voter)
        if prev == colour:
            continue
        current[voter] = colour
        counts[colour] = counts.get(colour, 0) + 1
        deltas.append((p, o, voter, colour, 1))
        updates.append((p, o, colour, counts[colour]))
        if prev is not None:
            counts[prev] -= 1
            deltas.append((p, o, voter, prev, -1))
            updates.append((p, o, prev, counts[prev]))
    return deltas, updates, counts


def parse_transaction(value: str):
    """(reason, amount, time text) of one non-null ledger value."""
    try:
        obj = json.loads(value, parse_float=decimal.Decimal,
                         parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
    except ValueError:
        return "not_json_object", None, None
    if not isinstance(obj, dict):
        return "not_json_object", None, None
    if "amount" not in obj:
        return "missing_amount", None, None
    if "time" not in obj:
        return "missing_time", None, None
    a = obj["amount"]
    if isinstance(a, bool):
        amount = int(a)
    elif isinstance(a, int):
        amount = a
    elif isinstance(a, decimal.Decimal):
        amount = int(a)
    elif isinstance(a, str):
        try:
            d = decimal.Decimal(a.strip())
            amount = int(d) if d.is_finite() else 0
        except decimal.InvalidOperation:
            amount = 0
    else:
        amount = 0
    t = obj["time"]
    if t is None:
        text = "null"
    elif isinstance(t, bool):
        text = "true" if t else "false"
    elif isinstance(t, str):
        text = t
    elif isinstance(t, (int, decimal.Decimal)):
        text = str(t)
    else:
        text = ""
    return None, amount, text


def ledger(pdf: pd.DataFrame):
    """(balances, updates, rejects) of the account-balance jobs."""
    balances, updates, rejects = {}, [], {}
    for r in distinct_in_order(pdf).itertuples():
        rid = (r.kafka_partition, r.kafka_offset)
        if r.msg_key is None:
            rejects[rid] = "null_key"
            continue
        if r.msg_value is None:
            rejects[rid] = "null_value"
            continue
        reason, amount, text = parse_transaction(r.msg_value)
        if reason:
            rejects[rid] = reason
            continue
        c, b, _ = balances.get(r.msg_key, (0, 0, None))
        balances[r.msg_key] = (c + 1, b + amount, text)
        updates.append((*rid, r.msg_key, c + 1, b + amount, text))
    return balances, updates, rejects


def enrich(purchases: pd.DataFrame, changes: pd.DataFrame):
    """{(partition, offset): (key, purchase, profile at arrival, final profile)}."""
    p = distinct_in_order(purchases)
    p = p[p.msg_key.notna() & p.msg_value.notna()]
    c = changes[changes.msg_key.notna()].drop_duplicates(["kafka_partition", "kafka_offset"])
    events = [(r.kafka_ts, 1, r.kafka_partition, r.kafka_offset, r.msg_key, r.msg_value) for r in p.itertuples()]
    events += [(r.kafka_ts, 0, r.kafka_partition, r.kafka_offset, r.msg_key, r.msg_value) for r in c.itertuples()]
    live: dict[str, str | None] = {}
    seen = {}
    for ts, side, part, off, key, value in sorted(events, key=lambda e: e[:4]):
        if side == 0:
            live[key] = value
        else:
            seen[(part, off)] = (key, value, live.get(key))
    return {rid: (k, v, prof, live.get(k)) for rid, (k, v, prof) in seen.items()}


def live_users(changes: pd.DataFrame) -> dict:
    last = {}
    for r in distinct_in_order(changes[changes.msg_key.notna()]).itertuples():
        last[r.msg_key] = r
    return {k: r for k, r in last.items() if r.msg_value is not None}
