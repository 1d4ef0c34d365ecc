"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from tidelog.plans import enrichment, ledger, profiles, votes, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")

CORE_JOBS = {
    "word_count": words.word_count,
    "word_count_updates": words.word_count_updates,
    "keyed_vote_count": votes.keyed_vote_count,
    "delimited_vote_count": votes.delimited_vote_count,
    "current_vote_count": votes.current_vote_count,
    "current_vote_updates": votes.current_vote_updates,
    "account_balance": ledger.account_balance,
    "account_balance_updates": ledger.account_balance_updates,
    "user_table_snapshot": profiles.user_table_snapshot,
    "purchase_enrich_left": enrichment.purchase_enrich_left,
    "purchase_enrich_left_snapshot": enrichment.purchase_enrich_left_snapshot,
}


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(CORE_JOBS))
def test_core_jobs_run_without_python(spark, data_dir, name):
    plan = plan_text(CORE_JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_word_count_scan_is_pruned_and_filtered(spark, data_dir):
    plan = plan_text(words.word_count(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<msg_value:string,kafka_partition:int,kafka_offset:bigint>"]
    assert "IsNotNull(msg_value)" in plan


def test_count_only_vote_dedup_carries_no_voter_or_time(spark, data_dir):
    plan = plan_text(votes.keyed_vote_count(spark, f"{data_dir}/sf0.001"), mode="simple")
    dedup = [line for line in plan.split("\n") if "Exchange" in line and "kafka_offset" in line]
    assert dedup and not any("kafka_ts" in line or "voter" in line for line in dedup)


def test_snapshot_join_is_not_broadcast_on_estimates(spark, data_dir):
    # With the static threshold off (the session default), the plan before
    # execution is a shuffle join; adaptive execution may still broadcast the
    # live table once it has been built and measured.
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    plan = plan_text(enrichment.purchase_enrich_left_snapshot(spark, f"{data_dir}/sf0.001"), mode="simple")
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan


def test_current_counts_read_the_topic_once(spark, data_dir):
    plan = plan_text(votes.current_vote_count(spark, f"{data_dir}/sf0.001"), mode="simple")
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("rows_per_bucket", [100, 10**9])
def test_running_balances_move_records_once(spark, data_dir, rows_per_bucket):
    """Copies are dropped in the scan's own shuffle, not in one by record before it."""
    plan = plan_text(ledger.account_balance_updates(spark, f"{data_dir}/sf0.001", rows_per_bucket), mode="simple")
    assert re.search(r"Exchange hashpartitioning\(account#", plan)
    assert not re.search(r"Exchange hashpartitioning\([^)]*kafka_offset", plan)
