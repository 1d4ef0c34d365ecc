"""Command-line entry point.

Batch jobs read a folder of landed topic tables and write their result table::

    python -m tidelog run word_count --tables /data/topics --output /data/out/word_count \\
        --checkpoint /shared/checkpoints

Streaming jobs read folders of landed topic files as streams from the earliest
file, keep state in the checkpoint folder and write to the output folder;
``--once`` processes what has landed and stops, otherwise they run until
stopped. Restarting with the same checkpoint resumes without loss or double
counting::

    python -m tidelog stream account_balance --input /landing/ledger_tx \\
        --output /data/balances --checkpoint /shared/ckpt/balances --once

Inside ``spark-submit`` the session comes from the submit settings; the
library's defaults only fill what is unset.
"""

from __future__ import annotations

import argparse
import sys

from tidelog.plans import audit, enrichment, ledger, profiles, votes, words
from tidelog.session import build_session
from tidelog.sources.topics import read_topic
from tidelog.streaming import backfill, counts, current_votes, ledger as ledger_stream, purchases, running, tables, vocabulary
from tidelog.streaming.common import StreamOptions, run_to_end, topic_stream
from tidelog.streaming.sinks import compact_updates

BATCH_JOBS = {
    "word_count": words.word_count,
    "word_count_updates": words.word_count_updates,
    "line_tokens": words.line_tokens,
    "word_count_wire": words.word_count_wire,
    "distinct_word_estimate": words.distinct_word_estimate,
    "frequent_words_approx": words.frequent_words_approx,
    "keyed_vote_count": votes.keyed_vote_count,
    "keyed_vote_updates": votes.keyed_vote_updates,
    "keyed_vote_rejects": votes.keyed_vote_rejects,
    "colour_voters_approx": votes.colour_voters_approx,
    "delimited_vote_count": votes.delimited_vote_count,
    "delimited_vote_updates": votes.delimited_vote_updates,
    "vote_line_rejects": votes.vote_line_rejects,
    "vote_changelog_table": votes.vote_changelog_table,
    "latest_vote_per_user": votes.latest_vote_per_user,
    "current_vote_count": votes.current_vote_count,
    "current_vote_daily_standings": votes.current_vote_daily_standings,
    "vote_change_deltas": votes.vote_change_deltas,
    "current_vote_updates": votes.current_vote_updates,
    "vote_count_wire": votes.vote_count_wire,
    "account_balance": ledger.account_balance,
    "account_daily_statement": ledger.account_daily_statement,
    "account_balance_updates": ledger.account_balance_updates,
    "account_balance_int32": ledger.account_balance_int32,
    "transaction_json_ingest": ledger.transaction_json_ingest,
    "transaction_rejects": ledger.transaction_rejects,
    "balance_json_records": ledger.balance_json_records,
    "transaction_json_canonical": ledger.transaction_json_canonical,
    "account_time_disorder": ledger.account_time_disorder,
    "ledger_dedupe": ledger.ledger_dedupe,
    "ingest_audit_counts": audit.ingest_audit_counts,
    "hot_key_report": audit.hot_key_report,
    "topic_record_sample": audit.topic_record_sample,
    "user_table_snapshot": profiles.user_table_snapshot,
    "user_changelog_compaction": profiles.user_changelog_compaction,
    "user_version_history": profiles.user_version_history,
    "user_profile_periods": profiles.user_profile_periods,
    "purchase_enrich_inner": enrichment.purchase_enrich_inner,
    "purchase_enrich_left": enrichment.purchase_enrich_left,
    "purchase_enrich_inner_snapshot": enrichment.purchase_enrich_inner_snapshot,
    "purchase_enrich_left_snapshot": enrichment.purchase_enrich_left_snapshot,
    "purchase_profile_asof": enrichment.purchase_profile_asof,
    "enrichment_miss_summary": enrichment.enrichment_miss_summary,
}

# Batch jobs that write several outputs under --output.
STAGED_JOBS = {
    "ingest_audit_counts": audit.run_ingest_audit,
    "current_vote_count": votes.run_current_vote_count,
    "account_balance": ledger.run_account_balance,
}

STREAM_JOBS = ("word_count", "keyed_vote_count", "delimited_vote_count", "current_vote_count",
               "account_balance", "transaction_quarantine", "topic_backfill", "user_table", "purchase_enrichment", "purchase_enrichment_live",
               "purchase_enrichment_held",
               "new_words", "word_count_updates", "keyed_vote_updates", "delimited_vote_updates",
               "current_vote_updates", "account_balance_updates")

RUNNING_STREAMS = {
    "word_count_updates": running.start_word_count_updates,
    "keyed_vote_updates": running.start_keyed_vote_updates,
    "delimited_vote_updates": running.start_delimited_vote_updates,
    "account_balance_updates": running.start_balance_updates,
}

# Jobs that read the staged vote changelog, and the folder of their results.
STAGED_STREAMS = {
    "current_vote_count": (current_votes.start_current_vote_count, "counts"),
    "current_vote_updates": (current_votes.start_current_vote_updates, "updates"),
}

# Tables that streaming jobs maintain in place.
MAINTAINED_TABLES = {
    "user_table": tables.live_users,
    "account_balance": lambda spark, out: ledger_stream.latest_balances(spark, f"{out}/balances"),
}


def _start_stream(spark, args, options: StreamOptions):
    out, ckpt = args.output.rstrip("/"), args.checkpoint.rstrip("/")
    job = args.job
    if job in RUNNING_STREAMS:
        return [RUNNING_STREAMS[job](topic_stream(spark, args.input, options), out, ckpt, options)]
    if job == "word_count":
        return [counts.start_word_count(spark, args.input, out, ckpt, options)]
    if job == "keyed_vote_count":
        return [counts.start_keyed_vote_count(spark, args.input, out, ckpt, options)]
    if job == "delimited_vote_count":
        return [counts.start_delimited_vote_count(spark, args.input, out, ckpt, options)]
    if job in STAGED_STREAMS:
        second, results = STAGED_STREAMS[job]
        staged = f"{out}/changelog"
        first = current_votes.start_vote_changelog(spark, args.input, staged, f"{ckpt}/changelog", options)
        if options.once:
            run_to_end([first])
            return [second(spark, staged, f"{out}/{results}", f"{ckpt}/{results}", options)]
        return [first, second(spark, staged, f"{out}/{results}", f"{ckpt}/{results}", options)]
    history = read_topic(spark, args.history) if args.history else None
    if job == "new_words":
        return [vocabulary.start_new_words(spark, args.input, out, ckpt, options, history)]
    if job == "account_balance":
        if history is not None:
            ledger_stream.load_balance_history(spark, history, f"{out}/balances", ckpt)
        return ledger_stream.start_account_balance(spark, args.input, f"{out}/balances", f"{out}/quarantine",
                                                   ckpt, options)
    if job == "transaction_quarantine":
        return [ledger_stream.start_transaction_quarantine(spark, args.input, out, ckpt, options)]
    if job == "topic_backfill":
        return [backfill.start_topic_backfill(spark, args.input, out, ckpt, options)]
    if job == "user_table":
        return [tables.start_user_table(spark, args.input, out, ckpt, options)]
    if job == "purchase_enrichment":
        return [purchases.start_purchase_enrichment(spark, args.input, args.profiles, f"{out}/inner",
                                                    f"{out}/left", ckpt, options)]
    if job == "purchase_enrichment_held":
        return [purchases.start_held_enrichment(spark, args.input, args.profiles, args.files, out, ckpt, options)]
    if job == "purchase_enrichment_live":
        return [tables.start_live_enrichment(spark, args.input, args.user_table, f"{out}/inner",
                                             f"{out}/left", ckpt, options)]
    raise SystemExit(f"unknown streaming job {job}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidelog", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="mode", required=True)

    run = sub.add_parser("run", help="run a batch job over a folder of topic tables")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("--tables", required=True, help="folder holding <topic>.parquet tables")
    run.add_argument("--output", required=True, help="new folder to write the result table to (must not exist)")
    run.add_argument("--checkpoint", help="shared folder for checkpoints (spark.checkpoint.dir)")
    run.add_argument("--master", help="Spark master when not under spark-submit")

    stream = sub.add_parser("stream", help="run a streaming job over landed topic files")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--input", required=True, help="folder of landed topic files (purchases for enrichment; the folder of all topic folders for topic_backfill)")
    stream.add_argument("--profiles", help="folder of landed profile changes (purchase_enrichment, purchase_enrichment_held)")
    stream.add_argument("--files", help="table of landed and expected files: topic, from_ts, until_ts, landed_ts (purchase_enrichment_held)")
    stream.add_argument("--user-table", help="output folder of the user_table job (purchase_enrichment_live)")
    stream.add_argument("--history", help="topic table from before the stream, taken in by a batch job first (account_balance, new_words)")
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--interval", default="10 seconds")
    stream.add_argument("--max-files-per-trigger", type=int, default=64)
    stream.add_argument("--master")

    compact = sub.add_parser("compact", help="write the current table behind a streaming job's output")
    compact.add_argument("--output", required=True, help="the streaming job's output folder of batch updates")
    compact.add_argument("--key", required=True, help="key column, e.g. word, color, name or user")
    compact.add_argument("--columns", required=True, help="comma-separated value columns")
    compact.add_argument("--target", required=True, help="new folder for the compact table")
    compact.add_argument("--drop-null", help="leave out keys whose value in this column is null (deletes)")
    compact.add_argument("--master")

    table = sub.add_parser("table", help="write the table that a streaming job maintains as plain Parquet")
    table.add_argument("job", choices=sorted(MAINTAINED_TABLES))
    table.add_argument("--output", required=True, help="the streaming job's output folder")
    table.add_argument("--target", required=True, help="new folder for the table")
    table.add_argument("--master")

    args = parser.parse_args(argv)
    if args.mode == "compact":
        spark = build_session("tidelog-compact", master=args.master)
        compact_updates(spark, args.output, args.key, args.columns.split(","), args.target, args.drop_null)
        return 0
    if args.mode == "table":
        spark = build_session("tidelog-table", master=args.master)
        MAINTAINED_TABLES[args.job](spark, args.output.rstrip("/")).write.mode("errorifexists").parquet(args.target)
        return 0
    conf = {}
    if getattr(args, "checkpoint", None):
        conf["spark.checkpoint.dir"] = args.checkpoint
    spark = build_session(f"tidelog-{args.job}", master=args.master, conf=conf)
    if args.mode == "run":
        if args.job in STAGED_JOBS:
            STAGED_JOBS[args.job](spark, args.tables, args.output)
        else:
            BATCH_JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
        return 0
    options = StreamOptions(once=args.once, interval=args.interval,
                            max_files_per_trigger=args.max_files_per_trigger)
    queries = _start_stream(spark, args, options)
    if args.once:
        run_to_end(queries)
    else:
        spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
