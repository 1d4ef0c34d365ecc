"""Continuous, checkpointed versions of the jobs: counts (``counts``), the
current-vote pipeline with retraction (``current_votes``), balances with
exactly-once output (``ledger``), a clean table of all topics (``backfill``), the user table and enrichment (``tables``),
per-record updates and user folds (``running``), shared source and trigger
settings (``common``) and idempotent per-batch sinks (``sinks``)."""
