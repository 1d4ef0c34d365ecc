"""The batch jobs, one function of ``(spark, tables_dir)`` per result table,
grouped by log: ``words``, ``votes``, ``ledger``, ``profiles``,
``enrichment`` and ``audit``. ``sql`` holds DuckDB statements of what several
jobs return, used by the tests."""
