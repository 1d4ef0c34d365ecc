"""tidelog: keyed event-log and changelog analytics on Apache Spark.

The library turns landed message-topic tables (key, value, partition, offset,
broker timestamp) into the results that stream applications compute from
them: word and category counts, latest-value tables with updates and deletes,
counts that move when a key changes group, account balances folded from JSON
transactions, and enrichment of events against a table that changes over
time. Every job is a plain DataFrame-to-DataFrame function for batch tables,
and most have a Structured Streaming form that gives the same final rows.

Layout:

* ``sources``   -- explicit topic schemas, readers and record de-duplication.
* ``functions`` -- Column expressions: tokenising, JSON coercion, wire format.
* ``operators`` -- reusable, skew-safe building blocks (running scans,
  latest-per-key, as-of lookups, heavy-hitter sketches).
* ``plans``     -- the batch jobs, one function per result table.
* ``streaming`` -- continuous, checkpointed versions of the jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
