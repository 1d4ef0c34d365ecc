"""Reusable DataFrame operators: the skew-safe running scan (``scan``),
latest-per-key, live tables and compaction (``changelog``), as-of and
snapshot lookups (``joins``) and bounded-memory heavy hitters (``sketches``)."""
