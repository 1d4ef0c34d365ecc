"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes the same rows as the job of that name, written
as a plain single-node query over views named after the topic tables. The test
suite runs them with DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
