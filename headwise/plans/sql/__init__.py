"""Reference SQL: what each job returns, stated in plain SQL over the same tables.

Each ``<job>.sql`` file is one self-contained query over the input tables,
registered as views under their table names. The test suite runs it in DuckDB
and compares its rows with the Spark job's. Jobs whose result depends on CSV
parsing of file bodies, or is approximate (latency percentiles), have no file
here and are tested against brute-force Python instead. Pacing changes only
when calls happen, never values, so the paced jobs have SQL like the rest.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has reference SQL."""
    out: dict[str, str] = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
