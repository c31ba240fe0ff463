"""DuckDB SQL stating what many jobs return, for checking the jobs against an independent engine.

Each ``sql/<job>.sql`` file reads the same tables, registered as views under
their table names, and returns the job's columns.  Mining jobs use a recursive
query that grows itemsets one item per step.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
