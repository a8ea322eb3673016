"""Reference SQL kept beside the jobs.

Each ``<query>.sql`` file in this folder states in plain SQL (DuckDB dialect,
over views named like the input tables) what the job of that name returns.
Tests run the SQL and compare it with the Spark result."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
