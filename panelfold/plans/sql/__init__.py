"""SQL statements of query results, for checking the Spark jobs against another engine.

Each ``<query>.sql`` file states, in DuckDB SQL over the snapshot tables
registered as views under their table names, what the job of the same name in
:mod:`panelfold.plans.jobs` returns with its default arguments.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL statement of one query's result."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Every SQL statement, by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
