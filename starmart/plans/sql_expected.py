"""SQL stating what each query returns, for checking it on another engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over views
named like the source tables) what the query function ``<name>`` returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(name: str) -> str:
    """The expected-result SQL of query function ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def expected_names() -> list[str]:
    """Names of all query functions that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
