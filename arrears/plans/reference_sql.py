"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes what the query of that name returns,
over the input tables registered as views under their own names.  The tests
run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
