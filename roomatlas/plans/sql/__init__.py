"""SQL statements of what each query returns, in plain DuckDB dialect.

Each ``<query>.sql`` file reads the snapshot tables as views named after them.  The tests
run a query and its statement over the same small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement_for(name: str) -> str:
    """The statement of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    """Every statement, by query name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
