"""DuckDB statements stating what several jobs return.

``current_tables.sql`` defines, as common table expressions over the raw drop
tables (``raw_results``, ``raw_drivers``, ...), the processed tables as they
stand after every drop; each ``<job>.sql`` file then selects that job's
answer. ``stored/<job>.sql`` describes the table a writing job leaves behind,
without its audit columns. Tests run these statements with DuckDB and compare
them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent
PREFIX = "current_tables"


def statement(name: str) -> str:
    """The full SQL for ``name``: the shared table definitions plus its query."""
    return (HERE / f"{PREFIX}.sql").read_text() + "\n" + (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a DuckDB statement of their result."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != PREFIX)


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}


def stored_statement(name: str) -> str:
    """SQL for the table a writing job leaves behind, without its audit columns
    (load and merge clocks), from ``stored/<job>.sql``."""
    return (HERE / f"{PREFIX}.sql").read_text() + "\n" + (HERE / "stored" / f"{name}.sql").read_text()


def stored_names() -> list[str]:
    return sorted(p.stem for p in (HERE / "stored").glob("*.sql"))
