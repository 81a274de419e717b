"""Plain SQL statements of what several queries return, written against the raw tables.

Each file states one query's result as standard SQL over the raw tables registered
under their own names.  The test suite runs these statements in an independent SQL
engine and compares them with the DataFrame jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
