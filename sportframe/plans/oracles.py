"""Reference SQL of the jobs, kept as ``.sql`` files beside the job code.

Each file states in plain SQL over the raw tables (registered as views under their table
names) what the job of the same name returns. Tests run them on an independent engine and
compare the rows with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def get(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
