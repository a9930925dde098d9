"""Reference SQL for the jobs whose result SQL can state.

Each ``<name>.sql`` file beside this module computes, in DuckDB over the
tables registered as views under their own names, what the job of the same
name returns for the clock ``2026-03-11 00:15:00 UTC``.  Tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
