"""Independent DuckDB formulations of reports, kept beside the Spark plans.

Each ``<report>.sql`` file in this folder states, in plain SQL over the
warehouse tables registered as views under their own names, what the report of
that name returns. They are used to cross-check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in available()}
