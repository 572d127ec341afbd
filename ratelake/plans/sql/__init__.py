"""Reference SQL of some queries, one file per query named after it.

Each file states in SQL, over the source tables registered as views under their own
names, what its query returns; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
