"""Reference SQL for DuckDB that states what some reports return.

Each ``<name>.sql`` file beside this module computes the report of the same
name over the input tables registered as views under their table names. The
tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
