"""Reference SQL for jobs whose result SQL can state exactly.

Each file computes, over views named after the input tables, the rows its
job must return. Tests run the SQL in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
