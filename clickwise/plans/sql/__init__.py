"""Result SQL for the jobs, written for DuckDB over the same tables.

Each file states what one job returns in plain SQL, independently of the
Spark plan, and the tests compare the two on small tables.  Tables are
expected as views named after them (``visit_actions``, ``action_lines``...).
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The result SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
