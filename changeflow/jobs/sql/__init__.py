"""Reference SQL for the jobs, written for DuckDB over views named like the
store's tables. Each file states what one job returns; the tests run both and
compare the rows."""

from __future__ import annotations

from importlib import resources


def text(name: str) -> str:
    """The reference SQL in ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
