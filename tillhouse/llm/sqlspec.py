"""Reference SQL for validating the results of selected corpus queries with DuckDB."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Load the SQL statement in ``sql/<name>.sql``, which queries the ``documents`` table."""
    return (
        resources.files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
