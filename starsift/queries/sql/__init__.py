"""DuckDB SQL reference implementations used to validate the queries independently. Not designed to scale.

Each ``<name>.sql`` file defines the table of that name. It may select from the input tables and from tables
defined by other files in this package. Topic reports also select from ``topic_model`` and ``topic_assignments``,
which the caller must supply because the topic model cannot be fitted in SQL.
"""

from __future__ import annotations

import functools
import re
from importlib import resources

_FITTED_TABLES = {"topic_model", "topic_assignments"}


@functools.cache
def _load_definitions() -> dict[str, str]:
    sql_files = [
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def get_definition(name: str) -> str:
    """Return the SELECT statement that defines table ``name``."""
    return _load_definitions()[name]


def _get_source_tables(name: str) -> list[str]:
    return re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", get_definition(name))


def resolve_lineage(name: str) -> list[str]:
    """Return the SQL-defined dependencies of ``name`` in topological order, followed by ``name`` itself."""
    dependencies = [
        table
        for source in _get_source_tables(name)
        if source in _load_definitions()
        for table in resolve_lineage(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def is_self_contained(name: str) -> bool:
    """Return whether ``name`` has a SQL definition that can be computed from the input tables alone."""
    return name in _load_definitions() and not any(
        _FITTED_TABLES.intersection(_get_source_tables(table))
        for table in resolve_lineage(name)
    )


def build_query(name: str) -> str:
    """Build a single query for ``name`` with its SQL-defined dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{get_definition(table)})"
        for table in resolve_lineage(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
