"""Reference DuckDB SQL for the built-in queries. The tests compare each query's output against it.

``sql/<name>.sql`` may select from the input tables and from any other file in that directory.
"""

from __future__ import annotations

import functools
import graphlib
import re
from importlib import resources


@functools.cache
def sql_sources() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name, in topological order (dependencies first)."""
    files = (resources.files(__package__) / "sql").iterdir()
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }
    dependencies = {
        name: _find_referenced_tables(sql_by_name[name]) & sql_by_name.keys()
        for name in sorted(sql_by_name)
    }
    return {
        name: sql_by_name[name]
        for name in graphlib.TopologicalSorter(dependencies).static_order()
    }


def sql_definition(name: str, **overrides: str) -> str:
    """Build one statement for ``name`` that reads only the input tables. ``overrides`` replaces SQL files by name."""
    sources = sql_sources() | overrides
    required_tables = {name}
    for candidate in reversed(sources):
        if candidate in required_tables:
            required_tables |= _find_referenced_tables(sources[candidate])
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in sources.items()
        if cte_name in required_tables
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _find_referenced_tables(sql: str) -> set[str]:
    return set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
