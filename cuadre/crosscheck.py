"""DuckDB reference SQL for cross-checking query results against a second engine.

Each statement is in the ``sql`` folder next to its query's code and reads dataset tables by name.
A first line such as ``-- uses: classified, usual_names`` declares the statements it depends on.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    sql_files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    first_line = _load_statements()[name].partition("\n")[0]
    if not first_line.startswith(_DEPENDENCY_PREFIX):
        return []
    direct_deps = [
        dep.strip() for dep in first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def statement_names() -> set[str]:
    """Return the names of all SQL statements, both queries and shared CTEs."""
    return set(_load_statements())


def duckdb_sql(name: str) -> str:
    """Build the full SQL for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
