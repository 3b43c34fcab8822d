"""Reference SQL queries, stored alongside the jobs, that define each job's expected output independently of Spark.

The queries are written for DuckDB, over views named after the raw tables. A query can declare dependencies
on other queries with a directive such as ``-- uses: panel_harmonise, health_harmonise``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def statement_names() -> set[str]:
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    directives = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    dependencies = [
        dependency.strip()
        for directive in directives
        for dependency in directive.split(",")
    ]
    return [
        *(
            resolved
            for dependency in dependencies
            for resolved in _resolve_dependencies(dependency)
        ),
        name,
    ]


def build_statement(name: str) -> str:
    """Build the complete query, with its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
