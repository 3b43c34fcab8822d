"""Quote identifiers and literals for Spark SQL expressions.

Survey tables are wide, and parsing a SQL expression takes one JVM call where the equivalent chain of
Column methods takes dozens. Expressions that are repeated per column are therefore written as SQL.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats become full-precision doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def sql_literals(values: Iterable[str | float | None]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))
