"""Decode survey answer codes into values and labels. Every function takes a column name."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from tallyloom.functions.quoting import identifier, literal, sql_literals


def _map_lookup_sql(column: str, codebook: Mapping) -> str:
    # Spark casts the column to the map's key type, so widen numeric keys to double.
    entries = (
        (code if isinstance(code, str) else float(code), value)
        for code, value in codebook.items()
    )
    return f"map({sql_literals(chain.from_iterable(entries))})[{identifier(column)}]"


def decode(
    column: str, codebook: Mapping, default: str | float | None = None
) -> Column:
    """Look up the column's value in a codebook, returning ``default`` for null and unmapped values."""
    lookup_sql = _map_lookup_sql(column, codebook)
    return expr(
        lookup_sql if default is None else f"coalesce({lookup_sql}, {literal(default)})"
    )


def is_one_of(column: str, values: Collection) -> Column:
    """Return whether the column's value is in ``values``. Nulls are preserved."""
    return expr(f"{identifier(column)} IN ({sql_literals(values)})")


def nullify_codes(column: str, codes: Collection[int]) -> Column:
    """Replace the given missing-value codes with null."""
    value = identifier(column)
    return expr(f"IF({value} IN ({sql_literals(codes)}), NULL, {value})")


def split_value_and_label(
    column: str, reasons: Mapping[int, str], default: Column
) -> tuple[Column, Column]:
    """Return the value (null for a missing-value code) and its label (the missing reason, or ``default``).

    Both expressions start with the same lookup, so Spark's subexpression elimination evaluates it once, in a
    separate method. This keeps the generated code for wide tables below the JVM's size limit for JIT compilation.
    """
    reason_sql = _map_lookup_sql(column, reasons)
    return expr(f"IF({reason_sql} IS NULL, {identifier(column)}, NULL)"), coalesce(
        expr(reason_sql), default
    )


def category_sort_key(column: str, order: Collection[str]) -> Column:
    """Return the category's 1-based position in ``order`` as a sort key, or null for unlisted values."""
    return decode(
        column, {category: position for position, category in enumerate(order, start=1)}
    )
