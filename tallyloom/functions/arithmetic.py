"""Arithmetic helpers that handle division by zero regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, negative, try_divide


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole``, or null if ``whole`` is 0."""
    return try_divide((col(part) if isinstance(part, str) else part) * 100.0, whole)


def ratio_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole``, or 0 if ``whole`` is 0, following the convention for precision and recall."""
    return coalesce(try_divide(part, whole), lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sigmoid(log_odds: Column | str) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(negative(log_odds)))
