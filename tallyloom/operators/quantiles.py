"""Exact quantiles for data of any size.

Spark's ``percentile`` is avoided because it holds every distinct value of a group in one task's memory.
``describe`` computes distributed running totals of value counts; it scans the input once and suits
low-cardinality columns such as scores. ``search_quantiles`` scans the input a few times without
shuffling its rows; it suits high-cardinality columns such as income.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from tallyloom.operators.ordering import running_totals
from tallyloom.operators.ranks import OrderStatistics, values_at_ranks
from tallyloom.runtime import create_small_dataframe

MEDIAN = {"median": Fraction(1, 2)}
QUARTILES = {"q1": Fraction(1, 4), **MEDIAN, "q3": Fraction(3, 4)}


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each distinct non-null ``value``, cast to double, and its count ``n`` per group."""
    values_df = df.filter(isnotnull(value_col)).select(
        *keys, col(value_col).cast("double").alias("value")
    )
    return values_df.groupBy(*keys, "value").agg(count("*").alias("n"))


def _quantile(level: Fraction) -> Column:
    # Split the rank into a quotient and remainder with integer arithmetic to avoid rounding errors.
    scaled_rank = f"(n_total - 1) * {level.numerator}"
    lower, upper = (
        f"max(IF(n_before <= {scaled_rank} DIV {level.denominator} + {offset}, value, NULL))"
        for offset in (0, 1)
    )
    fraction = f"max({scaled_rank} % {level.denominator}) / {level.denominator}"
    return expr(
        f"IF({fraction} = 0 OR {lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
    )


def describe_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Fraction] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``sd``, ``minimum``, ``maximum`` and the named quantiles from ``value_counts``.

    Quantiles are linearly interpolated, and ``sd`` is the sample standard deviation.
    """
    ranked_df = running_totals(
        counts_df, keys, ["value"], {"n": col("n"), "mass": expr("n * value")}
    )
    sum_squares_sql = (
        "IF(count(*) = 1, 0, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    return ranked_df.groupBy(*keys).agg(
        expr("sum(n) AS n"),
        expr("sum(n * value) / sum(n) AS mean"),
        expr(f"sqrt(try_divide({sum_squares_sql}, sum(n) - 1)) AS sd"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        *(_quantile(level).alias(name) for name, level in levels.items()),
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, Fraction] = QUARTILES,
) -> DataFrame:
    """Compute the ``describe_counts`` summary statistics for one column, by group."""
    return describe_counts(value_counts(df, keys, value_col), keys, levels)


def search_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[Fraction],
    weight: str | None = None,
) -> dict[tuple, list[float]]:
    """Return linearly interpolated quantiles for a small number of groups.

    The input should be materialised or checkpointed.
    """

    def get_adjacent_ranks(size: int) -> list[int]:
        return [
            round_fn((size - 1) * level)
            for level in levels
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate_quantile(stats: OrderStatistics, level: Fraction) -> float:
        rank = (stats.size - 1) * level
        lower = float(stats.values[math.floor(rank)])
        upper = float(stats.values[math.ceil(rank)])
        return lower if lower == upper else lower + (upper - lower) * float(rank % 1)

    stats_by_key = values_at_ranks(df, keys, value_col, get_adjacent_ranks, weight)
    return {
        key: [interpolate_quantile(stats, level) for level in levels]
        for key, stats in stats_by_key.items()
    }


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute medians for a small number of groups with ``search_quantiles``. The result is safe to broadcast."""
    medians = search_quantiles(df, keys, value_col, list(MEDIAN.values()), weight)
    rows = ((*key, median) for key, (median,) in medians.items())
    return create_small_dataframe(
        df.sparkSession, rows, f"{df.select(*keys).schema.toDDL()}, {output_col} double"
    )


def quantile_cut_points(df: DataFrame, value_col: str, n_bins: int) -> list[float]:
    """Return the cut points for ``n_bins`` equal-frequency bins, or an empty list if the column has no values."""
    return search_quantiles(
        df, [], value_col, [Fraction(i, n_bins) for i in range(1, n_bins)]
    ).get((), [])
