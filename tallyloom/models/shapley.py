"""Exact Shapley values for any model with a few categorical predictors.

The input is a *grid*: one row per combination of predictor levels, with the model output and the
weight of that combination in the background population. The value of a coalition of predictors is
the weighted mean output with those predictors fixed at the row's levels. Window functions compute
this for all rows at once, so no sampling or self-join is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tallyloom.errors import ModelError
from tallyloom.functions.quoting import identifier, sql_literals

_MAX_PREDICTORS = 10


def _compute_coalition_values(
    grid_df: DataFrame, predictors: Sequence[str], output_col: str, weight_col: str
) -> DataFrame:
    """Explode the grid by ``coalition`` (a bitmask of predictors) and add each coalition's value as ``worth``."""
    if len(predictors) > _MAX_PREDICTORS:
        raise ModelError(
            f"exact Shapley values are limited to {_MAX_PREDICTORS} predictors"
        )

    def build_coalition_window(bit: int) -> Window:
        partition_keys = (
            expr(f"IF(getbit(coalition, {i}) = {bit}, {identifier(name)}, NULL)")
            for i, name in enumerate(predictors)
        )
        return Window.partitionBy("coalition", *partition_keys)

    coalitions_df = grid_df.withColumn(
        "coalition", expr(f"explode(sequence(0, {2 ** len(predictors) - 1}))")
    )
    # Marginal background weight of this row's levels for the predictors outside the coalition.
    weighted_df = coalitions_df.withColumn(
        "_background", F.sum(weight_col).over(build_coalition_window(0))
    )
    member_window = build_coalition_window(1)
    coalition_value = try_divide(
        F.sum(col(output_col) * col("_background")).over(member_window),
        F.sum("_background").over(member_window),
    )
    return weighted_df.withColumn("worth", coalition_value)


def _weighted_coalition_sum(
    n_predictors: int, coefficient_fn: Callable[[set[int]], float]
) -> Column:
    """Build an aggregate that sums a grid row's coalition values, each weighted by ``coefficient_fn(members)``."""
    coefficients = (
        coefficient_fn({i for i in range(n_predictors) if mask >> i & 1})
        for mask in range(2**n_predictors)
    )
    return expr(f"sum(array({sql_literals(coefficients)})[coalition] * worth)")


def shapley_values(
    grid_df: DataFrame, result_cols: Mapping[str, str], output_col: str, weight_col: str
) -> DataFrame:
    """Add ``base_value`` and each predictor's Shapley value. ``result_cols`` maps predictors to column names."""
    n_predictors = len(result_cols)

    def build_shapley_expr(predictor_idx: int) -> Column:
        def compute_coefficient(members: set[int]) -> float:
            n_others = len(members - {predictor_idx})
            weight = (
                factorial(n_others)
                * factorial(n_predictors - n_others - 1)
                / factorial(n_predictors)
            )
            return weight if predictor_idx in members else -weight

        return _weighted_coalition_sum(n_predictors, compute_coefficient)

    return (
        _compute_coalition_values(grid_df, list(result_cols), output_col, weight_col)
        .groupBy(*grid_df.columns)
        .agg(
            expr("max(IF(coalition = 0, worth, NULL)) AS base_value"),
            *(
                build_shapley_expr(i).alias(name)
                for i, name in enumerate(result_cols.values())
            ),
        )
    )


def shapley_interactions(
    grid_df: DataFrame,
    predictors: Sequence[str],
    result_cols: Mapping[tuple[str, str], str],
    output_col: str,
    weight_col: str,
) -> DataFrame:
    """Add the Shapley interaction value of each pair in ``result_cols``: half of its non-additive joint effect."""
    n_predictors = len(predictors)

    def build_interaction_expr(pair: set[int]) -> Column:
        def compute_coefficient(members: set[int]) -> float:
            n_others = len(members - pair)
            weight = (
                factorial(n_others)
                * factorial(n_predictors - n_others - 2)
                / (2 * factorial(n_predictors - 1))
            )
            return -weight if len(members & pair) == 1 else weight

        return _weighted_coalition_sum(n_predictors, compute_coefficient)

    agg_exprs = (
        build_interaction_expr(set(map(predictors.index, pair))).alias(name)
        for pair, name in result_cols.items()
    )
    return (
        _compute_coalition_values(grid_df, predictors, output_col, weight_col)
        .groupBy(*grid_df.columns)
        .agg(*agg_exprs)
    )
