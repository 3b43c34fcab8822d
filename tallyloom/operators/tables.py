"""Helpers for descriptive tables: breakdowns, percentages, confidence intervals and weighted means."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sqrt,
    try_divide,
)

from tallyloom.functions.arithmetic import percent, sum_or_zero
from tallyloom.functions.quoting import identifier
from tallyloom.runtime import create_small_dataframe

Z_95 = 1.96

# Column names, or a mapping from alias to column name or expression.
Breakdowns = Mapping[str, Column | str] | Iterable[str]


def _to_column_map(columns: Breakdowns) -> dict[str, Column]:
    column_map = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    return {
        name: col(value) if isinstance(value, str) else value
        for name, value in column_map.items()
    }


def to_long(
    df: DataFrame,
    columns: Breakdowns,
    id_cols: Sequence[str] = (),
    names: tuple[str, str] = ("dimension", "category"),
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` to long format so that several breakdowns can be aggregated in one pass.

    ``names`` sets the two output column names: one for the breakdown and one for its value.
    """
    long_df = df.unpivot(
        list(id_cols),
        [value.alias(name) for name, value in _to_column_map(columns).items()],
        *names,
    )
    return long_df if keep_nulls else long_df.filter(isnotnull(names[1]))


def breakdown_counts(
    df: DataFrame,
    columns: Breakdowns,
    id_cols: Sequence[str] = (),
    names: tuple[str, str] = ("dimension", "category"),
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Return the distinct rows of :func:`to_long`, each with its count ``n``.

    The aggregation groups by each breakdown's index, which is much cheaper to hash than its name.
    """
    column_map, (dimension_col, category_col) = _to_column_map(columns), names
    long_df = df.select(
        *id_cols, posexplode(array(*column_map.values())).alias("_place", category_col)
    )
    counts_df = (
        (long_df if keep_nulls else long_df.dropna(subset=category_col))
        .groupBy("_place", category_col, *id_cols)
        .count()
    )
    return counts_df.select(
        lit(list(column_map))[col("_place")].alias(dimension_col),
        category_col,
        *id_cols,
        col("count").alias("n"),
    )


def with_percent(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "n",
    output_col: str = "pct",
) -> DataFrame:
    """Add each row's percentage of its group total. Expects one row per category."""
    return summary_df.withColumn(
        output_col,
        percent(value_col, F.sum(value_col).over(Window.partitionBy(*group_cols))),
    )


def frequencies(
    df: DataFrame, group_cols: Sequence[str], category_col: str
) -> DataFrame:
    """Return each category's count ``n`` and percentage ``pct`` within its group."""
    return with_percent(
        df.groupBy(*group_cols, category_col).agg(count("*").alias("n")), group_cols
    )


def fill_missing_categories(
    summary_df: DataFrame,
    key_col: str,
    categories: Iterable[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one summary row per listed category, filling missing counts with zero."""
    categories_df = create_small_dataframe(
        summary_df.sparkSession,
        ([category] for category in categories),
        f"{key_col} string",
    )
    return categories_df.join(summary_df, key_col, "left").fillna(0, list(count_cols))


def with_confidence_interval(
    summary_df: DataFrame, n: str = "n", mean: str = "mean", sd: str = "sd"
) -> DataFrame:
    """Add the mean's normal 95% confidence bounds, ``ci_low`` and ``ci_high``. Both are null if ``sd`` is null."""
    margin = Z_95 * try_divide(sd, sqrt(n))
    return summary_df.withColumns(
        {"ci_low": col(mean) - margin, "ci_high": col(mean) + margin}
    )


def weighted_means(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Aggregate non-null values into ``n``, ``mean``, ``weighted_mean``, ``weight_sum`` and ``bad_weights``.

    Only positive weights are valid. Rows with invalid weights still count towards the unweighted mean.
    """
    valid_weight = expr(
        f"IF({identifier(weight_col)} > 0, {identifier(weight_col)}, NULL)"
    )
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            avg(value_col).alias("mean"),
            try_divide(F.sum(valid_weight * col(value_col)), F.sum(valid_weight)).alias(
                "weighted_mean"
            ),
            sum_or_zero(valid_weight).alias("weight_sum"),
            count_if(valid_weight.isNull()).alias("bad_weights"),
        )
    )


def with_gap(
    summary_df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the range (max minus min) of ``value_col`` within each group. Expects one row per category."""
    window = Window.partitionBy(*group_cols)
    return summary_df.withColumn(
        output_col, F.max(value_col).over(window) - F.min(value_col).over(window)
    )


def with_rank(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Expects one row per category or column."""
    return summary_df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
