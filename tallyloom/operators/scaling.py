"""Standardisation and rescaling of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyloom.operators.joins import join_summary
from tallyloom.runtime import checkpoint

# Shares whose maximum exceeds this are treated as percentages (0-100), otherwise as proportions (0-1).
MAX_PROPORTION = 1.5


def group_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``group_n``, ``group_mean`` and ``group_sd`` per group. ``group_sd`` is null unless the values differ."""
    # Merging partial variances introduces floating-point error, so detect constant groups by min and max.
    has_variance = F.min(value_col) < F.max(value_col)
    return df.groupBy(*keys).agg(
        count("*").alias("group_n"),
        when(has_variance, avg(value_col))
        .otherwise(F.min(value_col))
        .alias("group_mean"),
        when(has_variance, stddev_samp(value_col)).alias("group_sd"),
    )


def standardise_within(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the ``group_moments`` columns, the ``centred`` value and the within-group ``z`` score to each row.

    The input is scanned twice, so it should be materialised.
    """
    centred = col(value_col) - col("group_mean")
    return join_summary(
        df, group_moments(df, keys, value_col), keys, "group_n"
    ).withColumns({"centred": centred, "z": try_divide(centred, "group_sd")})


def rescale_shares(
    df: DataFrame,
    keys: Sequence[str],
    share_cols: Mapping[str, str],
    *,
    as_percent: bool,
) -> DataFrame:
    """Rescale share columns to percentages (0-100) or proportions (0-1).

    ``share_cols`` maps input to output column names. The input scale is inferred from the maximum
    value, separately for each group and column.
    """
    percent_flags = {column: f"_{column}_in_percent" for column in share_cols}
    scales_df = df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        *(
            (F.max(column) > MAX_PROPORTION).alias(flag)
            for column, flag in percent_flags.items()
        ),
    )

    def rescale(column: str) -> Column:
        share = col(column)
        is_percent = col(percent_flags[column])
        if as_percent:
            return when(is_percent, share).otherwise(share * 100.0)
        return when(is_percent, share / 100.0).otherwise(share)

    joined_df = join_summary(df, scales_df, keys, "_rows")
    return joined_df.withColumns(
        {output_col: rescale(column) for column, output_col in share_cols.items()}
    ).drop("_rows", *percent_flags.values())


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_scaled`` for each column, min-max scaled to [0, 1].

    A column with fewer than two non-null values is copied unscaled; any other constant column gives null.
    """
    df = checkpoint(df)
    column_stats = df.agg(
        *(struct(count(name), F.min(name), F.max(name)) for name in columns)
    ).first()
    return df.withColumns(
        {
            f"{name}_scaled": (
                col(name)
                if n < 2
                else try_divide(col(name) - min_val, lit(max_val - min_val))
            )
            for name, (n, min_val, max_val) in zip(columns, column_stats)
        }
    )
