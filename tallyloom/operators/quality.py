"""Data quality metrics. Each metric covers all columns of a table in the same pass."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.functions.arithmetic import percent, sum_or_zero
from tallyloom.functions.codes import decode, is_one_of
from tallyloom.functions.quoting import identifier, literal
from tallyloom.operators.columns import column_kind, stack
from tallyloom.operators.joins import broadcast_join
from tallyloom.operators.quantiles import compute_medians
from tallyloom.operators.tables import breakdown_counts, to_long
from tallyloom.runtime import BROADCAST_ROWS, checkpoint

# Makes the median absolute deviation of normal data comparable with its standard deviation.
MODIFIED_Z_FACTOR = 0.6745


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``variable``, ``kind``, ``n_rows``, ``missing_count`` and ``missing_pct`` for every column."""
    column_stats_sql = ", ".join(
        f"named_struct('variable', {literal(field.name)}, 'kind', {literal(column_kind(field))}, "
        f"'n_rows', count(*), 'missing_count', count(*) - count({identifier(field.name)}))"
        for field in df.schema
    )
    counts_df = df.agg(expr(f"array({column_stats_sql}) AS columns")).select(
        inline("columns")
    )
    return counts_df.withColumn("missing_pct", percent("missing_count", "n_rows"))


def summarise_table(df: DataFrame) -> DataFrame:
    """Return one row with counts of rows, rows without nulls, columns, and columns of each kind."""
    kinds = [column_kind(field) for field in df.schema]
    return df.agg(
        count("*").alias("n_rows"),
        expr(f"count({', '.join(map(identifier, df.columns))}) AS n_complete_rows"),
        lit(len(kinds)).alias("n_columns"),
        *(
            lit(kinds.count(kind)).alias(f"n_{kind}")
            for kind in ("numeric", "categorical", "label")
        ),
    )


def count_row_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare equal, as do NaNs."""
    return df.groupBy(*map(identifier, df.columns)).agg(count("*").alias("copies"))


def repeated_rows(materialised_df: DataFrame) -> DataFrame:
    """Return one row with ``repeated_rows``, the exact duplicate row count excluding first occurrences.

    The input should be materialised. The first pass shuffles only row hashes. If few hashes are
    duplicated, only the rows with those hashes are compared in full.
    """
    hashed_df = materialised_df.withColumn(
        "_hash", xxhash64(*map(identifier, materialised_df.columns))
    )
    duplicate_hashes_df = checkpoint(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    can_broadcast = duplicate_hashes_df.count() <= BROADCAST_ROWS.of(
        materialised_df.sparkSession
    )
    # Skip the pre-filter if the hashes cannot be broadcast, since the join would shuffle every row.
    candidates_df = (
        hashed_df.join(broadcast(duplicate_hashes_df), "_hash", "left_semi").drop(
            "_hash"
        )
        if can_broadcast
        else materialised_df
    )
    return count_row_copies(candidates_df).agg(
        sum_or_zero(expr("copies - 1")).alias("repeated_rows")
    )


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows``, ``repeated_rows``, ``repeated_keys`` and ``conflicting_keys``.

    A key conflicts if it has more than one distinct row. Long strings are compared by SHA-256 digest to
    reduce shuffle size; unhashed strings are too short to collide with a digest.
    """
    string_cols = {
        name: identifier(name) for name, dtype in df.dtypes if dtype == "string"
    }
    hashed_df = df.withColumns(
        {
            name: expr(f"IF(octet_length({col}) < 64, {col}, sha2({col}, 256))")
            for name, col in string_cols.items()
        }
    )
    per_key_df = (
        count_row_copies(hashed_df)
        .groupBy(key)
        .agg(F.sum("copies").alias("n"), count("*").alias("variants"))
    )
    return per_key_df.agg(
        sum_or_zero("n").alias("n_rows"),
        sum_or_zero(expr("n - variants")).alias("repeated_rows"),
        sum_or_zero(expr("n - 1")).alias("repeated_keys"),
        count_if(expr("variants > 1")).alias("conflicting_keys"),
    )


def invalid_values(
    df: DataFrame, allowed: Mapping[str, Collection], *, null_is_valid: bool = True
) -> DataFrame:
    """Return ``variable``, ``bad_value`` and ``n`` for each value outside its column's allowed set."""
    invalid_flags = {
        name: coalesce(~is_one_of(name, values), lit(not null_is_valid))
        for name, values in allowed.items()
    }
    invalid_df = df.filter(greatest(lit(False), *invalid_flags.values()))
    invalid_cells = {
        name: when(is_invalid, array(name))
        for name, is_invalid in invalid_flags.items()
    }
    return (
        to_long(invalid_df, invalid_cells, names=("variable", "cell"))
        .groupBy("variable", F.col("cell")[0].alias("bad_value"))
        .agg(count("*").alias("n"))
    )


def outlier_counts(
    datasets: Mapping[str, DataFrame], thresholds: Mapping[str, float]
) -> DataFrame:
    """Count the values in each column whose absolute modified z-score exceeds the dataset's threshold.

    Returns ``dataset``, ``variable``, ``median``, ``mad``, ``outlier_count`` and ``outlier_pct`` (of all rows).
    Columns with a median absolute deviation (MAD) of 0 are omitted because the score is undefined. The
    data is scanned once; both the median and the MAD are computed from value counts.
    """
    keys = ["dataset", "variable"]

    def count_values(dataset: str, df: DataFrame) -> DataFrame:
        values = {name: F.col(name).cast("double") for name in df.columns}
        counts_df = breakdown_counts(
            df, values, names=("variable", "value"), keep_nulls=True
        )
        return counts_df.withColumn("dataset", lit(dataset))

    counts_df = checkpoint(stack(map(count_values, datasets, datasets.values())))
    with_median_df = broadcast_join(
        counts_df, compute_medians(counts_df, keys, "value", "median", weight="n"), keys
    )
    deviations_df = with_median_df.withColumn("distance", expr("abs(value - median)"))
    mad_df = compute_medians(deviations_df, keys, "distance", "mad", weight="n")
    is_outlier = try_divide(MODIFIED_Z_FACTOR * F.col("distance"), "mad") > decode(
        "dataset", thresholds
    )
    n_outliers = sum_or_zero(when(is_outlier, F.col("n")))
    return (
        broadcast_join(deviations_df, mad_df.filter("mad > 0"), keys)
        .groupBy(*keys, "median", "mad")
        .agg(
            n_outliers.alias("outlier_count"),
            percent(n_outliers, F.sum("n")).alias("outlier_pct"),
        )
    )
