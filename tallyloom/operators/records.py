"""Record deduplication and matching of respondents across survey waves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.functions.quoting import identifier
from tallyloom.operators.columns import stack
from tallyloom.runtime import ROWS_PER_SLICE

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``. Tied rows must be exact duplicates.

    Partial aggregation means each task shuffles at most one row per key, however often the key repeats.
    Fixed-width columns are aggregated individually, which enables hash aggregation and column pruning.
    Strings force a sort-based aggregate anyway, where a single buffer for the whole row is cheaper.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    value_cols = [identifier(field.name) for field in value_fields]
    order_sql = identifier(order_col)
    if all(isinstance(field.dataType, _FIXED_WIDTH) for field in value_fields):
        return df.groupBy(*keys).agg(
            *(expr(f"min_by({name}, {order_sql}) AS {name}") for name in value_cols)
        )
    first_row = expr(f"min_by(struct({', '.join(value_cols)}), {order_sql}) AS _first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def union_on_common_keys(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Union the DataFrames, keeping only keys present in all of them. Each must have one row per key.

    A window partition holds at most one row per input. Inputs from ``first_per_key`` are already
    partitioned by the key, so Spark needs no additional shuffle for them.
    """
    unioned_df = stack(dfs).withColumn(
        "_parts", count("*").over(Window.partitionBy(key))
    )
    return unioned_df.filter(f"_parts = {len(dfs)}").drop("_parts")


def fetch_records(
    selected_df: DataFrame, source_df: DataFrame, key: str, record_id_col: str
) -> DataFrame:
    """Look up the full row in a materialised table for each selected key and record ID.

    Rows with the same key and record ID must be exact duplicates, and a null ID yields null source columns.
    Rows are shuffled once, by record ID, to avoid skew from keys with many records. They are sorted only
    within partitions of bounded size.
    """
    n_partitions = 1 + source_df.count() // ROWS_PER_SLICE.of(source_df.sparkSession)
    partitioned_df = source_df.withColumnRenamed(key, "_owner").repartition(
        n_partitions, record_id_col
    )
    records_df = first_per_key(partitioned_df, [record_id_col, "_owner"], record_id_col)
    # Joining on both columns would shuffle the records again.
    joined_df = selected_df.repartition(n_partitions, record_id_col).join(
        records_df.hint("merge"), record_id_col, "left"
    )
    return joined_df.filter(
        f"{identifier(record_id_col)} IS NULL OR _owner <=> {identifier(key)}"
    ).drop("_owner")
