"""Running totals and ranks that scale to groups of any size.

A window function processes each group in a single task. Exact quantiles, rank tests and ROC curves
need to order groups that may hold most of the table, so they use ``running_totals`` instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyloom.operators.joins import broadcast_join
from tallyloom.runtime import (
    ROWS_PER_SLICE,
    checkpoint,
    shuffle_partitions,
    materialise_to_parquet,
)

_MAX_SLICES = 100_000
_MIN_SLICE_ROWS = 64
_SAMPLES_PER_SLICE = 16
_SLICES_PER_TASK = 4


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, measure in measures.items():
        totals[f"{name}_before"] = coalesce(
            F.sum(measure).over(preceding_window), lit(0)
        )
        totals[f"{name}_total"] = F.sum(measure).over(full_window)
    return df.withColumns(totals)


def _slice_bounds(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Sample ascending range boundaries on ``order_by[0]`` for each group too large for one slice."""
    stride = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
    samples_per_slice = rows_per_slice // stride
    sample_df = df.filter(pmod(xxhash64(*keys, *order_by), lit(stride)) == 0)
    sorted_values = sort_array(collect_list(order_by[0]))
    bounds = F.filter(sorted_values, lambda _, i: (i + 1) % samples_per_slice == 0)
    return (
        sample_df.groupBy(*keys)
        .agg(bounds.alias("_bounds"))
        .filter("size(_bounds) > 0")
    )


def _assign_slices(df: DataFrame, value_col: str, max_bound_count: int) -> DataFrame:
    """Replace ``_bounds`` with ``_slice``, the number of bounds below the value, using binary search."""
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(max_bound_count.bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        exceeds_bound = get("_bounds", candidate_slice - 1) < col(value_col)
        df = df.withColumn(
            "_slice", when(exceeds_bound, candidate_slice).otherwise(col("_slice"))
        )
    return df.drop("_bounds")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    *,
    descending: bool = False,
    evenly: bool = False,
) -> DataFrame:
    """Add ``<name>_before`` (sum of the group's preceding rows) and ``<name>_total`` for each measure.

    ``order_by`` must be unique within a group, so aggregate ties first. Groups larger than about
    ``spark.tallyloom.rowsPerSlice`` rows are range-partitioned into slices on the first sort column. Each
    slice is summed independently and offset by the total of the preceding slices. The input is materialised
    once and shuffled once. ``evenly`` also splits smaller groups to balance the load across tasks.
    """
    if not keys:
        single_group_df = df.withColumn("_all", lit(True))
        totals = running_totals(
            single_group_df,
            ["_all"],
            order_by,
            measures,
            descending=descending,
            evenly=evenly,
        )
        return totals.drop("_all")

    def to_sort_exprs(*names: str) -> list[Column]:
        return [desc(name) if descending else asc(name) for name in names]

    df = materialise_to_parquet(df)
    n_rows = df.count()
    rows_per_slice = ROWS_PER_SLICE.of(df.sparkSession)
    if evenly:
        balanced_slice_rows = n_rows // (
            _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
        )
        rows_per_slice = min(rows_per_slice, max(balanced_slice_rows, _MIN_SLICE_ROWS))
    # Cap the slice count to bound both broadcasts below, which hold about one row per slice.
    rows_per_slice = max(rows_per_slice, math.ceil(n_rows / _MAX_SLICES))
    bounds_df = (
        checkpoint(_slice_bounds(df, keys, order_by, rows_per_slice))
        if n_rows > rows_per_slice
        else None
    )
    max_bound_count = (
        0 if bounds_df is None else bounds_df.agg(F.max(size("_bounds"))).first()[0]
    )
    if not max_bound_count:
        return _with_window_totals(df, keys, to_sort_exprs(*order_by), measures)

    def with_slices(how: str) -> DataFrame:
        return _assign_slices(
            broadcast_join(df, bounds_df, keys, how), order_by[0], max_bound_count
        )

    slice_keys = ["_slice", *keys]
    sums = (
        F.sum(measure).alias(f"_carried_{name}") for name, measure in measures.items()
    )
    subtotals = {f"_carried_{name}": col(f"_carried_{name}") for name in measures}
    offsets_df = _with_window_totals(
        with_slices("inner").groupBy(*slice_keys).agg(*sums),
        keys,
        to_sort_exprs("_slice"),
        subtotals,
    )

    joined_df = broadcast_join(
        _with_window_totals(
            with_slices("left"), slice_keys, to_sort_exprs(*order_by), measures
        ),
        offsets_df,
        slice_keys,
        "left",
    )
    totals = []
    for name in measures:
        totals.append(
            expr(
                f"{name}_before + coalesce(_carried_{name}_before, 0) AS {name}_before"
            )
        )
        totals.append(
            expr(f"coalesce(_carried_{name}_total, {name}_total) AS {name}_total")
        )
    return joined_df.select(*df.columns, *totals)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number`` but without forcing a group into a single task."""
    totals_df = running_totals(df, keys, order_by, {"_rows": lit(1)})
    return totals_df.withColumn(output_col, col("_rows_before") + 1).drop(
        "_rows_before", "_rows_total"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark pushes the limit below the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)
