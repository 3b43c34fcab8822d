"""Exact order statistics, computed by iterative histogram refinement instead of sorting.

The first pass counts values in log-scale buckets, so it needs no bounds up front. Each later pass splits
only the buckets containing a target rank into a thousand sub-buckets. Scores and codes resolve in one
pass, and a trillion distinct values in about four. Only per-bucket counts are shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom.operators.joins import broadcast_join
from tallyloom.runtime import collect_small, create_small_dataframe

_LOG_BUCKET_SQL = "floor(64 * signum(_value) * log1p(abs(double(_value))))"
_SPLITS_PER_RANGE = 1_000
_SMALL_RANGE_ROWS = 10_000
_MOST_RANGES = 1_000_000


@dataclass(frozen=True)
class OrderStatistics:
    """A group's ``size`` and its ``values`` keyed by rank. The smallest value has rank 0."""

    size: int
    values: Mapping[int, float]


@dataclass(frozen=True)
class _ValueRange:
    """A bucket of ``n`` values from ``low`` to ``high``. ``before`` counts the smaller values in its group."""

    magnitude: int
    low: float
    high: float
    n: int
    before: int


def _count_ranges(
    df: DataFrame, keys: Sequence[str], bucket_sql: str
) -> dict[tuple, list[_ValueRange]]:
    """Return each group's buckets in ascending order. ``bucket_sql`` must be non-decreasing in the value."""
    histogram_df = df.groupBy(*keys, expr(bucket_sql).alias("_part")).agg(
        F.min("_magnitude"), F.min("_value").alias("_low"), F.max("_value"), F.sum("_n")
    )
    bucket_rows = collect_small(
        histogram_df.drop("_part"), _MOST_RANGES, "ranges of values"
    )
    histograms = defaultdict(list)
    for *key, magnitude, low, high, n in sorted(
        bucket_rows, key=lambda row: row["_low"]
    ):
        buckets = histograms[tuple(key)]
        buckets.append(
            _ValueRange(
                magnitude,
                low,
                high,
                n,
                buckets[-1].before + buckets[-1].n if buckets else 0,
            )
        )
    return histograms


def _find_range_for_rank(buckets: Sequence[_ValueRange], rank: int) -> _ValueRange:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.before) - 1]


def _split_ranges(
    df: DataFrame, keys: Sequence[str], buckets: Sequence[tuple[tuple, _ValueRange]]
) -> dict[tuple[tuple, _ValueRange], list[_ValueRange]]:
    """Split the given buckets into sub-buckets in one pass. Small buckets are split into their distinct values."""
    dtypes = dict(df.dtypes)
    bounds_df = create_small_dataframe(
        df.sparkSession,
        (
            (*key, bucket.magnitude, bucket.low, bucket.high, bucket.n, i)
            for i, (key, bucket) in enumerate(buckets)
        ),
        f"{df.select(*keys, '_magnitude').schema.toDDL()}, "
        f"_from {dtypes['_value']}, _to {dtypes['_value']}, _size bigint, _place int",
    )
    in_range_df = broadcast_join(df, bounds_df, [*keys, "_magnitude"]).filter(
        "_value BETWEEN _from AND _to"
    )
    bucket_sql = f"IF(_size <= {_SMALL_RANGE_ROWS}, _value, floor((_value - _from) / (_to - _from) * {_SPLITS_PER_RANGE}))"
    sub_buckets = _count_ranges(in_range_df, ["_place"], bucket_sql)
    return {
        (key, bucket): [
            replace(child, before=bucket.before + child.before)
            for child in sub_buckets[(i,)]
        ]
        for i, (key, bucket) in enumerate(buckets)
    }


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    get_ranks: Callable[[int], Iterable[int]],
    weight: str | None = None,
) -> dict[tuple, OrderStatistics]:
    """Return the exact values at the ranks given by ``get_ranks(group_size)``, for a small number of groups.

    Nulls are skipped, and ``weight`` names an optional frequency weight column. The input is scanned
    once per pass, so it should be materialised or checkpointed.
    """
    values_df = (
        df.dropna(subset=[value_col])
        .select(
            *keys,
            col(value_col).alias("_value"),
            (col(weight) if weight else lit(1)).alias("_n"),
        )
        .withColumn("_magnitude", expr(_LOG_BUCKET_SQL))
    )
    histograms = _count_ranges(values_df, keys, "_magnitude")
    sizes = {
        key: buckets[-1].before + buckets[-1].n for key, buckets in histograms.items()
    }
    rank_buckets = {
        (key, rank): _find_range_for_rank(histograms[key], rank)
        for key, size in sizes.items()
        for rank in get_ranks(size)
    }

    while unresolved := list(
        {
            (key, bucket)
            for (key, _), bucket in rank_buckets.items()
            if bucket.low < bucket.high
        }
    ):
        sub_buckets = _split_ranges(values_df, keys, unresolved)
        rank_buckets = {
            (key, rank): _find_range_for_rank(
                sub_buckets.get((key, bucket), [bucket]), rank
            )
            for (key, rank), bucket in rank_buckets.items()
        }
    return {
        key: OrderStatistics(
            size, {rank: rank_buckets[key, rank].low for rank in get_ranks(size)}
        )
        for key, size in sizes.items()
    }
