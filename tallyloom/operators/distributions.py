"""Summary statistics for histograms, box plots and density curves."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom.functions.arithmetic import percent
from tallyloom.functions.quoting import literal
from tallyloom.functions.tails import flush_to_zero
from tallyloom.operators.joins import join_summary
from tallyloom.operators.quantiles import describe_counts, value_counts
from tallyloom.runtime import checkpoint, create_small_dataframe

WHISKER_IQR_FACTOR = 1.5


@dataclass(frozen=True)
class Bins:
    """Equal-width bins from ``lower`` to ``upper``."""

    lower: float
    upper: float
    count: int

    @classmethod
    def around_whole_numbers(cls, minimum: float, maximum: float) -> Bins:
        """Create one bin centred on each integer."""
        first = math.floor(minimum)
        last = math.ceil(maximum)
        return cls(first - 0.5, last + 0.5, last - first + 1)

    @classmethod
    def from_zero(cls, maximum: float, width: float) -> Bins:
        """Create bins of the given width covering zero to ``maximum``."""
        n_bins = max(math.ceil(maximum / width), 1)
        return cls(0.0, float(n_bins * width), n_bins)

    @classmethod
    def freedman_diaconis(
        cls,
        minimum: float,
        maximum: float,
        n: int,
        iqr: float,
        *,
        min_bins: int = 10,
        max_bins: int = 40,
        default_bins: int = 20,
    ) -> Bins:
        """Create bins about 2 * IQR / cbrt(n) wide, clamping the bin count to keep the plot readable."""
        n_bins = (
            min(
                max(
                    math.ceil((maximum - minimum) * math.cbrt(n) / (2 * iqr)), min_bins
                ),
                max_bins,
            )
            if iqr
            else default_bins
        )
        padding = 0.5 if minimum == maximum else 0.0
        return cls(minimum - padding, maximum + padding, n_bins)

    def edge(self, index_sql: str) -> str:
        """Return SQL for the bin edge at the given index. Multiplying before dividing keeps integer edges exact."""
        lower = literal(self.lower)
        upper = literal(self.upper)
        return f"IF({index_sql} = {self.count}, {upper}, {lower} + ({upper} - {lower}) * ({index_sql}) / {self.count})"


def histogram(counts_df: DataFrame, bins: Bins) -> DataFrame:
    """Compute ``bin_no``, ``lower_edge``, ``upper_edge``, ``n`` and ``pct`` for every bin from ``value_counts``.

    Upper edges are exclusive, except in the last bin. Out-of-range values are not counted.
    """
    in_range_df = counts_df.filter(col("value").between(bins.lower, bins.upper))
    approx_index_sql = f"floor((value - {literal(bins.lower)}) * {bins.count} / {literal(bins.upper - bins.lower)})"
    # Rounding can leave the estimated index off by one, so correct it against the actual bin edges.
    index_sql = f"guess - int(value < {bins.edge('guess')}) + int(value >= {bins.edge('guess + 1')})"
    bin_counts_df = (
        in_range_df.withColumn("guess", expr(approx_index_sql))
        .groupBy(expr(f"least({index_sql}, {bins.count - 1}) AS id"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        counts_df.sparkSession.range(bins.count)
        .join(bin_counts_df, "id", "left")
        .selectExpr(
            "int(id + 1) AS bin_no",
            f"{bins.edge('id')} AS lower_edge",
            f"{bins.edge('id + 1')} AS upper_edge",
            "coalesce(n, 0) AS n",
        )
        .withColumn("pct", percent("n", in_range_df.agg(F.sum("n")).scalar()))
    )


def box_plot_stats(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, quartiles, ``whisker_low``, ``whisker_high`` and ``n_outside`` (outliers) from ``value_counts``."""
    counts_df = checkpoint(counts_df)
    quartiles_df = describe_counts(counts_df, keys).select(
        *keys, col("n").alias("_rows"), "q1", "median", "q3"
    )
    low_fence = f"q1 - {WHISKER_IQR_FACTOR}D * (q3 - q1)"
    high_fence = f"q3 + {WHISKER_IQR_FACTOR}D * (q3 - q1)"
    return (
        join_summary(counts_df, quartiles_df, keys, "_rows")
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n"),
            *(F.min(quartile).alias(quartile) for quartile in ("q1", "median", "q3")),
            expr(f"min(IF(value >= {low_fence}, least(value, q1), q1)) AS whisker_low"),
            expr(
                f"max(IF(value <= {high_fence}, greatest(value, q3), q3)) AS whisker_high"
            ),
            expr(
                f"sum(IF(value < {low_fence} OR value > {high_fence}, n, 0)) AS n_outside"
            ),
        )
    )


def kernel_density(df: DataFrame, value_col: str, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth at evenly spaced points over a column's range.

    Returns ``point_no``, ``x``, ``density`` and ``bandwidth``, or no rows if there are fewer than two distinct values.
    """
    counts_df = checkpoint(value_counts(df, [], value_col))
    n, mean, minimum, maximum = counts_df.selectExpr(
        "sum(n)", "sum(n * value) / sum(n)", "min(value)", "max(value)"
    ).first()
    if minimum == maximum:
        return create_small_dataframe(
            df.sparkSession,
            [],
            "point_no int, x double, density double, bandwidth double",
        )

    (total_ss,) = counts_df.selectExpr(
        f"sum(n * pow(value - {literal(mean)}, 2))"
    ).first()
    bandwidth = math.sqrt(total_ss / (n - 1)) * n**-0.2
    x_sql = Bins(float(minimum), float(maximum), n_points - 1).edge("point_no - 1")
    kernel = expr(f"n * exp(-0.5D * pow(({x_sql} - value) / {literal(bandwidth)}, 2))")
    return (
        counts_df.withColumn("point_no", expr(f"explode(sequence(1, {n_points}))"))
        .groupBy("point_no")
        .agg(
            (F.sum(kernel) / (n * bandwidth * math.sqrt(2 * math.pi))).alias("density")
        )
        .select(
            "point_no",
            expr(x_sql).alias("x"),
            flush_to_zero(col("density")).alias("density"),
            lit(bandwidth).alias("bandwidth"),
        )
    )
