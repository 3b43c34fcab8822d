"""Aggregation of matrix-valued statistics over a model's cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallyloom.models.design import collect_factor_levels
from tallyloom.runtime import LOCAL_CELLS, make_importable, checkpoint


class AggregatedCells:
    """Rows aggregated in Spark by their predictor values.

    Coded survey predictors produce few cells. Up to ``spark.tallyloom.localCells`` cells are collected to the
    driver once, so iterations trigger no Spark jobs. Above that limit, such as with a continuous predictor,
    the cells stay distributed and each task computes the statistic for its own partition.
    """

    def __init__(self, df: DataFrame):
        self.frame = checkpoint(df)
        limit = LOCAL_CELLS.of(df.sparkSession)
        head = self.frame.limit(limit + 1).toArrow()
        self._is_local = head.num_rows <= limit
        # Sort so that floating-point sums, and therefore the coefficients, are exactly reproducible across runs.
        local_cells = (
            head.sort_by([(name, "ascending") for name in head.column_names])
            if self._is_local
            else head[:0]
        )
        self._block = local_cells.to_pandas(strings_to_categorical=True)

    def total(self, statistic: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
        """Sum a statistic over all cells. The statistic must be additive across batches."""
        total = np.asarray(statistic(self._block), dtype=float)
        if self._is_local:
            return total

        def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.ravel(
                sum(np.asarray(statistic(batch), dtype=float) for batch in batches)
            )
            yield pd.DataFrame(
                {"place": np.arange(sums.size), "amount": sums.astype(float)}
            )

        make_importable(self.frame.sparkSession)
        partial_sums_df = self.frame.mapInPandas(
            sum_partition, "place bigint, amount double"
        )
        for index, value in partial_sums_df.groupBy("place").sum("amount").collect():
            total.flat[index] = value
        return total

    def levels(self, factors: Sequence[str]) -> dict[str, list[str]]:
        """Return the distinct values of each factor, sorted by code point."""
        if self._is_local:
            return {
                factor: sorted(self._block[factor].dropna().unique())
                for factor in factors
            }
        return collect_factor_levels(self.frame, factors)
