"""Deterministic random samples and stratified splits, independent of input partitioning and row order.

Rows are selected by a seeded hash of their key. Distinct integer keys never collide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from tallyloom.functions.quoting import identifier, literal
from tallyloom.operators.ranks import values_at_ranks

DEFAULT_SEED = 42


def _sampling_hash_sql(key: str, seed: int, salt: str) -> str:
    return f"xxhash64({literal(salt)}, bigint({seed}), {identifier(key)})"


def fixed_size_sample(
    frame: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return up to ``size`` rows with the lowest key hashes. Each task emits at most ``size`` rows."""
    return frame.orderBy(expr(_sampling_hash_sql(key, seed, "sample"))).limit(size)


@dataclass(frozen=True)
class StratifiedSplit:
    """An assignment of rows to stratified splits."""

    part: Column
    """The row's 1-based split number. It depends only on the row's key and stratum."""
    sizes: Mapping[object, int]
    """The number of rows in each stratum."""


def stratified_split(
    frame: DataFrame,
    key: str,
    stratum_col: str,
    fractions: Sequence[Fraction],
    seed: int,
    salt: str,
) -> StratifiedSplit:
    """Split each of a small number of strata by the given fractions, exact to within one row.

    Ranking every row would shuffle the table, so only the hashes at the split boundaries are computed,
    using histogram counts. Different salts produce independent splits.
    """

    def get_boundary_ranks(size: int) -> list[int]:
        # A split that would start after the last row stays empty.
        return [
            rank
            for fraction in accumulate(fractions[:-1])
            if (rank := round(size * fraction)) < size
        ]

    hash_sql = _sampling_hash_sql(key, seed, salt)
    strata = values_at_ranks(
        frame.withColumn("_lot", expr(hash_sql)),
        [stratum_col],
        "_lot",
        get_boundary_ranks,
    )
    boundary_checks = (
        f"int({identifier(stratum_col)} <=> {literal(stratum)} AND {hash_sql} >= {stats.values[rank]}L)"
        for (stratum,), stats in strata.items()
        for rank in get_boundary_ranks(stats.size)
    )
    return StratifiedSplit(
        expr(" + ".join(["1", *boundary_checks])),
        {stratum: stats.size for (stratum,), stats in strata.items()},
    )


def train_test_split(
    frame: DataFrame,
    key: str,
    label: str,
    test_share: Fraction,
    seed: int = DEFAULT_SEED,
) -> StratifiedSplit:
    """Return a split whose ``part`` is 'test' for ``test_share`` of each label's rows and 'train' for the rest."""
    split = stratified_split(
        frame, key, label, [test_share, 1 - test_share], seed, "split"
    )
    return StratifiedSplit(
        when(split.part == 1, "test").otherwise("train"), split.sizes
    )


def stratified_folds(
    frame: DataFrame, key: str, label: str, folds: int, seed: int = DEFAULT_SEED
) -> StratifiedSplit:
    """Assign rows to stratified folds whose sizes differ by at most one within each label."""
    return stratified_split(
        frame, key, label, [Fraction(1, folds)] * folds, seed, "folds"
    )
