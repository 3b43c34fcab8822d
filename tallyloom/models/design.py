"""Design matrix terms that can be evaluated in both Spark and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from tallyloom.functions.quoting import identifier, literal
from tallyloom.operators.tables import to_long
from tallyloom.runtime import collect_small

_MAX_LEVELS = 1_000


@dataclass(frozen=True)
class Term:
    """A model term: the product of its ``parts``, each a numeric column or a 0/1 indicator for one factor level."""

    parts: tuple[tuple[str, str | None], ...] = ()

    @property
    def name(self) -> str:
        """The display name, such as 'Intercept', 'sex=male' or 'pgsi_score:income=3'."""
        return (
            ":".join(
                column if level is None else f"{column}={level}"
                for column, level in self.parts
            )
            or "Intercept"
        )

    @property
    def effect(self) -> tuple[str, ...]:
        """The columns this term uses. Terms with the same effect are tested jointly."""
        return tuple(column for column, _ in self.parts)

    @property
    def sql(self) -> str:
        part_exprs = [
            (
                f"double({identifier(column)})"
                if level is None
                else f"double({identifier(column)} <=> {literal(level)})"
            )
            for column, level in self.parts
        ]
        return " * ".join(part_exprs) or "1D"


INTERCEPT = Term()


def numeric_terms(column: str) -> list[Term]:
    return [Term(((column, None),))]


def indicators(column: str, levels: Iterable[str]) -> list[Term]:
    return [Term(((column, level),)) for level in levels]


def contrasts(column: str, levels: Sequence[str]) -> list[Term]:
    """Return treatment contrasts: an indicator for every level except the first, which is the reference level."""
    return indicators(column, levels[1:])


def interaction_terms(
    left_terms: Sequence[Term], right_terms: Sequence[Term]
) -> list[Term]:
    return [
        Term(left.parts + right.parts) for left in left_terms for right in right_terms
    ]


def design_matrix(terms: Sequence[Term], batch: pd.DataFrame) -> np.ndarray:
    """Build the design matrix for a batch of cells, with one column per term."""
    part_values = {
        (column, level): (
            batch[column] if level is None else batch[column] == level
        ).to_numpy(dtype=float)
        for column, level in {part for term in terms for part in term.parts}
    }
    matrix = np.ones((len(batch), len(terms)), order="F")
    for i, term in enumerate(terms):
        for part in term.parts:
            matrix[:, i] *= part_values[part]
    return matrix


def collect_factor_levels(
    df: DataFrame, factors: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the distinct values of each factor, sorted by code point."""
    level_rows = collect_small(
        to_long(df, factors).distinct(), _MAX_LEVELS, "factor levels"
    )
    return {
        factor: sorted(level for name, level in level_rows if name == factor)
        for factor in factors
    }


@dataclass(frozen=True)
class FeatureEncoding:
    """Encodes predictors as numeric and one-hot features. Unseen levels are encoded as all zeros."""

    levels: Mapping[str, Sequence[str]]
    numbers: Sequence[str] = ()
    drop_first: bool = True

    @property
    def terms(self) -> list[Term]:
        term_groups = [numeric_terms(column) for column in self.numbers]
        term_groups += [
            (contrasts if self.drop_first else indicators)(*factor)
            for factor in self.levels.items()
        ]
        return [term for group in term_groups for term in group]

    def features(self, element_type: str = "double") -> Column:
        """Assemble the term values into a single array column."""
        return expr(
            f"CAST(array({', '.join(term.sql for term in self.terms)}) AS array<{element_type}>)"
        )

    def grid(self, df: DataFrame) -> DataFrame:
        """Expand each input row into one row per combination of factor levels."""
        for factor, levels in self.levels.items():
            df = df.withColumn(factor, explode(lit(list(levels)).cast("array<string>")))
        return df
