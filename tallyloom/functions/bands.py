"""Bands and flags derived from scores and ages. Every function takes a column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyloom.functions.codebooks import (
    AGE_BAND_LOWER_BOUNDS,
    AGE_BANDS,
    MERGED_RISK_BANDS,
    MISSING,
    PGSI_MAX,
    PROBLEM_GAMBLING_THRESHOLD,
    RISK_BANDS,
)
from tallyloom.functions.codes import decode
from tallyloom.functions.quoting import identifier, literal


def threshold_flag(column: str, threshold: float) -> Column:
    """Return 1 at or above the threshold and 0 below it. Nulls are preserved."""
    return expr(f"int({identifier(column)} >= {literal(threshold)})")


def risk_band(
    column: str, labels: Sequence[str] = RISK_BANDS, *, negative_is_none: bool = False
) -> Column:
    """Map a PGSI score to its band: 0, 1-2, 3-7 or 8+. Scores between bands, such as 2.5, map to null."""
    score = identifier(column)
    no_risk, low, moderate, problem = map(literal, labels)
    return expr(
        f"""CASE WHEN {score} {"<=" if negative_is_none else "="} 0 THEN {no_risk}
                 WHEN {score} >= 1 AND {score} <= 2 THEN {low}
                 WHEN {score} >= 3 AND {score} <= 7 THEN {moderate}
                 WHEN {score} >= {PROBLEM_GAMBLING_THRESHOLD} THEN {problem} END"""
    )


def merged_risk_band(band_column: str) -> Column:
    """Merge the top two of the four risk bands, whose samples are too small to analyse separately."""
    band_mapping = {
        band: MERGED_RISK_BANDS[min(index, 2)] for index, band in enumerate(RISK_BANDS)
    }
    return decode(band_column, band_mapping)


def merged_risk_band_from_score(column: str) -> Column:
    """Derive the three merged bands directly from contiguous score ranges, as a cross-check."""
    score = identifier(column)
    no_risk, low, at_risk = map(literal, MERGED_RISK_BANDS)
    return expr(f"""CASE WHEN {score} <= -0.1D THEN NULL
                 WHEN {score} <= 0 THEN {no_risk}
                 WHEN {score} <= 2 THEN {low}
                 WHEN {score} <= {PGSI_MAX} THEN {at_risk} END""")


def age_band(column: str, *, adults_only: bool = True) -> Column:
    """Map an age in years to its shared age band, or 'missing'.

    Ranges such as "16 to 24" start below 18 but still belong to the youngest band; pass
    ``adults_only=False`` when the column holds the lower bound of a range.
    """
    age = identifier(column)
    lower_bounds = {
        **AGE_BAND_LOWER_BOUNDS,
        **({} if adults_only else {AGE_BANDS[0]: 0}),
    }
    cases = " ".join(
        f"WHEN {age} >= {bound} THEN {literal(band)}"
        for band, bound in reversed(lower_bounds.items())
    )
    return expr(f"CASE {cases} ELSE {literal(MISSING)} END")


def bin_number(column: str, cut_points: Sequence[float]) -> Column:
    """Return 1 plus the number of distinct cut points strictly below the value, so that ties share a bin."""
    value = identifier(column)
    indicator_terms = "".join(
        f" + int({value} > {literal(cut_point)})"
        for cut_point in sorted(set(cut_points))
    )
    return expr(f"IF({value} IS NULL, NULL, 1{indicator_terms})")
