"""Row filters that dashboard users can set."""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tallyloom.errors import SelectionError
from tallyloom.functions.codebooks import (
    AGE_BAND_LOWER_BOUNDS,
    AGE_GROUP_TO_BAND,
    DISTRESS_THRESHOLD,
    MISSING_CATEGORY_VALUES,
)
from tallyloom.functions.codes import is_one_of
from tallyloom.functions.text import trim_and_lower

# Candidate columns for each filter. Column names vary by table, and some tables have two groupings.
_FILTERED_COLUMNS = {
    "sexes": ("sex", "sex_harmonised"),
    "age_groups": ("age_group", "age_group_harmonised"),
    "countries": ("country",),
    "regions": ("region",),
    "risk_bands": ("pgsi_3cat", "pgsi_category"),
    "distress": ("ghq12_score",),
    "waves": ("survey_wave",),
    "years": ("survey_year", "interview_year", "survey_year_harmonised"),
}

_PUBLISHED_AGE_RANGE = re.compile("[0-9]+ (to [0-9]+|plus)")


def distress_status(score_col: str = "ghq12_score") -> Column:
    """Label a score as 'Distressed' or 'Not distressed', or null if the score is null."""
    return when(col(score_col) >= DISTRESS_THRESHOLD, "Distressed").when(
        isnotnull(score_col), "Not distressed"
    )


def is_valid_category(column: Column | str) -> Column:
    """Return whether a string is a valid category: not null, blank or a missing-value placeholder."""
    return coalesce(~trim_and_lower(column).isin(*MISSING_CATEGORY_VALUES), lit(False))


def _overlapping_age_bands(age_ranges: Iterable[str]) -> set[str]:
    """Return the harmonised age bands that overlap any of the age ranges, regardless of label format."""
    lower_bounds = list(AGE_BAND_LOWER_BOUNDS.values())
    bands = set()
    for age_range in age_ranges:
        if ages := [
            max(int(age), lower_bounds[0]) for age in re.findall("[0-9]+", age_range)
        ]:
            max_age = math.inf if age_range.endswith(("+", "plus")) else ages[-1]
            intervals = zip(
                AGE_BAND_LOWER_BOUNDS, lower_bounds, [*lower_bounds[1:], math.inf]
            )
            bands |= {
                band
                for band, start, end in intervals
                if start <= max_age and ages[0] < end
            }
    return bands


@dataclass(frozen=True)
class Selection:
    """Allowed values for each filter. A row must match every non-empty filter.

    The health survey uses five-year age groups ("25–29"), the sheets use their own ranges ("25 to 34") and other
    tables use harmonised bands ("25–34"). An age range outside a table's native format selects the bands it overlaps.
    """

    sexes: Sequence[str] = ()
    age_groups: Sequence[str] = ()
    countries: Sequence[str] = ()
    regions: Sequence[str] = ()
    risk_bands: Sequence[str] = ()
    distress: Sequence[str] = ()
    waves: Sequence[str] = ()
    years: Sequence[int] = ()

    def _in_use(self) -> dict[str, Sequence[str]]:
        return {
            name: columns
            for name, columns in _FILTERED_COLUMNS.items()
            if getattr(self, name)
        }

    def columns_among(self, available_columns: Collection[str]) -> list[str]:
        """Return the available columns that the active filters reference."""
        return [
            column
            for columns in self._in_use().values()
            for column in columns
            if column in available_columns
        ]

    def unanswered_by(self, df: DataFrame) -> list[str]:
        """Return the names of active filters that have no matching column in ``df``."""
        return [
            name
            for name, columns in self._in_use().items()
            if set(df.columns).isdisjoint(columns)
        ]

    def without(self, filter_names: Iterable[str]) -> Selection:
        return replace(self, **dict.fromkeys(filter_names, ()))

    def _ages(
        self, column: str, available_columns: Collection[str], published: bool
    ) -> list[str]:
        """Expand the selected age ranges into the values to match in the given age column."""
        is_native = (
            _PUBLISHED_AGE_RANGE.fullmatch if published else AGE_GROUP_TO_BAND.get
        )
        bands = _overlapping_age_bands(
            label
            for label in self.age_groups
            if "age_group" not in available_columns or not is_native(label)
        )
        groups = [group for group, band in AGE_GROUP_TO_BAND.items() if band in bands]
        return [*self.age_groups, *(groups if column == "age_group" else sorted(bands))]

    @property
    def five_year_groups(self) -> list[str]:
        """The selected age ranges plus the health survey age groups they map to."""
        return self._ages("age_group", ["age_group"], published=False)

    def apply(self, df: DataFrame, *, published: bool = False) -> DataFrame:
        """Return the matching rows. Raise ``SelectionError`` if an active filter has no column in ``df``.

        In a ``published`` table, a row with a null sex or age covers all respondents and passes that filter.
        """
        if unsupported_filters := self.unanswered_by(df):
            raise SelectionError(
                f"this table cannot be filtered by {', '.join(unsupported_filters)}"
            )
        available_columns = set(df.columns)

        def build_predicate(name: str, column: str) -> Column:
            if name == "distress":
                return distress_status(column).isin(*self.distress)
            allowed_values = (
                self._ages(column, available_columns, published)
                if name == "age_groups"
                else getattr(self, name)
            )
            return (
                is_one_of(column, allowed_values) | isnull(column)
                if published
                else is_one_of(column, allowed_values)
            )

        for name, columns in self._in_use().items():
            df = df.filter(
                reduce(
                    or_,
                    (
                        build_predicate(name, column)
                        for column in columns
                        if column in available_columns
                    ),
                )
            )
        return df
