"""Clean and harmonise the published summary sheets, which are formatted for print with one release per local area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
)

from tallyloom.functions.bands import age_band
from tallyloom.functions.codebooks import MISSING
from tallyloom.functions.text import (
    extract_or_null,
    extract_first_number,
    parse_decimal,
    parse_share,
    trim_whitespace,
)
from tallyloom.operators.columns import with_expensive_columns
from tallyloom.operators.scaling import rescale_shares
from tallyloom.operators.tables import to_long

PUBLICATION_YEAR = 2023

ROW_KEY = ("release_id", "row_no")
HARMONISED_COLUMNS = (
    *ROW_KEY,
    "group_type",
    "sex_harmonised",
    "age_group_harmonised",
    "survey_year_harmonised",
    "share_all",
    "share_no_lottery",
    "unweighted_n",
)

_PARTICIPATION_NUMERIC_COLUMNS = (
    "pct_all",
    "pct_no_lottery",
    "unweighted_n",
    "weighted_n",
)
_SEX_SHARE_COLUMNS = ("pct_all", "pct_male", "pct_female")

# Label substrings that identify title and base-count rows, which may also contain numbers.
_ACTIVITY_NON_DATA_LABELS = ("base", "table a.11")
_REASON_NON_DATA_LABELS = ("base", "weighted")

_AGE_RANGE = "(?<![0-9])([0-9]++ (?:to [0-9]++|plus))"
_BRACKETED = r"(?s)\A[^(]*+\((.*)\)"


def clean_participation(sheet: DataFrame) -> DataFrame:
    """Drop rows with no numeric values and parse the group type, sex and age range from each label."""
    data_df = sheet.dropna(how="all", subset=list(_PARTICIPATION_NUMERIC_COLUMNS))
    labelled_df = with_expensive_columns(
        data_df,
        {"group_clean": regexp_replace(trim_whitespace("group_label"), " +", " ")},
    )
    group_type_sql = """CASE WHEN group_clean IN ('All males', 'All females') THEN 'sex'
                         WHEN group_clean LIKE 'All %' THEN 'all'
                         WHEN group_clean LIKE 'Males %' OR group_clean LIKE 'Females %' THEN 'sex_age'
                         WHEN group_clean RLIKE '^[0-9]' THEN 'age'
                         ELSE 'other' END"""
    sex_sql = """CASE WHEN group_clean = 'All males' OR group_clean LIKE 'Males %' THEN 'male'
                  WHEN group_clean = 'All females' OR group_clean LIKE 'Females %' THEN 'female' END"""
    return labelled_df.select(
        *ROW_KEY,
        "group_clean",
        expr(group_type_sql).alias("group_type"),
        expr(sex_sql).alias("sex"),
        extract_or_null("group_clean", _AGE_RANGE).alias("age_group"),
        *_PARTICIPATION_NUMERIC_COLUMNS,
        lit(PUBLICATION_YEAR).alias("survey_year"),
    )


def with_shared_categories(participation_df: DataFrame) -> DataFrame:
    """Add the harmonised sex, age band and year, plus ``first_age``, the lower bound of the age range."""
    return participation_df.withColumn(
        "first_age", extract_first_number("age_group")
    ).withColumns(
        {
            "sex_harmonised": coalesce("sex", lit(MISSING)),
            "age_group_harmonised": age_band("first_age", adults_only=False),
            "survey_year_harmonised": col("survey_year"),
        }
    )


def harmonise_participation(participation_df: DataFrame) -> DataFrame:
    """Add the shared categories and both shares rescaled to [0, 1], regardless of the scale each release uses."""
    share_columns = {"pct_all": "share_all", "pct_no_lottery": "share_no_lottery"}
    return with_shared_categories(
        rescale_shares(
            participation_df, ["release_id"], share_columns, as_percent=False
        )
    )


def _parse_shares_by_sex(
    sheet: DataFrame, label_column: str, non_data_labels: Sequence[str]
) -> DataFrame:
    is_non_data_row = greatest(
        *(lower(label_column).contains(keyword) for keyword in non_data_labels)
    )
    parsed_df = sheet.filter(~is_non_data_row).select(
        *ROW_KEY,
        trim_whitespace(label_column).alias(label_column),
        *(parse_share(name).alias(name) for name in _SEX_SHARE_COLUMNS),
    )
    return parsed_df.dropna(how="all", subset=list(_SEX_SHARE_COLUMNS))


def clean_activities(sheet: DataFrame) -> DataFrame:
    """Parse activity rows that have at least one share, preserving the published scale."""
    return _parse_shares_by_sex(
        sheet, "activity", _ACTIVITY_NON_DATA_LABELS
    ).withColumn("survey_year", lit(PUBLICATION_YEAR))


def clean_reasons(sheet: DataFrame) -> DataFrame:
    """Parse reason rows that have at least one share, preserving the published scale."""
    return _parse_shares_by_sex(sheet, "reason", _REASON_NON_DATA_LABELS)


def unpivot_reasons_by_sex(reasons_df: DataFrame) -> DataFrame:
    """Unpivot each ``clean_reasons`` row into one row for the male share and one for the female share."""
    long_df = to_long(
        reasons_df,
        {"Male": "pct_male", "Female": "pct_female"},
        [*ROW_KEY, "reason"],
        ("sex", "pct"),
        keep_nulls=True,
    )
    return long_df.select(*ROW_KEY, "sex", "reason", "pct")


def clean_feelings(sheet: DataFrame) -> DataFrame:
    """Keep rows that start with a score, e.g. "10 (Loved it)", and parse the score, its label and both shares."""
    scored_df = sheet.withColumn(
        "digits", extract_or_null(trim_whitespace("feeling"), r"\A([0-9]++)")
    ).filter("digits IS NOT NULL")
    return scored_df.select(
        *ROW_KEY,
        col("digits").try_cast("int").alias("feeling_score"),
        regexp_extract("feeling", _BRACKETED, 1).alias("feeling_label"),
        parse_decimal("pct_all").alias("pct_all_gamblers"),
        parse_decimal("pct_excl_lottery").alias("pct_excl_lottery_only"),
        lit(PUBLICATION_YEAR).alias("survey_year"),
    )
