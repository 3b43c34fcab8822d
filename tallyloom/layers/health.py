"""Transformations for the health survey: one interview per respondent, with distress and gambling scores."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, col, expr, lit, transform

from tallyloom.errors import DataCheckError
from tallyloom.functions import codebooks as books
from tallyloom.functions.bands import (
    age_band,
    merged_risk_band,
    threshold_flag,
    risk_band,
)
from tallyloom.functions.codes import decode, split_value_and_label
from tallyloom.functions.quoting import literal
from tallyloom.functions.text import (
    extract_first_number,
    parse_decimal,
    parse_flag,
    parse_sex,
)
from tallyloom.operators.columns import (
    require_columns,
    select_existing,
    with_expensive_columns,
)

# Variables in questionnaire order, mapped to their codebooks (None for numeric measures).
CODE_BOOKS = {
    "sex": books.SEXES,
    "age16g5": books.AGE_GROUPS,
    "origin2": books.ETHNICITIES,
    "hhinc3": books.INCOME_GROUPS,
    "nssec8": books.SOCIAL_CLASSES,
    "ghq12scr": None,
    "pgsisc": None,
    "probgam": books.SECOND_SCREEN_LABELS,
    "onlinegam": books.NO_YES,
    "bmi": None,
}

# Analysis-ready columns in output order, mapped to their model-ready source columns.
_READABLE_COLUMN_MAP = {
    "participant_id": "seriala",
    "survey_year": "hseyr",
    "sex": "sex_clean",
    "sex_label": "sex_label",
    "age_group": "age16g5_clean",
    "age_group_label": "age16g5_label",
    "ethnicity": "origin2_clean",
    "ethnicity_label": "origin2_label",
    "income_group": "hhinc3_clean",
    "income_group_label": "hhinc3_label",
    "social_class": "nssec8_clean",
    "social_class_label": "nssec8_label",
    "ghq12_score": "ghq12scr_clean",
    "ghq12_label": "ghq12scr_label",
    "pgsi_score": "pgsisc_clean",
    "pgsi_category": "pgsi_category",
    "pgsi_code_label": "pgsisc_label",
    "problem_gambling": "problem_gambling",
    "problem_gambling_label": "probgam_label",
    "online_gambling": "onlinegam_clean",
    "online_gambling_label": "onlinegam_label",
    "bmi": "bmi_clean",
    "bmi_label": "bmi_label",
}

# Analysis-ready answer columns, mapped to the label columns that hold their missing reasons.
QUESTION_LABELS = {
    **{
        name: f"{name}_label"
        for name in ("sex", "age_group", "ethnicity", "income_group", "social_class")
    },
    "ghq12_score": "ghq12_label",
    "pgsi_score": "pgsi_code_label",
    "online_gambling": "online_gambling_label",
    "bmi": "bmi_label",
}

HARMONISED_COLUMNS = (
    "participant_id",
    "sex_harmonised",
    "age_group_harmonised",
    "survey_year_harmonised",
    "income_quintile_harmonised",
    "pgsi_3cat",
    "social_class",
    "ghq12_score",
    "pgsi_score",
    "problem_gambling",
)


def build_model_ready(raw_df: DataFrame) -> DataFrame:
    """Return each variable's raw code, ``_clean`` value and ``_label``, plus the risk band and flag."""
    derived_columns = {}
    for name, codebook in CODE_BOOKS.items():
        value, label = split_value_and_label(
            name, books.HEALTH_MISSING_CODES, lit(books.OBSERVED)
        )
        derived_columns[f"{name}_clean"] = decode(name, codebook) if codebook else value
        derived_columns[f"{name}_label"] = label
    variable_columns = (
        name + suffix for name in CODE_BOOKS for suffix in ("", "_clean", "_label")
    )
    return select_existing(
        raw_df.withColumns(derived_columns), ["seriala", "hseyr", *variable_columns]
    ).withColumns(
        {
            "pgsi_category": risk_band("pgsisc_clean"),
            "problem_gambling": threshold_flag(
                "pgsisc_clean", books.PROBLEM_GAMBLING_THRESHOLD
            ),
        }
    )


def filter_by_answers(
    raw_df: DataFrame, filters: Mapping[str, Collection[str]]
) -> DataFrame:
    """Filter raw rows by answer, translating labels to codes so that predicates are pushed down to the scan."""
    for name, answers in filters.items():
        codes = [code for code, label in CODE_BOOKS[name].items() if label in answers]
        raw_df = raw_df.filter(col(name).isin(codes)) if answers else raw_df
    return raw_df


def with_readable_names(model_ready_df: DataFrame) -> DataFrame:
    """Select the model-ready values and labels under readable names, dropping the raw codes."""
    return model_ready_df.selectExpr(
        *(f"{source} AS {name}" for name, source in _READABLE_COLUMN_MAP.items())
    )


def with_merged_risk_band(respondents: DataFrame) -> DataFrame:
    """Add or replace ``pgsi_3cat``."""
    return respondents.withColumn("pgsi_3cat", merged_risk_band("pgsi_category"))


def build_analysis_ready(model_ready_df: DataFrame) -> DataFrame:
    return with_merged_risk_band(with_readable_names(model_ready_df))


def check_problem_flag(respondents: DataFrame) -> DataFrame:
    """Return the input if ``problem_gambling`` is 1 for exactly the top risk band, else raise ``DataCheckError``."""
    top_band = literal(books.RISK_BANDS[-1])
    if mismatch_count := respondents.filter(
        f"(problem_gambling <=> 1) != (pgsi_category <=> {top_band})"
    ).count():
        raise DataCheckError(
            f"the problem flag and the top risk band disagree for {mismatch_count} respondents"
        )
    return respondents


def harmonise(respondents: DataFrame) -> DataFrame:
    """Add the shared categories to the analysis-ready table. Null categories and risk bands become 'missing'."""
    require_columns(
        respondents,
        ["sex", "age_group", "survey_year", "income_group", "pgsi_3cat"],
        "health_analysis_ready",
    )
    return respondents.withColumns(
        {
            "sex_harmonised": coalesce("sex", lit(books.MISSING)),
            "age_group_harmonised": decode(
                "age_group", books.AGE_GROUP_TO_BAND, books.MISSING
            ),
            "survey_year_harmonised": col("survey_year"),
            "income_quintile_harmonised": decode(
                "income_group", books.INCOME_GROUP_TO_QUINTILE, books.MISSING
            ),
            "pgsi_3cat": coalesce("pgsi_3cat", lit(books.MISSING)),
        }
    )


def _sum_items(export_df: DataFrame, items: Sequence[str], total_column: str) -> Column:
    """The sum of the usable cells, from the items if the export has any, else from the ready-made score."""
    available = export_df.columns
    columns = [name for name in items if name in available] or [
        name for name in [total_column] if name in available
    ]
    # Nearly all values are single-digit item scores, which are much cheaper to look up than to parse.
    score_lookup = expr("map('0', 0D, '1', 1D, '2', 2D, '3', 3D)")
    raw_values = array(*columns).cast("array<string>")
    scores = transform(
        raw_values, lambda value: coalesce(score_lookup[value], parse_decimal(value))
    )
    valid_scores = F.filter(
        scores, lambda score: ~score.isin(*books.HEALTH_MISSING_CODES)
    )
    return aggregate(
        valid_scores,
        lit(None).cast("double"),
        lambda acc, score: coalesce(acc + score, score),
    )


def score_items(export_df: DataFrame, *, unanswered_is_zero: bool = False) -> DataFrame:
    """Compute distress and gambling scores, their flags and the gambler type from an item-level export.

    Missing-value codes and values that are not plain decimals are skipped. Respondents with no valid values get
    a null score, or 0 if ``unanswered_is_zero`` is set, which classifies them as not at risk.
    """
    scores_df = export_df.select(
        "seriala",
        _sum_items(export_df, books.GHQ_ITEMS, "ghq12scr").alias("ghq12_score"),
        _sum_items(export_df, books.PGSI_ITEMS, "pgsisc").alias("pgsi_score"),
    )
    return (scores_df.fillna(0.0) if unanswered_is_zero else scores_df).withColumns(
        {
            "ghq12_distress": threshold_flag("ghq12_score", books.DISTRESS_THRESHOLD),
            "problem_gambling": threshold_flag(
                "pgsi_score", books.PROBLEM_GAMBLING_THRESHOLD
            ),
            "pgsi_category": risk_band(
                "pgsi_score", books.GAMBLER_TYPES, negative_is_none=True
            ),
        }
    )


def with_parsed_answers(export_df: DataFrame) -> DataFrame:
    """Add ``sex_clean``, ``age_band`` and ``online_flag``, parsed from the export's free text."""
    answers = {
        "sex_clean": parse_sex("sex"),
        "age_band": age_band("_age", adults_only=False),
        "online_flag": parse_flag("onlinegam"),
    }
    return with_expensive_columns(
        export_df.withColumn("_age", extract_first_number("age_text")), answers
    ).drop("_age")
