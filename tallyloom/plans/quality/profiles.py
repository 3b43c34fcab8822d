"""Data profiling for the analysis-ready tables: missing values, missingness reasons and outliers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, expr, isnotnull, lit

from tallyloom.functions.codebooks import OBSERVED
from tallyloom.functions.quoting import literal
from tallyloom.layers import health, load, panel, sheets
from tallyloom.operators.columns import LABEL_SUFFIX, stack
from tallyloom.operators.distributions import box_plot_stats
from tallyloom.operators.quality import summarise_table, missing_counts, outlier_counts
from tallyloom.operators.sampling import DEFAULT_SEED, fixed_size_sample
from tallyloom.operators.tables import breakdown_counts, with_percent, with_rank
from tallyloom.runtime import run_concurrently

# Modified z-score threshold for outliers, per dataset.
OUTLIER_LIMITS = {"panel": 3.5, "health": 3.0}


def source_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each cleaned dataset: row count, complete row count and column counts by type."""
    loaders = {
        "health": partial(load.health, spark, source_dir),
        "panel": partial(load.panel, spark, source_dir, panel.ANALYSIS_COLUMNS),
        "participation": lambda: load.participation(spark, source_dir).select(
            *sheets.HARMONISED_COLUMNS
        ),
        "activities": partial(load.activities, spark, source_dir),
        "reasons": partial(load.reasons, spark, source_dir),
        "feelings": partial(load.feelings, spark, source_dir),
    }
    tables = zip(loaders, run_concurrently(spark, loaders.values()))
    return stack(
        summarise_table(table).select(lit(name).alias("dataset"), "*")
        for name, table in tables
    )


def missing_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the type and missing count of every column in both analysis-ready tables, ranked by most missing."""
    tables = {
        "panel": load.panel(spark, source_dir, panel.ANALYSIS_COLUMNS),
        "health": load.health(spark, source_dir),
    }
    counts = stack(
        missing_counts(table).select(lit(name).alias("dataset"), "*")
        for name, table in tables.items()
    )
    return with_rank(
        counts, ["dataset"], [desc("missing_count"), "variable"], "missing_rank"
    )


def missing_reason_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count how often each variable in the balanced panel was observed, refused, inapplicable and so on.

    'NA' means no label: the raw value was null, or the wave never used a missing code for that variable.
    """
    labels = {
        name.removesuffix(LABEL_SUFFIX): coalesce(name, lit("NA"))
        for name in panel.LABEL_COLUMNS
    }
    counts = breakdown_counts(
        load.panel(spark, source_dir, panel.LABEL_COLUMNS),
        labels,
        names=("variable", "label"),
    )
    return with_percent(counts, ["variable"])


def health_missing_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count how often each health survey question was answered, refused, not known or not applicable.

    'answered' counts valid values. 'no usable value' covers blanks and invalid codes with no known reason.
    """
    reasons = {
        value_column: expr(
            f"""CASE WHEN {value_column} IS NOT NULL THEN 'answered'
                               WHEN {label_column} = {literal(OBSERVED)} THEN 'no usable value' ELSE {label_column} END"""
        )
        for value_column, label_column in health.QUESTION_LABELS.items()
    }
    counts = breakdown_counts(
        load.health(spark, source_dir), reasons, names=("variable", "label")
    )
    return with_percent(counts, ["variable"])


def outlier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count outliers in each analytic variable using modified z-scores based on exact medians."""
    tables = {
        "panel": load.panel(spark, source_dir, panel.ANALYTIC_VARIABLES),
        "health": load.health(spark, source_dir).select("ghq12_score", "pgsi_score"),
    }
    return with_rank(
        outlier_counts(tables, OUTLIER_LIMITS),
        ["dataset"],
        [desc("outlier_count"), "variable"],
        "outlier_rank",
    )


def panel_box_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers for each analytic variable in the balanced panel.

    These box plot statistics are used to inspect the top-ranked variables in the outlier report.
    """
    panel_df = load.panel(spark, source_dir, panel.ANALYTIC_VARIABLES)
    return box_plot_stats(
        breakdown_counts(
            panel_df, panel.ANALYTIC_VARIABLES, names=("variable", "value")
        ),
        ["variable"],
    )


def respondent_sample(
    spark: SparkSession, source_dir: str, size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of health respondents, with flags for their non-null answers."""
    flag_columns = {
        "has_income": "income_group",
        "has_class": "social_class",
        "has_ghq12": "ghq12_score",
        "has_pgsi": "pgsi_score",
        "has_bmi": "bmi",
    }
    response_flags = load.health(spark, source_dir).select(
        "participant_id",
        *(isnotnull(column).alias(flag) for flag, column in flag_columns.items()),
    )
    return fixed_size_sample(response_flags, "participant_id", size, seed)
