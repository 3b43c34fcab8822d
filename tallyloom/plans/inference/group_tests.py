"""Hypothesis tests for group differences in gambling risk and distress in the health survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyloom.functions.codebooks import MISSING
from tallyloom.layers import load
from tallyloom.operators.hypothesis import chi_square, kruskal_wallis, mann_whitney
from tallyloom.operators.tables import fill_missing_categories, to_long

# Minimum group size: rank-based tests are uninformative for smaller groups.
SMALLEST_RANKED_GROUP = 11


def _unpivot_known_levels(
    respondents: DataFrame, factors: dict[str, str], outcome_col: str
) -> DataFrame:
    return to_long(respondents, factors, [outcome_col], ("factor", "level")).filter(
        col("level") != MISSING
    )


def risk_chi_square(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run chi-square independence tests of any gambling risk against sex and age, with Cramér's V."""
    factors = {"sex": "sex_harmonised", "age": "age_group_harmonised"}
    respondents = load.harmonised_health(spark, source_dir).filter(
        col("pgsi_3cat") != MISSING
    )
    long_df = _unpivot_known_levels(
        respondents.withColumn("any_risk", expr("int(pgsi_score > 0)")),
        factors,
        "any_risk",
    )
    return fill_missing_categories(
        chi_square(long_df, ["factor"], "level", "any_risk"), "factor", factors, ["n"]
    )


def distress_mann_whitney(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare distress between men and women using the Mann-Whitney test, with the rank-biserial effect size."""
    result = mann_whitney(
        load.health(spark, source_dir), "sex", "ghq12_score", "male", "female"
    )
    return result.withColumnsRenamed({"n_first": "n_male", "n_second": "n_female"})


def distress_kruskal_wallis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Kruskal-Wallis tests for differences in distress across age bands and across income groups."""
    factors = {"age": "age_group_harmonised", "income": "income_quintile_harmonised"}
    long_df = _unpivot_known_levels(
        load.harmonised_health(spark, source_dir), factors, "ghq12_score"
    )
    results = kruskal_wallis(
        long_df, ["factor"], "level", "ghq12_score", SMALLEST_RANKED_GROUP
    )
    return fill_missing_categories(results, "factor", factors, ["n", "n_groups"])
