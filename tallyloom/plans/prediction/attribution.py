"""Explain the problem gambling model using Shapley values on the log-odds scale.

The background dataset is all complete cases. Respondents with identical predictors have identical Shapley values,
so summaries are computed on the model's aggregated cells without expanding them to one row per respondent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, inline, lit, when

from tallyloom.functions.arithmetic import sigmoid
from tallyloom.functions.codebooks import AGE_GROUP_TO_BAND, MISSING
from tallyloom.functions.codes import decode
from tallyloom.operators.joins import join_summary
from tallyloom.operators.quantiles import MEDIAN, describe_counts
from tallyloom.operators.tables import to_long, with_rank
from tallyloom.plans.prediction.problem_gambling import (
    FACTORS,
    PREDICTORS,
    SCORES,
    UNKNOWN,
    ProblemGamblingModel,
)
from tallyloom.sources.store import TableStore


def _mean_contributions(
    cells: DataFrame, fitted: ProblemGamblingModel, group_keys: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``mean_abs`` of each feature's contributions per group, weighted by cell count."""
    return (
        cells.select(*group_keys, "n", inline(fitted.model.contributions()))
        .groupBy(*group_keys, "feature")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * contribution) / sum(n) AS mean"),
            expr("sum(n * abs(contribution)) / sum(n) AS mean_abs"),
        )
    )


def linear_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each feature's contribution to each respondent's log odds.

    A respondent's contributions sum to their log odds minus the mean log odds.
    """
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    return fitted.respondents.select(
        "participant_id", inline(fitted.model.contributions())
    )


def global_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank features by mean absolute contribution, overall ('All') and by sex."""
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    population_cells = fitted.cells.withColumn(
        "population", expr("explode(array('All', sex))")
    )
    importance = _mean_contributions(population_cells, fitted, ["population"]).drop(
        "mean"
    )
    return with_rank(
        importance, ["population"], [desc("mean_abs"), "feature"], "feature_rank"
    )


def grouped_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the magnitude of feature contributions by sex and by age band.

    ``abs_of_mean`` measures the net effect; ``mean_of_abs`` also includes contributions that cancel out.
    """
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    group_keys = ["dimension", "category"]
    dimensions = {
        "sex": when(col("sex") == UNKNOWN, MISSING).otherwise(col("sex")),
        "age": decode("age_group", AGE_GROUP_TO_BAND, MISSING),
    }
    long_df = to_long(fitted.cells, dimensions, ["n", *PREDICTORS])
    return (
        _mean_contributions(long_df, fitted, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max("n").alias("n"),
            avg(F.abs("mean")).alias("abs_of_mean"),
            avg("mean_abs").alias("mean_of_abs"),
        )
    )


def local_top_contributors(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Return each respondent's largest feature contributions, with their direction, and write them as CSV.

    Features are ranked once per cell, and the rankings are joined back to the respondents.
    """
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    rankings = fitted.cells.withColumn(
        "ranking", fitted.model.leading_contributions(count)
    )
    top_contributions = join_summary(
        fitted.respondents, rankings, PREDICTORS, "n"
    ).select("participant_id", inline("ranking"))
    explanations = top_contributions.withColumn(
        "abs_contribution", F.abs("contribution")
    )
    return TableStore(spark, output_dir).publish_csv("top_contributors", explanations)


def scenario_explanations(
    spark: SparkSession,
    source_dir: str,
    scenarios: DataFrame | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the predicted risk and top feature contributions for each simulator scenario.

    ``scenarios`` must contain the four predictors. It defaults to one row per known sex and age
    group, using that group's median scores.
    """
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    group_keys = list(FACTORS)
    if scenarios is None:
        known_cells = fitted.cells.filter(
            (col("sex") != UNKNOWN) & (col("age_group") != UNKNOWN)
        )
        scores = to_long(known_cells, SCORES, [*group_keys, "n"], ("score", "value"))
        counts = scores.groupBy(*group_keys, "score", "value").agg(
            F.sum("n").alias("n")
        )
        medians = describe_counts(counts, [*group_keys, "score"], MEDIAN)
        scenarios = medians.groupBy(*group_keys).agg(
            *(
                F.max(when(col("score") == name, col("median"))).alias(name)
                for name in SCORES
            )
        )
    probability_pct = (100 * sigmoid(fitted.model.log_odds())).alias("probability_pct")
    return scenarios.select(
        *group_keys,
        *SCORES,
        probability_pct,
        inline(fitted.model.leading_contributions(count)),
    )


def attribution_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dependence plot data: the top feature's contribution against the second-ranked feature's value.

    The result has one row per observed pair of feature values.
    """
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    feature_names = [term.name for term in fitted.model.encoding.terms]
    top_features = (
        _mean_contributions(fitted.cells, fitted, [])
        .orderBy(desc("mean_abs"), "feature")
        .take(2)
    )
    first_idx, second_idx = [
        feature_names.index(row.feature) for row in top_features
    ] or (0, 1)
    contributions = fitted.model.contributions()
    return (
        fitted.cells.select(
            "n",
            contributions[first_idx].alias("first"),
            contributions[second_idx].alias("second"),
        )
        .groupBy(
            expr("first.feature_value AS feature_value"),
            expr("second.feature_value AS other_value"),
        )
        .agg(
            lit(feature_names[first_idx]).alias("feature"),
            lit(feature_names[second_idx]).alias("other_feature"),
            F.sum("n").alias("n"),
            F.max("first.contribution").alias("contribution"),
            F.max("second.contribution").alias("other_contribution"),
        )
    )
