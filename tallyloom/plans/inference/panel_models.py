"""Mental health models that use the panel data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.codebooks import AGE_BANDS, MISSING, QUINTILES
from tallyloom.layers.combined import PANEL
from tallyloom.models.cells import AggregatedCells
from tallyloom.models.design import (
    INTERCEPT,
    contrasts,
    indicators,
    numeric_terms,
    interaction_terms,
)
from tallyloom.models.gee import fit_gee
from tallyloom.models.least_squares import (
    fit_least_squares,
    outcome_moments,
    robust_coefficients,
    standardised_moments,
)
from tallyloom.plans.reports.outcomes import load_pooled_outcomes
from tallyloom.plans.reports.panel import NOT_IN_LABOUR_FORCE, employment_sample
from tallyloom.runtime import create_small_dataframe
from tallyloom.sources.store import TableStore

log = logging.getLogger(__name__)


def cross_survey_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether the sex and age gradients in standardised mental health differ between the two surveys.

    The reference group is men aged 18 to 24 in the health survey. Rows are treated as independent;
    standard errors are HC3.
    """
    outcomes = load_pooled_outcomes(spark, source_dir).withColumnsRenamed(
        {"sex_harmonised": "sex", "age_group_harmonised": "age"}
    )
    # Rows with missing age contribute to their survey's mean and standard deviation but are excluded from the fit.
    z_scores = standardised_moments(
        outcome_moments(outcomes, ["dataset", "sex", "age"], "mh_raw"), "dataset"
    )
    cells = AggregatedCells(z_scores.filter(col("age") != MISSING))
    dataset_terms = indicators("dataset", [PANEL])
    demographic_terms = [*indicators("sex", ["female"]), *contrasts("age", AGE_BANDS)]
    fit = fit_least_squares(
        cells,
        [
            INTERCEPT,
            *dataset_terms,
            *demographic_terms,
            *interaction_terms(dataset_terms, demographic_terms),
        ],
    )
    return robust_coefficients(spark, fit.terms, fit.coef, fit.hc3_covariance)


def panel_gee(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a GEE of mental health on income, employment, sex and age, clustering repeated interviews by participant.

    The reference is an employed man of mean age in the lowest quintile. ``alpha`` is the within-participant
    correlation. The iteration count and convergence status are written as CSV.
    """
    column_renames = {"income_quintile": "income", "age_years": "age_centred"}
    interviews = employment_sample(spark, source_dir).withColumnsRenamed(column_renames)
    terms = [
        INTERCEPT,
        *contrasts("income", QUINTILES),
        *indicators("employment", [NOT_IN_LABOUR_FORCE, "Unemployed"]),
        *indicators("sex", ["female"]),
        *numeric_terms("age_centred"),
    ]
    fit = fit_gee(
        interviews,
        "participant_id",
        "mental_health_score",
        terms,
        centred=numeric_terms("age_centred"),
    )

    if not fit.converged:
        log.warning(
            "the estimating equations did not converge in %d iterations", fit.iterations
        )
    convergence = create_small_dataframe(
        spark, [(fit.iterations, fit.converged)], "iterations int, converged boolean"
    )
    TableStore(spark, output_dir).publish_report("panel_gee_convergence", convergence)
    return robust_coefficients(spark, fit.terms, fit.coef, fit.covariance).withColumns(
        {
            "alpha": lit(fit.alpha),
            "n_rows": lit(fit.n_rows).cast("bigint"),
            "n_people": lit(fit.n_clusters).cast("bigint"),
        }
    )
