"""Linear models of distress in the health survey.

The *pooled* model regresses the GHQ-12 score on the gambling score, sex, age band and income. The
*moderation* model lets the gambling slope differ by sex and by income. Both treat a missing age or income
as a separate level and use each factor's first level in code point order as the reference level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from tallyloom.functions.codebooks import MERGED_RISK_BANDS, MISSING
from tallyloom.functions.codes import decode
from tallyloom.functions.tails import significance_star
from tallyloom.layers import load
from tallyloom.models.cells import AggregatedCells
from tallyloom.models.design import (
    INTERCEPT,
    Term,
    contrasts,
    numeric_terms,
    interaction_terms,
)
from tallyloom.models.least_squares import (
    LinearFit,
    classical_coefficients,
    fit_least_squares,
    fit_statistics,
    outcome_cells,
    robust_coefficients,
    standard_errors,
    type_two_anova,
    wald_tests,
)
from tallyloom.operators.columns import stack
from tallyloom.runtime import run_concurrently, create_small_dataframe
from tallyloom.sources.store import TableStore

MODEL_CARD_TERMS = 8

_FACTORS = ("sex", "age", "income")
_MAIN_EFFECTS = [("pgsi_score",), ("sex",), ("age",), ("income",)]
_MODERATIONS = [("pgsi_score", "sex"), ("pgsi_score", "income")]
_TITLES = {
    "pgsi_score": "PGSI score",
    "sex": "Sex",
    "age": "Age group",
    "income": "Income quintile",
}


def _pooled_cells(spark: SparkSession, source_dir: str) -> AggregatedCells:
    respondents = (
        load.harmonised_health(spark, source_dir)
        .dropna(subset=["ghq12_score", "pgsi_score", "sex"])
        .withColumnsRenamed(
            {"age_group_harmonised": "age", "income_quintile_harmonised": "income"}
        )
    )
    return outcome_cells(respondents, ["pgsi_score", *_FACTORS], "ghq12_score")


def _terms(levels: Mapping[str, Sequence[str]], *, moderated: bool) -> list[Term]:
    score = numeric_terms("pgsi_score")
    sex, age, income = (contrasts(factor, levels[factor]) for factor in _FACTORS)
    return [
        INTERCEPT,
        *score,
        *sex,
        *age,
        *income,
        *(interaction_terms(score, sex + income) if moderated else ()),
    ]


def _fit(cells: AggregatedCells, *, moderated: bool = False) -> LinearFit:
    return fit_least_squares(cells, _terms(cells.levels(_FACTORS), moderated=moderated))


def _labelled_coefficients(
    spark: SparkSession, cells: AggregatedCells, *, moderated: bool
) -> DataFrame:
    """The HC3 coefficient table with ``n`` and a ``label`` such as 'PGSI score × Sex: male (vs female)'."""
    fit = _fit(cells, moderated=moderated)
    levels = cells.levels(_FACTORS)

    def format_label(column: str, level: str | None) -> str:
        return (
            _TITLES[column]
            if level is None
            else f"{_TITLES[column]}: {level} (vs {levels[column][0]})"
        )

    labels = {
        term.name: " × ".join(format_label(*part) for part in term.parts) or term.name
        for term in fit.all_moments.terms
    }
    coefficients = robust_coefficients(spark, fit.terms, fit.coef, fit.hc3_covariance)
    return coefficients.withColumns(
        {"label": decode("term", labels), "n": lit(fit.n).cast("bigint")}
    )


def _interaction_fit(spark: SparkSession, source_dir: str) -> LinearFit:
    respondents = load.health(spark, source_dir).selectExpr(
        "ghq12_score", "pgsi_3cat AS risk", "sex", "age_group AS age"
    )
    cells = outcome_cells(respondents.dropna(), ["risk", "sex", "age"], "ghq12_score")
    levels = cells.levels(["risk", "sex", "age"])
    risk = contrasts(
        "risk", [band for band in MERGED_RISK_BANDS if band in levels["risk"]]
    )
    sex = contrasts("sex", levels["sex"])
    age = contrasts("age", levels["age"])
    terms = [
        INTERCEPT,
        *risk,
        *sex,
        *age,
        *interaction_terms(sex, age),
        *interaction_terms(risk, sex),
        *interaction_terms(risk, age),
    ]
    return fit_least_squares(cells, terms)


def distress_interaction_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress distress on risk band, sex, age group and their two-way interactions, with classical standard errors."""
    return classical_coefficients(spark, _interaction_fit(spark, source_dir))


def distress_robust_regression(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress distress on gambling severity, adjusting for sex, age and income, with HC3 standard errors.

    Also writes a CSV report with readable labels, sorted by ascending p-value.
    """
    coefficients = _labelled_coefficients(
        spark, _pooled_cells(spark, source_dir), moderated=False
    )
    with_significance = coefficients.withColumn(
        "sig", significance_star(col("p_value"))
    )
    report = with_significance.select(
        "label", "coef", "ci_low", "ci_high", "p_value", "sig"
    )
    TableStore(spark, output_dir).publish_report(
        "distress_regression", report, [asc_nulls_last("p_value"), "label"]
    )
    return with_significance.drop("label", "n")


def distress_moderation_regression(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether sex and income moderate the association between gambling severity and distress.

    The model is fitted to the full sample ('all') and, as a sensitivity check for missing income, to the
    'income_known' subset. Each sample's coefficients are written as CSV with readable labels.
    """
    store = TableStore(spark, output_dir)
    cells = _pooled_cells(spark, source_dir)

    def fit_and_publish(sample: str, cells_df: DataFrame) -> DataFrame:
        coefficients = _labelled_coefficients(
            spark, AggregatedCells(cells_df), moderated=True
        )
        report = coefficients.select("label", "coef", "ci_low", "ci_high", "p_value")
        store.publish_report(f"distress_moderation_{sample}", report, ["label"])
        return coefficients.select(
            lit(sample).alias("sample"),
            "term",
            "n",
            "coef",
            "se",
            "p_value",
            "ci_low",
            "ci_high",
        )

    samples = {
        "all": cells.frame,
        "income_known": cells.frame.filter(col("income") != MISSING),
    }
    return stack(
        run_concurrently(
            spark, (partial(fit_and_publish, *sample) for sample in samples.items())
        )
    )


def distress_anova(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the classical Type II ANOVA for the pooled and moderation models and write it as CSV."""
    cells = _pooled_cells(spark, source_dir)
    tables = {
        "pooled": type_two_anova(spark, _fit(cells), _MAIN_EFFECTS),
        "moderation": type_two_anova(
            spark, _fit(cells, moderated=True), _MAIN_EFFECTS + _MODERATIONS
        ),
    }
    combined = stack(
        table.select(lit(model).alias("model"), "*") for model, table in tables.items()
    )
    return TableStore(spark, output_dir).publish_report(
        "distress_anova", combined, ["model", "effect"]
    )


def distress_wald_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a joint Wald test for each predictor in the pooled model, using the HC3 covariance."""
    fit = _fit(_pooled_cells(spark, source_dir))
    return wald_tests(spark, fit.terms, fit.coef, fit.hc3_covariance)


def distress_model_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the pooled model: sample size, R-squared and the eight most significant terms.

    Terms are ranked by absolute z value, which still distinguishes them when p-values underflow to 0.
    """
    fit = _fit(_pooled_cells(spark, source_dir))
    estimates = zip(fit.terms, fit.coef.tolist(), standard_errors(fit.hc3_covariance))
    terms = [
        (term.name, coef, coef / se if se else None) for term, coef, se in estimates
    ]
    terms.sort(key=lambda term: (term[2] is None, -abs(term[2] or 0.0), term[0]))
    return create_small_dataframe(
        spark,
        (
            (rank, *term, fit.n, fit.r_squared, fit.adjusted_r_squared)
            for rank, term in enumerate(terms[:MODEL_CARD_TERMS], 1)
        ),
        "term_rank int, term string, coef double, z double, n bigint, r_squared double, adj_r_squared double",
    )


def distress_fit_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return R-squared, the overall F test and information criteria for the three distress models.

    The criteria are only comparable for the pooled and moderation models; the interaction model uses a different sample.
    """
    cells, interaction_fit = run_concurrently(
        spark,
        [
            partial(_pooled_cells, spark, source_dir),
            partial(_interaction_fit, spark, source_dir),
        ],
    )
    fits = {
        "pooled": _fit(cells),
        "moderation": _fit(cells, moderated=True),
        "interaction": interaction_fit,
    }
    return fit_statistics(spark, fits)
