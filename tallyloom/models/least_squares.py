"""Ordinary least squares with classical and HC3 standard errors, Type II ANOVA, and Wald tests.

Rows with identical predictors share a fitted value and leverage, so each cell's count, mean and sum of
squared deviations are sufficient statistics. Fitting takes two passes over the cells, and the rest is
linear algebra on matrices with one row per term.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide

from tallyloom.functions.quoting import identifier
from tallyloom.functions.tails import (
    NORMAL_975,
    chi_square_p_value,
    f_p_value,
    normal_two_sided_p_value,
    significance_star,
    t_quantile,
    t_two_sided_p_value,
)
from tallyloom.models.cells import AggregatedCells
from tallyloom.models.design import Term, design_matrix
from tallyloom.runtime import create_small_dataframe

# Relative tolerance below which a value is considered rounding error and treated as zero.
_ZERO_TOLERANCE = 1e-10


def outcome_moments(
    df: DataFrame, predictors: Sequence[str], outcome: str
) -> DataFrame:
    """Compute the outcome's ``n``, ``mean`` and ``scatter`` (sum of squared deviations) for each cell."""
    y = identifier(outcome)
    return df.groupBy(*predictors).agg(
        expr("count(*) AS n"),
        expr(f"IF(min({y}) < max({y}), avg({y}), min({y})) AS mean"),
        expr(f"IF(min({y}) < max({y}), var_pop({y}) * count(*), 0) AS scatter"),
    )


def outcome_cells(
    df: DataFrame, predictors: Sequence[str], outcome: str
) -> AggregatedCells:
    """Return ``outcome_moments`` wrapped in ``AggregatedCells`` for fitting."""
    return AggregatedCells(outcome_moments(df, predictors, outcome))


def standardised_moments(moments_df: DataFrame, group_col: str) -> DataFrame:
    """Convert ``outcome_moments`` to the moments of within-group z-scores, without rescanning the data.

    Intended for categorical predictors, which produce few cells. Groups with a constant outcome are dropped.
    """
    window = f"OVER (PARTITION BY {identifier(group_col)})"
    stddev_sql = f"sqrt(sum(scatter + n * pow(mean - centre, 2)) {window} / (sum(n) {window} - 1))"
    return (
        moments_df.withColumn(
            "centre", expr(f"sum(n * mean) {window} / sum(n) {window}")
        )
        .withColumn(
            "varies",
            expr(
                f"max(scatter) {window} > 0 OR min(mean) {window} < max(mean) {window}"
            ),
        )
        .where("varies")
        .withColumn("sd", expr(stddev_sql))
        .withColumns(
            {
                "mean": expr("(mean - centre) / sd"),
                "scatter": expr("scatter / (sd * sd)"),
            }
        )
        .select(*moments_df.columns)
    )


def independent_columns(gram: np.ndarray) -> list[int]:
    """Given a Gram matrix, return the indices of design columns that are linearly independent of earlier ones."""
    schur_complement, indices = gram.copy(), []
    for i in range(len(gram)):
        pivot = schur_complement[i, i]
        if pivot > _ZERO_TOLERANCE * gram[i, i] > 0:
            indices.append(i)
            schur_complement -= (
                np.outer(schur_complement[i], schur_complement[i]) / pivot
            )
    return indices


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


@dataclass(frozen=True)
class Moments:
    """Cross products of the model terms with each other (X'X) and with the outcome (X'y)."""

    terms: Sequence[Term]
    gram: np.ndarray
    outcome: np.ndarray
    pattern: np.ndarray
    """The unweighted Gram matrix. It has the same rank, but large cells cannot mask rare ones in rank checks."""

    @classmethod
    def of(cls, cells: AggregatedCells, terms: Sequence[Term]) -> Moments:
        def compute_cross_products(batch: pd.DataFrame) -> np.ndarray:
            x = design_matrix(terms, batch)
            weighted_xt = x.T * batch["n"].to_numpy(dtype=float)
            return np.vstack(
                [
                    weighted_xt @ x,
                    x.T @ x,
                    weighted_xt @ batch["mean"].to_numpy(dtype=float),
                ]
            )

        totals = cells.total(compute_cross_products)
        n_terms = len(terms)
        return cls(
            terms, gram=totals[:n_terms], outcome=totals[-1], pattern=totals[n_terms:-1]
        )

    def independent(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the selected terms in order, dropping any that are collinear with earlier ones."""
        retained = [
            indices[i]
            for i in independent_columns(self.pattern[np.ix_(indices, indices)])
        ]
        block_idx = np.ix_(retained, retained)
        return Moments(
            [self.terms[i] for i in retained],
            self.gram[block_idx],
            self.outcome[retained],
            self.pattern[block_idx],
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``moments`` covers the retained terms and ``all_moments`` all requested terms."""

    all_moments: Moments
    moments: Moments
    coef: np.ndarray
    n: int
    residual_ss: float
    total_ss: float
    hc3_covariance: np.ndarray

    @property
    def terms(self) -> Sequence[Term]:
        return self.moments.terms

    @property
    def residual_dof(self) -> int:
        return self.n - len(self.terms)

    @property
    def residual_variance(self) -> float | None:
        return _safe_divide(self.residual_ss, self.residual_dof)

    @property
    def r_squared(self) -> float | None:
        return _safe_divide(self.total_ss - self.residual_ss, self.total_ss)

    @property
    def adjusted_r_squared(self) -> float | None:
        if not (self.total_ss and self.residual_dof):
            return None
        return 1 - (1 - self.r_squared) * (self.n - 1) / self.residual_dof

    @property
    def f_stat(self) -> float | None:
        if len(self.terms) < 2 or not self.residual_variance:
            return None
        return (
            max(self.total_ss - self.residual_ss, 0.0)
            / (len(self.terms) - 1)
            / self.residual_variance
        )

    @property
    def log_likelihood(self) -> float | None:
        """The log-likelihood assuming normal errors, or None for a perfect fit."""
        if not self.residual_ss:
            return None
        return -self.n / 2 * (math.log(2 * math.pi * self.residual_ss / self.n) + 1)


def fit_least_squares(cells: AggregatedCells, terms: Sequence[Term]) -> LinearFit:
    """Fit a linear model to ``outcome_cells``. The first term must be the intercept.

    A term that is all zero or a linear combination of earlier ones is dropped. Rows with leverage 1
    are fitted exactly and do not contribute to the HC3 covariance.
    """
    all_moments = Moments.of(cells, terms)
    moments = all_moments.independent(range(len(terms)))
    retained_terms = moments.terms
    gram_inv = np.linalg.inv(moments.gram)
    coef = np.linalg.solve(moments.gram, moments.outcome)
    n = round(all_moments.gram[0, 0])
    grand_mean = _safe_divide(all_moments.outcome[0], n) or 0.0
    tolerance = _ZERO_TOLERANCE * np.abs(coef).max(initial=0.0)

    def compute_residual_sums(batch: pd.DataFrame) -> np.ndarray:
        x = design_matrix(retained_terms, batch)
        count, mean, within_ss = (
            batch[name].to_numpy(dtype=float) for name in ("n", "mean", "scatter")
        )

        def sum_squared_deviations(centre: np.ndarray | float) -> np.ndarray:
            return (
                within_ss
                + count
                * np.where(np.abs(mean - centre) > tolerance, mean - centre, 0.0) ** 2
            )

        rss = sum_squared_deviations(x @ coef)
        one_minus_leverage = 1 - np.einsum("ij,ij->i", x @ gram_inv, x)
        weights = np.divide(
            rss,
            one_minus_leverage**2,
            out=np.zeros_like(rss),
            where=one_minus_leverage > _ZERO_TOLERANCE,
        )
        return np.append(
            (x.T * weights) @ x, [rss.sum(), sum_squared_deviations(grand_mean).sum()]
        )

    sums = cells.total(compute_residual_sums)
    meat = sums[:-2].reshape(gram_inv.shape)
    return LinearFit(
        all_moments,
        moments,
        coef,
        n,
        float(sums[-2]),
        float(sums[-1]),
        gram_inv @ meat @ gram_inv,
    )


def standard_errors(covariance: np.ndarray) -> list[float]:
    """Return standard errors from a covariance matrix, treating variances within rounding error of zero as zero."""
    variances = np.diag(covariance)
    return np.sqrt(
        np.where(
            variances > 1e-6 * _ZERO_TOLERANCE * variances.max(initial=0.0),
            variances,
            0.0,
        )
    ).tolist()


def _build_estimates_table(
    spark: SparkSession, terms: Sequence[Term], coef: np.ndarray, std_errors: Sequence
) -> DataFrame:
    rows = zip((term.name for term in terms), coef.tolist(), std_errors)
    return create_small_dataframe(spark, rows, "term string, coef double, se double")


def _with_confidence_interval(
    estimates_df: DataFrame, critical_value: float
) -> DataFrame:
    margin = critical_value * col("se")
    return estimates_df.withColumns(
        {"ci_low": col("coef") - margin, "ci_high": col("coef") + margin}
    )


def robust_coefficients(
    spark: SparkSession, terms: Sequence[Term], coef: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Return ``term``, ``coef``, ``se``, ``p_value``, ``ci_low`` and ``ci_high`` using the normal approximation."""
    estimates_df = _build_estimates_table(
        spark, terms, coef, standard_errors(covariance)
    )
    return _with_confidence_interval(
        estimates_df.withColumn(
            "p_value", normal_two_sided_p_value(try_divide("coef", "se"))
        ),
        NORMAL_975,
    )


def classical_coefficients(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Return the coefficient table using Student's t. With no residual degrees of freedom, only ``coef`` is estimated."""
    std_errors = [None] * len(fit.terms)
    critical_value = 0.0
    if fit.residual_dof:
        std_errors = standard_errors(
            np.linalg.inv(fit.moments.gram) * fit.residual_variance
        )
        critical_value = t_quantile(spark, 0.975, fit.residual_dof)
    p_value = t_two_sided_p_value(try_divide("coef", "se"), lit(fit.residual_dof))
    return _with_confidence_interval(
        _build_estimates_table(spark, fit.terms, fit.coef, std_errors).withColumn(
            "p_value", p_value
        ),
        critical_value,
    )


def fit_statistics(spark: SparkSession, fits: Mapping[str, LinearFit]) -> DataFrame:
    """Return one row per ``model`` with its size, R-squared, overall F-test, log-likelihood, AIC and BIC."""
    rows = (
        (
            name,
            fit.n,
            len(fit.terms),
            fit.r_squared,
            fit.adjusted_r_squared,
            fit.f_stat,
            fit.log_likelihood,
        )
        for name, fit in fits.items()
    )
    metrics_schema = (
        "r_squared double, adj_r_squared double, f_stat double, log_likelihood double"
    )
    return create_small_dataframe(
        spark, rows, f"model string, n bigint, n_terms int, {metrics_schema}"
    ).withColumns(
        {
            "p_value": f_p_value(
                col("f_stat"), expr("n_terms - 1"), expr("n - n_terms")
            ),
            "aic": expr("2 * n_terms - 2 * log_likelihood"),
            "bic": expr("ln(n) * n_terms - 2 * log_likelihood"),
        }
    )


def type_two_anova(
    spark: SparkSession, fit: LinearFit, effects: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Return ``sum_sq``, ``df``, ``f_stat``, ``p_value`` and ``partial_eta_sq`` for each ``effect``.

    Each effect is adjusted for all effects that don't contain it, and ``df`` is the resulting increase in rank.
    """
    terms, rows = fit.all_moments.terms, []
    for effect in effects:
        reduced_indices = [
            i for i, term in enumerate(terms) if not set(effect) <= set(term.effect)
        ]
        effect_indices = [i for i, term in enumerate(terms) if term.effect == effect]
        nested_moments = fit.all_moments.independent(reduced_indices + effect_indices)
        # In an orthogonal basis, each term's squared coordinate is its sequential sum of squares.
        coords = np.linalg.solve(
            np.linalg.cholesky(nested_moments.gram), nested_moments.outcome
        )
        effect_coords = coords[[term.effect == effect for term in nested_moments.terms]]
        rows.append(
            (
                ":".join(effect),
                float(effect_coords @ effect_coords) if effect_coords.size else None,
                effect_coords.size,
            )
        )

    anova_df = create_small_dataframe(
        spark, rows, "effect string, sum_sq double, df int"
    )
    f_stat = try_divide(
        try_divide("sum_sq", "df"), lit(fit.residual_variance).cast("double")
    )
    return anova_df.withColumn("f_stat", f_stat).withColumns(
        {
            "p_value": f_p_value(col("f_stat"), col("df"), lit(fit.residual_dof)),
            "partial_eta_sq": try_divide("sum_sq", col("sum_sq") + fit.residual_ss),
        }
    )


def wald_tests(
    spark: SparkSession, terms: Sequence[Term], coef: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Return ``df``, ``wald_stat``, ``p_value`` and ``sig`` per ``effect``, testing that its coefficients are all zero.

    An effect with a singular covariance block cannot be tested, so its results are null.
    """
    std_errors, rows = standard_errors(covariance), []
    for effect in dict.fromkeys(term.effect for term in terms if term.effect):
        indices = [i for i, term in enumerate(terms) if term.effect == effect]
        effect_cov = covariance[np.ix_(indices, indices)]
        is_testable = all(std_errors[i] for i in indices) and len(
            independent_columns(effect_cov)
        ) == len(indices)
        statistic = (
            float(coef[indices] @ np.linalg.solve(effect_cov, coef[indices]))
            if is_testable
            else None
        )
        rows.append((":".join(effect), len(indices), statistic))

    wald_df = create_small_dataframe(
        spark, rows, "effect string, df int, wald_stat double"
    )
    results_df = wald_df.withColumn(
        "p_value", chi_square_p_value(col("wald_stat"), col("df"))
    )
    return results_df.withColumn("sig", significance_star(col("p_value")))
