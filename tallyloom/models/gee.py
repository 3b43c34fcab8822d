"""Gaussian generalised estimating equations (GEE) with an exchangeable within-cluster correlation.

Up to scale, the inverse of an exchangeable correlation matrix is the identity minus a multiple of the
all-ones matrix, and that multiple varies only with cluster size. The iterations therefore need only the
cross products of each cluster's column sums, aggregated by cluster size. Spark computes these once, then
makes one more pass for the sandwich standard errors.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.quoting import identifier, literal
from tallyloom.models.design import Term
from tallyloom.models.least_squares import fit_least_squares, outcome_cells
from tallyloom.runtime import collect_small

_MAX_CLUSTER_SIZES = 100_000


@dataclass(frozen=True)
class GeeFit:
    terms: Sequence[Term]
    coef: np.ndarray
    covariance: np.ndarray
    alpha: float
    n_rows: int
    n_clusters: int
    iterations: int
    converged: bool


def _cross_products(columns: Sequence[str]) -> Column:
    """Build an aggregate expression for the upper triangle of the columns' Gram matrix."""
    sum_exprs = (
        f"sum({columns[i]} * {columns[j]})"
        for i, j in zip(*np.triu_indices(len(columns)))
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def _symmetric_from_triangle(triangle: Sequence[float]) -> np.ndarray:
    size = math.isqrt(2 * len(triangle))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = triangle
    return matrix + np.triu(matrix, 1).T


def _cluster_sums(
    df: DataFrame, cluster_column: str, exprs: dict[str, str]
) -> DataFrame:
    sum_exprs = (F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items())
    return df.groupBy(cluster_column).agg(F.expr("count(*) AS members"), *sum_exprs)


def _score_products(
    df: DataFrame,
    cluster_column: str,
    outcome_column: str,
    terms: Sequence[Term],
    coef: np.ndarray,
    alpha: float,
) -> np.ndarray:
    """Compute the sandwich estimator's meat matrix: the sum of outer products of the per-cluster score vectors."""
    fitted_sql = " + ".join(
        f"{literal(float(value))} * {term.sql}" for value, term in zip(coef, terms)
    )
    exprs = {"e": "_residual"}
    for i, term in enumerate(terms):
        exprs |= {f"x{i}": term.sql, f"xe{i}": f"{term.sql} * _residual"}
    sums_df = _cluster_sums(
        df.withColumn(
            "_residual", F.expr(f"{identifier(outcome_column)} - ({fitted_sql})")
        ),
        cluster_column,
        exprs,
    )
    shrinkage_sql = f"{literal(alpha)} / (1 + (members - 1) * {literal(alpha)})"
    scores_df = sums_df.selectExpr(
        *(f"xe{i} - {shrinkage_sql} * x{i} * e AS u{i}" for i in range(len(terms)))
    )
    return _symmetric_from_triangle(
        scores_df.agg(_cross_products(scores_df.columns)).first()[0]
    )


def fit_gee(
    df: DataFrame,
    cluster_column: str,
    outcome_column: str,
    terms: Sequence[Term],
    *,
    tolerance: float = 1e-12,
    max_iterations: int = 500,
    centred: Collection[Term] = (),
) -> GeeFit:
    """Fit a Gaussian GEE, initialised from ordinary least squares. The first term must be the intercept.

    Terms that are linearly dependent on earlier ones are dropped. The covariance is the cluster-robust sandwich
    estimator without a small-sample correction. The correlation defaults to 0 if it cannot be estimated. ``df``
    is scanned three times, so it should be a stored or materialised table. The intercept is reported at the
    means of the ``centred`` terms, which requires no additional scan.
    """
    predictors = list(dict.fromkeys(column for term in terms for column in term.effect))
    ols_fit = fit_least_squares(outcome_cells(df, predictors, outcome_column), terms)
    terms, gram, n_terms = ols_fit.terms, ols_fit.moments.gram, len(ols_fit.terms)
    if not terms:
        return GeeFit(terms, ols_fit.coef, gram, 0.0, 0, 0, 0, True)

    exprs = {
        f"s{i}": expr
        for i, expr in enumerate(
            [*(term.sql for term in terms), identifier(outcome_column)]
        )
    }
    by_size_df = (
        _cluster_sums(df, cluster_column, exprs)
        .groupBy("members")
        .agg(F.count("*"), _cross_products(list(exprs)))
    )
    cluster_sizes, cluster_counts, triangles = zip(
        *sorted(collect_small(by_size_df, _MAX_CLUSTER_SIZES, "cluster sizes"))
    )
    cross_products = np.array(
        [_symmetric_from_triangle(triangle) for triangle in triangles]
    )
    n_pairs = sum(
        count * size * (size - 1) // 2
        for size, count in zip(cluster_sizes, cluster_counts)
    )

    def estimate_correlation(coef: np.ndarray) -> float:
        coef_delta = coef - ols_fit.coef
        contrast = np.append(-coef, 1.0)
        residual_ss = ols_fit.residual_ss + coef_delta @ gram @ coef_delta
        if not (ols_fit.residual_ss and ols_fit.residual_dof and n_pairs != n_terms):
            return 0.0
        pair_products = (
            contrast @ cross_products.sum(axis=0) @ contrast - residual_ss
        ) / 2
        return float(
            pair_products / (residual_ss / ols_fit.residual_dof * (n_pairs - n_terms))
        )

    coef, iterations, converged = ols_fit.coef, 0, False
    while not converged and iterations < max_iterations:
        alpha = estimate_correlation(coef)
        correction = np.tensordot(
            alpha / (1 + (np.array(cluster_sizes) - 1) * alpha), cross_products, axes=1
        )
        information = gram - correction[:n_terms, :n_terms]
        prev_coef, coef = coef, np.linalg.solve(
            information, ols_fit.moments.outcome - correction[:n_terms, n_terms]
        )
        converged = bool(
            np.abs(coef - prev_coef).max() <= tolerance * (1 + np.abs(coef).max())
        )
        iterations += 1

    bread = np.linalg.inv(information)
    covariance = (
        bread
        @ _score_products(df, cluster_column, outcome_column, terms, coef, alpha)
        @ bread
    )
    centring = np.eye(n_terms)
    centring[0] += gram[0] / ols_fit.n * [term in centred for term in terms]
    coef, covariance = centring @ coef, centring @ covariance @ centring.T
    return GeeFit(
        terms,
        coef,
        covariance,
        alpha,
        ols_fit.n,
        sum(cluster_counts),
        iterations,
        converged,
    )
