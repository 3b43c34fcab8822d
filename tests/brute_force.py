"""NumPy reference implementations of the statistics, computed on row-level data to validate the library."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache

import numpy as np
import pandas as pd


@cache
def _quadrature() -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(60)


def _integrate(log_density, lower: float, upper: float) -> float:
    """Integrate by composite Gauss-Legendre quadrature, refined near both endpoints where the density may be steep."""
    nodes, weights = _quadrature()
    steps = np.geomspace(1e-13, 0.5, 120)
    edges = lower + (upper - lower) * np.concatenate(
        [[0], steps, 1 - steps[-2::-1], [1]]
    )
    half_widths = np.diff(edges)[:, None] / 2
    midpoints = (edges[1:] + edges[:-1])[:, None] / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        return float(
            np.nansum(
                half_widths
                * weights
                * np.exp(log_density(midpoints + half_widths * nodes))
            )
        )


def flush_to_zero(p: float) -> float:
    return 0.0 if p < 1e-300 else p


def two_sided_normal_p_value(z: float) -> float:
    return flush_to_zero(math.erfc(abs(z) / math.sqrt(2)))


def chi_square_sf(x: float, dof: int) -> float:
    """Compute the chi-square survival function by recurrence from one or two degrees of freedom."""
    tail = math.erfc(math.sqrt(x / 2)) if dof % 2 else math.exp(-x / 2)
    for k in range(2 - dof % 2, dof, 2):
        tail += (
            math.exp(k / 2 * math.log(x / 2) - x / 2 - math.lgamma(k / 2 + 1))
            if x
            else 0.0
        )
    return flush_to_zero(tail)


def f_sf(f: float, dof: int, residual_dof: int) -> float:
    """Compute the F survival function from the beta integral. A trigonometric substitution removes singularities."""
    log_beta = (
        math.lgamma(dof / 2)
        + math.lgamma(residual_dof / 2)
        - math.lgamma((dof + residual_dof) / 2)
    )

    def log_density(angle):
        return (
            (residual_dof - 1) * np.log(np.sin(angle))
            + (dof - 1) * np.log(np.cos(angle))
            + math.log(2)
            - log_beta
        )

    return flush_to_zero(
        _integrate(
            log_density, 0.0, math.atan2(math.sqrt(residual_dof), math.sqrt(dof * f))
        )
    )


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def fairness_rates(labels: pd.Series, predictions: pd.Series) -> pd.Series:
    """Compute the fairness audit metrics, with NaN for any rate whose denominator is zero."""
    metrics = {
        "accuracy": (labels == predictions).mean(),
        "precision": labels[predictions == 1].mean(),
        "recall": predictions[labels == 1].mean(),
        "selection_rate": predictions.mean(),
        "false_positive_rate": predictions[labels == 0].mean(),
    }
    return pd.Series(metrics)


def dummy_encode(df: pd.DataFrame, column: str, levels=None) -> dict[str, pd.Series]:
    """Dummy-encode a column, dropping the first level. Levels default to the observed values in code point order."""
    levels = sorted(df[column].unique()) if levels is None else levels
    return {
        f"{column}={level}": (df[column] == level).astype(float) for level in levels[1:]
    }


def interaction_terms(left: Mapping, right: Mapping) -> dict[str, pd.Series]:
    return {f"{a}:{b}": left[a] * right[b] for a in left for b in right}


def design_matrix(df: pd.DataFrame, *blocks: Mapping) -> pd.DataFrame:
    """Build a design matrix from an intercept and the blocks' columns, skipping linearly dependent columns."""
    design = pd.DataFrame({"Intercept": np.ones(len(df))}, index=df.index)
    for name, column in (
        (name, column) for block in blocks for name, column in block.items()
    ):
        if np.linalg.matrix_rank(np.column_stack([design, column])) > design.shape[1]:
            design[name] = column
    return design


def fit_ols(x: pd.DataFrame, y: pd.Series) -> dict:
    pseudoinverse = np.linalg.pinv(x.to_numpy())
    coef = pseudoinverse @ y.to_numpy()
    residuals = y.to_numpy() - x.to_numpy() @ coef
    leverage = np.einsum("ij,ji->i", x.to_numpy(), pseudoinverse)
    hc3_residuals = np.where(
        leverage < 1 - 1e-9, residuals / np.maximum(1 - leverage, 1e-9), 0.0
    )
    return {
        "coef": coef,
        "rss": residuals @ residuals,
        "inverse": pseudoinverse @ pseudoinverse.T,
        "hc3": (pseudoinverse * hc3_residuals**2) @ pseudoinverse.T,
    }


def coefficient_table(terms, coef: np.ndarray, covariance: np.ndarray) -> pd.DataFrame:
    se = np.sqrt(np.diag(covariance))
    return pd.DataFrame(
        {
            "term": list(terms),
            "coef": coef,
            "se": se,
            "p_value": [two_sided_normal_p_value(z) for z in coef / se],
            "ci_low": coef - 1.959963985 * se,
            "ci_high": coef + 1.959963985 * se,
        }
    )


def fit_ridge_logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit an L2-penalised logistic regression with damped Newton steps until the gradient is near zero."""
    coef = np.zeros(x.shape[1])
    for _ in range(400):
        p = np.exp(-np.logaddexp(0, -x @ coef))
        gradient = x.T @ (weights * (p - y)) + coef
        if np.abs(gradient).max() < 1e-10:
            return coef
        coef -= 0.5 * np.linalg.solve(
            (x.T * (weights * p * (1 - p))) @ x + np.eye(len(coef)), gradient
        )
    raise AssertionError("no convergence")


def assert_close(
    actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-7
) -> None:
    """Assert that the expected columns match after sorting by ``keys``. p-values use relative tolerance only."""
    actual, expected = (
        df.sort_values(keys).reset_index(drop=True) for df in (actual, expected)
    )
    assert len(actual) == len(expected)
    for column in expected:
        if expected[column].dtype.kind == "f":
            tolerance = (
                {"rtol": 100 * rtol, "atol": 0}
                if column == "p_value"
                else {"rtol": rtol, "atol": 1e-9}
            )
            np.testing.assert_allclose(
                actual[column].astype(float),
                expected[column],
                err_msg=column,
                **tolerance,
            )
        else:
            assert actual[column].tolist() == expected[column].tolist(), column
