"""Logistic regression with an L2 (ridge) penalty on every coefficient, including the intercept.

Spark ML leaves the intercept unpenalised, and its quasi-Newton solver needs hundreds of passes when the
classes are nearly separable, as they are for problem gambling. Newton's method on the aggregated cells
converges to machine precision in about a dozen passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sort_array, struct, transform

from tallyloom.errors import MissingSourceError, ModelError
from tallyloom.functions.arithmetic import sigmoid
from tallyloom.functions.quoting import literal
from tallyloom.models.cells import AggregatedCells
from tallyloom.models.design import INTERCEPT, FeatureEncoding, Term, design_matrix
from tallyloom.runtime import create_small_dataframe
from tallyloom.sources.store import TableStore

_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients and training feature means, with the intercept first."""

    encoding: FeatureEncoding
    coef: Sequence[float]
    means: Sequence[float]

    @property
    def terms(self) -> list[Term]:
        return [INTERCEPT, *self.encoding.terms]

    def log_odds(self) -> Column:
        return expr(
            " + ".join(
                f"{literal(coef)} * {term.sql}"
                for coef, term in zip(self.coef, self.terms)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        return df.withColumn("score", sigmoid(self.log_odds()))

    def contributions(self) -> Column:
        """Return an array of structs with each ``feature``, its ``feature_value`` and its log-odds ``contribution``.

        In a linear model the coefficient times the deviation from the mean is the exact Shapley value.
        """
        structs_sql = ", ".join(
            f"named_struct('feature', {literal(term.name)}, 'feature_value', {term.sql}, "
            f"'contribution', {literal(coef)} * ({term.sql} - {literal(mean)}))"
            for term, coef, mean in list(zip(self.terms, self.coef, self.means))[1:]
        )
        return expr(f"array({structs_sql})")

    def leading_contributions(self, top_n: int) -> Column:
        """Return the top (``feature_rank``, ``feature``, ``contribution``) structs by magnitude, breaking ties by name."""
        by_magnitude = sort_array(
            transform(
                self.contributions(),
                lambda x: struct(-F.abs(x.contribution), x.alias("entry")),
            )
        )
        return transform(
            F.slice(by_magnitude, 1, top_n),
            lambda x, i: struct(
                (i + 1).alias("feature_rank"),
                x.entry.feature.alias("feature"),
                x.entry.contribution.alias("contribution"),
            ),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = zip((term.name for term in self.terms), self.coef, self.means)
        return create_small_dataframe(
            spark, rows, "feature string, coef double, feature_mean double"
        )

    def save(self, store: TableStore, name: str) -> None:
        """Publish the coefficient table, tagged with the metadata that :meth:`load` needs."""
        store.publish(name, self.table(store.spark).coalesce(1), tags=asdict(self))

    @classmethod
    def load(cls, store: TableStore, name: str) -> LogisticModel:
        version = store.current(name)
        if version is None:
            raise MissingSourceError(name, store.location(name))
        return cls(
            FeatureEncoding(**version.tags["encoding"]),
            version.tags["coef"],
            version.tags["means"],
        )


def fit_logistic(
    cells: AggregatedCells,
    encoding: FeatureEncoding,
    *,
    balanced: bool = False,
    leave_out: tuple[str, object] | None = None,
) -> LogisticModel:
    """Fit a logistic model by minimising the total log loss plus half the sum of squared coefficients.

    The cells must have ``positives`` and ``negatives`` counts. ``balanced`` gives both classes the same total
    weight. ``leave_out`` is a (column, value) pair identifying the cells to hold out from training.
    """
    terms = [INTERCEPT, *encoding.terms]

    def build_training_arrays(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        if leave_out:
            batch = batch[batch[leave_out[0]] != leave_out[1]]
        return design_matrix(terms, batch), batch[["negatives", "positives"]].to_numpy(
            dtype=float
        )

    def compute_feature_sums(batch: pd.DataFrame) -> np.ndarray:
        x, counts = build_training_arrays(batch)
        return x.T @ counts

    feature_sums = cells.total(compute_feature_sums)
    n = max(feature_sums[0].sum(), 1.0)
    class_weights = (
        n / (2 * np.maximum(feature_sums[0], 1.0)) if balanced else np.ones(2)
    )

    def evaluate_objective(coef: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def compute_loss_and_derivatives(batch: pd.DataFrame) -> np.ndarray:
            x, counts = build_training_arrays(batch)
            negatives, positives = (counts * class_weights).T
            loss_if_negative = np.logaddexp(0, x @ coef)
            loss_if_positive = np.logaddexp(0, -(x @ coef))
            p = np.exp(-loss_if_positive)
            q = np.exp(-loss_if_negative)
            loss = negatives @ loss_if_negative + positives @ loss_if_positive
            batch_hessian = (x.T * ((negatives + positives) * p * q)) @ x
            return np.concatenate(
                [[loss], x.T @ (negatives * p - positives * q), batch_hessian.ravel()]
            )

        loss, gradient, hessian = np.split(
            cells.total(compute_loss_and_derivatives), [1, 1 + len(coef)]
        )
        return (
            loss[0] + coef @ coef / 2,
            gradient + coef,
            hessian.reshape(len(coef), -1) + np.eye(len(coef)),
        )

    coef = step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = evaluate_objective(coef - step)
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
            continue
        coef, best_loss, step = coef - step, loss, np.linalg.solve(hessian, gradient)
        if np.abs(step).max() <= _STEP_TOLERANCE * (1 + np.abs(coef).max()):
            return LogisticModel(
                encoding,
                (coef - step).tolist(),
                (feature_sums.sum(axis=1) / n).tolist(),
            )
    raise ModelError(f"the logistic fit did not converge in {_MAX_ITERATIONS} passes")
