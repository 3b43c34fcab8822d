"""Shared helpers for the classifier jobs: stratified hold-out splits, scoring and test set reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyloom.errors import ModelError
from tallyloom.operators import evaluation
from tallyloom.operators.sampling import StratifiedSplit, train_test_split
from tallyloom.runtime import checkpoint, materialise_to_parquet
from tallyloom.sources.store import TableStore


class Classifier(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1."""

    def save(self, store: TableStore, name: str) -> None:
        """Save the model for later scoring."""


def prediction() -> Column:
    return (
        (col("score") >= evaluation.DEFAULT_THRESHOLD).cast("int").alias("prediction")
    )


def require_both_labels(split: StratifiedSplit) -> StratifiedSplit:
    if not split.sizes:
        raise ModelError("there are no complete respondents to train on")
    if len(split.sizes) < 2:
        raise ModelError(
            f"only the label {next(iter(split.sizes))} occurs, so there is nothing to learn"
        )
    return split


def count_labels(respondents: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives``, grouped by ``group_keys``."""
    return evaluation.merge_score_counts(
        evaluation.to_score_counts(respondents, "label"), group_keys
    )


@dataclass(frozen=True)
class HoldOut:
    """A train/test split, stored as both respondent-level rows and aggregated cells."""

    respondents: DataFrame
    cells: DataFrame

    @classmethod
    def draw(
        cls,
        respondents: DataFrame,
        predictors: Sequence[str],
        test_fraction: Fraction,
        seed: int,
    ) -> HoldOut:
        """Hold out ``test_fraction`` of each class. The survey is read once; later passes read a narrow Parquet copy."""
        respondents = materialise_to_parquet(respondents)
        split = require_both_labels(
            train_test_split(
                respondents, "participant_id", "label", test_fraction, seed
            )
        )
        respondents = respondents.withColumn("split", split.part)
        return cls(
            respondents, checkpoint(count_labels(respondents, [*predictors, "split"]))
        )

    @property
    def training(self) -> DataFrame:
        return self.cells.filter("split = 'train'")

    def test_tallies(self, model: Classifier) -> DataFrame:
        """Score the aggregated test cells, which are sufficient for evaluation."""
        return checkpoint(model.score(self.cells.filter("split = 'test'")))

    def predictions(self, model: Classifier) -> DataFrame:
        """Return each respondent's ``label``, ``split``, ``score`` and ``prediction``."""
        return model.score(self.respondents).select(
            "participant_id", "label", "split", "score", prediction()
        )


def basic_reports(
    name: str, score_counts: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return report builders for AUC and average precision, confusion counts and per-class metrics."""
    rates = [evaluation.rate(rate) for rate in ("accuracy", "precision", "recall")]
    return {
        f"{name}_test_quality": lambda: evaluation.score_quality(score_counts, []),
        f"{name}_test_confusion": lambda: evaluation.confusion_counts(
            score_counts, []
        ).select("*", *rates),
        f"{name}_test_classes": lambda: evaluation.class_report(score_counts, []),
    }
