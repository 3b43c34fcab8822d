"""Evaluate screening tools by comparing logged predictions with the outcomes observed later.

Every job deduplicates the logged predictions and includes only those with a known outcome and a
score in [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import evaluation
from tallyloom.sources import raw
from tallyloom.sources.schemas import SCREENING_LOG

# NaN sorts above every number in Spark, so the upper bound also filters it out.
VALID_PREDICTION_SQL = "y_true IN (0, 1) AND score >= 0 AND score <= 1"

_MODEL_KEYS = ["model_name"]


def _load_score_counts(
    spark: SparkSession, source_dir: str, attributes: Sequence[str] = ()
) -> DataFrame:
    # Rows with the same prediction_id are duplicates, so distinct() on the selected columns leaves one per prediction.
    predictions = raw.scan(spark, source_dir, SCREENING_LOG).filter(
        VALID_PREDICTION_SQL
    )
    return evaluation.to_score_counts(
        predictions.select(
            "prediction_id", *_MODEL_KEYS, *attributes, "y_true", "score"
        ).distinct(),
        "y_true",
    )


def classification_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each model's confusion counts and per-class precision, recall and F1, with their averages."""
    return evaluation.class_report(_load_score_counts(spark, source_dir), _MODEL_KEYS)


def prediction_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, average precision and Brier score, overall and by sex."""
    population_counts = evaluation.expand_by_population(
        _load_score_counts(spark, source_dir, ["sex"]), _MODEL_KEYS
    )
    return evaluation.score_quality(population_counts, [*_MODEL_KEYS, "population"])


def roc_pr_curve_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return evaluation.curve_points(_load_score_counts(spark, source_dir), _MODEL_KEYS)


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and the number of predicted positives at thresholds from 0.05 to 0.80."""
    return evaluation.threshold_table(
        _load_score_counts(spark, source_dir), _MODEL_KEYS
    )


def subgroup_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's recall by sex and by age group at thresholds 0.5 and 0.3."""
    attributes = ["sex", "age_group"]
    return evaluation.recall_by_subgroup(
        _load_score_counts(spark, source_dir, attributes), _MODEL_KEYS, attributes
    )


def fairness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute five fairness metrics per model by sex, age and their intersection, with the gap between subgroups."""
    attributes = {
        "sex": ["sex"],
        "age_group": ["age_group"],
        "sex_age": ["sex", "age_group"],
    }
    score_counts = _load_score_counts(spark, source_dir, ["sex", "age_group"])
    return evaluation.fairness_metrics(score_counts, _MODEL_KEYS, attributes).drop(
        "n_cases"
    )


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare predicted and observed risk in quantile bins of each model's score, overall and by sex."""
    return evaluation.calibration_bins(
        _load_score_counts(spark, source_dir, ["sex"]), _MODEL_KEYS
    )
