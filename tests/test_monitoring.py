"""Check the screening model metrics against row-level reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyloom.plans.monitoring import screening
from tests import brute_force as brute
from tests.support import to_pandas

MODEL_COLUMN = "model_name"


@pytest.fixture(scope="module")
def log(tiny) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{tiny}/screening_log.parquet").drop_duplicates(
        "prediction_id"
    )
    valid_pdf = pdf.query("y_true in (0, 1) and 0 <= score <= 1").fillna(
        {"sex": "missing", "age_group": "missing"}
    )
    return valid_pdf.assign(sex_age=valid_pdf.sex + "|" + valid_pdf.age_group)


def _compute_metrics(pdf: pd.DataFrame, threshold: float = 0.5, label: int = 1) -> dict:
    rates = brute.fairness_rates(
        pdf.y_true == label, (pdf.score >= threshold) == label
    ).fillna(0)
    return {
        **rates,
        "f1": 2
        * rates.precision
        * rates.recall
        / (rates.precision + rates.recall or 1),
    }


def _group_by_population(log: pd.DataFrame):
    known_sex_pdf = log[log.sex.isin(["male", "female"])]
    combined_pdf = pd.concat(
        [
            log.assign(population="all"),
            known_sex_pdf.assign(population=known_sex_pdf.sex),
        ]
    )
    return combined_pdf.groupby([MODEL_COLUMN, "population"])


def _assert_rows_close(result_df, expected: list[dict], keys: list[str]) -> None:
    actual = to_pandas(result_df)
    brute.assert_close(
        actual, pd.DataFrame(expected)[actual.columns], [MODEL_COLUMN, *keys]
    )


def _with_gaps(
    rows: list[dict], group_cols: list[str], value_col: str, gap_col: str
) -> list[dict]:
    pdf = pd.DataFrame(rows)
    return pdf.assign(
        **{
            gap_col: pdf.groupby([MODEL_COLUMN, *group_cols])[value_col].transform(
                np.ptp
            )
        }
    ).to_dict("records")


def test_classification_summary(spark, tiny, log):
    expected = []
    for model, pdf in log.groupby(MODEL_COLUMN):
        class_metrics = pd.DataFrame(
            [_compute_metrics(pdf, label=label) for label in (0, 1)]
        )
        support = np.bincount(pdf.y_true.astype(int))
        for entry, weights in {
            "0": [1, 0],
            "1": [0, 1],
            "macro": [1, 1],
            "weighted": support,
        }.items():
            n = np.sign(weights) @ support
            n_correct = round(np.sign(weights) @ (support * class_metrics.recall))
            counts = {"support": n, "n_correct": n_correct, "n_wrong": n - n_correct}
            expected.append(
                {
                    MODEL_COLUMN: model,
                    "entry": entry,
                    **counts,
                    **class_metrics.apply(np.average, weights=weights),
                }
            )
    _assert_rows_close(
        screening.classification_summary(spark, tiny), expected, ["entry"]
    )


def test_prediction_quality(any_spark, tiny, log):
    expected = []
    for (model, population), pdf in _group_by_population(log):
        labels, scores = pdf.y_true.to_numpy(), pdf.score.to_numpy()
        metrics = {
            "auc": (1 + np.sign(scores[labels == 1, None] - scores[labels == 0]).mean())
            / 2,
            "average_precision": np.mean(
                [labels[scores >= score].mean() for score in scores[labels == 1]]
            ),
            "brier": ((scores - labels) ** 2).mean(),
        }
        expected.append(
            {
                MODEL_COLUMN: model,
                "population": population,
                "n": len(pdf),
                "n_positive": labels.sum(),
                **metrics,
            }
        )
    _assert_rows_close(
        screening.prediction_quality(any_spark, tiny), expected, ["population"]
    )


def test_roc_pr_curve_points(any_spark, tiny, log):
    expected = []
    for model, pdf in log.groupby(MODEL_COLUMN):
        positives, negatives = (
            pdf.score[pdf.y_true == label].to_numpy() for label in (1, 0)
        )
        for threshold in pdf.score.unique():
            tp = (positives >= threshold).sum()
            fp = (negatives >= threshold).sum()
            metrics = {
                "tp": tp,
                "fp": fp,
                "tpr": tp / len(positives),
                "fpr": fp / len(negatives),
                "precision": tp / (tp + fp),
            }
            expected.append({MODEL_COLUMN: model, "threshold": threshold, **metrics})
    _assert_rows_close(
        screening.roc_pr_curve_points(any_spark, tiny), expected, ["threshold"]
    )


def test_threshold_sweep(spark, tiny, log):
    expected = [
        {
            MODEL_COLUMN: model,
            "threshold": threshold,
            "positives_flagged": (pdf.score >= threshold).sum(),
            **_compute_metrics(pdf, threshold),
        }
        for model, pdf in log.groupby(MODEL_COLUMN)
        for threshold in np.arange(5, 81, 5) / 100
    ]
    _assert_rows_close(screening.threshold_sweep(spark, tiny), expected, ["threshold"])


def test_subgroup_recall(spark, tiny, log):
    expected = [
        {
            MODEL_COLUMN: model,
            "threshold": threshold,
            "attribute": attribute,
            "subgroup": group,
            "n_cases": len(pdf),
            **_compute_metrics(pdf, threshold),
        }
        for threshold in (0.3, 0.5)
        for attribute in ("sex", "age_group")
        for (model, group), pdf in log.query("y_true == 1").groupby(
            [MODEL_COLUMN, attribute]
        )
    ]
    expected = _with_gaps(expected, ["threshold", "attribute"], "recall", "recall_gap")
    _assert_rows_close(
        screening.subgroup_recall(spark, tiny),
        expected,
        ["threshold", "attribute", "subgroup"],
    )


def test_fairness_audit(spark, tiny, log):
    expected = [
        {
            MODEL_COLUMN: model,
            "attribute": attribute,
            "subgroup": group,
            "metric": metric,
            "n": len(pdf),
            "metric_value": value,
        }
        for attribute in ("sex", "age_group", "sex_age")
        for (model, group), pdf in log.groupby([MODEL_COLUMN, attribute])
        for metric, value in brute.fairness_rates(pdf.y_true, pdf.score >= 0.5)
        .fillna(0)
        .items()
    ]
    expected = _with_gaps(expected, ["attribute", "metric"], "metric_value", "gap")
    _assert_rows_close(
        screening.fairness_audit(spark, tiny),
        expected,
        ["attribute", "subgroup", "metric"],
    )


def test_calibration_table(any_spark, tiny, log):
    expected = []
    for (model, population), pdf in _group_by_population(log):
        n_bins = 10 if population == "all" else 6
        scores = np.sort(pdf.score)
        # No interpolation needed: a score exceeds a cut point iff it exceeds the largest score at or below that point.
        cut_points = scores[(len(scores) - 1) * np.arange(1, n_bins) // n_bins]
        for bin_no, bin_pdf in pdf.groupby(1 + np.searchsorted(cut_points, pdf.score)):
            metrics = {
                "n": len(bin_pdf),
                "mean_score": bin_pdf.score.mean(),
                "observed_rate": bin_pdf.y_true.mean(),
            }
            expected.append(
                {
                    MODEL_COLUMN: model,
                    "population": population,
                    "bin_no": bin_no,
                    **metrics,
                }
            )
    _assert_rows_close(
        screening.calibration_table(any_spark, tiny), expected, ["population", "bin_no"]
    )
