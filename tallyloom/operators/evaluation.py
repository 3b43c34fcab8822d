"""Evaluation metrics for binary classifiers: classification, ranking, calibration and fairness.

Every metric takes score counts (``tallies``): rows with a ``score`` and the number of ``positives`` and
``negatives`` with that score. This lets the same code evaluate both individual predictions and aggregated
model output. A score at or above the threshold is predicted positive. Scores are not binned or sampled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    try_divide,
)

from tallyloom.functions.arithmetic import ratio_or_zero
from tallyloom.functions.codebooks import MISSING, SEXES
from tallyloom.functions.codes import decode
from tallyloom.functions.quoting import literal, sql_literals
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.tables import to_long, with_gap

DEFAULT_THRESHOLD = 0.5
SCREENING_THRESHOLD = 0.3
SWEEP_THRESHOLDS = tuple(step / 100 for step in range(5, 81, 5))

SCORE_COUNT_COLUMNS = ("score", "positives", "negatives")

# Number of calibration bins per population, and the minimum sample size for a per-sex calibration table.
CALIBRATION_BINS = {"all": 10, "male": 6, "female": 6}
MIN_CALIBRATION_GROUP_SIZE = 10


def to_score_counts(df: DataFrame, label_col: str) -> DataFrame:
    """Convert individual predictions to score counts with one observation per row."""
    return df.withColumns(
        {"positives": col(label_col), "negatives": 1 - col(label_col)}
    )


def merge_score_counts(tallies: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum the positive and negative counts by key."""
    return tallies.groupBy(*keys).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def expand_by_population(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each row under ``population`` 'all', and again under its sex if that is male or female."""
    populations_sql = (
        f"IF(sex IN ({sql_literals(SEXES.values())}), array('all', sex), array('all'))"
    )
    return tallies.select(
        *keys, explode(expr(populations_sql)).alias("population"), *SCORE_COUNT_COLUMNS
    )


def _apply_thresholds(
    tallies: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Pre-aggregate the score counts, explode them by ``threshold`` and mark predicted positives as ``flagged``."""
    sorted_thresholds = sorted(thresholds)
    thresholds_met = expr(
        " + ".join(f"int(score >= {literal(t)})" for t in sorted_thresholds)
    ).alias("reached")
    return (
        merge_score_counts(tallies, [*keys, thresholds_met])
        .selectExpr(
            "*",
            f"posexplode(array({sql_literals(sorted_thresholds)})) AS (place, threshold)",
        )
        .withColumn("flagged", expr("reached > place"))
    )


def _aggregate_confusion_counts(
    thresholded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return thresholded_df.groupBy(*keys, "threshold").agg(
        expr("sum(IF(flagged, positives, 0)) AS tp"),
        expr("sum(IF(flagged, negatives, 0)) AS fp"),
        expr("sum(IF(flagged, 0, positives)) AS fn"),
        expr("sum(IF(flagged, 0, negatives)) AS tn"),
    )


def confusion_counts(
    tallies: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = (DEFAULT_THRESHOLD,),
) -> DataFrame:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` for each group and ``threshold``."""
    return _aggregate_confusion_counts(
        _apply_thresholds(tallies, keys, thresholds), keys
    )


def subgroup_confusion_counts(
    tallies: DataFrame,
    keys: Sequence[str],
    attributes: Mapping[str, Sequence[str]],
    thresholds: Sequence[float],
) -> DataFrame:
    """Return ``confusion_counts`` by ``attribute`` and ``subgroup`` (the attribute's column values joined with '|')."""
    subgroups = {
        name: concat_ws("|", *(coalesce(column, lit(MISSING)) for column in columns))
        for name, columns in attributes.items()
    }
    thresholded_df = _apply_thresholds(
        tallies, [*keys, *dict.fromkeys(chain(*attributes.values()))], thresholds
    )
    id_cols = [*keys, "threshold", "flagged", "positives", "negatives"]
    subgroup_cols = ("attribute", "subgroup")
    return _aggregate_confusion_counts(
        to_long(thresholded_df, subgroups, id_cols, subgroup_cols),
        [*keys, *subgroup_cols],
    )


# (numerator, denominator) SQL expressions over the confusion counts for each rate.
_RATES = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "selection_rate": ("tp + fp", "tp + fp + fn + tn"),
    "false_positive_rate": ("fp", "fp + tn"),
}
FAIRNESS_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "selection_rate",
    "false_positive_rate",
)


def rate(name: str, undefined_is_zero: bool = True) -> Column:
    """Compute the named rate from the ``confusion_counts`` columns. A zero denominator gives 0 or null."""
    return (ratio_or_zero if undefined_is_zero else try_divide)(
        *map(expr, _RATES[name])
    ).alias(name)


def class_report(
    tallies: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return precision, recall and F1 per ``entry``: classes '0' and '1' and their 'macro' and 'weighted' averages."""
    metrics = ("precision", "recall", "f1")
    # Treating class 0 as the positive class swaps tp with tn and fp with fn.
    per_class_df = (
        confusion_counts(tallies, keys, [threshold])
        .selectExpr(
            *keys,
            "stack(2, '0', tn, fn, fp, tp, '1', tp, fp, fn, tn) AS (class, tp, fp, fn, tn)",
        )
        .select(*keys, "class", "tp", "fn", *map(rate, metrics), rate("accuracy"))
    )
    weight_sql = "IF(entry = 'weighted', tp + fn, 1)"
    return (
        per_class_df.withColumn(
            "entry", expr("explode(array(class, 'macro', 'weighted'))")
        )
        .groupBy(*keys, "entry")
        .agg(
            expr("sum(tp + fn) AS support"),
            expr("sum(tp) AS n_correct"),
            expr("sum(fn) AS n_wrong"),
            *(
                expr(
                    f"sum({weight_sql} * `{metric}`) / sum({weight_sql}) AS `{metric}`"
                )
                for metric in metrics
            ),
            expr("max(accuracy) AS accuracy"),
        )
    )


def threshold_table(
    tallies: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Return ``positives_flagged``, ``precision``, ``recall`` and ``f1`` at each ``threshold``."""
    return confusion_counts(tallies, keys, thresholds).select(
        *keys,
        "threshold",
        expr("tp + fp AS positives_flagged"),
        *map(rate, ("precision", "recall", "f1")),
    )


def recall_by_subgroup(
    tallies: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    thresholds: Sequence[float] = (DEFAULT_THRESHOLD, SCREENING_THRESHOLD),
) -> DataFrame:
    """Return ``n_cases`` and ``recall`` for each subgroup with positives, and the ``recall_gap`` per attribute."""
    positives_df = tallies.filter("positives > 0")
    recall_df = subgroup_confusion_counts(
        positives_df, keys, {name: [name] for name in attributes}, thresholds
    ).select(
        *keys,
        "threshold",
        "attribute",
        "subgroup",
        expr("tp + fn AS n_cases"),
        rate("recall"),
    )
    return with_gap(
        recall_df, [*keys, "threshold", "attribute"], "recall", "recall_gap"
    )


def fairness_metrics(
    tallies: DataFrame,
    keys: Sequence[str],
    attributes: Mapping[str, Sequence[str]],
    threshold: float = DEFAULT_THRESHOLD,
    *,
    undefined_is_zero: bool = True,
) -> DataFrame:
    """Return each subgroup's fairness metrics as ``metric`` and ``metric_value``, with the ``gap`` per attribute."""
    subgroup_cols = [*keys, "attribute", "subgroup"]
    count_cols = ["n", "n_cases"]
    rates_df = subgroup_confusion_counts(tallies, keys, attributes, [threshold]).select(
        *subgroup_cols,
        expr("tp + fp + fn + tn AS n"),
        expr("tp + fn AS n_cases"),
        *(rate(name, undefined_is_zero) for name in FAIRNESS_METRICS),
    )
    long_df = to_long(
        rates_df,
        FAIRNESS_METRICS,
        [*subgroup_cols, *count_cols],
        ("metric", "metric_value"),
        keep_nulls=True,
    )
    gaps_df = with_gap(long_df, [*keys, "attribute", "metric"], "metric_value", "gap")
    return gaps_df.select(*subgroup_cols, "metric", *count_cols, "metric_value", "gap")


def _cumulative_counts_by_score(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_score_df = merge_score_counts(tallies, [*keys, "score"])
    measures = {"positives": col("positives"), "negatives": col("negatives")}
    return running_totals(
        per_score_df, keys, ["score"], measures, descending=True
    ).selectExpr(
        "*", "positives_before + positives AS tp", "negatives_before + negatives AS fp"
    )


def curve_points(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall curve points, using each distinct score as a ``threshold``."""
    return _cumulative_counts_by_score(tallies, keys).selectExpr(
        *keys,
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, positives_total) AS tpr",
        "try_divide(fp, negatives_total) AS fpr",
        "tp / (tp + fp) AS `precision`",
    )


def score_quality(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n``, ``n_positive``, exact ``auc``, ``average_precision`` and the ``brier`` score for each group."""
    concordant_pairs_sql = "sum(negatives * (positives_before + positives / 2))"
    squared_error_sql = "sum(positives * pow(1 - score, 2) + negatives * pow(score, 2))"
    return (
        _cumulative_counts_by_score(tallies, keys)
        .groupBy(*keys)
        .agg(
            expr("sum(positives + negatives) AS n"),
            expr("sum(positives) AS n_positive"),
            expr(
                f"try_divide({concordant_pairs_sql}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
            expr(
                "try_divide(sum(positives * (tp / (tp + fp))), sum(positives)) AS average_precision"
            ),
            expr(f"{squared_error_sql} / sum(positives + negatives) AS brier"),
        )
    )


def calibration_bins(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n``, ``mean_score`` and ``observed_rate`` per exact score quantile bin, overall and by sex."""
    group_cols = [*keys, "population"]
    per_score_df = merge_score_counts(
        expand_by_population(tallies, keys), [*group_cols, "score"]
    )
    ranked_df = running_totals(
        per_score_df, group_cols, ["score"], {"n": expr("positives + negatives")}
    )
    # Cut point j of k is at rank (n - 1) * j / k, and is below a score if that rank precedes the score's
    # first rank. Counting those j needs only integer arithmetic, so the cut points are never computed.
    cuts_below_sql = "IF(n_before = 0, 0, (n_before * bins - 1) DIV (n_total - 1))"
    return (
        ranked_df.filter(
            f"population = 'all' OR n_total >= {MIN_CALIBRATION_GROUP_SIZE}"
        )
        .withColumn("bins", decode("population", CALIBRATION_BINS))
        .groupBy(*group_cols, expr(f"int(1 + {cuts_below_sql}) AS bin_no"))
        .agg(
            expr("sum(positives + negatives) AS n"),
            expr(
                "sum((positives + negatives) * score) / sum(positives + negatives) AS mean_score"
            ),
            expr("sum(positives) / sum(positives + negatives) AS observed_rate"),
        )
    )
