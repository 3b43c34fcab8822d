"""Training and what-if scoring for the dashboard's logistic model of problem gambling.

The features are the PGSI and GHQ-12 scores, sex and age group. The label is a threshold on the PGSI
score, so target leakage makes the model nearly perfect. It is intended for explanation and simulation;
its accuracy is not evidence of predictive performance.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, expr, when

from tallyloom.functions.arithmetic import sigmoid
from tallyloom.functions.codebooks import GHQ12_MAX, PGSI_MAX, SEXES
from tallyloom.functions.codes import decode
from tallyloom.layers import load
from tallyloom.models.cells import AggregatedCells
from tallyloom.models.design import FeatureEncoding
from tallyloom.models.logistic import LogisticModel, fit_logistic
from tallyloom.operators import evaluation
from tallyloom.operators.sampling import DEFAULT_SEED, stratified_folds
from tallyloom.plans.prediction.any_risk import FOLDS, TEST_SHARE
from tallyloom.plans.prediction.holdout import (
    HoldOut,
    basic_reports,
    count_labels,
    require_both_labels,
)
from tallyloom.runtime import run_concurrently, create_small_dataframe
from tallyloom.sources.store import TableStore

log = logging.getLogger(__name__)

UNKNOWN = "Unknown"
SCORES = ("pgsi_score", "ghq12_score")
FACTORS = ("sex", "age_group")
PREDICTORS = (*SCORES, *FACTORS)

# A test AUC at or above this threshold indicates target leakage.
LEAKAGE_AUC = 0.99


def load_complete_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load ``participant_id``, ``label`` and the predictors for respondents who have both scores."""
    respondents = (
        load.health(spark, source_dir)
        .dropna(subset=list(SCORES))
        .fillna(UNKNOWN, list(FACTORS))
    )
    return respondents.select(
        "participant_id", col("problem_gambling").alias("label"), *PREDICTORS
    )


def _build_encoding(cells: AggregatedCells) -> FeatureEncoding:
    return FeatureEncoding(cells.levels(FACTORS), SCORES)


@dataclass(frozen=True)
class ProblemGamblingModel:
    """The model fitted on all complete respondents, with those respondents as rows and as cells.

    If only one label occurs there is nothing to explain, and both are empty.
    """

    model: LogisticModel
    respondents: DataFrame
    cells: DataFrame
    is_fitted: bool

    @classmethod
    def fit(cls, spark: SparkSession, source_dir: str) -> ProblemGamblingModel:
        respondents = load_complete_respondents(spark, source_dir)
        cells = AggregatedCells(count_labels(respondents, PREDICTORS))
        is_fitted = bool(
            cells.total(
                lambda batch: batch[["negatives", "positives"]].to_numpy().sum(axis=0)
            ).all()
        )
        if not is_fitted:
            log.warning(
                "problem gambling cannot be modelled, since fewer than two labels occur"
            )
            respondents = respondents.limit(0)
            cells = AggregatedCells(cells.frame.limit(0))
        cell_counts = cells.frame.selectExpr(*PREDICTORS, "positives + negatives AS n")
        return cls(
            fit_logistic(cells, _build_encoding(cells)),
            respondents,
            cell_counts,
            is_fitted,
        )


def _train_classifier(
    spark: SparkSession, source_dir: str, seed: int
) -> tuple[HoldOut, LogisticModel]:
    holdout = HoldOut.draw(
        load_complete_respondents(spark, source_dir), PREDICTORS, TEST_SHARE, seed
    )
    cells = AggregatedCells(holdout.cells)
    return holdout, fit_logistic(
        cells, _build_encoding(cells), leave_out=("split", "test")
    )


def problem_gambling_classifier(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the classifier on 70% of the respondents, evaluate on the rest, score all rows and warn of target leakage.

    The model is saved as ``problem_classifier`` and can be loaded with :meth:`LogisticModel.load`.
    """
    store = TableStore(spark, output_dir)
    holdout, model = _train_classifier(spark, source_dir, seed)
    reports = basic_reports("problem_classifier", holdout.test_tallies(model))
    run_concurrently(
        spark,
        [
            partial(store.publish_reports, reports),
            partial(model.save, store, "problem_classifier"),
        ],
    )
    auc = store.read("problem_classifier_test_quality").first().auc
    if auc is not None and auc >= LEAKAGE_AUC:
        log.warning(
            "test AUC is %.4f, which points to leakage: the label is a threshold of pgsi_score",
            auc,
        )
    return holdout.predictions(model)


def problem_model_fairness(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute five fairness metrics on the test set by sex and by age group, with the gap between subgroups.

    ``n_cases`` counts a group's problem gamblers. Cases are rare, so a metric may be undefined, such as
    recall for a group with no cases. Undefined metrics are null and excluded from the gap.
    """
    holdout, model = _train_classifier(spark, source_dir, seed)
    attributes = {factor: [factor] for factor in FACTORS}
    return evaluation.fairness_metrics(
        holdout.test_tallies(model), [], attributes, undefined_is_zero=False
    )


def problem_model_cross_validation(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Check the classifier's stability with stratified five-fold cross-validation.

    All five fits reuse a single aggregation by predictors and fold.
    """
    respondents = load_complete_respondents(spark, source_dir)
    folds = range(1, FOLDS + 1)
    split = require_both_labels(
        stratified_folds(respondents, "participant_id", "label", FOLDS, seed)
    )
    cells = AggregatedCells(
        count_labels(respondents.withColumn("fold", split.part), [*PREDICTORS, "fold"])
    )
    encoding = _build_encoding(cells)
    models = run_concurrently(
        spark,
        (
            partial(fit_logistic, cells, encoding, leave_out=("fold", fold))
            for fold in folds
        ),
    )

    log_odds = coalesce(
        *(
            when(col("fold") == fold, model.log_odds())
            for fold, model in zip(folds, models)
        )
    )
    metrics = evaluation.score_quality(
        cells.frame.withColumn("score", sigmoid(log_odds)), ["fold"]
    ).selectExpr(
        "fold",
        "n AS n_test",
        "n_positive AS n_test_positive",
        "auc",
        "IF(auc IS NULL, NULL, average_precision) AS average_precision",
    )
    totals = ((fold, sum(split.sizes.values()), split.sizes[1]) for fold in folds)
    all_folds_window = Window.partitionBy("n_rows")
    return (
        create_small_dataframe(
            spark, totals, "fold int, n_rows bigint, n_positive bigint"
        )
        .join(metrics, "fold", "left")
        .fillna(0, ["n_test", "n_test_positive"])
        .withColumns(
            {
                f"mean_{name}": avg(name).over(all_folds_window)
                for name in ("auc", "average_precision")
            }
        )
    )


def problem_model_coefficients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the model on all complete respondents and list its coefficients with the features' means.

    The model is kept as ``problem_model``, for :meth:`LogisticModel.load`.
    """
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    if not fitted.is_fitted:
        return fitted.model.table(spark).limit(0)
    fitted.model.save(TableStore(spark, output_dir), "problem_model")
    return fitted.model.table(spark)


def scenario_grid_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the simulator's lookup table by scoring every combination of sex, age group and the two integer scores."""
    model = ProblemGamblingModel.fit(spark, source_dir).model
    known_levels = {
        factor: [level for level in levels if level != UNKNOWN]
        for factor, levels in model.encoding.levels.items()
    }
    profiles = (
        FeatureEncoding(known_levels).grid(spark.range(1, numPartitions=1)).drop("id")
    )
    for score_col, max_score in zip(SCORES, (PGSI_MAX, GHQ12_MAX)):
        profiles = profiles.withColumn(
            score_col, expr(f"explode(sequence(0, {max_score}))")
        )
    scored = profiles.withColumn("log_odds", model.log_odds())
    return scored.withColumn("probability_pct", 100 * sigmoid("log_odds"))


def sex_flip_contrast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each respondent's predicted risk with a counterfactual in which only their recorded sex is flipped."""
    fitted = ProblemGamblingModel.fit(spark, source_dir)
    flipped_sex = decode("sex", dict(zip(SEXES.values(), reversed(SEXES.values()))))
    return (
        fitted.respondents.filter(col("sex") != UNKNOWN)
        .withColumns(
            {
                "log_odds": fitted.model.log_odds(),
                "recorded_sex": col("sex"),
                "sex": flipped_sex,
            }
        )
        .withColumn("flipped_log_odds", fitted.model.log_odds())
        .select(
            "participant_id",
            col("recorded_sex").alias("sex"),
            "log_odds",
            "flipped_log_odds",
            (100 * sigmoid("log_odds")).alias("probability_pct"),
            (100 * sigmoid("flipped_log_odds")).alias("flipped_probability_pct"),
        )
    )
