"""Train, evaluate and explain the main risk model: gradient-boosted trees that include social class.

The four jobs share one model. Given the same ``output_dir``, the first job trains and saves it, and the
others reuse it as long as the respondents, seed and learner config are unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from tallyloom.models.design import FeatureEncoding, collect_factor_levels
from tallyloom.models.shapley import shapley_interactions, shapley_values
from tallyloom.models.trees import GradientBoostingConfig, ProfileScores
from tallyloom.operators import evaluation
from tallyloom.operators.joins import broadcast_join
from tallyloom.operators.sampling import DEFAULT_SEED
from tallyloom.operators.tables import to_long, with_rank
from tallyloom.plans.prediction.any_risk import (
    SMALL_TEST_SHARE,
    WITH_SOCIAL_CLASS,
    load_risk_respondents,
    train_trees,
)
from tallyloom.plans.prediction.holdout import HoldOut, basic_reports
from tallyloom.runtime import content_hash, checkpoint, run_concurrently
from tallyloom.sources.store import TableStore

log = logging.getLogger(__name__)

STUDY_BOOSTING = GradientBoostingConfig(trees=300, depth=5, step=0.05)
STUDY_MODEL = "risk_study_model"

_SHORT_NAMES = dict(zip(WITH_SOCIAL_CLASS, ("sex", "age", "income", "class")))
_VALUE_NAMES = {
    predictor: f"phi_{short_name}" for predictor, short_name in _SHORT_NAMES.items()
}
_PAIR_NAMES = {
    pair: "_".join(map(_SHORT_NAMES.get, pair))
    for pair in combinations(WITH_SOCIAL_CLASS, 2)
}


@dataclass(frozen=True)
class _Study:
    holdout: HoldOut
    model: ProfileScores

    @classmethod
    def train(
        cls,
        store: TableStore,
        source_dir: str,
        seed: int,
        learner: GradientBoostingConfig,
    ) -> _Study:
        respondents = load_risk_respondents(store.spark, source_dir, WITH_SOCIAL_CLASS)
        holdout = HoldOut.draw(respondents, WITH_SOCIAL_CLASS, SMALL_TEST_SHARE, seed)
        fingerprint = {
            "cells": content_hash(holdout.cells),
            "learner": repr(learner),
            "seed": seed,
        }
        current_version = store.current(STUDY_MODEL)
        if current_version and current_version.tags.get("origin") == fingerprint:
            log.info("%s is up to date", STUDY_MODEL)
        else:
            train_trees(holdout, WITH_SOCIAL_CLASS, learner, seed).save(
                store, STUDY_MODEL, fingerprint
            )
        return cls(holdout, ProfileScores.load(store, STUDY_MODEL))

    def grid(self) -> DataFrame:
        """Return every combination of factor levels with its respondent count ``n``, training count and log odds."""
        counts = self.holdout.cells.groupBy(*WITH_SOCIAL_CLASS).agg(
            expr("sum(positives + negatives) AS n"),
            expr("sum(IF(split = 'train', positives + negatives, 0)) AS n_train"),
        )
        encoding = FeatureEncoding(
            collect_factor_levels(self.holdout.cells, WITH_SOCIAL_CLASS)
        )
        profiles = self.model.with_output(
            encoding.grid(counts.sparkSession.range(1, numPartitions=1)), "log_odds"
        )
        joined = broadcast_join(profiles, counts, WITH_SOCIAL_CLASS, "left").fillna(
            0, ["n", "n_train"]
        )
        return joined.select(*WITH_SOCIAL_CLASS, "n", "n_train", "log_odds")

    def shapley_values(self) -> DataFrame:
        return checkpoint(
            shapley_values(self.grid(), _VALUE_NAMES, "log_odds", "n_train")
        )


def _rank_feature_importance(
    grid: DataFrame, value_columns: Iterable[str], groupings: Mapping[str, Column | str]
) -> DataFrame:
    """Rank ``value_columns`` within each group by their mean absolute value over the training rows."""
    value_columns = list(value_columns)
    groups = to_long(grid.filter("n_train > 0"), groupings, ["n_train", *value_columns])
    means = (
        to_long(
            groups,
            value_columns,
            ["dimension", "category", "n_train"],
            ("name", "value"),
        )
        .groupBy("dimension", "category", "name")
        .agg(expr("sum(n_train * abs(value)) / sum(n_train) AS mean_abs"))
    )
    return with_rank(
        means, ["dimension", "category"], [desc("mean_abs"), "name"], "rank"
    )


def risk_boosted_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learner: GradientBoostingConfig = STUDY_BOOSTING,
) -> DataFrame:
    """Train boosted trees on sex, age, income and social class, score all respondents, and publish reports.

    Evaluation on the 25% holdout covers AUC, average precision, the confusion matrix, per-class metrics,
    sixteen thresholds, recall by sex and age, and calibration and Brier scores overall and by sex.
    The predictors' mean absolute Shapley values are reported overall and by sex and age.
    """
    store = TableStore(spark, output_dir)
    study = _Study.train(store, source_dir, seed, learner)
    test_counts = study.holdout.test_tallies(study.model)
    groupings = {"all": lit("all"), "sex": "sex", "age": "age_group"}
    store.publish_reports(
        {
            **basic_reports("risk_study", test_counts),
            "risk_study_thresholds": lambda: evaluation.threshold_table(
                test_counts, []
            ),
            "risk_study_subgroup_recall": lambda: evaluation.recall_by_subgroup(
                test_counts, [], ["sex", "age_group"]
            ),
            "risk_study_calibration": lambda: evaluation.calibration_bins(
                test_counts, []
            ),
            "risk_study_quality_by_sex": lambda: evaluation.score_quality(
                evaluation.expand_by_population(test_counts, []), ["population"]
            ),
            "risk_study_importance": lambda: _rank_feature_importance(
                study.shapley_values(), _VALUE_NAMES.values(), groupings
            ),
        }
    )
    return study.holdout.predictions(study.model)


def boosted_shapley_values(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learner: GradientBoostingConfig = STUDY_BOOSTING,
) -> DataFrame:
    """Compute exact Shapley values of the study model's four predictors for every profile.

    The training set is the background dataset, so a profile's values sum to its log odds minus the mean
    training log odds. Also publishes the values per training respondent and a feature importance ranking.
    """
    store = TableStore(spark, output_dir)
    study = _Study.train(store, source_dir, seed, learner)
    attributions = study.shapley_values()
    value_columns = list(_VALUE_NAMES.values())
    respondents = broadcast_join(
        study.holdout.respondents.filter("split = 'train'"),
        attributions,
        WITH_SOCIAL_CLASS,
    )
    run_concurrently(
        spark,
        [
            partial(
                store.publish,
                "risk_shapley_by_respondent",
                respondents.select("participant_id", *value_columns),
            ),
            partial(
                store.publish_report,
                "risk_shapley_ranking",
                _rank_feature_importance(
                    attributions, value_columns, {"all": lit("all")}
                ),
                ["rank"],
            ),
        ],
    )
    return attributions


def boosted_grouped_attribution(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learner: GradientBoostingConfig = STUDY_BOOSTING,
) -> DataFrame:
    """Audit the study model for disparities by averaging each predictor's Shapley values by sex and by age group.

    Means are taken over each group's training rows. ``abs_of_mean`` is the magnitude of the group's net attribution,
    while ``mean_of_abs`` also includes attributions that cancel out within the group.
    """
    attributions = _Study.train(
        TableStore(spark, output_dir), source_dir, seed, learner
    ).shapley_values()
    value_columns = list(_VALUE_NAMES.values())

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("n_train") * value), F.sum("n_train"))

    return (
        to_long(
            attributions,
            {"sex": "sex", "age": "age_group"},
            ["n", "n_train", "log_odds", *value_columns],
        )
        .groupBy("dimension", "category")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_train").alias("n_train"),
            *(
                weighted_mean(col(name)).alias(f"mean_{name}")
                for name in ["log_odds", *value_columns]
            ),
            (
                sum(F.abs(weighted_mean(col(name))) for name in value_columns)
                / len(value_columns)
            ).alias("abs_of_mean"),
            (
                sum(weighted_mean(F.abs(name)) for name in value_columns)
                / len(value_columns)
            ).alias("mean_of_abs"),
        )
    )


def boosted_shapley_interactions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learner: GradientBoostingConfig = STUDY_BOOSTING,
) -> DataFrame:
    """Compute the study model's pairwise Shapley interaction values for every profile.

    All values would be zero for an additive model. Also publishes the pairs ranked by mean absolute value.
    """
    store = TableStore(spark, output_dir)
    grid = _Study.train(store, source_dir, seed, learner).grid()
    interactions = checkpoint(
        shapley_interactions(
            grid, WITH_SOCIAL_CLASS, _PAIR_NAMES, "log_odds", "n_train"
        )
    )
    ranking = _rank_feature_importance(
        interactions, _PAIR_NAMES.values(), {"all": lit("all")}
    )
    store.publish_report("risk_interaction_ranking", ranking, ["rank"])
    return interactions
