"""Predict whether a respondent has any gambling risk from demographics alone.

The label is 1 for a PGSI score above 0. Respondents without a risk band are excluded, and a missing
sex, age or income is treated as a separate level. The positive class is rare, so every model uses balanced
class weights: scores rank respondents but do not estimate population rates.

The three standalone models are saved as ``risk_logistic_model``, ``risk_forest_model`` and ``risk_boosted_model``,
and can be loaded with :meth:`LogisticModel.load` or :meth:`ProfileScores.load`.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, lit, try_divide

from tallyloom.errors import ModelError
from tallyloom.functions.codebooks import MISSING
from tallyloom.functions.codes import decode
from tallyloom.layers import load
from tallyloom.models.cells import AggregatedCells
from tallyloom.models.design import FeatureEncoding, collect_factor_levels
from tallyloom.models.logistic import LogisticModel, fit_logistic
from tallyloom.models.trees import (
    GradientBoostingConfig,
    RandomForestConfig,
    ProfileScores,
    fit_trees,
)
from tallyloom.operators import evaluation
from tallyloom.operators.columns import stack
from tallyloom.operators.sampling import (
    DEFAULT_SEED,
    stratified_folds,
    train_test_split,
)
from tallyloom.operators.tables import frequencies, with_rank
from tallyloom.plans.prediction.holdout import (
    Classifier,
    HoldOut,
    basic_reports,
    prediction,
)
from tallyloom.runtime import checkpoint, run_concurrently, create_small_dataframe
from tallyloom.sources.store import TableStore

DEMOGRAPHICS = ("sex", "age_group", "income_quintile")
WITH_SOCIAL_CLASS = (*DEMOGRAPHICS, "social_class")

TEST_SHARE = Fraction(3, 10)
SMALL_TEST_SHARE = Fraction(1, 4)
FOLDS = 5

FOREST = RandomForestConfig(trees=300, depth=8, smallest_leaf=20)
SHALLOW_BOOSTING = GradientBoostingConfig(
    trees=300, depth=4, step=0.05, row_share=0.8, feature_share=0.8
)
LONG_BOOSTING = GradientBoostingConfig(trees=400, depth=5, step=0.05)


def load_risk_respondents(
    spark: SparkSession,
    source_dir: str,
    predictors: Sequence[str] = DEMOGRAPHICS,
    *,
    unknown_is_no_risk: bool = False,
) -> DataFrame:
    """Load ``participant_id``, ``label`` and the predictors, dropping rows with a null predictor."""
    respondents = load.harmonised_health(spark, source_dir)
    has_risk_band = col("pgsi_3cat") != MISSING
    return (
        (respondents if unknown_is_no_risk else respondents.filter(has_risk_band))
        .select(
            "participant_id",
            (has_risk_band & (col("pgsi_score") > 0)).cast("int").alias("label"),
            *(
                col(f"{name}_harmonised" if name in DEMOGRAPHICS else name).alias(name)
                for name in predictors
            ),
        )
        .dropna(subset=list(predictors))
    )


def train_logistic(
    holdout: HoldOut, predictors: Sequence[str], *, drop_first: bool = True
) -> LogisticModel:
    cells = AggregatedCells(evaluation.merge_score_counts(holdout.training, predictors))
    return fit_logistic(
        cells,
        FeatureEncoding(cells.levels(predictors), drop_first=drop_first),
        balanced=True,
    )


def train_trees(
    holdout: HoldOut,
    predictors: Sequence[str],
    learner: RandomForestConfig | GradientBoostingConfig,
    seed: int,
) -> ProfileScores:
    encoding = FeatureEncoding(
        collect_factor_levels(holdout.training, predictors), drop_first=False
    )
    return fit_trees(
        holdout.respondents.filter("split = 'train'"), encoding, learner, seed
    )


def _report_and_score(
    name: str, holdout: HoldOut, model: Classifier, store: TableStore
) -> DataFrame:
    reports = basic_reports(name, holdout.test_tallies(model))
    run_concurrently(
        store.spark,
        [
            partial(store.publish_reports, reports),
            partial(model.save, store, f"{name}_model"),
        ],
    )
    return holdout.predictions(model)


def risk_feature_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the any-risk label and one-hot encoded features for sex, age, income and social class.

    The first level of each predictor is dropped. The ordered feature names are written as CSV.
    """
    respondents = load_risk_respondents(spark, source_dir, WITH_SOCIAL_CLASS)
    encoding = FeatureEncoding(collect_factor_levels(respondents, WITH_SOCIAL_CLASS))
    feature_names = create_small_dataframe(
        spark,
        enumerate((term.name for term in encoding.terms), start=1),
        "position int, feature string",
    )
    TableStore(spark, output_dir).publish_report(
        "risk_feature_names", feature_names, ["position"]
    )
    return respondents.select(
        "participant_id", "label", encoding.features("int").alias("features")
    )


def risk_stratified_split(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the respondents into training and test sets and, independently, into five folds.

    Both are stratified by label to within one row. The class balance of the training and test sets is written as CSV.
    ``class_weight`` gives both classes the same total weight.
    """
    respondents = load_risk_respondents(spark, source_dir, ())
    split, folds = run_concurrently(
        spark,
        [
            partial(
                train_test_split,
                respondents,
                "participant_id",
                "label",
                TEST_SHARE,
                seed,
            ),
            partial(
                stratified_folds, respondents, "participant_id", "label", FOLDS, seed
            ),
        ],
    )
    label_shares = {
        label: split.sizes.get(label, 0) / max(sum(split.sizes.values()), 1)
        for label in (0, 1)
    }
    assignments = respondents.withColumns(
        {
            "split": split.part,
            "fold": folds.part,
            "label_share": decode("label", label_shares),
        }
    )
    TableStore(spark, output_dir).publish_report(
        "risk_split_balance",
        frequencies(assignments, ["split"], "label"),
        ["split", "label"],
    )
    return assignments.withColumn("class_weight", try_divide(lit(0.5), "label_share"))


def risk_logistic_balanced(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the logistic baseline on 75% of the respondents, evaluate on the rest, and score all rows."""
    holdout = HoldOut.draw(
        load_risk_respondents(spark, source_dir), DEMOGRAPHICS, SMALL_TEST_SHARE, seed
    )
    return _report_and_score(
        "risk_logistic",
        holdout,
        train_logistic(holdout, DEMOGRAPHICS),
        TableStore(spark, output_dir),
    )


def risk_random_forest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learner: RandomForestConfig = FOREST,
) -> DataFrame:
    """Train a random forest on 70% of the respondents, evaluate on the rest, and score all rows."""
    holdout = HoldOut.draw(
        load_risk_respondents(spark, source_dir), DEMOGRAPHICS, TEST_SHARE, seed
    )
    model = train_trees(holdout, DEMOGRAPHICS, learner, seed)
    return _report_and_score(
        "risk_forest", holdout, model, TableStore(spark, output_dir)
    )


def kept_model_batch_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learner: RandomForestConfig = FOREST,
) -> DataFrame:
    """Train, save and reload the random forest, then batch score the health survey and the panel.

    Rows outside the training and test sets have the split 'new'. ``n_unseen`` counts a row's categories
    that are absent from the training data, such as the panel's second and fourth income quintiles.
    """
    store = TableStore(spark, output_dir)
    column_renames = {f"{name}_harmonised": name for name in DEMOGRAPHICS}

    def train_and_save() -> HoldOut:
        holdout = HoldOut.draw(
            load_risk_respondents(spark, source_dir), DEMOGRAPHICS, TEST_SHARE, seed
        )
        train_trees(holdout, DEMOGRAPHICS, learner, seed).save(
            store, "risk_forest_model"
        )
        return holdout

    holdout, panel = run_concurrently(
        spark,
        [
            train_and_save,
            partial(
                load.panel,
                spark,
                source_dir,
                ["survey_wave", "participant_id", *column_renames],
            ),
        ],
    )
    unlabelled = load.harmonised_health(spark, source_dir).filter(
        col("pgsi_3cat") == MISSING
    )
    new_records = stack(
        [unlabelled.select("participant_id", *column_renames), panel]
    ).withColumnsRenamed(column_renames)
    model = ProfileScores.load(store, "risk_forest_model")
    return model.score(
        stack([holdout.respondents, new_records.withColumn("split", lit("new"))])
    ).select(
        coalesce("survey_wave", lit("health")).alias("source"),
        "participant_id",
        *(
            col(name).alias(harmonised_name)
            for harmonised_name, name in column_renames.items()
        ),
        "label",
        "split",
        model.n_unseen.alias("n_unseen"),
        "score",
        prediction(),
    )


def risk_boosted_trees(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learner: GradientBoostingConfig = SHALLOW_BOOSTING,
) -> DataFrame:
    """Train shallow boosted trees on 70% of the respondents, evaluate on the rest, and score all rows."""
    holdout = HoldOut.draw(
        load_risk_respondents(spark, source_dir), DEMOGRAPHICS, TEST_SHARE, seed
    )
    model = train_trees(holdout, DEMOGRAPHICS, learner, seed)
    return _report_and_score(
        "risk_boosted", holdout, model, TableStore(spark, output_dir)
    )


def risk_model_comparison(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    learners: Sequence[RandomForestConfig | GradientBoostingConfig] = (
        FOREST,
        SHALLOW_BOOSTING,
        LONG_BOOSTING,
    ),
) -> DataFrame:
    """Rank logistic regression, a random forest and two boosted models by AUC on the same test set.

    The four models are trained concurrently. Each model's test scores and ROC points are published.
    """
    store = TableStore(spark, output_dir)
    holdout = HoldOut.draw(
        load_risk_respondents(spark, source_dir), DEMOGRAPHICS, TEST_SHARE, seed
    )
    training_tasks = [partial(train_logistic, holdout, DEMOGRAPHICS, drop_first=False)]
    training_tasks += [
        partial(train_trees, holdout, DEMOGRAPHICS, learner, seed)
        for learner in learners
    ]
    models = dict(
        zip(
            ("logistic", "forest", "boosted_depth", "boosted_leaves"),
            run_concurrently(spark, training_tasks),
            strict=True,
        )
    )

    def score_test_set(df: DataFrame) -> DataFrame:
        test_df = df.filter("split = 'test'")
        return stack(
            model.score(test_df).withColumn("model", lit(name))
            for name, model in models.items()
        )

    score_counts = checkpoint(score_test_set(holdout.cells))
    if not score_counts.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty():
        raise ModelError("a model left a test row without a score between 0 and 1")
    scores = score_test_set(holdout.respondents).select(
        "model", "participant_id", "label", "score"
    )
    metrics, totals, *_ = run_concurrently(
        spark,
        [
            partial(evaluation.score_quality, score_counts, ["model"]),
            holdout.cells.agg(
                F.sum(expr("positives + negatives")), F.sum("positives")
            ).first,
            partial(
                store.publish,
                "risk_comparison_test_scores",
                scores,
                partition_by=["model"],
            ),
            lambda: store.publish(
                "risk_comparison_roc_points",
                evaluation.curve_points(score_counts, ["model"]),
            ),
        ],
    )
    results = (
        create_small_dataframe(
            spark,
            ((name, *totals) for name in models),
            "model string, n_rows bigint, n_positive bigint",
        )
        .join(
            metrics.selectExpr(
                "model", "n AS n_test", "n_positive AS n_test_positive", "auc"
            ),
            "model",
            "left",
        )
        .fillna(0, ["n_test", "n_test_positive"])
    )
    return with_rank(
        results, ["n_rows"], [desc_nulls_last("auc"), "model"], "model_rank"
    )
