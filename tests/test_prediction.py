"""Test splits, classifiers and feature attributions against brute-force references and held-out metrics."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyloom.errors import ModelError
from tallyloom.functions.codebooks import AGE_GROUP_TO_BAND
from tallyloom.models.design import FeatureEncoding
from tallyloom.models.logistic import LogisticModel
from tallyloom.models.trees import (
    GradientBoostingConfig,
    RandomForestConfig,
    ProfileScores,
    prepare_training_data,
)
from tallyloom.plans.prediction import (
    any_risk,
    attribution,
    problem_gambling,
    risk_study,
)
from tallyloom.runtime import create_small_dataframe
from tallyloom.sources.schemas import HEALTH_SURVEY
from tallyloom.sources.store import TableStore
from tests import brute_force as brute
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql_to_pandas,
    to_pandas,
    write_source,
)

# For checks that hold for any fitted model. The jobs' default hyperparameters are tested for accuracy below.
SMALL_BOOSTING_CONFIG = GradientBoostingConfig(
    trees=4, depth=3, step=0.3, row_share=0.8, feature_share=0.8
)

PROFILE_PREDICTORS = list(any_risk.WITH_SOCIAL_CLASS)
SHORT_NAMES = ("sex", "age", "income", "class")


@pytest.fixture(params=["generated", "odd"])
def case(request):
    fixture_names = {"generated": ("spark", "small"), "odd": ("large_spark", "odd")}[
        request.param
    ]
    return tuple(map(request.getfixturevalue, fixture_names))


@pytest.fixture(scope="module")
def reshuffled(small, tmp_path_factory) -> str:
    """Write a copy of the health survey with its rows shuffled and split across several files."""
    table = pq.read_table(Path(small) / "health_survey.parquet")
    source_dir = tmp_path_factory.mktemp("reshuffled")
    (source_dir / "health_survey.parquet").mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(table.num_rows), 5)
    ):
        pq.write_table(
            table.take(row_indices),
            source_dir / "health_survey.parquet" / f"part-{i}.parquet",
        )
    return str(source_dir)


@pytest.fixture
def one_label(tmp_path) -> str:
    rows = (
        {"seriala": serial, "sex": 1, "nssec8": 1, "pgsisc": 0.0, "ghq12scr": 1.0}
        for serial in range(20)
    )
    return write_source(tmp_path, HEALTH_SURVEY, rows)


def _load_risk_rows(source_dir: str, predictors: list[str]) -> pd.DataFrame:
    rows = run_sql_to_pandas(source_dir, "health_harmonise").rename(
        columns=lambda name: name.removesuffix("_harmonised")
    )
    rows = rows.query("pgsi_3cat != 'missing'").dropna(subset=predictors)
    return rows.assign(label=(rows.pgsi_score > 0).astype("int32"))[
        ["participant_id", "label", *predictors]
    ]


def _load_problem_gambling_rows(source_dir: str) -> pd.DataFrame:
    rows = run_sql_to_pandas(source_dir, "health_analysis_ready").dropna(
        subset=["pgsi_score", "ghq12_score"]
    )
    rows = rows.fillna({"sex": "Unknown", "age_group": "Unknown"}).assign(
        label=(rows.pgsi_score >= 8).astype("int32")
    )
    return rows[
        ["participant_id", "label", "pgsi_score", "ghq12_score", "sex", "age_group"]
    ].reset_index(drop=True)


def _build_problem_gambling_features(
    rows: pd.DataFrame, like: pd.DataFrame | None = None
) -> pd.DataFrame:
    levels = {
        factor: sorted((rows if like is None else like)[factor].unique())
        for factor in ("sex", "age_group")
    }
    indicators = {
        name: column
        for factor in levels
        for name, column in brute.dummy_encode(rows, factor, levels[factor]).items()
    }
    return pd.DataFrame(
        {
            "Intercept": 1.0,
            "pgsi_score": rows.pgsi_score,
            "ghq12_score": rows.ghq12_score,
            **indicators,
        }
    )


def _fit_problem_gambling_model(
    source_dir: str,
) -> tuple[pd.DataFrame, pd.DataFrame, pd.Series]:
    rows = _load_problem_gambling_rows(source_dir)
    x = _build_problem_gambling_features(rows)
    return (
        rows,
        x,
        pd.Series(
            brute.fit_ridge_logistic(x.to_numpy(), rows.label.to_numpy()), x.columns
        ),
    )


def _sigmoid(log_odds) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(log_odds, dtype=float)))


def _check_and_join_predictors(
    predictions_df, rows: pd.DataFrame, test_share: float
) -> pd.DataFrame:
    """Validate a classifier's predictions and train/test split, and return them joined to the predictors."""
    scored = to_pandas(predictions_df).merge(
        rows, on=["participant_id", "label"], how="outer", validate="1:1"
    )
    assert len(scored) == len(rows) and scored.score.between(0, 1).all()
    assert (scored.prediction == (scored.score >= 0.5)).all()
    assert scored.groupby(list(rows.columns[2:])).score.nunique().max() == 1
    for _, class_rows in scored.groupby("label"):
        assert (
            abs((class_rows.split == "test").sum() - test_share * len(class_rows))
            <= 0.5
        )
    return scored


def test_split_and_folds_are_stratified_and_independent(case, store):
    spark, source_dir = case
    splits = to_pandas(any_risk.risk_stratified_split(spark, source_dir, store.root))
    brute.assert_close(splits, _load_risk_rows(source_dir, []), ["participant_id"])
    for _, rows in splits.groupby("label"):
        assert abs((rows.split == "test").sum() - 0.3 * len(rows)) <= 0.5
        assert (
            sorted(rows.fold.unique()) == [1, 2, 3, 4, 5]
            and np.ptp(rows.fold.value_counts()) <= 1
        )
        assert rows.label_share.tolist() == pytest.approx(
            [len(rows) / len(splits)] * len(rows)
        )
        assert rows.class_weight.sum() == pytest.approx(len(splits) / 2)
    is_test = splits.split == "test"
    for other in (splits.participant_id.rank(), splits.fold):
        assert abs(is_test.corr(other)) < 4 / len(splits) ** 0.5
    assert store.read("risk_split_balance").count() == 4


def test_split_depends_on_seed_but_not_file_layout(spark, small, reshuffled):
    splits_df = any_risk.risk_stratified_split(spark, small)
    assert_same_table(any_risk.risk_stratified_split(spark, reshuffled), splits_df)
    assert (
        not any_risk.risk_stratified_split(spark, small, seed=7)
        .exceptAll(splits_df)
        .isEmpty()
    )


def test_feature_names_match_vector_positions(spark, odd, store):
    features = to_pandas(any_risk.risk_feature_matrix(spark, odd, store.root)).merge(
        _load_risk_rows(odd, PROFILE_PREDICTORS)
    )
    for position, name in store.read("risk_feature_names").collect():
        column, level = name.split("=")
        assert (
            features.features.str[position - 1] == (features[column] == level)
        ).all()


def test_balanced_logistic_matches_reference_fit(case, store):
    spark, source_dir = case
    predictors = list(any_risk.DEMOGRAPHICS)
    scored = _check_and_join_predictors(
        any_risk.risk_logistic_balanced(spark, source_dir, store.root),
        _load_risk_rows(source_dir, predictors),
        0.25,
    )
    is_train = scored.split == "train"
    test = scored[scored.split == "test"]
    dummy_blocks = (
        brute.dummy_encode(scored, name, sorted(scored[name][is_train].unique()))
        for name in predictors
    )
    x = np.column_stack(
        [
            np.ones(len(scored)),
            *(column for block in dummy_blocks for column in block.values()),
        ]
    )
    y = scored.label[is_train].to_numpy()
    coef = brute.fit_ridge_logistic(x[is_train], y, len(y) / (2 * np.bincount(y)[y]))
    np.testing.assert_allclose(scored.score, _sigmoid(x @ coef), atol=1e-9)

    assert store.read("risk_logistic_test_quality").first().auc == pytest.approx(
        brute.auc(test.label, test.score)
    )
    assert (
        store.read("risk_logistic_test_confusion").first().tp
        == (test.label & test.prediction).sum()
    )
    assert store.read("risk_logistic_test_classes").count() == 4
    np.testing.assert_allclose(
        LogisticModel.load(store, "risk_logistic_model").coef, coef, atol=1e-8
    )


@pytest.mark.parametrize(
    "job",
    [
        any_risk.risk_logistic_balanced,
        any_risk.risk_random_forest,
        any_risk.risk_boosted_trees,
        any_risk.risk_model_comparison,
        risk_study.risk_boosted_study,
        problem_gambling.problem_gambling_classifier,
        problem_gambling.problem_model_cross_validation,
    ],
)
def test_training_raises_on_single_class_or_empty_input(spark, one_label, empty, job):
    with pytest.raises(ModelError, match="only the label 0"):
        job(spark, one_label)
    with pytest.raises(ModelError, match="no complete respondents"):
        job(spark, empty)


@pytest.fixture(scope="module")
def tree_models(spark, medium, tmp_path_factory) -> dict:
    """Run the tree model jobs concurrently with their default hyperparameters."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("trees")))
    jobs = (
        any_risk.risk_model_comparison,
        any_risk.risk_random_forest,
        any_risk.risk_boosted_trees,
        risk_study.risk_boosted_study,
    )
    with ThreadPoolExecutor() as pool:
        results = dict(
            zip(jobs, pool.map(lambda job: job(spark, medium, store.root), jobs))
        )
    return {**results, "store": store}


@pytest.mark.parametrize(
    ("job", "predictors", "test_share"),
    [
        (any_risk.risk_random_forest, PROFILE_PREDICTORS[:3], 0.3),
        (any_risk.risk_boosted_trees, PROFILE_PREDICTORS[:3], 0.3),
        (risk_study.risk_boosted_study, PROFILE_PREDICTORS, 0.25),
    ],
)
def test_tree_holdout_auc_meets_profile_baseline(
    tree_models, medium, job, predictors, test_share
):
    scored = _check_and_join_predictors(
        tree_models[job], _load_risk_rows(medium, predictors), test_share
    )
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    positive_rates = train.groupby(predictors).label.mean().rename("share")
    baseline_scores = test.join(positive_rates, on=predictors).share.fillna(
        train.label.mean()
    )
    assert brute.auc(test.label, test.score) >= max(
        brute.auc(test.label, baseline_scores) - 0.01, 0.55
    )
    assert train.groupby("label").score.mean().mean() == pytest.approx(0.5, abs=0.02)


def test_model_comparison_aucs_are_close_to_profile_baseline(tree_models, medium):
    rows = _load_risk_rows(medium, PROFILE_PREDICTORS[:3])
    baseline_auc = brute.auc(
        rows.label, rows.groupby(PROFILE_PREDICTORS[:3]).label.transform("mean")
    )
    aucs = to_pandas(tree_models[any_risk.risk_model_comparison]).auc
    assert aucs.tolist() == pytest.approx([baseline_auc] * 4, abs=0.04)


def test_subsampling_learners_get_unaggregated_rows_up_to_row_limit(spark):
    respondents_df = spark.range(1000).selectExpr(
        "id AS participant_id", "int(id < 100) AS label", "'male' AS sex"
    )

    def summarise_training_data(learner) -> list[tuple]:
        training_df = prepare_training_data(
            respondents_df,
            FeatureEncoding({"sex": ["male"]}, drop_first=False),
            learner,
            seed=1,
        )
        return collect_sorted_rows(
            training_df.groupBy("label").agg(count("*"), F.round(F.sum("weight"), 6))
        )

    assert summarise_training_data(SMALL_BOOSTING_CONFIG) == [
        (0, 900, 500),
        (1, 100, 500),
    ]
    assert summarise_training_data(
        RandomForestConfig(trees=1, depth=1, smallest_leaf=20, most_rows=300)
    ) == [(0, 300, 200), (1, 100, 200)]
    assert summarise_training_data(
        GradientBoostingConfig(trees=1, depth=1, step=0.1, most_rows=300)
    ) == [(0, 1, 500), (1, 1, 500)]


def test_saved_forest_scores_both_surveys_and_treats_unseen_levels_identically(
    spark, odd, store
):
    learner = RandomForestConfig(trees=5, depth=4, smallest_leaf=2)
    feature_cols = [f"{name}_harmonised" for name in PROFILE_PREDICTORS[:3]]
    batch_scores_df = any_risk.kept_model_batch_scoring(
        spark, odd, store.root, learner=learner
    )
    expected_df = any_risk.risk_random_forest(spark, odd, learner=learner)
    assert_same_table(
        batch_scores_df.where("split != 'new'").select(expected_df.columns), expected_df
    )

    scored = to_pandas(batch_scores_df)
    health = run_sql_to_pandas(odd, "health_harmonise").assign(survey_wave="health")
    respondents = pd.concat([health, run_sql_to_pandas(odd, "panel_harmonise")]).rename(
        columns={"survey_wave": "source"}
    )
    unseen_counts = sum(
        ~respondents[name].isin(scored[name][scored.split == "train"])
        for name in feature_cols
    )
    keys = ["source", "participant_id"]
    brute.assert_close(
        scored, respondents[[*keys, *feature_cols]].assign(n_unseen=unseen_counts), keys
    )
    assert scored.n_unseen.any() and scored.score.between(0, 1).all()
    assert (
        scored.groupby(feature_cols).score.nunique().max() == 1
        and (scored.label.isna() == (scored.split == "new")).all()
    )

    unseen_rows = [("male", "75+", income) for income in ("2", "it's new", None)]
    unseen_df = create_small_dataframe(
        spark, unseen_rows, "sex string, age_group string, income_quintile string"
    )
    unseen_scores_df = ProfileScores.load(store, "risk_forest_model").score(unseen_df)
    assert to_pandas(unseen_scores_df).score.value_counts().tolist() == [3]


def test_study_reports_match_test_split_metrics(tree_models, medium):
    store = tree_models["store"]
    scored = to_pandas(tree_models[risk_study.risk_boosted_study])
    test = scored.merge(_load_risk_rows(medium, PROFILE_PREDICTORS)).query(
        "split == 'test'"
    )
    positives = test[test.label == 1]
    men = test[test.sex == "male"]

    assert store.read("risk_study_test_quality").first().auc == pytest.approx(
        brute.auc(test.label, test.score)
    )
    assert {
        row.threshold: row.positives_flagged
        for row in store.read("risk_study_thresholds").collect()
    } == {
        threshold_pct / 100: (test.score >= threshold_pct / 100).sum()
        for threshold_pct in range(5, 81, 5)
    }
    recall = (
        store.read("risk_study_subgroup_recall")
        .where("threshold = 0.3 AND subgroup = '75+'")
        .first()
        .recall
    )
    assert recall == pytest.approx(
        (positives.score[positives.age_group == "75+"] >= 0.3).mean()
    )
    brier = (
        store.read("risk_study_quality_by_sex")
        .where("population = 'male'")
        .first()
        .brier
    )
    assert brier == pytest.approx(((men.score - men.label) ** 2).mean())
    assert to_pandas(store.read("risk_study_calibration")).groupby(
        "population"
    ).n.sum()["all"] == len(test)
    assert set(to_pandas(store.read("risk_study_importance")).dimension) == {
        "all",
        "sex",
        "age",
    }


def test_saved_forest_reproduces_training_job_scores(spark, tree_models, medium):
    model = ProfileScores.load(tree_models["store"], "risk_forest_model")
    scored_dfs = (
        model.score(any_risk.load_risk_respondents(spark, medium)),
        tree_models[any_risk.risk_random_forest],
    )
    assert_same_table(*(df.select("participant_id", "score") for df in scored_dfs))


def test_boosted_trees_are_independent_of_file_layout(spark, small, reshuffled):
    assert_same_table(
        *(
            any_risk.risk_boosted_trees(
                spark, source_dir, learner=SMALL_BOOSTING_CONFIG
            )
            for source_dir in (small, reshuffled)
        )
    )


def test_model_comparison_ranks_by_auc_of_published_scores(spark, small, store):
    learners = (
        RandomForestConfig(trees=10, depth=4, smallest_leaf=20),
        SMALL_BOOSTING_CONFIG,
        GradientBoostingConfig(trees=3, depth=2, step=0.3),
    )
    ranking = to_pandas(
        any_risk.risk_model_comparison(spark, small, store.root, learners=learners)
    )
    rows = _load_risk_rows(small, [])
    scores = to_pandas(store.read("risk_comparison_test_scores"))
    assert scores.groupby("participant_id").size().eq(4).all()
    expected = pd.DataFrame(
        [
            (model, len(test), test.label.sum(), brute.auc(test.label, test.score))
            for model, test in scores.groupby("model")
        ],
        columns=["model", "n_test", "n_test_positive", "auc"],
    ).sort_values(["auc", "model"], ascending=[False, True])
    brute.assert_close(
        ranking,
        expected.assign(
            n_rows=len(rows), n_positive=rows.label.sum(), model_rank=[1, 2, 3, 4]
        ),
        ["model"],
    )
    assert (
        to_pandas(store.read("risk_comparison_roc_points"))
        .groupby("model")
        .tpr.max()
        .eq(1)
        .all()
    )


def test_study_model_retrains_only_when_data_or_config_changes(
    spark, small, reshuffled, odd, store
):
    def run_and_get_model_version(source_dir: str, seed: int) -> int:
        risk_study.boosted_shapley_interactions(
            spark,
            source_dir,
            store.root,
            seed,
            GradientBoostingConfig(trees=1, depth=1, step=0.3),
        )
        return store.current(risk_study.STUDY_MODEL).number

    runs = [(small, 1), (reshuffled, 1), (odd, 1), (odd, 2)]
    assert [run_and_get_model_version(*run) for run in runs] == [1, 1, 2, 3]


def test_unknown_risk_can_be_labelled_as_no_risk(spark, odd):
    labels = to_pandas(
        any_risk.load_risk_respondents(spark, odd, unknown_is_no_risk=True)
    ).label
    assert (
        labels.count() == len(run_sql_to_pandas(odd, "health_harmonise"))
        and labels.sum() == _load_risk_rows(odd, []).label.sum()
    )


def _shapley_value_function(grid: pd.DataFrame):
    """Build the value function: mean background log-odds with a coalition's predictors fixed to a profile's levels."""
    log_odds = dict(zip(map(tuple, grid[PROFILE_PREDICTORS].to_numpy()), grid.log_odds))
    background = grid[grid.n_train > 0]

    def evaluate_coalition(profile: tuple, coalition) -> float:
        hybrid_profiles = (
            tuple(
                profile[i] if i in coalition else background_profile[i]
                for i in range(4)
            )
            for background_profile in background[PROFILE_PREDICTORS].to_numpy()
        )
        return np.average(
            [log_odds[levels] for levels in hybrid_profiles], weights=background.n_train
        )

    return evaluate_coalition


def test_shapley_values_match_average_over_all_permutations(spark, odd, store):
    grid = to_pandas(
        risk_study.boosted_shapley_values(
            spark, odd, store.root, learner=SMALL_BOOSTING_CONFIG
        )
    )
    rows = _load_risk_rows(odd, PROFILE_PREDICTORS)
    value_fn = _shapley_value_function(grid)
    assert (
        len(grid) == rows[PROFILE_PREDICTORS].nunique().prod()
        and grid.n.sum() == len(rows)
        and (grid.n == 0).any()
    )
    shapley_values = grid[[f"phi_{name}" for name in SHORT_NAMES]]
    np.testing.assert_allclose(
        shapley_values.sum(axis=1), grid.log_odds - grid.base_value, atol=1e-10
    )
    for row_index in range(0, len(grid), 29):
        profile, contributions = tuple(
            grid.loc[row_index, PROFILE_PREDICTORS]
        ), np.zeros(4)
        for order in permutations(range(4)):
            contributions[list(order)] += (
                np.diff([value_fn(profile, order[:size]) for size in range(5)]) / 24
            )
        np.testing.assert_allclose(
            shapley_values.loc[row_index], contributions, atol=1e-10
        )

    respondents = to_pandas(store.read("risk_shapley_by_respondent"))
    ranking = to_pandas(store.read("risk_shapley_ranking"))
    assert len(respondents) == grid.n_train.sum()
    np.testing.assert_allclose(ranking.mean_abs, respondents[ranking.name].abs().mean())
    assert ranking.mean_abs.is_monotonic_decreasing

    respondents = respondents.merge(rows)
    expected = []
    for dimension, column in (("sex", "sex"), ("age", "age_group")):
        for category, group in respondents.groupby(column)[shapley_values.columns]:
            group_info = {
                "dimension": dimension,
                "category": category,
                "n": (rows[column] == category).sum(),
            }
            means = {
                "mean_log_odds": group.mean().sum() + grid.base_value[0],
                **group.mean().add_prefix("mean_"),
            }
            magnitudes = {
                "abs_of_mean": group.mean().abs().mean(),
                "mean_of_abs": group.abs().to_numpy().mean(),
            }
            expected.append(
                {**group_info, "n_train": len(group), **means, **magnitudes}
            )
    grouped = to_pandas(
        risk_study.boosted_grouped_attribution(
            spark, odd, store.root, learner=SMALL_BOOSTING_CONFIG
        )
    )
    brute.assert_close(
        grouped.query("n_train > 0"), pd.DataFrame(expected), ["dimension", "category"]
    )


def test_shapley_interactions(spark, odd, store):
    grid = to_pandas(
        risk_study.boosted_shapley_interactions(
            spark, odd, store.root, learner=SMALL_BOOSTING_CONFIG
        )
    )
    value_fn = _shapley_value_function(grid)
    for row_index in range(0, len(grid), 29):
        profile = tuple(grid.loc[row_index, PROFILE_PREDICTORS])
        for i, j in combinations(range(4), 2):
            a, b = (other for other in range(4) if other not in (i, j))
            expected = sum(
                (
                    value_fn(profile, {*coalition, i, j})
                    - value_fn(profile, {*coalition, i})
                    - value_fn(profile, {*coalition, j})
                    + value_fn(profile, coalition)
                )
                / (12 if len(coalition) == 1 else 6)
                for coalition in ((), (a,), (b,), (a, b))
            )
            assert grid.loc[
                row_index, f"{SHORT_NAMES[i]}_{SHORT_NAMES[j]}"
            ] == pytest.approx(expected, abs=1e-10)
    assert store.read("risk_interaction_ranking").count() == 6


def test_problem_classifier_matches_reference_fit_and_warns_of_leakage(
    case, store, caplog
):
    spark, source_dir = case
    with caplog.at_level(logging.WARNING):
        scored = _check_and_join_predictors(
            problem_gambling.problem_gambling_classifier(spark, source_dir, store.root),
            _load_problem_gambling_rows(source_dir),
            0.3,
        )
    x = _build_problem_gambling_features(scored).to_numpy()
    is_train = scored.split == "train"
    coef = brute.fit_ridge_logistic(x[is_train], scored.label[is_train].to_numpy())
    np.testing.assert_allclose(scored.score, _sigmoid(x @ coef), atol=1e-9)
    assert ("leakage" in caplog.text) == (
        brute.auc(scored.label[~is_train], scored.score[~is_train]) >= 0.99
    )
    np.testing.assert_allclose(
        LogisticModel.load(store, "problem_classifier").coef, coef, atol=1e-8
    )


def test_fairness_gap_excludes_undefined_rates(case):
    spark, source_dir = case
    scored = to_pandas(
        problem_gambling.problem_gambling_classifier(spark, source_dir)
    ).merge(_load_problem_gambling_rows(source_dir))
    expected = pd.DataFrame(
        [
            (attribute, subgroup, metric, len(group), group.label.sum(), value)
            for attribute in ("sex", "age_group")
            for subgroup, group in scored.query("split == 'test'").groupby(attribute)
            for metric, value in brute.fairness_rates(
                group.label, group.prediction
            ).items()
        ],
        columns=["attribute", "subgroup", "metric", "n", "n_cases", "metric_value"],
    )
    metric_values = expected.groupby(["attribute", "metric"]).metric_value
    expected["gap"] = metric_values.transform("max") - metric_values.transform("min")
    audit = to_pandas(problem_gambling.problem_model_fairness(spark, source_dir))
    brute.assert_close(audit, expected, ["attribute", "subgroup", "metric"])


def test_scenario_explanations_use_group_medians(spark, odd):
    rows, x, coef = _fit_problem_gambling_model(odd)
    known_rows = rows.query("sex != 'Unknown' and age_group != 'Unknown'")
    medians = known_rows.groupby(["sex", "age_group"], as_index=False)[
        ["pgsi_score", "ghq12_score"]
    ].median()
    features = _build_problem_gambling_features(medians, like=rows)
    contributions = (
        ((features - x.mean()) * coef)
        .drop(columns="Intercept")
        .rename_axis(columns="feature")
    )
    top_features = (
        contributions.stack()
        .rename("contribution")
        .sort_values(key=abs, ascending=False)
        .groupby(level=0)
        .head(10)
    )
    expected = medians.assign(probability_pct=100 * _sigmoid(features @ coef)).join(
        top_features.reset_index("feature")
    )
    actual = to_pandas(attribution.scenario_explanations(spark, odd))
    brute.assert_close(actual, expected, ["sex", "age_group", "feature"])


def test_cross_validation_uses_out_of_fold_scores(spark, odd):
    respondents_df = problem_gambling.load_complete_respondents(spark, odd)
    fold_assignment = problem_gambling.stratified_folds(
        respondents_df, "participant_id", "label", 5
    )
    rows = to_pandas(respondents_df.withColumn("fold", fold_assignment.part))
    expected = []
    x = _build_problem_gambling_features(rows).to_numpy()
    for fold, test in rows.groupby("fold"):
        is_train = rows.fold != fold
        scores = _sigmoid(
            x[~is_train]
            @ brute.fit_ridge_logistic(x[is_train], rows.label[is_train].to_numpy())
        )
        average_precision = np.mean(
            [test.label[scores >= score].mean() for score in scores[test.label == 1]]
        )
        expected.append(
            (
                fold,
                len(test),
                test.label.sum(),
                brute.auc(test.label, scores),
                average_precision,
            )
        )
    expected = pd.DataFrame(
        expected,
        columns=["fold", "n_test", "n_test_positive", "auc", "average_precision"],
    )
    expected = expected.assign(
        n_rows=len(rows), n_positive=rows.label.sum(), mean_auc=expected.auc.mean()
    )
    brute.assert_close(
        to_pandas(problem_gambling.problem_model_cross_validation(spark, odd)),
        expected,
        ["fold"],
    )


def test_fold_without_positives_has_null_metrics(spark, tmp_path):
    rows = (
        {"seriala": serial, "pgsisc": 9.0 * (serial < 2), "ghq12scr": 1.0}
        for serial in range(12)
    )
    folds = to_pandas(
        problem_gambling.problem_model_cross_validation(
            spark, write_source(tmp_path, HEALTH_SURVEY, rows)
        )
    )
    assert len(folds) == 5 and folds.auc.count() == folds.average_precision.count() == 2
    assert folds.mean_auc.eq(1).all()


def test_coefficients_and_saved_model_match_reference_fit(case, store):
    spark, source_dir = case
    _, x, coef = _fit_problem_gambling_model(source_dir)
    expected = pd.DataFrame(
        {
            "feature": x.columns,
            "coef": coef.to_numpy(),
            "feature_mean": x.mean().to_numpy(),
        }
    )
    brute.assert_close(
        to_pandas(
            problem_gambling.problem_model_coefficients(spark, source_dir, store.root)
        ),
        expected,
        ["feature"],
    )

    unseen_df = create_small_dataframe(
        spark,
        [(7.0, 2.0, "male", "new")],
        "pgsi_score double, ghq12_score double, sex string, age_group string",
    )
    log_odds = (
        coef["Intercept"]
        + 7 * coef["pgsi_score"]
        + 2 * coef["ghq12_score"]
        + coef["sex=male"]
    )
    assert LogisticModel.load(store, "problem_model").score(
        unseen_df
    ).first().score == pytest.approx(_sigmoid(log_odds))


def test_scenario_grid_and_sex_contrast(spark, odd):
    rows, x, coef = _fit_problem_gambling_model(odd)
    grid = to_pandas(problem_gambling.scenario_grid_scoring(spark, odd))
    assert len(grid.drop_duplicates()) == 2 * (rows.age_group.nunique() - 1) * 28 * 13
    np.testing.assert_allclose(
        grid.log_odds,
        _build_problem_gambling_features(grid, like=rows) @ coef,
        atol=1e-8,
    )
    np.testing.assert_allclose(grid.probability_pct, 100 * _sigmoid(grid.log_odds))

    known_rows = rows[rows.sex != "Unknown"]
    flipped_log_odds = (
        _build_problem_gambling_features(
            known_rows.replace({"sex": {"male": "female", "female": "male"}}), like=rows
        )
        @ coef
    )
    expected = known_rows[["participant_id", "sex"]].assign(
        log_odds=x @ coef, flipped_log_odds=flipped_log_odds
    )
    expected["flipped_probability_pct"] = 100 * _sigmoid(flipped_log_odds)
    brute.assert_close(
        to_pandas(problem_gambling.sex_flip_contrast(spark, odd)),
        expected,
        ["participant_id"],
    )


def test_attribution_jobs(spark, odd):
    rows, x, coef = _fit_problem_gambling_model(odd)
    x, coef = x.drop(columns="Intercept"), coef.drop("Intercept")
    contributions = (x - x.mean()) * coef
    long_form = pd.DataFrame(
        {"feature_value": x.stack(), "contribution": contributions.stack()}
    ).rename_axis(["row", "feature"])
    long_form = long_form.reset_index("feature").assign(
        participant_id=rows.participant_id
    )
    brute.assert_close(
        to_pandas(attribution.linear_attribution(spark, odd)),
        long_form,
        ["participant_id", "feature"],
    )

    top_features = long_form.assign(
        abs_contribution=long_form.contribution.abs()
    ).sort_values(["abs_contribution", "feature"], ascending=[False, True])
    top_features = top_features.assign(
        feature_rank=top_features.groupby("participant_id").cumcount().to_numpy() + 1
    ).query("feature_rank <= 5")
    actual = to_pandas(attribution.local_top_contributors(spark, odd))
    brute.assert_close(
        actual,
        top_features.drop(columns="feature_value"),
        ["participant_id", "feature_rank"],
    )

    importance = pd.concat(
        pd.DataFrame(
            {
                "population": name,
                "n": len(group),
                "mean_abs": group.abs().mean().sort_values(ascending=False),
            }
        )
        .assign(feature_rank=range(1, len(coef) + 1))
        .reset_index(names="feature")
        for name, group in [("All", contributions), *contributions.groupby(rows.sex)]
    )
    brute.assert_close(
        to_pandas(attribution.global_feature_importance(spark, odd)),
        importance,
        ["population", "feature"],
    )

    groupings = {
        "sex": rows.sex.replace("Unknown", "missing"),
        "age": rows.age_group.map(AGE_GROUP_TO_BAND).fillna("missing"),
    }
    grouped = pd.DataFrame(
        [
            (
                dimension,
                category,
                len(group),
                group.mean().abs().mean(),
                group.abs().to_numpy().mean(),
            )
            for dimension, categories in groupings.items()
            for category, group in contributions.groupby(categories)
        ],
        columns=["dimension", "category", "n", "abs_of_mean", "mean_of_abs"],
    )
    brute.assert_close(
        to_pandas(attribution.grouped_attribution(spark, odd)),
        grouped,
        ["dimension", "category"],
    )

    first_feature, second_feature = importance.feature[:2]
    pairs = pd.DataFrame(
        {
            "feature_value": x[first_feature],
            "other_value": x[second_feature],
            "contribution": contributions[first_feature],
            "other_contribution": contributions[second_feature],
        }
    )
    dependence = (
        pairs.value_counts()
        .reset_index(name="n")
        .assign(feature=first_feature, other_feature=second_feature)
    )
    brute.assert_close(
        to_pandas(attribution.attribution_dependence(spark, odd)),
        dependence,
        ["feature_value", "other_value"],
    )


@pytest.mark.parametrize(
    "job",
    [
        problem_gambling.problem_model_coefficients,
        problem_gambling.scenario_grid_scoring,
        problem_gambling.sex_flip_contrast,
        attribution.linear_attribution,
        attribution.global_feature_importance,
        attribution.grouped_attribution,
        attribution.local_top_contributors,
        attribution.attribution_dependence,
    ],
)
def test_explanation_jobs_return_no_rows_for_single_class_input(spark, one_label, job):
    assert job(spark, one_label).count() == 0
