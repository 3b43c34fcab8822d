"""Check the statistical tests and regressions against row-level reference implementations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tallyloom.functions import tails
from tallyloom.functions.codebooks import AGE_BANDS, MERGED_RISK_BANDS, QUINTILES
from tallyloom.plans.inference import distress_models, group_tests, panel_models
from tallyloom.sources.schemas import HEALTH_SURVEY
from tests import brute_force as brute
from tests.support import run_sql_to_pandas, to_pandas, write_source


@pytest.fixture(params=["generated", "odd"])
def case(request):
    """Return (session, folder): generated data with the default plans, or edge cases with the large-data plans."""
    fixture_names = {"generated": ("spark", "small"), "odd": ("large_spark", "odd")}[
        request.param
    ]
    return tuple(map(request.getfixturevalue, fixture_names))


def _harmonised(folder: str) -> pd.DataFrame:
    renames = {
        "sex_harmonised": "sex",
        "age_group_harmonised": "age",
        "income_quintile_harmonised": "income",
    }
    return run_sql_to_pandas(folder, "health_harmonise").rename(columns=renames)


def _load_pooled_rows(folder: str) -> pd.DataFrame:
    return (
        _harmonised(folder)
        .dropna(subset=["ghq12_score", "pgsi_score"])
        .query("sex != 'missing'")
    )


def _build_effect_terms(pdf: pd.DataFrame, with_interactions: bool) -> dict[str, dict]:
    effects = {"pgsi_score": {"pgsi_score": pdf.pgsi_score}}
    effects |= {
        factor: brute.dummy_encode(pdf, factor) for factor in ("sex", "age", "income")
    }
    if with_interactions:
        effects |= {
            f"pgsi_score:{by}": brute.interaction_terms(
                effects["pgsi_score"], effects[by]
            )
            for by in ("sex", "income")
        }
    return effects


def _hc3_table(x: pd.DataFrame, y: pd.Series) -> pd.DataFrame:
    fit = brute.fit_ols(x, y)
    return brute.coefficient_table(x.columns, fit["coef"], fit["hc3"])


def _write_survey(folder, *rows: tuple) -> str:
    columns = ("sex", "age16g5", "hhinc3", "ghq12scr", "pgsisc")
    return write_source(
        folder,
        HEALTH_SURVEY,
        ({"seriala": i, **dict(zip(columns, row))} for i, row in enumerate(rows)),
    )


@pytest.mark.parametrize(
    ("tail", "expected"),
    [
        (lambda: tails.normal_two_sided_p_value(lit(-1.959963985)), 0.05),
        (
            lambda: tails.normal_two_sided_p_value(lit(30.0)),
            math.erfc(30 / math.sqrt(2)),
        ),
        (lambda: tails.normal_two_sided_p_value(lit(38.0)), 0.0),
        (lambda: tails.chi_square_p_value(lit(0.0), lit(3)), 1.0),
        (lambda: tails.chi_square_p_value(lit(1200.0), lit(2)), math.exp(-600)),
        (lambda: tails.t_two_sided_p_value(lit(1.0), lit(1)), 0.5),
        (lambda: tails.f_p_value(lit(3.0), lit(2), lit(10)), (1 + 2 * 3.0 / 10) ** -5),
    ],
)
def test_tail_probabilities(spark, tail, expected):
    assert spark.range(1).select(tail()).first()[0] == pytest.approx(
        expected, rel=1e-8, abs=0
    )


def test_null_statistic_returns_null_p_value(spark):
    assert (
        spark.range(1).select(tails.f_p_value(lit(None), lit(2), lit(10))).first()[0]
        is None
    )


def test_t_quantile(spark):
    assert tails.t_quantile(spark, 0.975, 1) == pytest.approx(
        math.tan(0.475 * math.pi), rel=1e-10
    )


def test_chi_square(case):
    spark, folder = case
    pdf = _harmonised(folder).query("pgsi_3cat != 'missing'")
    expected = []
    for factor in ("sex", "age"):
        valid_pdf = pdf[pdf[factor] != "missing"]
        observed = pd.crosstab(valid_pdf[factor], valid_pdf.pgsi_score > 0).to_numpy()
        n, dof = observed.sum(), len(observed) - 1
        expected_freq = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
        chi2 = (
            np.maximum(np.abs(observed - expected_freq) - (0.5 if dof == 1 else 0), 0)
            ** 2
            / expected_freq
        ).sum()
        expected.append(
            (factor, n, dof, chi2, brute.chi_square_sf(chi2, dof), math.sqrt(chi2 / n))
        )
    expected = pd.DataFrame(
        expected, columns=["factor", "n", "dof", "chi2", "p_value", "cramers_v"]
    )
    brute.assert_close(
        to_pandas(group_tests.risk_chi_square(spark, folder)), expected, ["factor"]
    )


def test_mann_whitney(case):
    spark, folder = case
    pdf = _harmonised(folder).dropna(subset=["ghq12_score"]).query("sex != 'missing'")
    men, women = (
        pdf.ghq12_score[pdf.sex == sex].to_numpy() for sex in ("male", "female")
    )
    u = (men[:, None] > women).sum() + (men[:, None] == women).sum() / 2
    ties = pdf.ghq12_score.value_counts()
    n = len(pdf)
    n_pairs = len(men) * len(women)
    u_std = math.sqrt(n_pairs / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
    p_value = brute.two_sided_normal_p_value(max(abs(u - n_pairs / 2) - 0.5, 0) / u_std)
    result = group_tests.distress_mann_whitney(spark, folder).first()
    assert tuple(result) == pytest.approx(
        (len(men), len(women), u, 1 - 2 * u / n_pairs, p_value), rel=1e-9, abs=0
    )


def test_kruskal_wallis(case):
    spark, folder = case
    expected = []
    for factor in ("age", "income"):
        pdf = (
            _harmonised(folder)
            .dropna(subset=["ghq12_score"])
            .query(f"{factor} != 'missing'")
        )
        pdf = pdf.groupby(factor).filter(lambda group: len(group) > 10)
        ranks = pdf.ghq12_score.rank().groupby(pdf[factor])
        ties = pdf.ghq12_score.value_counts()
        n = len(pdf)
        h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (n + 1)
        h /= 1 - (ties**3 - ties).sum() / (n**3 - n)
        expected.append(
            (factor, n, ranks.ngroups, h, brute.chi_square_sf(h, ranks.ngroups - 1))
        )
    expected = pd.DataFrame(
        expected, columns=["factor", "n", "n_groups", "h", "p_value"]
    )
    brute.assert_close(
        to_pandas(group_tests.distress_kruskal_wallis(spark, folder)),
        expected,
        ["factor"],
    )


def test_group_tests_return_null_for_undefined_statistics(spark, tmp_path):
    folder = _write_survey(
        tmp_path,
        *[(1, 3, 1, 2.0, 0.0)] * 12,
        *[(2, 5, 1, 2.0, 0.0)] * 11,
        *[(2, 7, 2, 2.0, 0.0)] * 10,
    )
    assert tuple(group_tests.distress_mann_whitney(spark, folder).first()) == (
        12,
        21,
        126.0,
        0.0,
        None,
    )
    assert set(
        map(tuple, group_tests.distress_kruskal_wallis(spark, folder).collect())
    ) == {
        ("age", 23, 2, None, None),
        ("income", 23, 1, None, None),
    }
    assert {
        tuple(row)[1:] for row in group_tests.risk_chi_square(spark, folder).collect()
    } == {(33, None, None, None, None)}


def test_group_tests_handle_empty_input(spark, empty):
    assert tuple(group_tests.distress_mann_whitney(spark, empty).first()) == (
        0,
        0,
        None,
        None,
        None,
    )
    assert [
        row.n for row in group_tests.distress_kruskal_wallis(spark, empty).collect()
    ] == [0, 0]
    assert [row.n for row in group_tests.risk_chi_square(spark, empty).collect()] == [
        0,
        0,
    ]


def _interaction_design(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = run_sql_to_pandas(folder, "health_analysis_ready").rename(
        columns={"pgsi_3cat": "risk", "age_group": "age"}
    )
    pdf = pdf.dropna(subset=["ghq12_score", "risk", "sex", "age"])
    risk = brute.dummy_encode(pdf, "risk", MERGED_RISK_BANDS)
    sex = brute.dummy_encode(pdf, "sex")
    age = brute.dummy_encode(pdf, "age")
    x = brute.design_matrix(
        pdf,
        risk,
        sex,
        age,
        brute.interaction_terms(sex, age),
        brute.interaction_terms(risk, sex),
        brute.interaction_terms(risk, age),
    )
    return x, pdf


def test_interaction_regression(case):
    spark, folder = case
    x, pdf = _interaction_design(folder)
    fit = brute.fit_ols(x, pdf.ghq12_score)
    dof = len(pdf) - x.shape[1]
    se = np.sqrt(np.diag(fit["inverse"]) * fit["rss"] / dof)
    p_values = [brute.f_sf(t * t, 1, dof) for t in fit["coef"] / se]

    actual = to_pandas(distress_models.distress_interaction_regression(spark, folder))
    brute.assert_close(
        actual,
        pd.DataFrame(
            {"term": x.columns, "coef": fit["coef"], "se": se, "p_value": p_values}
        ),
        ["term"],
    )
    np.testing.assert_allclose(
        actual.ci_low + actual.ci_high, 2 * actual.coef, atol=1e-9
    )
    for t in (actual.ci_high - actual.coef) / actual.se:
        assert brute.f_sf(t * t, 1, dof) == pytest.approx(0.05, rel=1e-7)


def test_robust_regression_and_report(case, store):
    spark, folder = case
    pdf = _load_pooled_rows(folder)
    expected = _hc3_table(
        brute.design_matrix(pdf, *_build_effect_terms(pdf, False).values()),
        pdf.ghq12_score,
    )
    expected["sig"] = np.where(expected.p_value < 0.05, "*", "")
    brute.assert_close(
        to_pandas(
            distress_models.distress_robust_regression(spark, folder, store.root)
        ),
        expected,
        ["term"],
    )

    report = to_pandas(store.read("distress_regression"))
    assert report.p_value.is_monotonic_increasing
    assert {
        "Intercept",
        "PGSI score",
        "Sex: male (vs female)",
        "Age group: 75+ (vs 18–24)",
    } <= set(report.label)


def test_moderation_regression(case, store):
    spark, folder = case
    samples = {
        "all": _load_pooled_rows(folder),
        "income_known": _load_pooled_rows(folder).query("income != 'missing'"),
    }
    expected = pd.concat(
        _hc3_table(
            brute.design_matrix(pdf, *_build_effect_terms(pdf, True).values()),
            pdf.ghq12_score,
        ).assign(sample=name, n=len(pdf))
        for name, pdf in samples.items()
    )
    actual = distress_models.distress_moderation_regression(spark, folder, store.root)
    brute.assert_close(to_pandas(actual), expected, ["sample", "term"])
    for name in samples:
        assert "PGSI score × Sex: male (vs female)" in set(
            to_pandas(store.read(f"distress_moderation_{name}")).label
        )


def test_anova(case):
    spark, folder = case
    pdf, expected = _load_pooled_rows(folder), []

    def compute_rss_and_rank(term_groups) -> tuple[float, int]:
        x = brute.design_matrix(pdf, *term_groups)
        return brute.fit_ols(x, pdf.ghq12_score)["rss"], x.shape[1]

    for model, effects in (
        ("pooled", _build_effect_terms(pdf, False)),
        ("moderation", _build_effect_terms(pdf, True)),
    ):
        rss, rank = compute_rss_and_rank(effects.values())
        for effect, terms in effects.items():
            controls = [
                other
                for name, other in effects.items()
                if not set(effect.split(":")) <= set(name.split(":"))
            ]
            (rss_without, rank_without), (rss_with, rank_with) = compute_rss_and_rank(
                controls
            ), compute_rss_and_rank([*controls, terms])
            sum_sq = rss_without - rss_with
            dof = rank_with - rank_without
            f_stat = sum_sq / dof / (rss / (len(pdf) - rank))
            expected.append(
                (
                    model,
                    effect,
                    sum_sq,
                    dof,
                    f_stat,
                    brute.f_sf(f_stat, dof, len(pdf) - rank),
                    sum_sq / (sum_sq + rss),
                )
            )
    expected = pd.DataFrame(
        expected,
        columns=[
            "model",
            "effect",
            "sum_sq",
            "df",
            "f_stat",
            "p_value",
            "partial_eta_sq",
        ],
    )
    brute.assert_close(
        to_pandas(distress_models.distress_anova(spark, folder)),
        expected,
        ["model", "effect"],
    )


def test_wald_tests_and_model_card(case):
    spark, folder = case
    pdf = _load_pooled_rows(folder)
    effects = _build_effect_terms(pdf, False)
    x = brute.design_matrix(pdf, *effects.values())
    fit = brute.fit_ols(x, pdf.ghq12_score)
    expected = []
    for effect, terms in effects.items():
        indices = np.flatnonzero(x.columns.isin(terms))
        statistic = (
            fit["coef"][indices]
            @ np.linalg.inv(fit["hc3"][np.ix_(indices, indices)])
            @ fit["coef"][indices]
        )
        expected.append(
            (
                effect,
                len(indices),
                statistic,
                brute.chi_square_sf(statistic, len(indices)),
            )
        )
    expected = pd.DataFrame(expected, columns=["effect", "df", "wald_stat", "p_value"])
    brute.assert_close(
        to_pandas(distress_models.distress_wald_tests(spark, folder)),
        expected,
        ["effect"],
    )

    n = len(pdf)
    z = fit["coef"] / np.sqrt(np.diag(fit["hc3"]))
    r_squared = 1 - fit["rss"] / (n * pdf.ghq12_score.var(ddof=0))
    card = pd.DataFrame({"term": x.columns, "coef": fit["coef"], "z": z}).iloc[
        np.argsort(-np.abs(z))[:8]
    ]
    card = card.assign(term_rank=range(1, 9), n=n, r_squared=r_squared)
    card["adj_r_squared"] = 1 - (1 - r_squared) * (n - 1) / (n - x.shape[1])
    brute.assert_close(
        to_pandas(distress_models.distress_model_card(spark, folder)),
        card,
        ["term_rank"],
    )


def test_fit_statistics(case):
    spark, folder = case
    pooled_pdf = _load_pooled_rows(folder)
    expected = []
    designs = {
        "pooled": (
            brute.design_matrix(
                pooled_pdf, *_build_effect_terms(pooled_pdf, False).values()
            ),
            pooled_pdf,
        ),
        "moderation": (
            brute.design_matrix(
                pooled_pdf, *_build_effect_terms(pooled_pdf, True).values()
            ),
            pooled_pdf,
        ),
        "interaction": _interaction_design(folder),
    }
    for model, (x, pdf) in designs.items():
        (n, k), rss = x.shape, brute.fit_ols(x, pdf.ghq12_score)["rss"]
        r_squared = 1 - rss / (n * pdf.ghq12_score.var(ddof=0))
        f_stat = r_squared / (k - 1) / ((1 - r_squared) / (n - k))
        deviance = n * (math.log(2 * math.pi * rss / n) + 1)
        p_value = brute.f_sf(f_stat, k - 1, n - k)
        expected.append(
            (
                model,
                n,
                r_squared,
                f_stat,
                p_value,
                deviance + 2 * k,
                deviance + k * math.log(n),
            )
        )
    expected = pd.DataFrame(
        expected, columns=["model", "n", "r_squared", "f_stat", "p_value", "aic", "bic"]
    )
    brute.assert_close(
        to_pandas(distress_models.distress_fit_statistics(spark, folder)),
        expected,
        ["model"],
    )


def test_collinear_terms_are_dropped_and_singletons_add_no_variance(spark, tmp_path):
    # Income is collinear with sex, the gambling score is constant, and one age band has a single respondent.
    rows = [
        (sex, 3, sex, float(score), 1.0) for sex in (1, 2) for score in (0, 1, 5)
    ] + [(1, 15, 1, 9.0, 1.0)]
    folder = _write_survey(tmp_path, *rows)
    pdf = _load_pooled_rows(folder)
    expected = _hc3_table(
        brute.design_matrix(pdf, *_build_effect_terms(pdf, False).values()),
        pdf.ghq12_score,
    )
    assert list(expected.term) == ["Intercept", "sex=male", "age=75+"]
    brute.assert_close(
        to_pandas(distress_models.distress_robust_regression(spark, folder)),
        expected,
        ["term"],
    )

    anova = {
        row.effect: row
        for row in distress_models.distress_anova(spark, folder)
        .where("model = 'pooled'")
        .collect()
    }
    assert {effect: row.df for effect, row in anova.items()} == {
        "pgsi_score": 0,
        "sex": 0,
        "age": 1,
        "income": 0,
    }
    assert tuple(anova["sex"])[2:] == (None, 0, None, None, None)


def test_saturated_model_returns_only_coefficients(spark, tmp_path):
    folder = _write_survey(tmp_path, (1, 3, 1, 5.0, 0.0), (2, 3, 1, 2.0, 0.0))
    actual = {
        row.term: tuple(row)[1:]
        for row in distress_models.distress_interaction_regression(
            spark, folder
        ).collect()
    }
    assert actual == {
        "Intercept": (pytest.approx(2), *[None] * 4),
        "sex=male": (pytest.approx(3), *[None] * 4),
    }
    assert [
        tuple(row)
        for row in distress_models.distress_wald_tests(spark, folder).collect()
    ] == [("sex", 1, None, None, None)]


@pytest.mark.parametrize(
    "job",
    [
        distress_models.distress_interaction_regression,
        distress_models.distress_robust_regression,
        distress_models.distress_moderation_regression,
        distress_models.distress_wald_tests,
        distress_models.distress_model_card,
        panel_models.cross_survey_regression,
        panel_models.panel_gee,
    ],
)
def test_empty_input_returns_no_terms(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_cross_survey_regression(case):
    spark, folder = case
    pdf = run_sql_to_pandas(folder, "pooled_outcome_zscores").rename(
        columns={"sex_harmonised": "sex", "age_group_harmonised": "age"}
    )
    pdf = pdf.query("age != 'missing'")
    dataset = brute.dummy_encode(pdf, "dataset")
    demographics = {
        **brute.dummy_encode(pdf, "sex", ["male", "female"]),
        **brute.dummy_encode(pdf, "age", AGE_BANDS),
    }
    expected = _hc3_table(
        brute.design_matrix(
            pdf, dataset, demographics, brute.interaction_terms(dataset, demographics)
        ),
        pdf.mh_z,
    )
    brute.assert_close(
        to_pandas(panel_models.cross_survey_regression(spark, folder)),
        expected,
        ["term"],
    )


def test_gee(case, store):
    spark, folder = case
    pdf = run_sql_to_pandas(folder, "employment_sample").rename(
        columns={"income_quintile": "income"}
    )
    x = brute.design_matrix(
        pdf,
        brute.dummy_encode(pdf, "income", QUINTILES),
        brute.dummy_encode(
            pdf, "employment", ["Employed", "Not in labour force", "Unemployed"]
        ),
        brute.dummy_encode(pdf, "sex", ["male", "female"]),
        {"age_centred": pdf.age_years - pdf.age_years.mean()},
    )
    matrix = x.to_numpy()
    y = pdf.mental_health_score.to_numpy()
    p = x.shape[1]
    clusters = list(pdf.groupby("participant_id").indices.values())
    pairs = np.array(
        [pair for cluster in clusters for pair in combinations(cluster, 2)]
    )

    coef = np.linalg.lstsq(matrix, y)[0]
    for _ in range(25):
        residuals = y - matrix @ coef
        alpha = residuals[pairs].prod(axis=1).sum() / (
            residuals @ residuals / (len(y) - p) * (len(pairs) - p)
        )
        inv_corr_by_size = {
            size: np.linalg.inv((1 - alpha) * np.eye(size) + alpha)
            for size in (1, 2, 3)
        }
        xtw_blocks = [
            matrix[cluster].T @ inv_corr_by_size[len(cluster)] for cluster in clusters
        ]
        bread = np.linalg.inv(
            sum(xtw @ matrix[cluster] for xtw, cluster in zip(xtw_blocks, clusters))
        )
        scores = np.array(
            [xtw @ residuals[cluster] for xtw, cluster in zip(xtw_blocks, clusters)]
        )
        coef = coef + bread @ scores.sum(axis=0)

    expected = brute.coefficient_table(
        x.columns, coef, bread @ scores.T @ scores @ bread
    )
    expected = expected.assign(alpha=alpha, n_rows=len(pdf), n_people=len(clusters))
    brute.assert_close(
        to_pandas(panel_models.panel_gee(spark, folder, store.root)), expected, ["term"]
    )
    convergence = store.read("panel_gee_convergence").first()
    assert convergence.converged and 1 < convergence.iterations < 50
