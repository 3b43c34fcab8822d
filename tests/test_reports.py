"""Test report filters, approximate aggregations and random sampling."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyloom.errors import MissingColumnsError, SelectionError
from tallyloom.functions.codebooks import (
    AGE_BANDS,
    AGE_GROUP_TO_BAND,
    PANEL_MISSING_CODES,
)
from tallyloom.layers import load
from tallyloom.operators.selection import Selection
from tallyloom.plans.quality.profiles import respondent_sample
from tallyloom.plans.quality.raw_checks import (
    approx_distinct_profile,
    approx_panel_quantiles,
)
from tallyloom.plans.reports.comparison import (
    combined_composition,
    triangulation_scaled,
)
from tallyloom.plans.reports.health import health_insights_filtered
from tallyloom.plans.reports.panel import (
    KEY_VARIABLES,
    geography_weighted_means,
    panel_correlations,
)
from tallyloom.runtime import create_small_dataframe
from tests.support import collect_sorted_rows, run_sql_to_pandas, to_pandas


def _load_valid_raw_values(source_dir: str, wave: str, variable: str) -> np.ndarray:
    if wave == "all":
        return np.concatenate(
            [
                _load_valid_raw_values(source_dir, wave_code, variable)
                for wave_code in "KLN"
            ]
        )
    column = variable if variable == "pidp" else f"{wave.lower()}_{variable}"
    path = Path(source_dir) / f"panel_wave_{wave.lower()}.parquet"
    values = (
        pd.read_parquet(path, columns=[column], dtype_backend="pyarrow")[column]
        .dropna()
        .to_numpy()
    )
    return values[~np.isin(values, list(PANEL_MISSING_CODES)) & ~np.isnan(values)]


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    estimates = to_pandas(approx_panel_quantiles(spark, source_dir)).sort_values(
        "level_pct"
    )
    assert len(estimates) == 4 * 3 * 7
    for (wave, variable), quantiles in estimates.groupby(["wave", "variable"]):
        values = np.sort(_load_valid_raw_values(source_dir, wave, variable))
        ranks = quantiles.level_pct / 100 * len(values)
        tolerance = 0.0002 * len(values) + 1
        assert (quantiles.n == len(values)).all() and quantiles.estimate.isin(
            values
        ).all()
        assert (
            np.searchsorted(values, quantiles.estimate, "left") <= ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, quantiles.estimate, "right") >= ranks - tolerance
        ).all()
        assert quantiles.estimate.is_monotonic_increasing


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_approx_distinct_counts(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(approx_distinct_profile(spark, source_dir))
    assert len(estimates) == 12
    for wave, variable, n_values, estimate in estimates:
        values = _load_valid_raw_values(source_dir, wave, variable)
        assert n_values == len(values) and estimate == pytest.approx(
            len(np.unique(values)), rel=0.03
        )


def test_respondent_sample_is_reproducible_and_representative(spark, small, odd):
    population = to_pandas(respondent_sample(spark, small, size=10**5))
    assert len(population) == len(run_sql_to_pandas(small, "health_harmonise"))
    sample_df = respondent_sample(spark, small)
    sample = to_pandas(sample_df)
    assert sample.participant_id.nunique() == len(sample.merge(population)) == 1000
    np.testing.assert_allclose(
        sample.iloc[:, 1:].mean(), population.iloc[:, 1:].mean(), atol=0.05
    )
    assert (
        sample.participant_id < population.participant_id.median()
    ).mean() == pytest.approx(0.5, abs=0.05)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        respondent_sample(spark, small)
    )
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        respondent_sample(spark, small, seed=1)
    )

    responses = (
        run_sql_to_pandas(odd, "health_analysis_ready")
        .set_index("participant_id")
        .sort_index()
    )
    expected = responses[
        ["income_group", "social_class", "ghq12_score", "pgsi_score", "bmi"]
    ].notna()
    assert collect_sorted_rows(respondent_sample(spark, odd)) == list(
        expected.itertuples(name=None)
    )


def test_health_insights_filters(spark, odd):
    row_filter = Selection(
        sexes=["female"],
        age_groups=["45–49", "85+"],
        risk_bands=["No risk"],
        distress=["Distressed"],
    )
    expected = run_sql_to_pandas(odd, "health_analysis_ready").query(
        "sex == 'female' and age_group in ('45–49', '85+') and pgsi_3cat == 'No risk' and ghq12_score >= 4"
    )
    summary_row = (
        health_insights_filtered(spark, odd, row_filter).where("sex = 'all'").first()
    )
    assert summary_row.n == len(
        expected
    ) > 0 and summary_row.mean_ghq12 == pytest.approx(expected.ghq12_score.mean())
    no_match_df = health_insights_filtered(
        spark, odd, Selection(sexes=["it's unknown"])
    )
    assert collect_sorted_rows(no_match_df) == [
        ("all", "all", 0, None, None, None, None)
    ]


def test_health_insights_error_lists_missing_columns(spark, odd, store):
    store.publish(
        "health_analysis_ready", load.health(spark, odd).drop("sex", "ghq12_score")
    )
    with pytest.raises(
        MissingColumnsError, match="health_analysis_ready .* sex, ghq12_score"
    ):
        health_insights_filtered(spark, store.root)


def test_panel_and_combined_filters(spark, odd):
    row_filter = Selection(sexes=["male"], countries=["England"], waves=["K", "N"])
    means = to_pandas(geography_weighted_means(spark, odd, row_filter)).query(
        "geo_level == 'country'"
    )
    rows = run_sql_to_pandas(odd, "panel_analysis_ready").query(
        "sex == 'male' and country == 'England' and survey_wave != 'L'"
    )
    assert list(means.n) == [rows.mental_health_score.count()] * 2

    composition = to_pandas(
        combined_composition(
            spark, odd, Selection(age_groups=["75+"], years=[2018, 2019])
        )
    )
    rows = run_sql_to_pandas(odd, "combined_individuals")
    expected = rows[
        (rows.age_group_harmonised == "75+")
        & rows.survey_year_harmonised.isin([2018, 2019])
    ]
    assert set(composition.query("scope == 'all'").groupby("dimension").n.sum()) == {
        len(expected)
    }


def test_supported_filters_apply_and_unsupported_filters_raise(spark, odd):
    means_df = geography_weighted_means(
        spark, odd, Selection(years=[2019, 2020], age_groups=["80–84"])
    )
    rows = run_sql_to_pandas(odd, "panel_analysis_ready").query(
        "age_years >= 75 and interview_year in (2019, 2020)"
    )
    assert (
        to_pandas(means_df).n.sum()
        == 4 * len(rows.dropna(subset=["mental_health_score", "sex", "region"]))
        > 0
    )
    with pytest.raises(SelectionError, match="risk_bands, distress"):
        geography_weighted_means(
            spark, odd, Selection(risk_bands=["No risk"], distress=["Distressed"])
        )


@pytest.mark.parametrize(
    ("choice", "groups", "bands", "ranges"),
    [
        ("25–29", ["25–29"], ["25–34"], ["25 to 34"]),
        ("75+", ["75–79", "80–84", "85+"], ["75+"], ["75 plus"]),
        ("16 to 24", ["16–19", "20–24"], ["18–24"], ["16 to 24"]),
    ],
)
def test_age_filter_maps_to_table_specific_categories(
    spark, choice, groups, bands, ranges
):
    def get_matching_labels(rows, schema: str, published: bool = False) -> list[str]:
        df = create_small_dataframe(spark, rows, schema)
        return [
            row[0]
            for row in collect_sorted_rows(
                Selection(age_groups=[choice]).apply(df, published=published)
            )
        ]

    age_schema = "age_group string, age_group_harmonised string"
    range_to_band = {
        "16 to 24": "18–24",
        "18 to 24": "18–24",
        "25 to 34": "25–34",
        "75 plus": "75+",
        None: "missing",
    }
    assert get_matching_labels(AGE_GROUP_TO_BAND.items(), age_schema) == groups
    assert get_matching_labels(zip(AGE_BANDS), "age_group_harmonised string") == bands
    assert get_matching_labels(range_to_band.items(), age_schema, published=True) == [
        *ranges,
        None,
    ]


def test_correlation_matrix_is_square_and_matches_pandas(spark, tiny, store):
    panel_correlations(spark, tiny, store.root)
    matrix = to_pandas(store.read("panel_correlation_matrix"))
    variables = list(KEY_VARIABLES)
    assert list(matrix.variable) == variables
    np.testing.assert_allclose(
        matrix[variables],
        run_sql_to_pandas(tiny, "panel_analysis_ready")[variables].corr(),
    )


def test_triangulation_matrices_match_pivoted_scaled_measures(spark, tiny, store):
    scaled = to_pandas(triangulation_scaled(spark, tiny, store.root))
    matrix = (
        to_pandas(store.read("triangulation_matrices"))
        .query("measure == 'ghq'")
        .iloc[:, 2:]
    )
    np.testing.assert_allclose(
        matrix, scaled.pivot(index="sex", columns="age_group", values="ghq_scaled")
    )
