"""Tests comparing dashboard pages under different filters with pandas reference results."""

from __future__ import annotations

import shutil
from pathlib import Path

import pandas as pd
import pytest

from tallyloom.operators.selection import Selection
from tallyloom.plans.reports.dashboard import (
    PAGES,
    PREVIEW_ROWS,
    dashboard_extracts_refresh,
)
from tallyloom.plans.reports.published import participation_insights_filtered
from tallyloom.sources import schemas
from tests.support import (
    collect_sorted_rows,
    run_sql_to_pandas,
    to_pandas,
    write_source,
)

PAGE_NAMES = {page.name for page in PAGES}


def _index_extract_values(extracts_pdf: pd.DataFrame) -> pd.Series:
    return extracts_pdf.set_index(
        ["page", "extract", "series", "category"], verify_integrity=True
    ).value.sort_index()


@pytest.fixture
def sheets(tmp_path) -> str:
    """Write synthetic sheets for two releases, one using percentages and one using proportions."""
    sheet_data = {
        schemas.SHEET_PARTICIPATION: (
            ("group_label", "pct_all", "pct_no_lottery"),
            [
                ("All adults", 40.0, 20.0),
                ("All again", 99.0, 99.0),
                ("All males", 50.0, 1.0),
                ("25 to 34", 30.0, 1.0),
            ],
            [
                ("All adults", 0.6, None),
                ("All females", 0.3, 0.1),
                ("75 plus", 0.1, 0.1),
                ("Males 75 plus", 0.2, 0.1),
            ],
        ),
        schemas.SHEET_REASONS: (
            ("reason", "pct_male", "pct_female"),
            [("For  fun", "10%", "20%"), ("n/a", "5", "5")],
            [(" For fun", "0.3", "*")],
        ),
        schemas.SHEET_FEELINGS: (
            ("feeling", "pct_all", "pct_excl_lottery"),
            [("10 (Loved  it)", "8", "12"), ("5", "30", None)],
            [("10 (Loved it)", "0.1", "0.2")],
        ),
    }
    for source, (columns, *releases) in sheet_data.items():
        rows = (
            {"release_id": release_id, "row_no": row_no, **dict(zip(columns, row))}
            for release_id, release_rows in enumerate(releases)
            for row_no, row in enumerate(release_rows)
        )
        write_source(tmp_path, source, rows)
    return str(tmp_path)


def test_survey_pages_match_pandas_reference(spark, odd, store):
    values = _index_extract_values(
        to_pandas(
            dashboard_extracts_refresh(
                spark, odd, store.root, Selection(sexes=["female"])
            )
        )
    )
    health_pdf = run_sql_to_pandas(odd, "health_analysis_ready").query(
        "sex == 'female'"
    )
    panel_pdf = run_sql_to_pandas(odd, "panel_analysis_ready").query("sex == 'female'")

    assert set(values.index.levels[0]) == PAGE_NAMES and values[
        "health", "rows", "all", "all"
    ] == len(health_pdf)
    assert values["health", "problem_gambling_pct", "all", "all"] == pytest.approx(
        100 * health_pdf.problem_gambling.mean()
    )
    expected_shares = 100 * health_pdf.pgsi_3cat.value_counts(normalize=True)
    assert values["health", "pgsi_3cat_distribution", "all"].to_dict() == pytest.approx(
        expected_shares.to_dict()
    )
    expected_means = panel_pdf.groupby("country").mental_health_score.mean()
    actual_means = values["panel", "mean_mental_health_by_country_and_sex", "female"]
    assert actual_means.to_dict() == pytest.approx(expected_means.to_dict())
    income_quintiles = (
        run_sql_to_pandas(odd, "combined_individuals")
        .query("sex_harmonised == 'female'")
        .income_quintile_harmonised
    )
    expected_shares = 100 * income_quintiles[
        income_quintiles != "missing"
    ].value_counts(normalize=True)
    assert values[
        "harmonised", "income_quintile_distribution", "all"
    ].to_dict() == pytest.approx(expected_shares.to_dict())
    preview_pdf = to_pandas(store.read("health_preview"))
    assert (
        sorted(preview_pdf.participant_id)
        == sorted(health_pdf.participant_id)[:PREVIEW_ROWS]
    )


def test_every_page_reports_row_count_and_unsupported_filters(spark, tiny):
    row_filter = Selection(age_groups=["25–29"], regions=["Nowhere"])
    pages_pdf = to_pandas(
        dashboard_extracts_refresh(spark, tiny, selection=row_filter)
    ).query("extract == 'rows'")
    counts, messages = (
        dict(zip(pages_pdf.page, pages_pdf[name])) for name in ("n", "message")
    )
    assert (
        set(counts) == PAGE_NAMES
        and counts["panel"] == 0
        and counts["participation"] > 0
    )
    assert (
        counts["health"]
        == (run_sql_to_pandas(tiny, "health_analysis_ready").age_group == "25–29").sum()
    )
    assert (
        counts["harmonised"]
        == (
            run_sql_to_pandas(tiny, "combined_individuals").age_group_harmonised
            == "25–34"
        ).sum()
    )
    assert (messages["panel"], messages["health"]) == (None, "not filtered by regions")


def test_published_page_headline_metrics_ignore_filters(spark, sheets):
    row_filter = Selection(sexes=["male", "female"], age_groups=["25–29"])
    values = _index_extract_values(
        to_pandas(dashboard_extracts_refresh(spark, sheets, selection=row_filter))
    ).dropna()
    assert values.droplevel("page").drop("rows").to_dict() == pytest.approx(
        {
            ("pct_all", "all", "all"): 50,
            ("pct_no_lottery", "all", "all"): 20,
            ("any_gambling_pct_by_age", "all", "25 to 34"): 30,
            ("any_gambling_pct_by_sex", "all", "male"): 50,
            ("any_gambling_pct_by_sex", "all", "female"): 30,
            ("pct_by_reason_and_sex", "male", "For fun"): 20,
            ("pct_by_reason_and_sex", "female", "For fun"): 20,
            ("all_gamblers_pct_by_feeling", "all", "10 Loved it"): 9,
            ("all_gamblers_pct_by_feeling", "all", "5"): 30,
            ("excluding_lottery_pct_by_feeling", "all", "10 Loved it"): 16,
        }
    )


def test_participation_insights_need_only_participation_sheet(
    spark, sheets, tmp_path, store
):
    (tmp_path / "alone").mkdir()
    shutil.copy(Path(sheets) / "sheet_participation.parquet", tmp_path / "alone")
    row_filter = Selection(sexes=["male"], age_groups=["75 plus"])
    assert collect_sorted_rows(
        participation_insights_filtered(
            spark, str(tmp_path / "alone"), store.root, row_filter
        )
    ) == [
        ("age", "75 plus", "all", 1, 10),
        ("pct_all", "all", "all", 2, 50),
        ("pct_no_lottery", "all", "all", 1, 20),
        ("rows", "all", "all", 6, 6),
        ("sex", "male", "all", 1, 50),
    ]
    assert [
        row[1] for row in collect_sorted_rows(store.read("participation_choices"))
    ] == ["25 to 34", "75 plus", "female", "male"]


def test_pages_with_missing_sources_are_skipped(spark, odd, tmp_path):
    shutil.copy(Path(odd) / "health_survey.parquet", tmp_path)
    extracts_pdf = to_pandas(dashboard_extracts_refresh(spark, str(tmp_path)))
    messages = extracts_pdf.dropna(subset="message").set_index("page").message
    assert set(messages.index) == PAGE_NAMES - {"health"}
    assert (
        "sheet_reasons was not found" in messages["reasons"]
        and (extracts_pdf.page == "health").sum() > 20
    )
