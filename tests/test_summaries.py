"""Tests for descriptive reports, using small synthetic datasets whose results can be verified by hand."""

from __future__ import annotations

import pytest

from tallyloom.catalog import JOBS
from tallyloom.sources import schemas
from tests.support import collect_sorted_rows, wave_rows, write_source

HEALTH_ROWS = [
    {"seriala": 1, "sex": 1, "age16g5": 3, "hhinc3": 1, "ghq12scr": 1.0, "pgsisc": 0.0},
    {
        "seriala": 2,
        "sex": 1,
        "age16g5": 4,
        "hhinc3": -9,
        "ghq12scr": 5.0,
        "pgsisc": 0.0,
    },
    {
        "seriala": 3,
        "sex": 2,
        "age16g5": 15,
        "hhinc3": 96,
        "ghq12scr": -8.0,
        "pgsisc": 9.0,
    },
    {
        "seriala": 4,
        "sex": 3,
        "age16g5": -1,
        "hhinc3": None,
        "ghq12scr": float("nan"),
        "pgsisc": None,
    },
]
AGES_BY_WAVE = {
    "K": {1: 20, 2: 23, 3: 50, 4: 50},
    "L": {1: 21, 2: 24},
    "N": {1: 22, 2: 90, 3: 53},
}
ACTIVITY_ROWS = [
    (1, "Bingo rooms", "12%", "16%", "8%"),
    (2, " Bingo \xa0rooms", "0.2", "0.3", "0.1"),
    (2, "Dice", "0.5", "*", "0.5"),
]
FEELING_ROWS = [
    (1, "10 (Loved  it)", "8", "12"),
    (2, "10", "0.1", "0.2"),
    (2, "5", "0.25", None),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("few_rows")
    write_source(source_dir, schemas.HEALTH_SURVEY, HEALTH_ROWS)
    for wave in schemas.WAVES:
        records = (
            {"pidp": pidp, "record_no": pidp, "age_dv": age}
            for pidp, age in AGES_BY_WAVE[wave.letter].items()
        )
        write_source(source_dir, wave.source, wave_rows(wave, records))
    sheets = {
        schemas.SHEET_ACTIVITIES: ACTIVITY_ROWS,
        schemas.SHEET_FEELINGS: FEELING_ROWS,
        schemas.SHEET_PARTICIPATION: [(1, "Males 25 to 34", 40.0, 20.0, 9.0, 9.0)],
        schemas.SHEET_REASONS: [],
    }
    for source, sheet_rows in sheets.items():
        rows = (
            dict(zip(source.columns, (release, row_no, *cells)))
            for row_no, (release, *cells) in enumerate(sheet_rows)
        )
        write_source(source_dir, source, rows)
    return lambda name: JOBS[name](spark, str(source_dir))


def test_activities_differing_only_in_whitespace_are_grouped(report):
    gaps = collect_sorted_rows(report("activity_gap_by_sex"))
    assert gaps == [("Bingo rooms", 2, 16, 23, 9, 14), ("Dice", 1, 50, None, 50, None)]


def test_feelings_profile_includes_labels(report):
    assert collect_sorted_rows(report("feelings_profile")) == [
        (5, None, 1, 25, None),
        (10, "Loved it", 2, 9, 16),
    ]


def test_only_usable_values_count_as_answered(report):
    assert collect_sorted_rows(
        report("health_missing_reasons").filter(
            "variable IN ('ghq12_score', 'income_group')"
        )
    ) == [
        ("ghq12_score", "answered", 2, 50),
        ("ghq12_score", "don't know", 1, 25),
        ("ghq12_score", "no usable value", 1, 25),
        ("income_group", "answered", 1, 25),
        ("income_group", "no usable value", 2, 50),
        ("income_group", "refused", 1, 25),
    ]


def test_category_shares_exclude_missing_answers(report):
    shares = collect_sorted_rows(
        report("health_category_shares").filter("variable = 'sex'")
    )
    assert shares == [
        ("sex", "female", 2, 1, pytest.approx(100 / 3)),
        ("sex", "male", 1, 2, pytest.approx(200 / 3)),
    ]


def test_distress_group_means(report):
    expected_stats = (
        2,
        50,
        3,
        pytest.approx(8**0.5),
        pytest.approx(3 - 3.92),
        pytest.approx(3 + 3.92),
    )
    assert collect_sorted_rows(report("distress_group_means")) == [
        ("age", "25–34", *expected_stats),
        ("income", "1", 1, 0, 1, None, None, None),
        ("risk", "No risk", *expected_stats),
        ("sex", "male", *expected_stats),
    ]


def test_retention(report):
    assert collect_sorted_rows(report("panel_retention")) == [
        ("K", 1, 25, False),
        ("KLN", 2, 50, True),
        ("KN", 1, 25, False),
    ]


def test_balanced_panel_box_plot_stats(report):
    assert collect_sorted_rows(report("panel_box_numbers")) == [
        ("age_years", 6, 21.25, 22.5, 23.75, 20, 24, 1)
    ]


def test_age_bands_are_harmonised_across_sources(report):
    counts_df = report("harmonised_value_counts").filter(
        "variable = 'age_group_harmonised'"
    )
    assert collect_sorted_rows(counts_df.select("dataset", "category", "n")) == [
        ("GSGB", "25–34", 1),
        ("HSE", "25–34", 2),
        ("HSE", "75+", 1),
        ("HSE", "missing", 1),
        ("UKHLS", "18–24", 5),
        ("UKHLS", "75+", 1),
    ]


def test_source_profile_counts(report):
    counts_by_source = {
        row[0]: row[1:] for row in collect_sorted_rows(report("source_census"))
    }
    assert counts_by_source["activities"] == (3, 2, 7, 6, 1, 0) and counts_by_source[
        "health"
    ] == (4, 0, 24, 6, 8, 10)
    assert [
        counts_by_source[name][0]
        for name in ("panel", "participation", "reasons", "feelings")
    ] == [6, 1, 0, 3]
