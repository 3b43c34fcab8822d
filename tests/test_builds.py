"""Tests for the build jobs' side outputs and their handling of interruptions and incomplete source data."""

from __future__ import annotations

import logging
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tallyloom.errors import DataCheckError, MissingColumnsError, MissingSourceError
from tallyloom.layers import combined, health, load, panel
from tallyloom.plans.build import dictionary, sheets
from tallyloom.plans.build import panel as panel_jobs
from tallyloom.plans.build.combined import combined_individuals, load_combined
from tallyloom.plans.build.health import add_merged_risk_band, health_risk_band_rewrite
from tallyloom.plans.build.rebuild import LAYER_UNIT_KEYS, survey_layers_rebuild
from tallyloom.plans.quality.validation import validate_stored
from tallyloom.runtime import create_small_dataframe
from tallyloom.sources import schemas
from tallyloom.sources.store import TableStore
from tests.support import (
    assert_same_table,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    write_source,
)


@pytest.fixture
def delivery(odd, tmp_path) -> Path:
    """Copy the raw tables to a temporary folder that a test can modify."""
    return Path(shutil.copytree(odd, tmp_path / "delivery"))


def test_missing_wave_column_logs_warning_and_build_succeeds(
    spark, delivery, store, caplog
):
    wave_path = delivery / "panel_wave_l.parquet"
    pq.write_table(pq.read_table(wave_path).drop_columns("l_jbhrs"), wave_path)
    with caplog.at_level(logging.WARNING):
        result_df = panel_jobs.panel_standardise(spark, str(delivery), store.root)
    assert "panel_wave_l lacks the columns l_jbhrs" in caplog.text
    assert collect_sorted_rows(
        result_df.filter("jbhrs IS NOT NULL").select("wave").distinct()
    ) == [("K",), ("N",)]
    found_columns = [
        name for (name,) in collect_sorted_rows(store.read("panel_columns_found_l"))
    ]
    assert "l_jbhrs" not in found_columns and found_columns == sorted(
        store.read("panel_columns_of_interest_l").columns
    )


def test_waves_can_be_read_from_separate_folders(spark, odd, tmp_path):
    folders = {"K": odd, "L": odd, "N": str(tmp_path)}
    with pytest.raises(MissingSourceError, match="panel_wave_n"):
        panel_jobs.panel_core_build(spark, folders)
    shutil.copy(Path(odd) / "panel_wave_n.parquet", tmp_path)
    assert_same_table(
        panel_jobs.panel_core_build(spark, folders), run_sql(odd, "panel_core_build")
    )


def test_stored_panel_keeps_labels_and_is_partitioned_by_wave(spark, odd, store):
    n_rows = panel_jobs.panel_analysis_ready(spark, odd, store.root).count()
    columns = store.read("panel_analysis_ready").columns
    assert all(
        columns[columns.index(label) - 1] + "_label" == label
        for label in panel.LABEL_COLUMNS
    )
    (partition_path,) = Path(store.location("panel_analysis_ready")).glob(
        "*/survey_wave=L"
    )
    assert 3 * pq.read_table(partition_path).num_rows == n_rows


def test_adding_risk_band_is_idempotent(spark, odd, store):
    health_risk_band_rewrite(spark, odd, store.root)
    assert_same_table(
        add_merged_risk_band(store), run_sql(odd, "health_analysis_ready")
    )


def test_invalid_health_tables_fail_the_build(spark, odd):
    respondents_df = load.health(spark, odd)
    with pytest.raises(DataCheckError, match="disagree"):
        health.check_problem_flag(respondents_df.withColumn("problem_gambling", lit(0)))
    with pytest.raises(MissingColumnsError, match="pgsi_3cat"):
        health.harmonise(respondents_df.drop("pgsi_3cat"))


@pytest.mark.parametrize(
    "job",
    [
        sheets.participation_sheet_clean,
        sheets.activities_sheet_clean,
        sheets.reasons_sheet_long,
        sheets.feelings_sheet_clean,
    ],
)
def test_missing_sheet_is_skipped(spark, tmp_path, empty, store, caplog, job):
    with caplog.at_level(logging.WARNING):
        assert_same_table(
            job(spark, str(tmp_path), store.root), run_sql(empty, job.__name__)
        )
    assert "was not found" in caplog.text and not Path(store.root).exists()


def test_combined_table_round_trips(spark, odd, store):
    with pytest.raises(MissingSourceError, match=store.root):
        load_combined(spark, store.root)
    written_df = combined_individuals(spark, odd, store.root)
    assert_same_table(load_combined(spark, store.root), written_df)


def test_combine_surveys_fills_missing_shared_column_with_null(spark):
    survey_df = create_small_dataframe(
        spark, [(1, "male")], "participant_id bigint, sex_harmonised string"
    )
    combined_df = combined.combine_surveys(survey_df, survey_df.drop("sex_harmonised"))
    assert collect_sorted_rows(combined_df) == [
        ("HSE", "HSE_1", 1, "male"),
        ("UKHLS", "UKHLS_1", 1, None),
    ]


def test_variable_dictionaries_round_trip(spark, odd, store):
    result_df = dictionary.variable_dictionary_build(spark, odd, store.root)
    assert_same_table(store.read("variable_dictionaries"), result_df)
    assert_same_table(
        store.read("panel_variable_dictionary"),
        result_df.filter("source_name IN ('K', 'L', 'N')"),
    )


def test_constructs_are_checked_against_the_variable_dictionary(spark, tmp_path):
    dictionary_entries = [
        ("health", " SEX", "Sex"),
        ("K", "k_mhealthtyp1", "Anxious"),
        ("N", "N_mhgad", "Worried"),
        ("L", "k_sex_dv", ""),
    ]
    rows = (
        {"source_name": source, "column_no": 1, "var_name": name, "var_label": label}
        for source, name, label in dictionary_entries
    )
    result_df = dictionary.harmonisation_dictionary(
        spark, write_source(tmp_path, schemas.VARIABLE_DICTIONARY, rows)
    )
    constructs = {row.construct: row for row in result_df.collect()}
    assert len(constructs) == 16
    assert {name for name, row in constructs.items() if row.available_in_all} == {
        "Sex",
        "Age",
        "Survey year",
    }
    assert {name for name, row in constructs.items() if row.hse_documented} == {"Sex"}
    assert {
        name: row.ukhls_waves for name, row in constructs.items() if row.ukhls_waves
    } == {"Anxiety": "KN"}


def test_validation_counts_and_lists_invalid_values(spark, store):
    rows = [(1, "male", "75+", 2018), (2, "Male", None, None), (2, "Male", None, None)]
    schema = "participant_id bigint, sex_harmonised string, age_group_harmonised string, survey_year_harmonised int"
    summary = validate_stored(
        {"health_harmonise": create_small_dataframe(spark, rows, schema)}, store
    ).first()
    assert (summary.invalid_values, summary.repeated_rows, summary.year_missing) == (
        4,
        1,
        2,
    )
    invalid_values_df = store.read("harmonised_invalid_values").drop("dataset")
    assert collect_sorted_rows(invalid_values_df) == [
        ("age_group_harmonised", None, 2),
        ("sex_harmonised", "Male", 2),
    ]
    assert store.read("harmonised_variables").filter("present").count() == 3


def test_rebuild_writes_nothing_if_required_column_is_missing(spark, delivery, store):
    survey_path = delivery / "health_survey.parquet"
    pq.write_table(pq.read_table(survey_path).drop_columns("pgsisc"), survey_path)
    with pytest.raises(MissingColumnsError, match="pgsisc"):
        survey_layers_rebuild(spark, str(delivery), store.root)
    assert not Path(store.root).exists()


def test_resumed_rebuild_skips_completed_layers_unless_inputs_changed(
    spark, delivery, store, monkeypatch
):
    original_publish = TableStore.publish

    def fail_on_harmonised_panel(self, name, *args, **kwargs):
        if name == "panel_harmonise":
            raise InterruptedError
        return original_publish(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", fail_on_harmonised_panel)
        survey_layers_rebuild(spark, str(delivery), store.root)
    assert store.current("combined_individuals") is None

    survey_path = delivery / "health_survey.parquet"
    pq.write_table(pq.read_table(survey_path).slice(100), survey_path)
    summary_df = survey_layers_rebuild(spark, str(delivery), store.root)
    assert_same_table(summary_df, run_sql(str(delivery), "survey_layers_rebuild"))
    versions = {name: store.current(name).number for name in LAYER_UNIT_KEYS}
    assert versions == {
        name: 2 if name.startswith("health") else 1 for name in LAYER_UNIT_KEYS
    }
    assert store.read("layer_columns").select("layer").distinct().count() == len(
        LAYER_UNIT_KEYS
    )


def test_rebuild_stores_same_panel_without_sorting_or_shuffling_labels(
    spark, odd, store, monkeypatch
):
    labelled_plans, sorted_row_counts = [], []
    for method in ("save", "parquet"):

        def spy_write(
            writer, *args, original_write=getattr(DataFrameWriter, method), **kwargs
        ):
            if any(name.endswith("_label") for name in writer._df.columns):
                labelled_plans.append(physical_plan(writer._df))
            if kwargs.get("partitionBy"):
                sorted_row_counts.append(writer._df.count())
            return original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, spy_write)
    survey_layers_rebuild(spark, odd, store.root)
    assert labelled_plans and not any(
        re.search("Aggregate.*_label|Window", plan) for plan in labelled_plans
    )
    assert sum(sorted_row_counts) == 0
    assert_same_table(
        store.read("panel_analysis_ready"),
        panel.build_labelled_panel(panel.read_waves(spark, odd)).toArrow(),
    )


def test_balancing_stored_waves_by_id_matches_balance_waves(large_spark):
    duplicate_rows = [(1, 5, "first"), (1, 5, "first"), (1, 6, "later")]
    skewed_rows = [(2, 100 + n, f"try {n}") for n in range(90)]
    edge_case_rows = [
        (3, 5, "same number"),
        (None, 7, "nobody"),
        (4, None, "no number"),
        (1, None, "no number"),
    ]
    schema = "pidp bigint, record_no bigint, answer string"
    waves = {
        wave: create_small_dataframe(
            large_spark,
            [
                *duplicate_rows,
                *skewed_rows,
                *edge_case_rows,
                (50 + wave.number, 8, "one wave"),
            ],
            schema,
        )
        for wave in schemas.WAVES
    }
    actual = collect_sorted_rows(
        panel.balance_stored_waves(waves).select("pidp", "record_no", "answer", "wave")
    )
    assert (
        actual == collect_sorted_rows(panel.balance_waves(waves).drop("wave_num"))
        and len(actual) == 15
    )
