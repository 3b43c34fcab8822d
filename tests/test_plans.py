"""Check the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tallyloom.catalog import JOBS
from tallyloom.layers import health, load, panel
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.selection import Selection
from tallyloom.runtime import checkpoint, get_shared_folder, materialise_to_parquet
from tallyloom.sources import raw, schemas
from tests.support import physical_plan, collect_sorted_rows

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def _model_ready_panel(spark, folder):
    waves = panel.read_waves(spark, folder)
    return panel.model_ready(
        panel.standardise(panel.union_waves(waves)), panel.waves_using_codes(waves)
    )


def _harmonised_panel(spark, folder):
    balanced_df = panel.build_labelled_panel(panel.read_waves(spark, folder))
    return panel.with_income_quintile(
        panel.with_shared_categories(balanced_df), [1.0, 2.0, 3.0, 4.0]
    )


def _model_ready_health(spark, folder):
    return health.build_model_ready(raw.read(spark, folder, schemas.HEALTH_SURVEY))


def _final_plan(df) -> str:
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "table",
    [
        _model_ready_panel,
        _harmonised_panel,
        _model_ready_health,
        load.harmonised_health,
    ],
)
def test_wide_table_codegen_stays_within_jit_limit(spark, tiny, capsys, table):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table(session, tiny).explain("codegen")
    method_sizes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    )
    assert max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_balanced_panel_shuffles_each_wave_once_and_prunes_columns(spark, tiny):
    plan = _final_plan(load.panel(spark, tiny, ["age_years"]))
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == len(schemas.WAVES)
    assert "ReadSchema: struct<pidp:bigint,record_no:bigint,k_age_dv:int>" in plan


@pytest.mark.parametrize("name", ["panel_harmonise", "dashboard_extracts_refresh"])
def test_balanced_panel_is_materialised_once(spark, tiny, monkeypatch, name):
    inputs_per_write = []
    for method in ("save", "parquet"):

        def write_spy(
            writer, *args, original_write=getattr(DataFrameWriter, method), **kwargs
        ):
            inputs_per_write.append(writer._df.inputFiles())
            return original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, write_spy)
    JOBS[name](spark, tiny)
    assert (
        sum(any("panel_wave_k" in file for file in files) for files in inputs_per_write)
        == 1
    )


def test_running_totals_materialise_and_shuffle_large_groups_once(large_spark):
    df = large_spark.range(500).selectExpr("id % 2 AS key", "id")
    plan = _final_plan(running_totals(df, ["key"], ["id"], {"id": col("id")}))
    exchange_children = re.findall(r"\bExchange hashpartitioning.*\n(.*)", plan)
    assert (
        "_slice" in plan
        and sum("HashAggregate" not in child for child in exchange_children) == 1
    )
    assert len(set(re.findall(r"InMemoryFileIndex\(1 paths\)\[[^],]*", plan))) == 1


def test_invalid_prediction_filters_are_pushed_down(spark, tiny):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?), ReadSchema",
        physical_plan(JOBS["threshold_sweep"](spark, tiny)),
    )
    assert (
        "y_true" in pushed_filters and "GreaterThanOrEqual(score,0.0)" in pushed_filters
    )


def test_health_insights_pushes_down_filters_on_raw_codes(spark, tiny):
    df = JOBS["health_insights_filtered"](
        spark, tiny, Selection(sexes=["female"], age_groups=["25–34"])
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(sex,2\), In\(age16g5, \[3,4\]\)", physical_plan(df)
    )


@pytest.mark.parametrize(
    "name", ["health_item_scoring", "risk_stratified_split", "linear_attribution"]
)
def test_row_level_results_avoid_shuffles_and_python_udfs(spark, tiny, name):
    assert not re.search(
        "Exchange|Python|Pandas", physical_plan(JOBS[name](spark, tiny))
    )


def test_top_reasons_apply_window_group_limit_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit .* Partial",
        physical_plan(JOBS["top_gambling_reasons"](spark, tiny)),
    )


def test_checkpoint_is_read_from_shared_folder(spark):
    checkpoint_file = (
        checkpoint(spark.range(3))
        ._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
    )
    assert get_shared_folder(spark).removeprefix("file:") in checkpoint_file.get()


def test_materialise_to_parquet_uses_shared_folder_and_supports_column_pruning(spark):
    df = materialise_to_parquet(spark.range(3).selectExpr("id", "string(id) AS text"))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )
    assert "ReadSchema: struct<id:bigint>" in physical_plan(df.select("id"))
    assert collect_sorted_rows(df) == [(0, "0"), (1, "1"), (2, "2")]


def test_published_panel_is_not_copied_on_reread(spark, store):
    published_df = store.publish(
        "panel_harmonise", spark.range(3).toDF("participant_id")
    )
    assert set(
        load.panel(spark, store.root, ["participant_id"], reread=True).inputFiles()
    ) == set(published_df.inputFiles())


def test_filters_do_not_duplicate_regex_parsing(spark, tiny):
    assert (
        physical_plan(JOBS["weighted_online_gambling"](spark, tiny)).count(
            "regexp_extract(age_text"
        )
        == 1
    )
    age_df = load.participation(spark, tiny, with_shares=False).where(
        "group_type = 'age'"
    )
    assert physical_plan(age_df).count("regexp_replace(") == 1
