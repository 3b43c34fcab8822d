"""Jobs that build the panel tables from the three raw waves."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.codebooks import SEXES
from tallyloom.functions.codes import decode
from tallyloom.layers import panel
from tallyloom.operators.columns import select_existing, stack
from tallyloom.runtime import run_concurrently, create_small_dataframe
from tallyloom.sources.schemas import WAVES, Wave
from tallyloom.sources.store import TableStore


def _wave_table_name(base_name: str, wave: Wave) -> str:
    return f"{base_name}_{wave.letter.lower()}"


def panel_standardise(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the raw waves to a common schema and decode sex, region and country.

    All records and missing-value codes are preserved. For each wave, writes the raw columns of interest,
    a report of which ones were found, and the standardised table.
    """
    store = TableStore(spark, output_dir)
    raw_waves = panel.scan_waves(spark, source_dir)

    def publish_standardised(wave: Wave) -> DataFrame:
        standardised_df = panel.standardise(
            panel.with_wave_columns(
                panel.select_wave_records(raw_waves[wave], wave), wave
            )
        )
        return store.publish(
            _wave_table_name("panel_standardise", wave), standardised_df
        )

    def publish_extract(wave: Wave) -> DataFrame:
        available_columns = raw_waves[wave].columns
        source_columns = (
            panel.resolve_source_column(name, wave, available_columns)
            for name in ("pidp", "record_no", *panel.ANSWERS_OF_INTEREST)
        )
        extract_df = select_existing(raw_waves[wave], source_columns)
        found_columns_df = create_small_dataframe(
            spark, ([name] for name in extract_df.columns), "variable string"
        )
        store.publish_report(
            _wave_table_name("panel_columns_found", wave), found_columns_df
        )
        return store.publish(
            _wave_table_name("panel_columns_of_interest", wave), extract_df
        )

    write_tasks = [
        partial(publish, wave)
        for publish in (publish_standardised, publish_extract)
        for wave in WAVES
    ]
    return stack(run_concurrently(spark, write_tasks)[: len(WAVES)])


def panel_model_ready(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace missing-value codes with nulls and record the reason in each variable's label column.

    All records are preserved. Writes one table per wave and one combining all waves.
    """
    store = TableStore(spark, output_dir)
    waves = panel.read_waves(spark, source_dir)
    cleaned_df = panel.model_ready(
        panel.standardise(panel.union_waves(waves)), panel.waves_using_codes(waves)
    )
    tables = {
        _wave_table_name("panel_model_ready", wave): cleaned_df.filter(
            col("wave") == wave.letter
        )
        for wave in WAVES
    }
    tables["panel_model_ready"] = cleaned_df
    return run_concurrently(
        spark, (partial(store.publish, name, df) for name, df in tables.items())
    )[-1]


def panel_analysis_ready(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the balanced panel: one cleaned row per wave for each participant interviewed in all three.

    Records are deduplicated by participant and wave, keeping the first one entered. The published table
    is partitioned by wave and also includes the label columns.
    """
    balanced_df = panel.build_labelled_panel(
        panel.read_waves(spark, source_dir), reread=True
    )
    published_df = TableStore(spark, output_dir).publish(
        "panel_analysis_ready",
        balanced_df,
        partition_by=["survey_wave"],
        known_values=panel.WAVE_LETTERS,
    )
    return select_existing(published_df, panel.ANALYSIS_COLUMNS)


def publish_harmonised_panel(
    spark: SparkSession, source_dir: str, store: TableStore
) -> DataFrame:
    """Publish the analysis-ready panel with harmonised categories and return all its columns."""
    balanced_df = panel.build_labelled_panel(
        panel.read_waves(spark, source_dir), reread=True
    )
    harmonised_df = panel.with_income_quintile(
        panel.with_shared_categories(balanced_df),
        panel.compute_income_cut_points(balanced_df),
    )
    return store.publish(
        "panel_harmonise",
        harmonised_df,
        partition_by=["survey_wave"],
        known_values=panel.WAVE_LETTERS,
    )


def panel_harmonise(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the balanced panel to the harmonised sex, age and year categories and add exact income quintiles.

    Quintiles are computed across all waves, and tied incomes fall in the same quintile.
    """
    harmonised_df = publish_harmonised_panel(
        spark, source_dir, TableStore(spark, output_dir)
    )
    return select_existing(harmonised_df, panel.HARMONISED_COLUMNS)


def panel_core_build(spark: SparkSession, source_dir: panel.WaveFolders) -> DataFrame:
    """Build the dashboard's nine-column panel from each participant's first record per wave, decoding only sex.

    Participants need not appear in every wave. Anxiety is populated only for waves that asked the newer question.
    If the waves are stored separately, pass a mapping from wave letter to directory as ``source_dir``.
    """
    answer_columns = ["sex_dv", "age_dv", "gor_dv", "fimnnet_dv", "scghq1_dv", "mhgad"]
    return panel.deduplicate_waves(
        panel.read_waves(spark, source_dir, answer_columns)
    ).select(
        col("pidp").alias("participant_id"),
        col("wave").alias("survey_wave"),
        col("wave_num").alias("wave_number"),
        decode("sex_dv", SEXES).alias("sex"),
        col("age_dv").alias("age_years"),
        col("gor_dv").alias("region"),
        col("fimnnet_dv").alias("net_monthly_income"),
        col("scghq1_dv").alias("mental_health_score"),
        col("mhgad").alias("anxiety_level"),
    )


def panel_merge_csv_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the core variables of every raw record to CSV and return the data read back from the export.

    ``pgsi`` is null for waves that have no gambling score.
    """
    waves = panel.read_waves(
        spark, source_dir, ["sex_dv", "age_dv", "gor_dv", "gamble_pgsi", "scghq1_dv"]
    )
    export_df = panel.union_waves(waves).selectExpr(
        "pidp",
        "sex_dv AS sex",
        "age_dv AS age",
        "gor_dv AS region",
        "gamble_pgsi AS pgsi",
        "scghq1_dv AS ghq12",
        "lower(wave) AS wave",
    )
    return TableStore(spark, output_dir).publish_csv("panel_merged", export_df)
