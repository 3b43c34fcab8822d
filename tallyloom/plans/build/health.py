"""Jobs that build the health survey tables and score the item-level export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyloom.functions.bands import merged_risk_band_from_score
from tallyloom.functions.codebooks import MISSING
from tallyloom.functions.text import normalize_answer, nullify_empty_cell
from tallyloom.layers import health, load
from tallyloom.operators.columns import (
    normalise_missing,
    move_columns_to_front,
    select_existing,
    snake_case_columns,
    stack,
)
from tallyloom.sources import raw
from tallyloom.sources.schemas import HEALTH_ITEM_EXPORT, HEALTH_SURVEY
from tallyloom.sources.store import TableStore


def _load_model_ready(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.build_model_ready(raw.read(spark, source_dir, HEALTH_SURVEY))


def health_model_ready(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw health survey, producing raw, cleaned and label columns for each variable.

    The gambling risk band and problem gambling flag are the last columns.
    """
    return TableStore(spark, output_dir).publish(
        "health_model_ready", _load_model_ready(spark, source_dir)
    )


def health_analysis_ready(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned health survey with readable column names for downstream analysis.

    Nothing is written unless the problem gambling flag is 1 for exactly the rows in the highest risk band.
    """
    respondents_df = health.check_problem_flag(
        health.build_analysis_ready(_load_model_ready(spark, source_dir))
    )
    return TableStore(spark, output_dir).publish(
        "health_analysis_ready", respondents_df
    )


def add_merged_risk_band(
    store: TableStore, table_name: str = "health_analysis_ready"
) -> DataFrame:
    """Add ``pgsi_3cat`` to a stored table in place. The update is idempotent."""
    return store.update(table_name, health.with_merged_risk_band)


def health_risk_band_rewrite(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the health table, add the three-level risk band in place, and cross-check the band.

    Returns respondent and problem gambler counts for each combination of the stored bands and a band
    derived directly from the score. Stored and derived bands agree for integer scores within the scale's range.
    """
    store = TableStore(spark, output_dir)
    store.publish(
        "health_analysis_ready",
        health.with_readable_names(_load_model_ready(spark, source_dir)),
    )
    banded_df = add_merged_risk_band(store).withColumn(
        "score_band", merged_risk_band_from_score("pgsi_score")
    )
    return (
        banded_df.fillna(MISSING, ["pgsi_category", "pgsi_3cat", "score_band"])
        .groupBy("pgsi_category", "pgsi_3cat", "score_band")
        .agg(
            count("*").alias("n"),
            count_if(col("problem_gambling") == 1).alias("n_flagged"),
        )
    )


def publish_harmonised_health(
    spark: SparkSession, source_dir: str, store: TableStore
) -> DataFrame:
    """Publish the analysis-ready table with harmonised categories and return all its columns."""
    return store.publish(
        "health_harmonise", health.harmonise(load.health(spark, source_dir))
    )


def health_harmonise(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the health survey to the harmonised sex, age, year, income and risk categories."""
    harmonised_df = publish_harmonised_health(
        spark, source_dir, TableStore(spark, output_dir)
    )
    return select_existing(harmonised_df, health.HARMONISED_COLUMNS)


def health_item_scoring(
    spark: SparkSession, source_dir: str, unanswered_is_zero: bool = False
) -> DataFrame:
    """Compute distress and gambling scores, flags and bands from the string columns of the item-level export.

    The export may be Parquet or CSV. CSV files may have different headers, and a file without item columns
    falls back to its precomputed scores.
    """
    raw_dfs = raw.read_stored_parts(spark, source_dir, HEALTH_ITEM_EXPORT)
    conformed_dfs = (raw.conform_to_schema(df, HEALTH_ITEM_EXPORT) for df in raw_dfs)
    return stack(
        health.score_items(df, unanswered_is_zero=unanswered_is_zero)
        for df in conformed_dfs
    )


def item_export_tidy(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: Sequence[str] = ("seriala", "psu", "wt_int"),
    cleaned: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the full item-level export with snake-case headers, nulls for non-responses and key columns first.

    The ``cleaned`` columns (all string columns by default) are trimmed and lower-cased. Columns in ``first``
    are moved to the front if present. The transformation is idempotent.
    """
    renamed_dfs = map(
        snake_case_columns, raw.read_stored_parts(spark, source_dir, HEALTH_ITEM_EXPORT)
    )
    export_df = stack(
        raw.conform_to_schema(df, HEALTH_ITEM_EXPORT, undeclared=True)
        for df in renamed_dfs
    )
    normalised_df = move_columns_to_front(normalise_missing(export_df, cleaned), first)
    return TableStore(spark, output_dir).publish("item_export_tidy", normalised_df)


def text_answers_normalise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise the export's free-text answers: sex, age range, yes/no values and empty remarks."""
    return health.with_parsed_answers(
        raw.read(spark, source_dir, HEALTH_ITEM_EXPORT)
    ).select(
        "seriala",
        "sex_clean",
        "age_band",
        "online_flag",
        normalize_answer("remarks").alias("remarks_lower"),
        nullify_empty_cell("remarks").alias("remarks_tidy"),
    )
