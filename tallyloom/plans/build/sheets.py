"""Jobs that clean the published sheets. A missing sheet is reported, yields an empty DataFrame and is not written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.layers import sheets
from tallyloom.operators.columns import select_existing
from tallyloom.sources import raw, schemas
from tallyloom.sources.store import TableStore


def _publish_cleaned(
    store: TableStore,
    source_dir: str,
    source: schemas.Source,
    clean_fn: Callable[[DataFrame], DataFrame],
    table_name: str,
) -> DataFrame:
    sheet_df = raw.read_if_present(store.spark, source_dir, source)
    return (
        clean_fn(raw.create_empty_table(store.spark, source))
        if sheet_df is None
        else store.publish(table_name, clean_fn(sheet_df))
    )


def participation_sheet_clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the participation sheet: drop titles and footers, and classify each row's group label."""
    store = TableStore(spark, output_dir)
    source = schemas.SHEET_PARTICIPATION
    return _publish_cleaned(
        store,
        source_dir,
        source,
        sheets.clean_participation,
        "participation_sheet_clean",
    )


def activities_sheet_clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the gambling activities sheet: drop titles, sample bases and footnotes, and parse the percentages."""
    store = TableStore(spark, output_dir)
    source = schemas.SHEET_ACTIVITIES
    return _publish_cleaned(
        store, source_dir, source, sheets.clean_activities, "activities_sheet_clean"
    )


def reasons_sheet_long(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and publish the gambling reasons sheet, then return it unpivoted to one row per reason and sex."""
    store = TableStore(spark, output_dir)
    source = schemas.SHEET_REASONS
    return sheets.unpivot_reasons_by_sex(
        _publish_cleaned(
            store, source_dir, source, sheets.clean_reasons, "reasons_sheet_clean"
        )
    )


def feelings_sheet_clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the sheet of feelings about gambling into a score, its label and two percentages."""
    store = TableStore(spark, output_dir)
    source = schemas.SHEET_FEELINGS
    return _publish_cleaned(
        store, source_dir, source, sheets.clean_feelings, "feelings_sheet_clean"
    )


def publish_harmonised_participation(
    spark: SparkSession, source_dir: str, store: TableStore
) -> DataFrame:
    """Publish the participation sheet with harmonised categories and scale, and return all its columns."""
    cleaned_df = sheets.clean_participation(
        raw.read(spark, source_dir, schemas.SHEET_PARTICIPATION)
    )
    return store.publish(
        "participation_harmonise", sheets.harmonise_participation(cleaned_df)
    )


def participation_harmonise(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the published participation rates to the harmonised sex and age categories and rescale them to [0, 1].

    Also writes a report mapping each published age range to its harmonised band, for manual review.
    """
    store = TableStore(spark, output_dir)
    harmonised_df = publish_harmonised_participation(spark, source_dir, store)
    age_mapping_df = (
        harmonised_df.filter("age_group IS NOT NULL")
        .select("first_age", "age_group", "age_group_harmonised")
        .distinct()
    )
    store.publish_report(
        "participation_age_bands", age_mapping_df, ["first_age", "age_group"]
    )
    return select_existing(harmonised_df, sheets.HARMONISED_COLUMNS)
