"""The individual-level union of the health survey and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyloom.operators.columns import select_existing, stack

HEALTH, PANEL, PUBLISHED = "HSE", "UKHLS", "GSGB"

SHARED_CATEGORIES = (
    "sex_harmonised",
    "age_group_harmonised",
    "survey_year_harmonised",
    "income_quintile_harmonised",
)
SHARED_COLUMNS = ("participant_id", *SHARED_CATEGORIES)
COLUMNS = tuple(sorted([*SHARED_COLUMNS, "dataset", "global_id"]))


def combine_surveys(health_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Union the harmonised tables' shared columns in alphabetical order, filling any absent from one side with null.

    ``global_id`` uniquely identifies participants across surveys. Panel members keep one row per wave.
    """
    combined_df = stack(
        select_existing(df, SHARED_COLUMNS).withColumn("dataset", lit(dataset))
        for dataset, df in ((HEALTH, health_df), (PANEL, panel_df))
    )
    return select_existing(
        combined_df.withColumn(
            "global_id", expr("concat(dataset, '_', participant_id)")
        ),
        COLUMNS,
    )
