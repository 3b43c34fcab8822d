"""Load the processed tables used by reports.

``folder`` holds either raw tables or the output of a build. Materialised tables are read directly;
otherwise they are derived from the raw tables as part of the report's query plan. At scale,
build once and point the reports at the output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.layers import combined as combined_layer
from tallyloom.layers import health as health_layer
from tallyloom.layers import panel as panel_layer
from tallyloom.layers import sheets
from tallyloom.operators.selection import Selection
from tallyloom.runtime import materialise_to_parquet
from tallyloom.sources import raw, schemas
from tallyloom.sources.store import TableStore

_QUINTILE = "income_quintile_harmonised"


def _read_or_derive(
    spark: SparkSession, folder: str, table: str, derive: Callable[[], DataFrame]
) -> DataFrame:
    store = TableStore(spark, folder)
    version = store.current(table)
    return store.read_version(table, version) if version else derive()


def health(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Load the analysis-ready health survey. ``selection`` is only a pushdown hint; callers must still apply it."""

    def derive() -> DataFrame:
        filters = {"sex": selection.sexes, "age16g5": selection.five_year_groups}
        raw_df = health_layer.filter_by_answers(
            raw.read(spark, folder, schemas.HEALTH_SURVEY), filters
        )
        return health_layer.build_analysis_ready(health_layer.build_model_ready(raw_df))

    return _read_or_derive(spark, folder, "health_analysis_ready", derive)


def harmonised_health(spark: SparkSession, folder: str) -> DataFrame:
    """Load the analysis-ready health survey with the shared categories."""
    return _read_or_derive(
        spark,
        folder,
        "health_harmonise",
        lambda: health_layer.harmonise(health(spark, folder)),
    )


def panel(
    spark: SparkSession, folder: str, columns: Sequence[str], *, reread: bool = False
) -> DataFrame:
    """Load the requested analysis-ready, label or harmonised columns of the balanced panel.

    Labels and income quintiles each need an extra pass over the waves, so they are computed only on request.
    Set ``reread`` when reading the result more than once, to materialise it and avoid recomputation.
    """

    def derive() -> DataFrame:
        if any(name in panel_layer.LABEL_COLUMNS for name in columns):
            panel_df = panel_layer.build_labelled_panel(
                panel_layer.read_waves(spark, folder)
            )
        else:
            panel_df = panel_layer.build_unlabelled_panel(
                panel_layer.read_waves(
                    spark, folder, panel_layer.get_required_answers(columns)
                )
            )
        panel_df = panel_layer.with_shared_categories(panel_df)
        if _QUINTILE not in columns:
            return (
                materialise_to_parquet(panel_df.select(*columns))
                if reread
                else panel_df
            )
        required_columns = dict.fromkeys(
            name for name in [*columns, "net_monthly_income"] if name != _QUINTILE
        )
        panel_df = materialise_to_parquet(panel_df.select(*required_columns))
        return panel_layer.with_income_quintile(
            panel_df, panel_layer.compute_income_cut_points(panel_df)
        )

    return _read_or_derive(spark, folder, "panel_harmonise", derive).select(*columns)


def load_combined(
    spark: SparkSession,
    folder: str,
    categories: Sequence[str] = combined_layer.SHARED_CATEGORIES,
) -> DataFrame:
    """Load the ids, ``dataset`` and the requested shared categories from the combined table."""
    columns = ["participant_id", *categories]

    def derive() -> DataFrame:
        return combined_layer.combine_surveys(
            harmonised_health(spark, folder).select(*columns),
            panel(spark, folder, columns),
        )

    return _read_or_derive(spark, folder, "combined_individuals", derive).select(
        *sorted([*columns, "dataset", "global_id"])
    )


def participation(
    spark: SparkSession, folder: str, *, with_shares: bool = True
) -> DataFrame:
    """Load the cleaned participation sheet with shared categories. Rescaled shares require an extra pass."""

    def derive() -> DataFrame:
        cleaned_df = sheets.clean_participation(
            raw.read(spark, folder, schemas.SHEET_PARTICIPATION)
        )
        return (
            sheets.harmonise_participation(cleaned_df)
            if with_shares
            else sheets.with_shared_categories(cleaned_df)
        )

    return _read_or_derive(spark, folder, "participation_harmonise", derive)


def activities(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned sheet of gambling activities."""

    def derive() -> DataFrame:
        return sheets.clean_activities(
            raw.read(spark, folder, schemas.SHEET_ACTIVITIES)
        )

    return _read_or_derive(spark, folder, "activities_sheet_clean", derive)


def reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned sheet of reasons for gambling, with one row per sheet line."""

    def derive() -> DataFrame:
        return sheets.clean_reasons(raw.read(spark, folder, schemas.SHEET_REASONS))

    return _read_or_derive(spark, folder, "reasons_sheet_clean", derive)


def feelings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned sheet of feelings about gambling."""

    def derive() -> DataFrame:
        return sheets.clean_feelings(raw.read(spark, folder, schemas.SHEET_FEELINGS))

    return _read_or_derive(spark, folder, "feelings_sheet_clean", derive)
