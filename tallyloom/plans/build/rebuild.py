"""End-to-end build pipeline, from the raw sources to the combined table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyloom.errors import DataCheckError
from tallyloom.layers import combined, health, panel, sheets
from tallyloom.operators.columns import stack
from tallyloom.operators.tables import fill_missing_categories
from tallyloom.plans.quality.validation import VALIDATED_TABLES, validate_stored
from tallyloom.runtime import checkpoint, run_concurrently, create_small_dataframe
from tallyloom.sources import raw, schemas
from tallyloom.sources.store import TableStore

log = logging.getLogger(__name__)

# Layers included in the row count summary, each mapped to its participant or release key column.
LAYER_UNIT_KEYS = {
    "panel_standardise": "pidp",
    "panel_model_ready": "pidp",
    "panel_analysis_ready": "participant_id",
    "panel_harmonise": "participant_id",
    "health_model_ready": "seriala",
    "health_analysis_ready": "participant_id",
    "health_harmonise": "participant_id",
    "participation_harmonise": "release_id",
    "activities_sheet_clean": "release_id",
    "reasons_sheet_long": "release_id",
    "feelings_sheet_clean": "release_id",
    "combined_individuals": "global_id",
}

_WAVE_SOURCES = [wave.source for wave in schemas.WAVES]
_SHEETS = (
    schemas.SHEET_PARTICIPATION,
    schemas.SHEET_ACTIVITIES,
    schemas.SHEET_REASONS,
    schemas.SHEET_FEELINGS,
)


@dataclass(frozen=True)
class _PipelineBranch:
    """A group of layers built from the same raw files. ``inputs`` is the fingerprint of those files."""

    store: TableStore
    inputs: str

    def layer(
        self, name: str, build_fn: Callable[[], DataFrame], wave_col: str | None = None
    ) -> DataFrame:
        """Return the stored layer if its input fingerprint matches; otherwise build and publish it."""
        version = self.store.current(name)
        if version and version.tags.get("inputs") == self.inputs:
            log.info("%s is up to date", name)
            return self.store.read_version(name, version)
        partition_kwargs = (
            {"partition_by": [wave_col], "known_values": panel.WAVE_LETTERS}
            if wave_col
            else {}
        )
        return self.store.publish(
            name, build_fn(), tags={"inputs": self.inputs}, **partition_kwargs
        )


def _build_panel(
    branch: _PipelineBranch, waves: Mapping[schemas.Wave, DataFrame]
) -> DataFrame:
    standardised_df = branch.layer(
        "panel_standardise", lambda: panel.standardise(panel.union_waves(waves)), "wave"
    )
    stored_waves = panel.split_by_wave(standardised_df)
    get_coded_waves = cache(partial(panel.waves_using_codes, stored_waves))

    def clean_records(df: DataFrame) -> DataFrame:
        return panel.model_ready(df, get_coded_waves())

    branch.layer("panel_model_ready", lambda: clean_records(standardised_df), "wave")
    # Labels double the row size, so add them after the shuffle that balances the panel.
    balanced_df = branch.layer(
        "panel_analysis_ready",
        lambda: panel.with_readable_names(
            clean_records(panel.balance_stored_waves(stored_waves))
        ),
        "survey_wave",
    )
    return branch.layer(
        "panel_harmonise",
        lambda: panel.with_income_quintile(
            panel.with_shared_categories(balanced_df),
            panel.compute_income_cut_points(balanced_df),
        ),
        "survey_wave",
    )


def _build_health(branch: _PipelineBranch, survey: DataFrame) -> DataFrame:
    model_ready_df = branch.layer(
        "health_model_ready", lambda: health.build_model_ready(survey)
    )
    analysis_ready_df = branch.layer(
        "health_analysis_ready",
        lambda: health.check_problem_flag(health.build_analysis_ready(model_ready_df)),
    )
    return branch.layer("health_harmonise", lambda: health.harmonise(analysis_ready_df))


def _build_sheets(branch: _PipelineBranch, printed: Sequence[DataFrame]) -> None:
    participation_df, activities_df, reasons_df, feelings_df = printed
    branch.layer(
        "participation_harmonise",
        lambda: sheets.harmonise_participation(
            sheets.clean_participation(participation_df)
        ),
    )
    branch.layer(
        "activities_sheet_clean", lambda: sheets.clean_activities(activities_df)
    )
    cleaned_reasons_df = branch.layer(
        "reasons_sheet_clean", lambda: sheets.clean_reasons(reasons_df)
    )
    branch.layer(
        "reasons_sheet_long", lambda: sheets.unpivot_reasons_by_sex(cleaned_reasons_df)
    )
    branch.layer("feelings_sheet_clean", lambda: sheets.clean_feelings(feelings_df))


def _count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    counts_df = stack(
        df.groupBy(col(LAYER_UNIT_KEYS[name]).alias("unit"))
        .count()
        .groupBy(lit(name).alias("layer"))
        .agg(F.sum("count").alias("n_rows"), count("unit").alias("n_units"))
        for name, df in layers.items()
    )
    return checkpoint(
        fill_missing_categories(counts_df, "layer", layers, ["n_rows", "n_units"])
    )


def _publish_columns(store: TableStore, layers: Mapping[str, DataFrame]) -> None:
    schema_rows = (
        (name, position, column, dtype)
        for name, df in layers.items()
        for position, (column, dtype) in enumerate(df.dtypes, start=1)
    )
    schema_df = create_small_dataframe(
        store.spark,
        schema_rows,
        "layer string, column_no int, column_name string, column_type string",
    )
    store.publish_report("layer_columns", schema_df, ["layer", "column_no"])


def _check_row_counts(validation_df: DataFrame) -> None:
    results = {row.dataset: row for row in validation_df.collect()}
    if invalid_datasets := [
        name for name, row in results.items() if row.invalid_values
    ]:
        raise DataCheckError(
            f"values outside the shared categories in {', '.join(invalid_datasets)}"
        )
    if (
        results["combined_individuals"].n_rows
        != results["health_harmonise"].n_rows + results["panel_harmonise"].n_rows
    ):
        raise DataCheckError(
            "the combined table does not hold exactly the rows of its two sources"
        )


def survey_layers_rebuild(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build every layer from the raw sources, validate the result, and count each layer's rows and distinct keys.

    Sources and columns are validated before anything is written; a missing sheet produces an empty layer.
    The panel, health survey and sheet branches run concurrently, with each layer built from a stored
    upstream layer. Rerun with the same ``output_dir`` to resume an interrupted build: completed layers
    are reused as long as their raw files are unchanged.
    """
    store = TableStore(spark, output_dir)

    def read_sheet_or_empty(source: schemas.Source) -> DataFrame:
        sheet_df = raw.read_if_present(spark, source_dir, source)
        return raw.create_empty_table(spark, source) if sheet_df is None else sheet_df

    def create_branch(sources: Sequence[schemas.Source]) -> _PipelineBranch:
        return _PipelineBranch(store, raw.fingerprint(spark, source_dir, sources))

    waves, survey_df, *sheet_dfs = run_concurrently(
        spark,
        [
            partial(panel.read_waves, spark, source_dir),
            partial(raw.read, spark, source_dir, schemas.HEALTH_SURVEY),
            *(partial(read_sheet_or_empty, source) for source in _SHEETS),
        ],
    )
    panel_branch, health_branch, sheet_branch = run_concurrently(
        spark,
        (
            partial(create_branch, sources)
            for sources in (_WAVE_SOURCES, [schemas.HEALTH_SURVEY], _SHEETS)
        ),
    )
    harmonised_panel_df, harmonised_health_df, _ = run_concurrently(
        spark,
        [
            partial(_build_panel, panel_branch, waves),
            partial(_build_health, health_branch, survey_df),
            partial(_build_sheets, sheet_branch, sheet_dfs),
        ],
    )
    _PipelineBranch(store, panel_branch.inputs + health_branch.inputs).layer(
        "combined_individuals",
        lambda: combined.combine_surveys(harmonised_health_df, harmonised_panel_df),
    )

    layers = {name: store.read(name) for name in LAYER_UNIT_KEYS}
    layer_counts_df, validation_df, _ = run_concurrently(
        spark,
        [
            partial(_count_layer_rows, layers),
            partial(
                validate_stored,
                {name: layers[name] for name in VALIDATED_TABLES},
                store,
            ),
            partial(_publish_columns, store, layers),
        ],
    )
    _check_row_counts(validation_df)
    return layer_counts_df
