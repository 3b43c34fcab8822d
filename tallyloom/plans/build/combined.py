"""Jobs that build and load the combined individual-level table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.layers import combined, load
from tallyloom.sources.store import TableStore


def combined_individuals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the union of the harmonised health survey and panel, with a source tag and a prefixed ID."""
    combined_df = combined.combine_surveys(
        load.harmonised_health(spark, source_dir),
        load.panel(spark, source_dir, combined.SHARED_COLUMNS),
    )
    return TableStore(spark, output_dir).publish("combined_individuals", combined_df)


def load_combined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored combined table. Raise an error with the expected path if it has not been built."""
    return TableStore(spark, output_dir).read("combined_individuals")
