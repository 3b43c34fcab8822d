"""Streaming ingestion and aggregation of panel interview records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from tallyloom.layers import panel
from tallyloom.operators.records import first_per_key
from tallyloom.operators.tables import with_confidence_interval
from tallyloom.sources import raw
from tallyloom.sources.schemas import WAVES
from tallyloom.sources.store import TableStore
from tallyloom.streaming.upsert import KeyedTable, SummaryTable

_MONTH_KEYS = ["wave", "interview_month"]


def _read_wave_streams(
    spark: SparkSession,
    source_dir: str,
    answer_columns: Sequence[str],
    files_per_batch: int | None,
) -> DataFrame:
    streams = {
        wave: raw.scan_stream(spark, source_dir, wave.source, files_per_batch)
        for wave in WAVES
    }
    return panel.union_waves(
        {
            wave: panel.select_wave_records(stream_df, wave, answer_columns)
            for wave, stream_df in streams.items()
        }
    )


def read_record_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input stream for :func:`current_panel`."""
    return _read_wave_streams(
        spark,
        source_dir,
        ["interviewed_at", *panel.ANSWERS_OF_INTEREST],
        files_per_batch,
    )


def current_panel(store: TableStore, n_buckets: int = 8) -> KeyedTable:
    """Return the panel table, which keeps the record with the lowest ``record_no`` per person and wave.

    Taking the minimum makes the merge idempotent and independent of arrival order. ``n_buckets`` must not
    change after the table is created.
    """

    def deduplicate(records_df: DataFrame) -> DataFrame:
        return first_per_key(records_df, ["pidp", "wave"], "record_no")

    return KeyedTable(
        store, "current_panel", f"pmod(xxhash64(pidp), {n_buckets})", deduplicate
    )


def stream_panel_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the panel table and return each person's waves, mental health scores and balanced-panel flag."""
    panel_df = current_panel(TableStore(spark, output_dir)).catch_up(
        read_record_stream(spark, source_dir, files_per_batch)
    )
    wave_letters = [wave.letter for wave in WAVES]
    return (
        panel.nullify_missing_codes(panel_df)
        .groupBy("pidp")
        .agg(
            panel.waves_attended().alias("waves"),
            (count("*") == len(wave_letters)).alias("balanced"),
            *(
                F.max(when(col("wave") == letter, col("scghq1_dv"))).alias(
                    f"score_{letter.lower()}"
                )
                for letter in wave_letters
            ),
        )
    )


def read_score_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input stream for :func:`monthly_mental_health`, dropping records with no interview date."""
    records_df = panel.nullify_missing_codes(
        _read_wave_streams(
            spark, source_dir, ["interviewed_at", "scghq1_dv"], files_per_batch
        )
    )
    return records_df.filter("interviewed_at IS NOT NULL").selectExpr(
        "wave",
        "record_no",
        "trunc(date(interviewed_at), 'month') AS interview_month",
        "scghq1_dv AS score",
    )


def _with_monthly_confidence_interval(months: DataFrame) -> DataFrame:
    with_sd_df = months.withColumn(
        "sd", expr("IF(n_scored > 1, sqrt(scatter / (n_scored - 1)), NULL)")
    )
    return with_confidence_interval(with_sd_df, n="n_scored").drop("sd")


def _summarise_months(scores: DataFrame) -> DataFrame:
    return _with_monthly_confidence_interval(
        scores.groupBy(*_MONTH_KEYS).agg(
            expr("count(*) AS n_records"),
            expr("count(score) AS n_scored"),
            expr("avg(score) AS mean"),
            expr("var_pop(score) * count(score) AS scatter"),
        )
    )


def _merge_months(months: DataFrame) -> DataFrame:
    # Each key has at most one stored row and one batch row. Pool their sums of squares around the combined mean.
    month_window = Window.partitionBy(*_MONTH_KEYS)
    pooled_mean = try_divide(
        F.sum(expr("n_scored * mean")).over(month_window),
        F.sum("n_scored").over(month_window),
    )
    return _with_monthly_confidence_interval(
        months.withColumn("joint_mean", pooled_mean)
        .groupBy(*_MONTH_KEYS)
        .agg(
            expr("sum(n_records) AS n_records"),
            expr("sum(n_scored) AS n_scored"),
            expr("max(joint_mean) AS mean"),
            expr("sum(scatter + n_scored * pow(mean - joint_mean, 2)) AS scatter"),
        )
    )


def monthly_mental_health(store: TableStore) -> SummaryTable:
    """Return the summary table by wave and month. It stores ``scatter`` (sum of squared deviations) to merge late data."""
    record_keys = ["wave", "record_no"]
    return SummaryTable(
        store,
        "monthly_mental_health",
        record_keys,
        "interview_month",
        _summarise_months,
        _merge_months,
    )


def stream_monthly_mental_health(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track mean mental health scores with 95% CIs by wave and interview month. Late records update their month."""
    table = monthly_mental_health(TableStore(spark, output_dir))
    return table.catch_up(read_score_stream(spark, source_dir, files_per_batch)).drop(
        "scatter"
    )
