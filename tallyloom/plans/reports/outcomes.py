"""Summary statistics and pooled scores for the mental health and gambling outcomes of both surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, isnotnull, lit, stddev_samp

from tallyloom.functions.codebooks import SEXES
from tallyloom.layers import load
from tallyloom.layers.combined import HEALTH, PANEL
from tallyloom.operators.columns import stack
from tallyloom.operators.distributions import Bins, histogram
from tallyloom.operators.quantiles import describe, describe_counts, value_counts
from tallyloom.operators.scaling import standardise_within
from tallyloom.operators.tables import to_long
from tallyloom.runtime import checkpoint, create_small_dataframe
from tallyloom.sources.store import TableStore

_HISTOGRAM_SCHEMA = "histogram string, bin_no int, lower_edge double, upper_edge double, n bigint, pct double"


def outcome_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the four main outcomes with exact quartiles, overall and by risk band or income group."""
    health_df = load.health(spark, source_dir).selectExpr(
        """stack(4, 'ghq12_score', 'all', ghq12_score, 'ghq12_score', income_group, ghq12_score,
                    'pgsi_score', 'all', pgsi_score, 'pgsi_score', pgsi_category, pgsi_score)
           AS (measure, segment, value)"""
    )
    measures = ["mental_health_score", "anxiety_level"]
    panel_df = to_long(
        load.panel(spark, source_dir, measures), measures, names=("measure", "value")
    )
    values_df = stack(
        [
            health_df.filter("segment IS NOT NULL"),
            panel_df.withColumn("segment", lit("all")),
        ]
    )
    return describe(values_df, ["measure", "segment"], "value").select(
        "measure",
        "segment",
        "n",
        "mean",
        "sd",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    )


def outcome_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute histograms of distress (bin width 1) and mental health (bin width 5 and Freedman-Diaconis bins)."""
    source_dfs = {
        "ghq12_score": load.health(spark, source_dir),
        "mental_health_score": load.panel(spark, source_dir, ["mental_health_score"]),
    }
    scores_df = stack(
        to_long(df, [name], names=("measure", "value"))
        for name, df in source_dfs.items()
    )
    counts_df = checkpoint(value_counts(scores_df, ["measure"], "value"))
    stats_by_measure = {
        row.measure: row for row in describe_counts(counts_df, ["measure"]).collect()
    }

    bin_specs = {}
    if distress_stats := stats_by_measure.get("ghq12_score"):
        bin_specs["ghq_unit"] = distress_stats.measure, Bins.around_whole_numbers(
            distress_stats.minimum, distress_stats.maximum
        )
    if mh_stats := stats_by_measure.get("mental_health_score"):
        bin_specs["mental_width5"] = mh_stats.measure, Bins.from_zero(
            mh_stats.maximum, 5
        )
        auto_bins = Bins.freedman_diaconis(
            mh_stats.minimum, mh_stats.maximum, mh_stats.n, mh_stats.q3 - mh_stats.q1
        )
        bin_specs["mental_auto"] = mh_stats.measure, auto_bins
    histogram_dfs = [
        histogram(counts_df.filter(col("measure") == measure), bins).select(
            lit(name).alias("histogram"), "*"
        )
        for name, (measure, bins) in bin_specs.items()
    ]
    return (
        stack(histogram_dfs)
        if histogram_dfs
        else create_small_dataframe(spark, [], _HISTOGRAM_SCHEMA)
    )


def load_pooled_outcomes(
    spark: SparkSession, source_dir: str, *, reread: bool = False
) -> DataFrame:
    """Load men's and women's mental health scores from both surveys as ``mh_raw``, on their original scales."""
    common_cols = ["participant_id", "sex_harmonised", "age_group_harmonised"]
    health_df = load.harmonised_health(spark, source_dir).selectExpr(
        *common_cols, "'' AS wave", "ghq12_score AS mh_raw"
    )
    rename_map = {"survey_wave": "wave", "mental_health_score": "mh_raw"}
    panel_df = load.panel(
        spark, source_dir, [*common_cols, *rename_map], reread=reread
    ).withColumnsRenamed(rename_map)
    return (
        stack(
            [
                health_df.withColumn("dataset", lit(HEALTH)),
                panel_df.withColumn("dataset", lit(PANEL)),
            ]
        )
        .filter(isnotnull("mh_raw") & col("sex_harmonised").isin(*SEXES.values()))
        .select(
            "dataset",
            "participant_id",
            "wave",
            "sex_harmonised",
            "age_group_harmonised",
            "mh_raw",
        )
    )


def pooled_outcome_zscores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert mental health scores to z-scores within each survey, so that both surveys share a scale.

    Also writes a validation report of each survey's count, mean and standard deviation before and after.
    """
    scores_df = load_pooled_outcomes(spark, source_dir, reread=True)
    pooled_df = standardise_within(scores_df, ["dataset"], "mh_raw").selectExpr(
        *scores_df.columns, "z AS mh_z"
    )
    validation_df = (
        to_long(
            pooled_df,
            {"before": "mh_raw", "after": "mh_z"},
            ["dataset"],
            ("stage", "value"),
            keep_nulls=True,
        )
        .groupBy("dataset", "stage")
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("sd"),
        )
    )
    TableStore(spark, output_dir).publish_report(
        "pooled_outcome_check", validation_df, ["dataset", desc("stage")]
    )
    return pooled_df
