"""Descriptive tables for the panel survey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    stddev_samp,
    struct,
)

from tallyloom.functions.arithmetic import percent
from tallyloom.functions.codebooks import MISSING, SEXES
from tallyloom.functions.codes import decode
from tallyloom.layers import load, panel
from tallyloom.operators.correlation import correlation_matrix, pairwise_correlations
from tallyloom.operators.joins import broadcast_join
from tallyloom.operators.quantiles import MEDIAN, describe, compute_medians
from tallyloom.operators.scaling import standardise_within
from tallyloom.operators.selection import Selection
from tallyloom.operators.tables import (
    breakdown_counts,
    to_long,
    weighted_means,
    with_confidence_interval,
)
from tallyloom.runtime import checkpoint, materialise_to_parquet
from tallyloom.sources.schemas import WAVES
from tallyloom.sources.store import TableStore

KEY_VARIABLES = (
    "mental_health_score",
    "physical_health_score",
    "anxiety_level",
    "net_monthly_income",
    "hours_worked_weekly",
    "age_years",
)
STRONG_CORRELATION = 0.3
TREND_YEARS = (2019, 2023)

INCOME_LEVELS = {
    "1": "Low income",
    "2": "Low income",
    "3": "Medium income",
    "4": "High income",
    "5": "High income",
}
EMPLOYMENT_CLASSES = {1: "Employed", 2: "Unemployed"}
NOT_IN_LABOUR_FORCE = "Not in labour force"

_WEIGHTS = {
    "crosssectional": "individual_crosssectional_weight",
    "longitudinal": "individual_longitudinal_weight",
}


def panel_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count participants by wave participation pattern, to show who is excluded from the balanced panel."""
    records_df = panel.union_waves(panel.read_waves(spark, source_dir, []))
    participants_df = records_df.groupBy("pidp").agg(
        panel.waves_attended().alias("waves")
    )
    patterns_df = checkpoint(
        participants_df.groupBy("waves").agg(count("*").alias("n_people"))
    )
    return patterns_df.withColumns(
        {
            "pct": percent("n_people", patterns_df.agg(F.sum("n_people")).scalar()),
            "balanced": length("waves") == len(WAVES),
        }
    )


def wave_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mean, standard deviation and null percentage of six key variables per wave, as CSV."""
    panel_df = load.panel(spark, source_dir, ["survey_wave", *KEY_VARIABLES])

    def build_stats_struct(name: str) -> Column:
        missing_pct = percent(count_if(isnull(name)), count("*"))
        return struct(
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            missing_pct.alias("missing_pct"),
        )

    wave_stats_df = panel_df.groupBy(col("survey_wave").alias("wave")).agg(
        *(build_stats_struct(name).alias(name) for name in KEY_VARIABLES)
    )
    summary_df = to_long(
        wave_stats_df, KEY_VARIABLES, ["wave"], ("variable", "figures")
    ).select("wave", "variable", "figures.*")
    return TableStore(spark, output_dir).publish_report(
        "wave_summary", summary_df, ["wave", "variable"]
    )


def panel_correlations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate the analytic variables using pairwise-complete observations, and flag strong correlations.

    Also writes the correlation matrix of the six key variables as CSV.
    """
    variables = panel.ANALYTIC_VARIABLES
    correlations_df = checkpoint(
        pairwise_correlations(load.panel(spark, source_dir, variables), variables)
    )
    matrix_df = correlation_matrix(correlations_df, KEY_VARIABLES)
    TableStore(spark, output_dir).publish_report(
        "panel_correlation_matrix", matrix_df, ["position"]
    )
    return correlations_df.withColumn(
        "strong", coalesce(F.abs("r") > STRONG_CORRELATION, lit(False))
    )


def panel_category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise anxiety, mental health and income by sex, region and country.

    ``pct_of_total`` uses the full panel's row count as its denominator, so it shows how much was excluded.
    """
    measures = ["anxiety_level", "mental_health_score", "net_monthly_income"]
    dimensions = ["sex", "region", "country"]
    panel_df = load.panel(spark, source_dir, [*measures, *dimensions])
    # Scan the panel only once. The medians are computed from the checkpointed value counts.
    counts_df = checkpoint(
        breakdown_counts(
            panel_df, measures, dimensions, ("measure", "value"), keep_nulls=True
        )
    )
    long_df = to_long(
        counts_df.filter("value IS NOT NULL"), dimensions, ["measure", "value", "n"]
    )
    group_keys = ["measure", "dimension", "category"]
    # The median is within one standard deviation of the mean, so centring on it is numerically stable.
    sum_of_squares_sql = (
        "sum(n * pow(value - median, 2)) - pow(sum(n * (value - median)), 2) / sum(n)"
    )
    return (
        broadcast_join(
            long_df,
            compute_medians(long_df, group_keys, "value", "median", weight="n"),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * value) / sum(n) AS mean"),
            expr(f"sqrt(try_divide({sum_of_squares_sql}, sum(n) - 1)) AS sd"),
            expr("min(median) AS median"),
        )
        .withColumn(
            "pct_of_total",
            percent("n", counts_df.agg(F.sum("n") / len(measures)).scalar()),
        )
    )


def anxiety_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute adults' yearly mean anxiety from 2019 to 2023 with 95% CIs, overall and by sex, age and income."""
    category_cols = [
        "sex_harmonised",
        "age_group_harmonised",
        "income_quintile_harmonised",
    ]
    panel_df = load.panel(
        spark, source_dir, ["survey_year_harmonised", "anxiety_level", *category_cols]
    ).filter(
        isnotnull("anxiety_level")
        & col("survey_year_harmonised").between(*TREND_YEARS)
        & (col("age_group_harmonised") != MISSING)
    )
    breakdowns = {
        "all": lit("all"),
        "sex": nullif("sex_harmonised", lit(MISSING)),
        "age": "age_group_harmonised",
        "income": decode("income_quintile_harmonised", INCOME_LEVELS, "Missing"),
    }
    return with_confidence_interval(
        to_long(
            panel_df,
            breakdowns,
            ["survey_year_harmonised", "anxiety_level"],
            ("breakdown", "category"),
        )
        .groupBy(
            "breakdown", col("survey_year_harmonised").alias("survey_year"), "category"
        )
        .agg(
            count("*").alias("n"),
            avg("anxiety_level").alias("mean"),
            stddev_samp("anxiety_level").alias("sd"),
        )
    )


def geography_weighted_means(
    spark: SparkSession, source_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute unweighted and survey-weighted mean mental health by country or region and sex.

    Results cover both individual weights, each with its sum and its count of invalid weights.
    ``selection`` filters rows by sex, age group, country, region, wave and year.
    """
    score_col = "mental_health_score"
    geo_cols = ["country", "region"]
    filter_cols = selection.columns_among(
        ["survey_wave", "age_group_harmonised", "interview_year"]
    )
    panel_df = selection.apply(
        load.panel(
            spark,
            source_dir,
            [score_col, "sex", *geo_cols, *filter_cols, *_WEIGHTS.values()],
        )
    )
    scored_df = panel_df.dropna(subset=[score_col, "sex", "region"])
    weighted_df = to_long(
        scored_df,
        _WEIGHTS,
        [score_col, "sex", *geo_cols],
        ("weighting", "weight"),
        keep_nulls=True,
    )
    long_df = to_long(
        weighted_df,
        geo_cols,
        [score_col, "sex", "weighting", "weight"],
        ("geo_level", "geography"),
    )
    return weighted_means(
        long_df, ["weighting", "geo_level", "geography", "sex"], score_col, "weight"
    )


def employment_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load interviews with a known mental health score, age, sex and income, and add their ``employment`` class."""
    answer_cols = [
        "mental_health_score",
        "age_years",
        "sex",
        "employment_status",
        "income_quintile_harmonised",
    ]
    panel_df = load.panel(spark, source_dir, ["participant_id", *answer_cols])
    return (
        panel_df.dropna(subset=["mental_health_score", "age_years"])
        .filter(
            col("sex").isin(*SEXES.values())
            & (col("income_quintile_harmonised") != MISSING)
        )
        .withColumn(
            "employment",
            decode("employment_status", EMPLOYMENT_CLASSES, NOT_IN_LABOUR_FORCE),
        )
        .withColumnRenamed("income_quintile_harmonised", "income_quintile")
        .drop("employment_status")
    )


def income_employment_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tabulate mental health by employment class and income quintile, using the panel model's sample."""
    sample_df = employment_sample(spark, source_dir)
    group_keys = ["employment", "income_quintile"]
    participant_counts_df = sample_df.groupBy(*group_keys).agg(
        count_distinct("participant_id").alias("n_people")
    )
    score_stats_df = describe(sample_df, group_keys, "mental_health_score", MEDIAN)
    return score_stats_df.join(participant_counts_df, group_keys).select(
        *group_keys, "n", "n_people", "mean", "median"
    )


def area_standardised_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centre and standardise each interview's mental health score within its sampling area.

    Records are deduplicated to the first per participant and wave. Area statistics span all three waves.
    """
    interviews_df = panel.nullify_missing_codes(
        panel.deduplicate_waves(
            panel.read_waves(spark, source_dir, ["psu", "scghq1_dv"])
        )
    )
    scores_df = interviews_df.selectExpr(
        "pidp", "wave", "psu", "scghq1_dv AS score"
    ).filter("score IS NOT NULL")
    return standardise_within(
        materialise_to_parquet(scores_df), ["psu"], "score"
    ).selectExpr(
        *scores_df.columns,
        "group_n AS area_n",
        "group_mean AS area_mean",
        "centred",
        "z",
    )
