"""Reports that compare the two surveys and the published statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    when,
)

from tallyloom.functions.arithmetic import sum_or_zero
from tallyloom.functions.codebooks import AGE_BANDS, MISSING, SEXES
from tallyloom.functions.quoting import sql_literals
from tallyloom.layers import load
from tallyloom.layers.combined import HEALTH, PANEL, PUBLISHED, SHARED_CATEGORIES
from tallyloom.operators.columns import stack
from tallyloom.operators.joins import broadcast_join
from tallyloom.operators.scaling import min_max_scale
from tallyloom.operators.selection import Selection
from tallyloom.operators.tables import to_long, with_percent
from tallyloom.runtime import checkpoint, run_concurrently
from tallyloom.sources.store import TableStore

# Notes added to a cell when its metric exceeds the median across all cells, in output order.
EVIDENCE_NOTES = {
    "gsgb_pct_all_mean": "Higher GSGB participation",
    "ghq12_mean": "Higher HSE GHQ-12",
    "anxiety_mean": "Higher UKHLS anxiety",
    "problem_rate": "↑ problem-gambling rate",
}

_CELL_KEY_ALIASES = {
    "sex_harmonised": "sex",
    "age_group_harmonised": "age_group",
    "income_quintile_harmonised": "income_quintile",
}


def combined_composition(
    spark: SparkSession, source_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Break down the combined sample by source, sex, age, year and income, overall and within each sex.

    ``total_pct`` is relative to all rows and ``valid_pct`` to rows with a non-missing category.
    ``selection`` filters the rows by sex, age group and year.
    """
    cells = (
        selection.apply(load.load_combined(spark, source_dir))
        .groupBy("dataset", *SHARED_CATEGORIES)
        .count()
    )
    scopes_sql = f"IF(sex_harmonised IN ({sql_literals(SEXES.values())}), array('all', sex_harmonised), array('all'))"
    dimensions = {
        "dataset": "dataset",
        "sex": "sex_harmonised",
        "age": "age_group_harmonised",
        "year": coalesce(col("survey_year_harmonised").cast("string"), lit(MISSING)),
        "income": "income_quintile_harmonised",
    }
    group_keys = ["scope", "dimension"]
    counts = (
        to_long(
            cells.withColumn("scope", explode(expr(scopes_sql))),
            dimensions,
            ["scope", "count"],
        )
        .groupBy(*group_keys, "category")
        .agg(F.sum("count").alias("n"))
        .withColumn("known", when(col("category") != MISSING, col("n")))
    )
    return with_percent(
        with_percent(counts, group_keys, "n", "total_pct"),
        group_keys,
        "known",
        "valid_pct",
    ).drop("known")


def age_profile_vs_published(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the combined sample's age distribution with the unweighted bases of the published tables."""
    survey_df = load.load_combined(
        spark, source_dir, ["age_group_harmonised"]
    ).withColumns({"source": lit(f"{HEALTH} + {PANEL}"), "people": lit(1.0)})
    published_df = (
        load.participation(spark, source_dir, with_shares=False)
        .filter("group_type = 'age' AND unweighted_n IS NOT NULL")
        .select(
            "age_group_harmonised",
            lit(PUBLISHED).alias("source"),
            col("unweighted_n").alias("people"),
        )
    )
    age_counts = (
        stack([survey_df, published_df])
        .groupBy("source", col("age_group_harmonised").alias("age_group"))
        .agg(F.sum("people").alias("people"))
    )
    return with_percent(age_counts, ["source"], "people")


def _aggregate_participation(participation: DataFrame) -> DataFrame:
    """Aggregate participation by sex and age band, falling back to age-only rows if there are no sex-by-age rows."""
    cells = checkpoint(
        participation.filter("group_type IN ('sex_age', 'age')")
        .withColumnsRenamed({"sex": "printed_sex", "age_group": "printed_age_group"})
        .withColumnsRenamed(_CELL_KEY_ALIASES)
        .groupBy("group_type", "sex", "age_group")
        .agg(
            count("*").alias("gsgb_rows"),
            avg("share_all").alias("gsgb_pct_all_mean"),
            avg("share_no_lottery").alias("gsgb_pct_nolot_mean"),
        )
    )
    by_sex_and_age = cells.filter("group_type = 'sex_age'")
    return (cells if by_sex_and_age.isEmpty() else by_sex_and_age).drop("group_type")


def _aggregate_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate both surveys by sex, age band and income. A union and one aggregation replace an outer join."""
    health = load.harmonised_health(spark, source_dir).select(
        *_CELL_KEY_ALIASES, "pgsi_score", "ghq12_score", "problem_gambling"
    )
    panel = load.panel(
        spark, source_dir, [*_CELL_KEY_ALIASES, "anxiety_level", "mental_health_score"]
    )
    return checkpoint(
        stack(
            [
                health.withColumn("in_health", lit(1)),
                panel.withColumn("in_panel", lit(1)),
            ]
        )
        .withColumnsRenamed(_CELL_KEY_ALIASES)
        .filter(col("age_group") != MISSING)
        .groupBy(*_CELL_KEY_ALIASES.values())
        .agg(
            F.sum("in_health").alias("n_hse"),
            avg("pgsi_score").alias("pgsi_mean"),
            avg("ghq12_score").alias("ghq12_mean"),
            avg("problem_gambling").alias("problem_rate"),
            F.sum("in_panel").alias("n_ukhls"),
            avg("anxiety_level").alias("anxiety_mean"),
            avg("mental_health_score").alias("mh_score_mean"),
        )
    )


def _triangulation_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join survey and published aggregates. All three keys are harmonised, giving at most 3 x 7 x 6 rows."""
    survey_df, published_df = run_concurrently(
        spark,
        [
            partial(_aggregate_surveys, spark, source_dir),
            lambda: _aggregate_participation(load.participation(spark, source_dir)),
        ],
    )
    return broadcast_join(survey_df, published_df, ["sex", "age_group"], "left")


def triangulation_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the three sources by sex, age and income, annotating cells with above-median metrics.

    The published statistics have no income breakdown, so they repeat across the income cells.
    """
    cells = checkpoint(_triangulation_cells(spark, source_dir))
    medians = cells.agg(*map(F.median, EVIDENCE_NOTES)).first()
    notes = (
        when(col(metric) > median, note)
        for (metric, note), median in zip(EVIDENCE_NOTES.items(), medians)
    )
    return cells.withColumn("notes", concat_ws(" • ", *notes))


def triangulation_scaled(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up the triangulation cells to sex and age, and min-max scale participation, distress and anxiety.

    Income cells are weighted equally, regardless of size. The scaled measures are also published as matrices
    with one row per sex and one column per age band, in age order.
    """
    measures = {
        "participation": "gsgb_pct_all_mean",
        "ghq": "ghq12_mean",
        "anxiety": "anxiety_mean",
    }
    rolled_up = (
        _triangulation_cells(spark, source_dir)
        .groupBy("sex", "age_group")
        .agg(
            sum_or_zero("n_hse").alias("n_hse"),
            sum_or_zero("n_ukhls").alias("n_ukhls"),
            *(avg(column).alias(name) for name, column in measures.items()),
        )
    )
    scaled = min_max_scale(rolled_up, list(measures))
    matrices = (
        to_long(
            scaled,
            {name: f"{name}_scaled" for name in measures},
            ["sex", "age_group"],
            ("measure", "value"),
            keep_nulls=True,
        )
        .groupBy("measure", "sex")
        .pivot("age_group", list(AGE_BANDS))
        .max("value")
    )
    TableStore(spark, output_dir).publish_report(
        "triangulation_matrices", matrices, ["measure", "sex"]
    )
    return scaled
