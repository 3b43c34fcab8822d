"""Descriptive tables for the health survey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tallyloom.functions import codebooks as books
from tallyloom.functions.arithmetic import percent, sum_or_zero
from tallyloom.functions.bands import threshold_flag
from tallyloom.functions.codes import decode, category_sort_key
from tallyloom.functions.quoting import literal
from tallyloom.functions.text import parse_decimal
from tallyloom.layers import health, load
from tallyloom.operators.columns import require_columns
from tallyloom.operators.distributions import box_plot_stats, kernel_density
from tallyloom.operators.selection import Selection, distress_status
from tallyloom.operators.tables import (
    breakdown_counts,
    fill_missing_categories,
    to_long,
    weighted_means,
    with_confidence_interval,
    with_percent,
)
from tallyloom.sources import raw
from tallyloom.sources.schemas import HEALTH_ITEM_EXPORT

PROBLEM_STATUSES = {0: "Not problem gambling", 1: "Problem gambling"}

# Default filter for the dashboard's health page: men and women with any level of gambling risk.
ANY_RISK = Selection(
    sexes=tuple(books.SEXES.values()), risk_bands=books.MERGED_RISK_BANDS[1:]
)

_SHARED_DIMENSIONS = {
    "sex": "sex_harmonised",
    "age": "age_group_harmonised",
    "income": "income_quintile_harmonised",
}
_DISTRESS_DIMENSIONS = {**_SHARED_DIMENSIONS, "risk": "pgsi_3cat"}


def sample_profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count respondents by six characteristics, with missing values broken down by reason."""

    def fill_with_missing_reason(value: Column | str, label_col: str) -> Column:
        return coalesce(
            value,
            F.expr(
                f"concat('No data (', IF({label_col} = 'observed', 'other', {label_col}), ')')"
            ),
        )

    characteristics = {
        "Sex": fill_with_missing_reason("sex", "sex_label"),
        "Age group": fill_with_missing_reason("age_group", "age_group_label"),
        "Household income group": fill_with_missing_reason(
            "income_group", "income_group_label"
        ),
        "Social class": fill_with_missing_reason("social_class", "social_class_label"),
        "GHQ-12 distress status": fill_with_missing_reason(
            distress_status(), "ghq12_label"
        ),
        "Problem gambling status": fill_with_missing_reason(
            decode("problem_gambling", PROBLEM_STATUSES), "problem_gambling_label"
        ),
    }
    counts_df = breakdown_counts(
        load.health(spark, source_dir),
        characteristics,
        names=("characteristic", "category"),
    )
    return with_percent(counts_df, ["characteristic"])


def health_category_shares(
    spark: SparkSession, source_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the distribution of each categorical variable's non-null values, with a category sort order."""
    category_orders = {
        "sex": books.SEXES.values(),
        "age_group": books.AGE_GROUPS.values(),
        "ethnicity": books.ETHNICITIES.values(),
        "income_group": books.INCOME_GROUPS.values(),
        "social_class": books.SOCIAL_CLASSES.values(),
        "pgsi_category": books.RISK_BANDS,
        "online_gambling": books.NO_YES.values(),
    }
    respondents_df = selection.apply(load.health(spark, source_dir, selection))
    counts_df = breakdown_counts(
        respondents_df, list(category_orders), names=("variable", "category")
    )
    sort_key = coalesce(
        *(
            when(col("variable") == name, category_sort_key("category", list(order)))
            for name, order in category_orders.items()
        )
    )
    return with_percent(counts_df, ["variable"]).select(
        "variable", "category", sort_key.alias("category_order"), "n", "pct"
    )


def problem_gambling_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tabulate problem gambling by sex and by age group, for respondents with observed gambling answers."""
    observed_df = (
        load.health(spark, source_dir)
        .filter(
            (col("problem_gambling_label") == books.OBSERVED) & isnotnull("pgsi_score")
        )
        .withColumn("status", decode("problem_gambling", PROBLEM_STATUSES))
    )
    group_keys = ["dimension", "category"]
    return with_percent(
        breakdown_counts(observed_df, ["sex", "age_group"], ["status"]), group_keys
    ).select(
        *group_keys,
        "status",
        "n",
        F.sum("n").over(Window.partitionBy(*group_keys)).alias("category_n"),
        "pct",
    )


def sex_by_age_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate sex by all fifteen age groups, as a wide table of counts and row percentages."""
    age_groups = list(books.AGE_GROUPS.values())
    counts_df = (
        load.health(spark, source_dir)
        .groupBy("age_group")
        .agg(
            *(
                count_if(col("sex") == sex).alias(f"{sex}_n")
                for sex in books.SEXES.values()
            )
        )
    )
    total = col("male_n") + col("female_n")
    return fill_missing_categories(
        counts_df, "age_group", age_groups, ["male_n", "female_n"]
    ).select(
        category_sort_key("age_group", age_groups).alias("age_order"),
        "age_group",
        "male_n",
        percent("male_n", total).alias("male_pct"),
        "female_n",
        percent("female_n", total).alias("female_pct"),
        total.alias("total_n"),
    )


def risk_severity_crosstabs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate gambling severity by sex, age and income, with row percentages.

    ``at_risk_pct_known`` excludes respondents whose severity is missing.
    """
    severities = dict(
        zip(
            ("no_risk", "low_risk", "at_risk", "missing"),
            (*books.MERGED_RISK_BANDS, books.MISSING),
        )
    )
    dimensions = {
        **_SHARED_DIMENSIONS,
        "age5": coalesce("age_group", lit(books.MISSING)),
    }
    counts_df = (
        breakdown_counts(
            load.harmonised_health(spark, source_dir), dimensions, ["pgsi_3cat"]
        )
        .groupBy("dimension", "category")
        .agg(
            *(
                F.expr(f"sum(IF(pgsi_3cat = {literal(band)}, n, 0)) AS {name}_n")
                for name, band in severities.items()
            )
        )
    )
    n_known = F.expr("no_risk_n + low_risk_n + at_risk_n")
    return counts_df.withColumns(
        {
            **{
                f"{name}_pct": percent(f"{name}_n", n_known + col("missing_n"))
                for name in severities
            },
            "at_risk_pct_known": percent("at_risk_n", n_known),
        }
    )


def distress_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute distress band counts and prevalence for ages 20 and over, by gambling risk and by age group.

    Respondents of unknown age are included, and those without a score count as not distressed.
    """
    adults_df = load.health(spark, source_dir).filter(
        ~col("age_group").eqNullSafe(books.AGE_GROUPS[1])
    )
    score = col("ghq12_score")
    return (
        to_long(adults_df, ["pgsi_3cat", "age_group"], ["ghq12_score"])
        .groupBy("dimension", "category")
        .agg(
            count("*").alias("n"),
            count_if(score < books.DISTRESS_THRESHOLD).alias("low_n"),
            count_if(
                (score >= books.DISTRESS_THRESHOLD)
                & (score < books.SEVERE_DISTRESS_THRESHOLD)
            ).alias("moderate_n"),
            count_if(score >= books.SEVERE_DISTRESS_THRESHOLD).alias("high_n"),
        )
        .withColumn("distress_pct", percent(F.expr("moderate_n + high_n"), "n"))
    )


def _load_distress_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load respondents with a non-null distress score, renaming the score to ``value``."""
    scored_df = load.harmonised_health(spark, source_dir).filter(
        "ghq12_score IS NOT NULL"
    )
    return scored_df.withColumnRenamed("ghq12_score", "value")


def distress_group_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean distress with a 95% CI, and the percentage distressed, by sex, age, income and gambling risk.

    Unlike :func:`distress_prevalence`, this includes only respondents with a score.
    """
    return with_confidence_interval(
        to_long(
            _load_distress_scores(spark, source_dir), _DISTRESS_DIMENSIONS, ["value"]
        )
        .filter(col("category") != books.MISSING)
        .groupBy("dimension", "category")
        .agg(
            count("*").alias("n"),
            (100 * avg(threshold_flag("value", books.DISTRESS_THRESHOLD))).alias(
                "distressed_pct"
            ),
            avg("value").alias("mean"),
            stddev_samp("value").alias("sd"),
        )
    )


def distress_box_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of distress by sex, age, income and gambling risk."""
    counts_df = breakdown_counts(
        _load_distress_scores(spark, source_dir), _DISTRESS_DIMENSIONS, ["value"]
    )
    return box_plot_stats(
        counts_df.filter(col("category") != books.MISSING), ["dimension", "category"]
    )


def distress_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the distress score at 200 points."""
    return kernel_density(load.health(spark, source_dir), "ghq12_score")


def health_insights_filtered(
    spark: SparkSession, source_dir: str, selection: Selection = ANY_RISK
) -> DataFrame:
    """Compute metrics for the dashboard's health page, filtered by sex, age group, risk band and distress status.

    Returns one row per age group and sex, and always a grand total row with both columns set to 'all'.
    """
    measure_cols = ["ghq12_score", "pgsi_score", "problem_gambling"]
    respondents_df = load.health(spark, source_dir, selection)
    require_columns(
        respondents_df,
        ["sex", "age_group", "pgsi_3cat", *measure_cols],
        "health_analysis_ready",
    )
    aggregations = {
        "n": count("*"),
        "problem": count_if(col("problem_gambling") == 1),
        "scored": count("ghq12_score"),
        "score_sum": F.sum("ghq12_score"),
        "distressed": count_if(col("ghq12_score") >= books.DISTRESS_THRESHOLD),
        "present": sum(map(count, measure_cols)),
    }
    filtered_df = selection.apply(respondents_df)
    grouped_df = filtered_df.groupBy("age_group", "sex").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    total_df = grouped_df.agg(
        lit("all").alias("age_group"),
        lit("all").alias("sex"),
        *(sum_or_zero(name).alias(name) for name in aggregations),
    )
    n_expected = len(measure_cols) * col("n")
    return (
        grouped_df.dropna(subset=["age_group", "sex"])
        .unionByName(total_df)
        .select(
            "age_group",
            "sex",
            "n",
            percent("problem", "n").alias("problem_pct"),
            try_divide("score_sum", "scored").alias("mean_ghq12"),
            percent("distressed", "scored").alias("distress_pct"),
            percent(n_expected - col("present"), n_expected).alias("missing_pct"),
        )
    )


def weighted_online_gambling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the weighted and unweighted percentage of online gamblers by sex and age, from parsed text answers."""
    group_keys = ["sex_clean", "age_band"]
    answers_df = health.with_parsed_answers(
        raw.read(spark, source_dir, HEALTH_ITEM_EXPORT)
    )
    valid_df = answers_df.filter("online_flag IN (0, 1)").withColumn(
        "weight", parse_decimal("wt_int")
    )
    return (
        weighted_means(valid_df, group_keys, "online_flag", "weight")
        .filter(
            (col("sex_clean") != books.MISSING) & (col("age_band") != books.MISSING)
        )
        .selectExpr(
            *group_keys,
            "n",
            "100 * mean AS unweighted_pct",
            "100 * weighted_mean AS weighted_pct",
            "weight_sum",
            "bad_weights",
        )
    )
