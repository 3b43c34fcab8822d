"""Report tables derived from the published sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, mode, nullif

from tallyloom.functions.codebooks import MISSING
from tallyloom.functions.text import normalize_whitespace
from tallyloom.layers import load
from tallyloom.operators.ordering import number_rows, top_n_per_group
from tallyloom.operators.scaling import rescale_shares
from tallyloom.operators.tables import to_long


def participation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise published participation by sex and by age band, with and without lottery-only players."""
    share_cols = ["share_all", "share_no_lottery"]
    dimensions = {
        "sex": "sex_harmonised",
        "age": nullif("age_group_harmonised", lit(MISSING)),
    }
    long_df = to_long(load.participation(spark, source_dir), dimensions, share_cols)
    return (
        to_long(
            long_df,
            share_cols,
            ["dimension", "category"],
            ("measure", "share"),
            keep_nulls=True,
        )
        .groupBy("dimension", "category", "measure")
        .agg(
            F.count("*").alias("n"),
            avg("share").alias("mean_share"),
            F.min("share").alias("min_share"),
            F.max("share").alias("max_share"),
        )
    )


def lottery_gap_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute lottery-only participation per release and age group, ranking age groups from youngest to oldest."""
    age_groups_df = (
        load.participation(spark, source_dir)
        .filter("group_type = 'age' AND age_group IS NOT NULL")
        .selectExpr(
            "release_id",
            "row_no",
            "age_group",
            "first_age",
            "share_all",
            "share_all - share_no_lottery AS abs_diff",
        )
    )
    return number_rows(
        age_groups_df, ["release_id"], ["first_age", "row_no"], "age_order"
    ).selectExpr(
        "release_id",
        "row_no",
        "age_group",
        "int(age_order)",
        "abs_diff",
        "try_divide(abs_diff, share_all) AS rel_diff",
    )


def top_gambling_reasons(
    spark: SparkSession, source_dir: str, count: int = 12
) -> DataFrame:
    """Return each release's top reasons for gambling, ranked by the mean of the male and female percentages.

    Means are rounded to six decimal places for ranking, and ties are broken by source row order.
    """
    pct_col_map = {"pct_male": "male_pct", "pct_female": "female_pct"}
    reasons_df = (
        rescale_shares(
            load.reasons(spark, source_dir),
            ["release_id"],
            pct_col_map,
            as_percent=True,
        )
        .withColumn(
            "average_pct",
            expr("coalesce((male_pct + female_pct) / 2, male_pct, female_pct)"),
        )
        .filter("average_pct IS NOT NULL")
    )
    top_reasons_df = top_n_per_group(
        reasons_df,
        ["release_id"],
        [F.round("average_pct", 6).desc(), "row_no"],
        count,
        "reason_rank",
    )
    return top_reasons_df.select(
        "release_id",
        "reason_rank",
        "row_no",
        "reason",
        "male_pct",
        "female_pct",
        "average_pct",
    )


def activity_gap_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare men's and women's participation in each gambling activity, as mean percentages across releases.

    ``gap_pct`` is male minus female, over rows where both are non-null. Labels are whitespace-normalised first.
    """
    pct_col_map = {
        "pct_all": "all_pct",
        "pct_male": "male_pct",
        "pct_female": "female_pct",
    }
    return (
        rescale_shares(
            load.activities(spark, source_dir),
            ["release_id"],
            pct_col_map,
            as_percent=True,
        )
        .groupBy(normalize_whitespace("activity").alias("activity"))
        .agg(
            F.count("*").alias("n_lines"),
            *(avg(name).alias(name) for name in pct_col_map.values()),
            avg(col("male_pct") - col("female_pct")).alias("gap_pct"),
        )
    )


def feelings_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distribution of gamblers' feeling scores, as mean percentages across releases.

    Each score is reported with its most frequent label, both with and without lottery-only players.
    """
    pct_col_map = {
        "pct_all_gamblers": "all_gamblers_pct",
        "pct_excl_lottery_only": "excl_lottery_pct",
    }
    return (
        rescale_shares(
            load.feelings(spark, source_dir),
            ["release_id"],
            pct_col_map,
            as_percent=True,
        )
        .filter("feeling_score IS NOT NULL")
        .groupBy("feeling_score")
        .agg(
            mode(
                nullif(normalize_whitespace("feeling_label"), lit("")),
                deterministic=True,
            ).alias("feeling_label"),
            F.count("*").alias("n_lines"),
            *(avg(name).alias(name) for name in pct_col_map.values()),
        )
    )
