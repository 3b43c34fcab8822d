"""Nonparametric hypothesis tests: chi-square, Mann-Whitney and Kruskal-Wallis.

Counts are cast to double before multiplication to avoid 64-bit integer overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, isnotnull, struct

from tallyloom.functions.quoting import identifier, literal
from tallyloom.functions.tails import chi_square_p_value, normal_two_sided_p_value
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.quantiles import value_counts
from tallyloom.runtime import checkpoint

CONTINUITY_CORRECTION = 0.5


def chi_square(
    df: DataFrame, keys: Sequence[str], factor_col: str, outcome_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of independence between a factor and a 0/1 outcome.

    Returns ``n``, ``dof``, ``chi2``, ``p_value`` and ``cramers_v``. Yates's correction is applied to 2x2
    tables. With a single factor level or outcome value, every statistic except ``n`` is null.
    """
    level_counts_df = (
        df.dropna(subset=[factor_col, outcome_col])
        .groupBy(*keys, factor_col)
        .agg(count("*").alias("n"), F.sum(outcome_col).alias("cases"))
    )
    window = Window.partitionBy(*keys)
    marginals_df = level_counts_df.withColumns(
        {
            "rate": F.sum("cases").over(window) / F.sum("n").over(window),
            "levels": count("*").over(window),
        }
    )
    # Both cells of a level deviate equally from their expected counts, n * rate and n * (1 - rate).
    deviation_sql = f"greatest(abs(cases - n * rate) - IF(levels = 2, {literal(CONTINUITY_CORRECTION)}, 0), 0)"
    stats_df = marginals_df.groupBy(*keys).agg(
        expr("sum(n) AS n"),
        expr(
            f"IF(count(*) > 1, sum(try_divide(pow({deviation_sql}, 2), n * rate * (1 - rate))), NULL) AS chi2"
        ),
        expr("int(count(*) - 1) AS dof"),
    )
    return stats_df.select(
        *keys,
        "n",
        expr("IF(chi2 IS NULL, NULL, dof) AS dof"),
        "chi2",
        chi_square_p_value(col("chi2"), col("dof")).alias("p_value"),
        expr("sqrt(chi2 / n) AS cramers_v"),
    )


def rank_sums(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    value_col: str,
    min_group_size: int = 1,
) -> DataFrame:
    """Return ``n``, ``rank_sum`` and ``rank_squares`` for each group, with ranks centred on the mean rank.

    Ties get their average rank, so the sum of squares already includes the standard tie correction.
    Groups smaller than ``min_group_size`` are dropped before ranking.
    """
    counts_df = value_counts(
        df.filter(isnotnull(group_col)), [*keys, group_col], value_col
    )
    if min_group_size > 1:
        counts_df = checkpoint(counts_df)
        sizes_df = (
            counts_df.groupBy(*keys, group_col)
            .agg(F.sum("n").alias("_rows"))
            .filter(f"_rows >= {min_group_size}")
        )
        counts_df = join_summary(counts_df, sizes_df, [*keys, group_col], "_rows")

    # Each collected list has at most one entry per factor level.
    per_value_df = counts_df.groupBy(*keys, "value").agg(
        F.sum("n").alias("ties"), collect_list(struct(group_col, "n")).alias("groups")
    )
    return (
        running_totals(per_value_df, keys, ["value"], {"ties": col("ties")})
        .selectExpr(
            *keys, "ties_before + (ties - ties_total) / 2 AS rank", "inline(groups)"
        )
        .groupBy(*keys, group_col)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * rank) AS rank_sum"),
            expr("sum(n * rank * rank) AS rank_squares"),
        )
    )


def mann_whitney(
    df: DataFrame, group_col: str, value_col: str, first_group: str, second_group: str
) -> DataFrame:
    """Compare two groups with the Mann-Whitney U test.

    Returns one row with ``n_first``, ``n_second``, ``u``, ``rank_biserial`` and ``p_value``. ``u`` counts
    the pairs in which the first group's value is higher, with ties counted as 0.5. The p-value is
    two-sided and uses the normal approximation with a continuity correction.
    """
    is_first_sql = f"{identifier(group_col)} = {literal(first_group)}"
    stats_df = rank_sums(
        df.filter(col(group_col).isin(first_group, second_group)),
        [],
        group_col,
        value_col,
    ).agg(
        expr(f"coalesce(sum(IF({is_first_sql}, n, 0)), 0) AS n_first"),
        expr(f"coalesce(sum(IF({is_first_sql}, 0, n)), 0) AS n_second"),
        expr(f"IF(count(*) = 2, sum(IF({is_first_sql}, rank_sum, 0)), NULL) AS excess"),
        expr("try_divide(sum(rank_squares) / sum(n), sum(n) - 1) AS variance_per_pair"),
    )
    n_pairs_sql = "(double(n_first) * n_second)"
    deviation_sql = (
        f"abs(excess) - least(abs(excess), {literal(CONTINUITY_CORRECTION)})"
    )
    return stats_df.select(
        "n_first",
        "n_second",
        expr(f"excess + {n_pairs_sql} / 2 AS u"),
        expr(f"try_divide(0 - 2 * excess, {n_pairs_sql}) AS rank_biserial"),
        normal_two_sided_p_value(
            expr(
                f"try_divide({deviation_sql}, sqrt({n_pairs_sql} * variance_per_pair))"
            )
        ).alias("p_value"),
    )


def kruskal_wallis(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    value_col: str,
    min_group_size: int = 1,
) -> DataFrame:
    """Run the Kruskal-Wallis test for equal distributions, returning ``n``, ``n_groups``, ``h`` and ``p_value``."""
    h_sql = "try_divide((sum(n) - 1) * sum(rank_sum * rank_sum / n), sum(rank_squares))"
    stats_df = (
        rank_sums(df, keys, group_col, value_col, min_group_size)
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n"),
            expr("int(count(*)) AS n_groups"),
            expr(f"IF(count(*) > 1, {h_sql}, NULL) AS h"),
        )
    )
    return stats_df.withColumn(
        "p_value", chi_square_p_value(col("h"), col("n_groups") - 1)
    )
