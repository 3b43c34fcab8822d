"""Pearson correlations using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyloom.functions.codes import category_sort_key
from tallyloom.functions.quoting import identifier
from tallyloom.operators.columns import stack
from tallyloom.runtime import create_small_dataframe


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``variable_1``, ``variable_2``, ``n`` and ``r`` for every pair of columns, in a single pass.

    ``r`` is null if either column is constant over the pair's complete rows. Column pairs are exploded and
    partially aggregated within each task, so only one row per pair per task is shuffled.
    """
    names = sorted(columns)
    pairs = list(combinations(range(len(names)), 2))
    values_sql = ", ".join(f"double({identifier(name)})" for name in names)
    pairs_sql = ", ".join(f"named_struct('i', {i}, 'j', {j})" for i, j in pairs)
    corr_sql = "greatest(-1, least(1, try_divide(covar_pop(x, y), sqrt(var_pop(x)) * sqrt(var_pop(y)))))"
    corr_df = (
        df.selectExpr(f"array({values_sql}) AS answers")
        .selectExpr("answers", f"inline(array({pairs_sql}))")
        .selectExpr("i", "j", "answers[i] AS x", "answers[j] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("i", "j")
        .agg(
            expr("count(*) AS n"),
            expr(f"IF(min(x) < max(x) AND min(y) < max(y), {corr_sql}, NULL) AS r"),
        )
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        ((i, j, names[i], names[j]) for i, j in pairs),
        "i int, j int, variable_1 string, variable_2 string",
    )
    return pairs_df.join(corr_df, ["i", "j"], "left").selectExpr(
        "variable_1", "variable_2", "coalesce(n, 0) AS n", "r"
    )


def correlation_matrix(corr_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``pairwise_correlations`` into a square matrix for the given columns, with a ``position`` sort key."""
    diagonal_df = create_small_dataframe(
        corr_df.sparkSession,
        ((name, name, 1.0) for name in columns),
        "a string, b string, r double",
    )
    entries_df = stack(
        [
            corr_df.selectExpr("variable_1 AS a", "variable_2 AS b", "r"),
            corr_df.selectExpr("variable_2 AS a", "variable_1 AS b", "r"),
            diagonal_df,
        ]
    )
    matrix_df = (
        entries_df.filter(col("a").isin(*columns))
        .groupBy(col("a").alias("variable"))
        .agg(*(F.max(when(col("b") == name, col("r"))).alias(name) for name in columns))
    )
    return matrix_df.select(
        category_sort_key("variable", columns).alias("position"), "*"
    )
