"""Null-safe joins that attach group-level aggregates to each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, col, count, expr, lit, pmod

from tallyloom.functions.quoting import identifier
from tallyloom.runtime import BROADCAST_ROWS, checkpoint

# Each salt bucket of a group holds at most about 1/_NUM_SALTS of all rows.
_NUM_SALTS = 20_000


def _join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_twin_{i}" for i, key in enumerate(keys)}
    condition = expr(
        " AND ".join(
            f"{identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
        )
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``small_df``. The caller must ensure its size is bounded regardless of the input data."""
    return _join_on_keys(df, broadcast(small_df), keys, how)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner-join ``df`` to a summary with one row per key and that key's row count in ``count_col``.

    The summary is counted first and broadcast if it is small, which avoids shuffling ``df``.
    Otherwise skewed keys are salted and their summary rows are replicated for each salt value.
    Adaptive query execution does not handle this skew because one side of the join is an aggregate.
    """
    summary_df = checkpoint(summary_df)
    n_keys, n_rows = summary_df.agg(count("*"), F.sum(count_col)).first()
    if n_keys <= BROADCAST_ROWS.of(df.sparkSession):
        return broadcast_join(df, summary_df, keys)

    summary_df = summary_df.withColumn(
        "_pieces", ceil(col(count_col) / (n_rows // _NUM_SALTS + 1)).cast("int")
    )
    # Safe to broadcast: each skewed key has over 1/_NUM_SALTS of the rows, so there are fewer than _NUM_SALTS.
    skewed_keys_df = summary_df.filter("_pieces > 1").select(*keys, "_pieces")
    hashable_cols = (
        identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    salt = pmod(F.hash(*hashable_cols), coalesce("_pieces", lit(1)))
    salted_df = (
        broadcast_join(df, skewed_keys_df, keys, "left")
        .withColumn("_salt", salt)
        .drop("_pieces")
    )
    salted_summary_df = summary_df.withColumn(
        "_salt", expr("explode(sequence(0, _pieces - 1))")
    ).drop("_pieces")
    return _join_on_keys(salted_df, salted_summary_df, [*keys, "_salt"], "inner").drop(
        "_salt"
    )
