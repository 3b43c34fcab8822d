"""Mix data sources according to target weights, with a cap on how often each source is repeated.

The budget is allocated by water-filling. Each source gets a share proportional to its weight. A source too small to
fill its share within ``max_epochs`` is capped, and the excess is redistributed until no allocation exceeds its cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.llm.rows import (
    WORD_PATTERN,
    quoted_column,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import number_rows, running_totals
from tallyloom.runtime import materialise_to_parquet


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code point order, nulls last."""
    sources_df = docs.select(quoted_column(source_column).alias("source")).distinct()
    labelled_df = sources_df.withColumn(
        "label", coalesce(concat(lit("0"), "source"), lit("1"))
    )
    weight = get(
        lit([float(weight) for weight in pattern]),
        ((col("place") - 1) % len(pattern)).cast("int"),
    )
    return number_rows(labelled_df, [], ["label"], "place").select(
        "source", weight.alias("weight")
    )


def allocate_targets(
    sources_df: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` from ``source_size`` and ``weight``, allocating a budget of ``total_epochs`` times the total size.

    If the caps of the weighted sources sum to less than the budget, each of them is allocated its cap.
    """
    sources_df = materialise_to_parquet(sources_df)
    budget = total_epochs * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped & (weight > 0), cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            return sources_df.withColumn("target", least(cap, weight * size_per_weight))
        size_per_weight = (budget - capped_size) / uncapped_weight


def _compute_source_targets(
    draws_df: DataFrame, weights: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    sizes_df = draws_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("n_rows").alias("source_rows")
    )
    source_weights_df = weights.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = sizes_df.join(
        source_weights_df, expr("source <=> weighted"), "left"
    ).select(
        *sizes_df.columns, greatest(nanvl("weight", lit(0.0)), lit(0.0)).alias("weight")
    )
    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return (
        allocate_targets(sources_df, total_epochs, max_epochs)
        .drop("weight")
        .withColumn("whole_epochs", whole_epochs)
    )


def _with_sampling_cutoff(targets_df: DataFrame, draws_df: DataFrame) -> DataFrame:
    """Add ``last_draw``, the inclusive cutoff for the partial epoch that brings each source closest to its target."""
    cumulative_df = running_totals(
        draws_df, ["source"], ["draw"], {"size": col("size")}, evenly=True
    )
    within_target = expr("size_before + size / 2 < target - whole_epochs * source_size")
    return (
        join_summary(cumulative_df, targets_df, ["source"], "source_rows")
        .groupBy(*targets_df.columns)
        .agg(F.max(when(within_target, col("draw"))).alias("last_draw"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_epochs: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, ``copies`` and ``taken`` (size * copies).

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source. A source with zero size
    or no positive weight gets no copies. ``size`` defaults to the text's word count; a null size counts as 0.

    Each document gets one copy per whole epoch of its source. The remaining partial epoch is sampled in a seeded
    order, which meets the target to within half a document. Duplicate rows are sampled together.
    The texts are not shuffled as long as the sources table is small enough to broadcast.
    """
    if total_epochs < 0 or max_epochs < 0:
        raise ValueError("total_epochs and max_epochs must not be negative")
    size = (
        regexp_count(text_or_empty(text_column), lit(WORD_PATTERN))
        if size is None
        else size
    )
    rows_df = docs.select(
        struct("*").alias("doc"),
        quoted_column(source_column).alias("source"),
        xxhash64(
            lit(seed),
            lit("mixing"),
            quoted_column(id_column),
            text_or_empty(text_column),
        ).alias("draw"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    draws_df = materialise_to_parquet(
        rows_df.groupBy("source", "draw").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    sampling_plan_df = _with_sampling_cutoff(
        _compute_source_targets(draws_df, weights, total_epochs, max_epochs), draws_df
    )

    copies = expr("int(whole_epochs + IF(draw <= last_draw, 1, 0))")
    result = struct(
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (col("size") * copies).alias("taken"),
    )
    temp_column = unique_column_name(docs, "_mix")
    mixed_df = join_summary(
        rows_df, sampling_plan_df, ["source"], "source_rows"
    ).select("doc.*", result.alias(temp_column))
    return with_struct_fields(mixed_df, col(temp_column)).drop(temp_column)


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 0 in ``epoch``."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", expr("explode(sequence(0, copies - 1))")
    )
