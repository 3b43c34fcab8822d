"""Data quality checks and profiling on the raw tables, to catch issues that cleaning would hide."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tallyloom.functions import codebooks as books
from tallyloom.functions.codes import nullify_codes
from tallyloom.functions.quoting import sql_literals
from tallyloom.functions.text import contains_word
from tallyloom.layers import health, panel
from tallyloom.operators.columns import stack
from tallyloom.operators.quality import duplicate_counts, invalid_values
from tallyloom.operators.tables import to_long
from tallyloom.runtime import run_concurrently, create_small_dataframe
from tallyloom.sources import raw
from tallyloom.sources.schemas import HEALTH_ITEM_EXPORT, HEALTH_SURVEY, WAVES

# Keywords in interviewer notes that indicate a non-standard interview.
NOTE_TERMS = ("proxy", "interpreter", "callback", "telephone", "tablet")

QUANTILE_LEVELS = (20, 25, 40, 50, 60, 75, 80)

# The quantile sketch has a relative rank error of at most 1/5000. The distinct-count sketch retains 2^14
# hashes, for a standard error of 0.8%.
_QUANTILE_ACCURACY = 5_000
_DISTINCT_SKETCH_BITS = 14

_WAVE_ROLLUP_SQL = "explode(array(wave, 'all'))"


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate rows, duplicate keys and keys with conflicting records in each raw respondent table."""
    keys = {
        **{wave.source: "pidp" for wave in WAVES},
        HEALTH_SURVEY: "seriala",
        HEALTH_ITEM_EXPORT: "seriala",
    }
    tables = run_concurrently(
        spark,
        (
            partial(raw.scan, spark, source_dir, source, undeclared=True)
            for source in keys
        ),
    )
    return stack(
        duplicate_counts(table, key).select(lit(source.name).alias("table_name"), "*")
        for (source, key), table in zip(keys.items(), tables)
    )


def invalid_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the raw values that are neither a valid response code nor a missing code, with their counts."""
    panel_valid_codes = {"sex_dv": books.SEXES, "gor_dv": books.REGIONS}
    health_valid_codes = {
        **{name: codebook for name, codebook in health.CODE_BOOKS.items() if codebook},
        "ghq12scr": range(books.GHQ12_MAX + 1),
        "pgsisc": range(books.PGSI_MAX + 1),
    }
    checks = [
        (wave.source, records, panel_valid_codes, books.PANEL_MISSING_CODES)
        for wave, records in panel.read_waves(
            spark, source_dir, list(panel_valid_codes)
        ).items()
    ]
    checks.append(
        (
            HEALTH_SURVEY,
            raw.read(spark, source_dir, HEALTH_SURVEY),
            health_valid_codes,
            books.HEALTH_MISSING_CODES,
        )
    )
    return stack(
        invalid_values(
            table,
            {name: [*codes, *missing_codes] for name, codes in valid_codes.items()},
        ).select(
            lit(source.name).alias("table_name"),
            "variable",
            col("bad_value").cast("double"),
            "n",
        )
        for source, table, valid_codes, missing_codes in checks
    )


def note_term_inventory(
    spark: SparkSession, source_dir: str, terms: Sequence[str] = NOTE_TERMS
) -> DataFrame:
    """Count, per wave and term, the records and people whose interview notes contain a whole-word match."""
    notes = panel.union_waves(panel.read_waves(spark, source_dir, ["ivnotes"])).filter(
        "ivnotes IS NOT NULL"
    )
    matched_terms = array_compact(
        array(*(when(contains_word("ivnotes", term), term) for term in terms))
    )
    counts = (
        notes.select("wave", "pidp", "record_no", explode(matched_terms).alias("term"))
        .groupBy("wave", "term")
        .agg(
            count_distinct("record_no").alias("n_records"),
            count_distinct("pidp").alias("n_people"),
        )
    )
    all_keys = create_small_dataframe(
        spark,
        ((wave.letter, term) for wave in WAVES for term in terms),
        "wave string, term string",
    )
    return (
        all_keys.join(counts, ["wave", "term"], "left")
        .fillna(0)
        .withColumn("found", col("n_records") > 0)
    )


def _answers(
    spark: SparkSession, source_dir: str, variables: Sequence[str]
) -> DataFrame:
    """Load ``wave`` and ``variables`` for every raw panel record, replacing missing codes with null."""
    records = panel.union_waves(panel.read_waves(spark, source_dir, variables))
    return records.withColumns(
        {name: nullify_codes(name, books.PANEL_MISSING_CODES) for name in variables}
    )


def _compute_sketches(
    responses: DataFrame, variables: Sequence[str], sketch_fn: Callable[[str], Column]
) -> DataFrame:
    """Compute the non-null count ``n`` and ``sketch`` per ``wave`` and ``variable`` in a single aggregation."""
    agg_exprs = (
        struct(count(name).alias("n"), sketch_fn(name).alias("sketch")).alias(name)
        for name in variables
    )
    long_df = to_long(
        responses.groupBy("wave").agg(*agg_exprs),
        variables,
        ["wave"],
        ("variable", "figures"),
    )
    return long_df.select("wave", "variable", "figures.*")


def approx_panel_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles and quintile cut points of income, hours and physical health in the raw waves.

    Builds mergeable sketches in a single scan, without shuffling input rows. Each estimate is an observed
    value with a rank error of at most 0.02% of the count.
    """
    variables = ["fimnnet_dv", "jbhrs", "sf12pcs_dv"]
    probabilities = [level / 100 for level in QUANTILE_LEVELS]
    responses = _answers(spark, source_dir, variables).withColumn(
        "wave", expr(_WAVE_ROLLUP_SQL)
    )
    return (
        _compute_sketches(
            responses,
            variables,
            lambda name: percentile_approx(name, probabilities, _QUANTILE_ACCURACY),
        )
        .filter("n > 0")
        .selectExpr(
            "*",
            f"posexplode(array({sql_literals(QUANTILE_LEVELS)})) AS (place, level_pct)",
        )
        .selectExpr("wave", "variable", "level_pct", "n", "sketch[place] AS estimate")
    )


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts of people, households and sampling areas per raw wave and for the whole panel.

    Theta sketches retain the smallest hashes, so an estimate depends only on the set of values, not on
    row order or duplicates. The panel-level sketch is the union of the per-wave sketches.
    """
    variables = ["pidp", "hrpid", "psu"]
    responses = _answers(spark, source_dir, variables)
    estimates = (
        _compute_sketches(
            responses,
            variables,
            lambda name: theta_sketch_agg(name, _DISTINCT_SKETCH_BITS),
        )
        .withColumn("wave", expr(_WAVE_ROLLUP_SQL))
        .groupBy("wave", "variable")
        .agg(
            F.sum("n").alias("n_values"),
            theta_sketch_estimate(
                theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
            ).alias("distinct_estimate"),
        )
    )
    waves = [*(wave.letter for wave in WAVES), "all"]
    all_keys = create_small_dataframe(
        spark,
        ((wave, name) for wave in waves for name in variables),
        "wave string, variable string",
    )
    return all_keys.join(estimates, ["wave", "variable"], "left").fillna(0)
