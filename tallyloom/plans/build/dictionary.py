"""Data dictionaries describing each source's variables and how they were harmonised."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    expr,
    lit,
    lower,
    substr,
    translate,
    when,
)

from tallyloom.functions.text import trim_and_lower
from tallyloom.operators.columns import NAME_SEPARATORS
from tallyloom.runtime import run_concurrently, create_small_dataframe
from tallyloom.sources import raw
from tallyloom.sources.schemas import VARIABLE_DICTIONARY, WAVES
from tallyloom.sources.store import TableStore

_WAVE_LETTERS = [wave.letter for wave in WAVES]


@dataclass(frozen=True)
class Construct:
    """A measured concept and the column that holds it in each source."""

    name: str
    rule: str
    health: str | None = None
    panel: str | None = None
    sheets: str | None = None
    harmonised: str | None = None


CONSTRUCTS = (
    Construct("Sex", "male, female or missing", "sex", "sex", "sex", "sex_harmonised"),
    Construct(
        "Age",
        "seven bands from 18–24 to 75+; a range goes by its first age, and an exact age under 18 is missing",
        "age_group",
        "age_years",
        "age_group",
        "age_group_harmonised",
    ),
    Construct(
        "Survey year",
        "the calendar year as a number",
        "survey_year",
        "interview_year",
        "survey_year",
        "survey_year_harmonised",
    ),
    Construct(
        "Income",
        "exact quintiles in the panel; the health survey's low, medium and high stand for 1, 3 and 5",
        health="income_group",
        panel="net_monthly_income",
        harmonised="income_quintile_harmonised",
    ),
    Construct("Body mass index", "kept as measured", health="bmi"),
    Construct(
        "Psychological distress",
        "GHQ-12 from 0 to 12; 4 or more counts as distressed",
        health="ghq12_score",
    ),
    Construct("Gambling severity score", "PGSI from 0 to 27", health="pgsi_score"),
    Construct(
        "Gambling risk, four bands",
        "PGSI 0, 1 to 2, 3 to 7, 8 or more",
        "pgsi_category",
        harmonised="pgsi_category",
    ),
    Construct(
        "Gambling risk, three bands",
        "the top two of the four bands merged",
        "pgsi_3cat",
        harmonised="pgsi_3cat",
    ),
    Construct(
        "Problem gambling",
        "1 from a PGSI of 8, else 0",
        "problem_gambling",
        harmonised="problem_gambling",
    ),
    Construct(
        "Anxiety",
        "the newer question where a wave asked it, else the older",
        panel="anxiety_level",
    ),
    Construct(
        "General mental health",
        "0 to 36; standardised when pooled with distress",
        panel="mental_health_score",
    ),
    Construct(
        "Gambling participation",
        "published shares, rescaled to run from 0 to 1",
        sheets="sheet_participation",
    ),
    Construct(
        "Gambling activities",
        "published shares, for context only",
        sheets="sheet_activities",
    ),
    Construct(
        "Reasons for gambling",
        "published shares, for context only",
        sheets="sheet_reasons",
    ),
    Construct(
        "Feelings about gambling",
        "published shares, for context only",
        sheets="sheet_feelings",
    ),
)

# The questionnaire variables that the columns above are derived from.
_HEALTH_ORIGINS = {
    "sex": "sex",
    "age_group": "age16g5",
    "survey_year": "hseyr",
    "income_group": "hhinc3",
    "bmi": "bmi",
    "ghq12_score": "ghq12scr",
    **dict.fromkeys(
        ("pgsi_score", "pgsi_category", "pgsi_3cat", "problem_gambling"), "pgsisc"
    ),
}
_PANEL_ORIGINS = {
    "sex": ["sex_dv"],
    "age_years": ["age_dv"],
    "interview_year": ["intdaty_dv"],
    "net_monthly_income": ["fimnnet_dv"],
    "anxiety_level": ["mhgad", "mhealthtyp1"],
    "mental_health_score": ["scghq1_dv"],
}


def _unprefixed_name() -> Column:
    """Return the trimmed, lower-case variable name with its own wave's prefix removed."""
    name = trim_and_lower("var_name")
    has_wave_prefix = col("source_name").isin(*_WAVE_LETTERS) & name.startswith(
        concat(lower("source_name"), lit("_"))
    )
    return when(has_wave_prefix, substr(name, lit(3))).otherwise(name)


def variable_dictionary_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the variable dictionary with snake-case names, flagging percentage columns and name collisions.

    A name collides if an earlier column in the same source has the same snake-case name. Writes one CSV
    dictionary per source and a combined one for the panel waves.
    """
    store = TableStore(spark, output_dir)
    name = trim_and_lower("var_name")
    # Window partitions stay small: there is one row per source column, regardless of respondent count.
    name_window = Window.partitionBy("source_name", "snake_name")
    dictionary_df = (
        raw.read(spark, source_dir, VARIABLE_DICTIONARY)
        .withColumn(
            "snake_name", translate(name, NAME_SEPARATORS, "_" * len(NAME_SEPARATORS))
        )
        .withColumn(
            "is_percentage",
            name.startswith("pct") | name.contains("percent") | name.endswith("_pct"),
        )
        .withColumn(
            "name_clash", col("column_no") > F.min("column_no").over(name_window)
        )
    )
    sorted_df = dictionary_df.repartition(1).sortWithinPartitions(
        "source_name", "column_no"
    )
    publish = partial(store.publish_csv, line_breaks=True)
    run_concurrently(
        spark,
        [
            partial(
                publish,
                "variable_dictionaries",
                sorted_df,
                partition_by=["source_name"],
            ),
            partial(
                publish,
                "panel_variable_dictionary",
                sorted_df.filter(col("source_name").isin(*_WAVE_LETTERS)),
            ),
        ],
    )
    return dictionary_df


def variable_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each variable's presence in the panel waves and the health survey, to show what can be harmonised."""
    sources = [*_WAVE_LETTERS, "health"]
    return (
        raw.read(spark, source_dir, VARIABLE_DICTIONARY)
        .filter(col("source_name").isin(*sources))
        .groupBy(_unprefixed_name().alias("variable"))
        .agg(
            *(
                bool_or(col("source_name") == source).alias(f"in_{source.lower()}")
                for source in sources
            )
        )
        .withColumn(
            "in_all_waves",
            expr(" AND ".join(f"in_{letter.lower()}" for letter in _WAVE_LETTERS)),
        )
    )


def harmonisation_dictionary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sixteen constructs with their source variables, harmonised names and harmonisation rules.

    Each construct is checked against the variable dictionary: ``hse_source_label`` and
    ``ukhls_source_label`` describe the underlying questionnaire variables, ``hse_documented`` flags whether
    the health survey lists its variable, and ``ukhls_waves`` identifies the waves that list theirs.
    """
    constructs_df = create_small_dataframe(
        spark,
        (
            (
                position,
                construct.name,
                construct.health,
                construct.panel,
                construct.sheets,
                construct.harmonised,
                construct.rule,
            )
            + (all([construct.health, construct.panel, construct.sheets]),)
            for position, construct in enumerate(CONSTRUCTS, start=1)
        ),
        "construct_no int, construct string, hse_variable string, ukhls_variable string, gsgb_variable string, "
        "harmonised_name string, harmonisation_logic string, available_in_all boolean",
    )
    source_variables = [
        (construct.name, "health", _HEALTH_ORIGINS[construct.health])
        for construct in CONSTRUCTS
        if construct.health
    ]
    source_variables += [
        (construct.name, letter, variable)
        for construct in CONSTRUCTS
        for variable in _PANEL_ORIGINS.get(construct.panel, ())
        for letter in _WAVE_LETTERS
    ]
    metadata_df = (
        raw.read(spark, source_dir, VARIABLE_DICTIONARY)
        .withColumn("variable", _unprefixed_name())
        .join(
            create_small_dataframe(
                spark,
                source_variables,
                "construct string, source_name string, variable string",
            ),
            ["source_name", "variable"],
        )
        .groupBy("construct")
        .agg(
            expr("bool_or(source_name = 'health') AS hse_documented"),
            expr(
                "min(IF(source_name = 'health', var_label, NULL)) AS hse_source_label"
            ),
            expr(
                "array_join(sort_array(collect_set(nullif(source_name, 'health'))), '') AS ukhls_waves"
            ),
            expr(
                "min(IF(source_name = 'health', NULL, var_label)) AS ukhls_source_label"
            ),
        )
    )
    enriched_df = constructs_df.join(metadata_df, "construct", "left").select(
        *constructs_df.columns, *metadata_df.columns[1:]
    )
    return TableStore(spark, output_dir).publish(
        "harmonisation_dictionary",
        enriched_df.fillna({"hse_documented": False, "ukhls_waves": ""}),
    )
