"""Validate the harmonised tables and cleaned sheets against their data quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from tallyloom.functions.arithmetic import sum_or_zero
from tallyloom.functions.codebooks import AGE_BANDS, MISSING, QUINTILES, SEXES
from tallyloom.functions.quoting import sql_literals
from tallyloom.layers import combined, health, load, panel, sheets
from tallyloom.operators.columns import select_existing, stack
from tallyloom.operators.quality import invalid_values, repeated_rows, count_row_copies
from tallyloom.operators.tables import breakdown_counts, with_percent
from tallyloom.plans.build.health import publish_harmonised_health
from tallyloom.plans.build.panel import publish_harmonised_panel
from tallyloom.plans.build.sheets import publish_harmonised_participation
from tallyloom.runtime import checkpoint, run_concurrently, create_small_dataframe
from tallyloom.sources.store import TableStore

# Tables to validate, mapped to the columns used to detect duplicate rows.
VALIDATED_TABLES = {
    "health_harmonise": health.HARMONISED_COLUMNS,
    "panel_harmonise": panel.HARMONISED_COLUMNS,
    "participation_harmonise": sheets.HARMONISED_COLUMNS,
    "combined_individuals": combined.COLUMNS,
}

ALLOWED_CATEGORIES = {
    "sex_harmonised": (*SEXES.values(), MISSING),
    "age_group_harmonised": (*AGE_BANDS, MISSING),
    "income_quintile_harmonised": (*QUINTILES, MISSING),
}
_MISSING_COUNT_COLUMNS = dict(
    zip(ALLOWED_CATEGORIES, ("sex_missing", "age_missing", "income_missing"))
)

# Outcomes and published statistics that exist in only one source.
SOURCE_SPECIFIC_VARIABLES = (
    *("pgsi_score", "pgsi_category", "pgsi_3cat", "problem_gambling", "ghq12_score"),
    *("mental_health_score", "anxiety_level"),
    *("pct_all", "pct_no_lottery", "weighted_n", "unweighted_n", "group_type"),
)


def _summarise_validation(name: str, table: DataFrame) -> DataFrame:
    df = select_existing(table, VALIDATED_TABLES[name])
    category_columns = [column for column in ALLOWED_CATEGORIES if column in df.columns]
    invalid_count_sql = " + ".join(
        f"IF({column} IN ({sql_literals(ALLOWED_CATEGORIES[column])}), 0, 1)"
        for column in category_columns
    )
    missing_count_exprs = (
        (count_if(col(column) == MISSING) if column in category_columns else lit(None))
        .cast("bigint")
        .alias(alias)
        for column, alias in _MISSING_COUNT_COLUMNS.items()
    )
    return df.agg(
        lit(name).alias("dataset"),
        count("*").alias("n_rows"),
        F.min("survey_year_harmonised").alias("year_min"),
        F.max("survey_year_harmonised").alias("year_max"),
        count_if(isnull("survey_year_harmonised")).alias("year_missing"),
        *missing_count_exprs,
        sum_or_zero(expr(invalid_count_sql)).alias("invalid_values"),
    ).crossJoin(repeated_rows(df))


def _list_invalid_values(name: str, table: DataFrame) -> DataFrame:
    allowed = {
        column: values
        for column, values in ALLOWED_CATEGORIES.items()
        if column in table.columns
    }
    return invalid_values(table, allowed, null_is_valid=False).select(
        lit(name).alias("dataset"), "*"
    )


def _variable_presence(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    kinds = {
        **dict.fromkeys(combined.SHARED_CATEGORIES, "harmonised"),
        **dict.fromkeys(SOURCE_SPECIFIC_VARIABLES, "source-specific"),
    }
    columns = {name: table.columns for name, table in tables.items()}
    rows = (
        (name, variable, kind, variable in columns[name])
        for name in tables
        for variable, kind in kinds.items()
    )
    return create_small_dataframe(
        spark, rows, "dataset string, variable string, kind string, present boolean"
    )


def validate_stored(tables: Mapping[str, DataFrame], reports: TableStore) -> DataFrame:
    """Return one summary row per table, and publish invalid values and variable presence to ``reports``."""
    spark = reports.spark
    report_builders = {
        "harmonised_invalid_values": lambda: stack(
            _list_invalid_values(*entry) for entry in tables.items()
        ),
        "harmonised_variables": lambda: _variable_presence(spark, tables),
    }
    checks = [partial(_summarise_validation, *entry) for entry in tables.items()]
    summary, _ = run_concurrently(
        spark,
        [
            lambda: checkpoint(stack(run_concurrently(spark, checks))),
            partial(reports.publish_reports, report_builders),
        ],
    )
    return summary


def harmonised_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored versions of the three harmonised tables and the combined table.

    Reports each table's row count, year range, missing categories, invalid values and duplicate rows.
    If ``source_dir`` contains raw tables instead of build output, all four are first written to ``output_dir``.
    """
    source_store = TableStore(spark, source_dir)
    output_store = TableStore(spark, output_dir)
    if any(source_store.current(name) for name in VALIDATED_TABLES):
        return validate_stored(
            {name: source_store.read(name) for name in VALIDATED_TABLES}, output_store
        )

    publishers = (
        publish_harmonised_health,
        publish_harmonised_panel,
        publish_harmonised_participation,
    )
    tables = run_concurrently(
        spark,
        (partial(publish, spark, source_dir, output_store) for publish in publishers),
    )
    tables.append(
        output_store.publish(
            "combined_individuals", combined.combine_surveys(*tables[:2])
        )
    )
    return validate_stored(dict(zip(VALIDATED_TABLES, tables)), output_store)


def harmonised_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the harmonised sex, age, year and income values per source, to check consistency across sources.

    ``pct`` is relative to the source's row count. The published sheet has no income, and its rows are aggregates.
    """
    loaders = {
        combined.HEALTH: partial(load.harmonised_health, spark, source_dir),
        combined.PANEL: partial(
            load.panel, spark, source_dir, combined.SHARED_CATEGORIES
        ),
        combined.PUBLISHED: partial(
            load.participation, spark, source_dir, with_shares=False
        ),
    }

    def count_values(dataset: str, table: DataFrame) -> DataFrame:
        shared_df = select_existing(table, combined.SHARED_CATEGORIES)
        labels = {
            name: coalesce(col(name).cast("string"), lit(MISSING))
            for name in shared_df.columns
        }
        counts = breakdown_counts(shared_df, labels, names=("variable", "category"))
        return counts.select(lit(dataset).alias("dataset"), "*")

    return with_percent(
        stack(map(count_values, loaders, run_concurrently(spark, loaders.values()))),
        ["dataset", "variable"],
    )


def _summarise_release_quality(name: str, sheet: DataFrame) -> DataFrame:
    pct_columns = [column for column in sheet.columns if column.startswith("pct")]

    def build_count_sql(condition: str) -> str:
        return " + ".join(
            f"IF({condition.format(column)}, copies, 0)" for column in pct_columns
        )

    return (
        count_row_copies(sheet.drop("row_no"))
        .groupBy(lit(name).alias("sheet"), "release_id")
        .agg(
            expr("sum(copies) AS n_rows"),
            expr(f"sum({build_count_sql('{} IS NULL')}) AS n_missing"),
            expr(f"sum({build_count_sql('{} NOT BETWEEN 0 AND 1')}) AS n_out_of_range"),
            expr("sum(copies - 1) AS n_repeated"),
        )
    )


def sheet_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each release of the four cleaned sheets for null shares, duplicate rows and shares outside [0, 1].

    Shares are validated as published, without rescaling, so a release on a 0-100 scale fails.
    """
    loaders = {
        "participation": partial(
            load.participation, spark, source_dir, with_shares=False
        ),
        "activities": partial(load.activities, spark, source_dir),
        "reasons": lambda: sheets.unpivot_reasons_by_sex(
            load.reasons(spark, source_dir)
        ),
        "feelings": partial(load.feelings, spark, source_dir),
    }
    summary = stack(
        map(
            _summarise_release_quality,
            loaders,
            run_concurrently(spark, loaders.values()),
        )
    )
    return summary.withColumn("passed", expr("n_out_of_range = 0 AND n_repeated = 0"))
