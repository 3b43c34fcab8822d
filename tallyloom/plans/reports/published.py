"""Published statistics for the dashboard, as percentages pooled across releases with normalised labels."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from tallyloom.errors import MissingSourceError
from tallyloom.functions.quoting import literal
from tallyloom.functions.text import normalize_whitespace
from tallyloom.layers import load, sheets
from tallyloom.operators.columns import stack
from tallyloom.operators.records import first_per_key
from tallyloom.operators.scaling import rescale_shares
from tallyloom.operators.selection import Selection
from tallyloom.operators.tables import breakdown_counts, to_long
from tallyloom.runtime import run_concurrently, create_small_dataframe
from tallyloom.sources.store import TableStore

log = logging.getLogger(__name__)

# Default filter for the dashboard page: men and women in the youngest and oldest age groups.
YOUNGEST_AND_OLDEST = Selection(
    sexes=("male", "female"), age_groups=("16 to 24", "18 to 24", "75 plus")
)

_PARTICIPATION_SHARES = ("pct_all", "pct_no_lottery")
_FEELING_SHARES = ("pct_all_gamblers", "pct_excl_lottery_only")
_FIGURES_SCHEMA = (
    "extract string, category string, series string, n bigint, value double"
)


def _rescale_to_percent(lines: DataFrame, *share_cols: str) -> DataFrame:
    return rescale_shares(
        lines, ["release_id"], {name: name for name in share_cols}, as_percent=True
    )


def load_participation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rescale_to_percent(
        load.participation(spark, source_dir, with_shares=False), *_PARTICIPATION_SHARES
    )


def load_reason_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the percentages for each published reason, unpivoted by sex."""
    reasons_df = _rescale_to_percent(
        load.reasons(spark, source_dir), "pct_male", "pct_female"
    )
    return sheets.unpivot_reasons_by_sex(
        reasons_df.withColumn("reason", normalize_whitespace("reason"))
    )


def load_feeling_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feelings sheet, concatenating score and label into ``feeling`` (e.g. "10 Loved it")."""
    feelings_df = _rescale_to_percent(
        load.feelings(spark, source_dir), *_FEELING_SHARES
    )
    return feelings_df.withColumn(
        "feeling",
        normalize_whitespace(expr("concat(feeling_score, ' ', feeling_label)")),
    )


def _aggregate_share_means(
    lines: DataFrame,
    extract: str,
    share: str,
    category: str = "'all'",
    series: str = "'all'",
) -> DataFrame:
    """Compute the count and mean of ``share`` by ``extract``, ``category`` and ``series`` (all SQL expressions)."""
    return (
        lines.selectExpr(
            f"{extract} AS extract",
            f"{category} AS category",
            f"{series} AS series",
            f"{share} AS share",
        )
        .groupBy("extract", "category", "series")
        .agg(count("share").alias("n"), avg("share").alias("value"))
        .filter("IF(n > 0, category, '') != ''")
    )


def participation_headlines(lines: DataFrame) -> DataFrame:
    """Compute mean participation with and without the lottery, from each release's first 'all' row."""
    overall_df = lines.filter("group_type = 'all'").select(
        *sheets.ROW_KEY, *_PARTICIPATION_SHARES
    )
    deduplicated_df = first_per_key(overall_df, ["release_id"], "row_no")
    return _aggregate_share_means(
        to_long(deduplicated_df, _PARTICIPATION_SHARES, names=("measure", "pct")),
        "measure",
        "pct",
    )


def participation_insights_filtered(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    selection: Selection = YOUNGEST_AND_OLDEST,
) -> DataFrame:
    """Compute the dashboard's published statistics: headlines, participation by sex and age, feelings and reasons.

    ``selection`` filters only the ``rows`` count and the charts by sex and age. The sheet's available filter
    options are written to ``participation_choices``. Missing sheets are logged and skipped.
    """

    def summarise_participation() -> DataFrame:
        participation_df = load_participation_rows(spark, source_dir)
        choices_df = breakdown_counts(
            participation_df, ["sex", "age_group"], names=("field", "choice")
        )
        TableStore(spark, output_dir).publish_report(
            "participation_choices", choices_df, ["field", "choice"]
        )
        filtered_df = selection.apply(participation_df, published=True)
        row_count_df = filtered_df.selectExpr(
            "'rows'", "'all'", "'all'", "count(*)", "double(count(*))"
        )
        chart_rows_df = filtered_df.filter("group_type IN ('sex', 'age')")
        chart_means_df = _aggregate_share_means(
            chart_rows_df,
            "group_type",
            "pct_all",
            "IF(group_type = 'sex', sex, age_group)",
        )
        return (
            participation_headlines(participation_df)
            .union(row_count_df)
            .union(chart_means_df)
        )

    def summarise_feelings() -> DataFrame:
        shares_df = to_long(
            load_feeling_rows(spark, source_dir),
            _FEELING_SHARES,
            ["feeling"],
            ("measure", "pct"),
        )
        return _aggregate_share_means(
            shares_df, literal("feelings"), "pct", "feeling", "measure"
        )

    def summarise_reasons() -> DataFrame:
        return _aggregate_share_means(
            load_reason_rows(spark, source_dir),
            literal("reasons"),
            "pct",
            "reason",
            "sex",
        )

    def summarise_or_skip(summarise: Callable[[], DataFrame]) -> DataFrame:
        try:
            return summarise()
        except MissingSourceError as exc:
            log.warning("%s; skipping it", exc)
            return create_small_dataframe(spark, [], _FIGURES_SCHEMA)

    return stack(
        run_concurrently(
            spark,
            (
                partial(summarise_or_skip, func)
                for func in (
                    summarise_participation,
                    summarise_feelings,
                    summarise_reasons,
                )
            ),
        )
    )
