"""Dashboard datasets: filter options, KPIs and per-page extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    mode,
    when,
)

from tallyloom.errors import MissingSourceError
from tallyloom.functions.arithmetic import percent
from tallyloom.functions.codebooks import AGE_BAND_LOWER_BOUNDS, DISTRESS_THRESHOLD
from tallyloom.functions.quoting import literal
from tallyloom.functions.text import trim_whitespace
from tallyloom.layers import combined, load, sheets
from tallyloom.operators.columns import stack
from tallyloom.operators.selection import Selection, is_valid_category
from tallyloom.operators.tables import breakdown_counts, with_rank
from tallyloom.plans.reports import published
from tallyloom.runtime import run_concurrently, create_small_dataframe
from tallyloom.sources.schemas import WAVES
from tallyloom.sources.store import TableStore

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50
PREVIEW_CHOICES = 10

_EXTRACTS_SCHEMA = "page string, extract string, category string, series string, n bigint, value double, message string"


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the options for each dashboard filter, with their sort order and row counts."""
    panel_fields = ["sex", "country", "region", "survey_wave"]
    tables = {
        "health": load.health(spark, source_dir).select(
            "sex", "age_group", "pgsi_3cat"
        ),
        "panel": load.panel(spark, source_dir, panel_fields),
    }
    counts = stack(
        breakdown_counts(table, table.columns, names=("field", "choice")).withColumn(
            "dataset", lit(name)
        )
        for name, table in tables.items()
    )
    return with_rank(
        counts.filter(trim_whitespace("choice") != ""),
        ["dataset", "field"],
        ["choice"],
        "choice_no",
    ).selectExpr(
        "dataset",
        "field",
        "choice",
        "choice_no",
        "n",
        f"choice_no <= {PREVIEW_CHOICES} AS in_preview",
    )


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the overview page's KPIs and the analytic sample sizes of both surveys as a single row."""
    health_kpis = load.health(spark, source_dir).agg(
        count("*").alias("health_rows"),
        count("ghq12_score").alias("health_with_ghq12"),
        count("pgsi_score").alias("health_with_pgsi"),
        count_if(isnotnull("ghq12_score") & isnotnull("pgsi_score")).alias(
            "health_with_both"
        ),
        count_if(col("problem_gambling") == 1).alias("high_risk_cases"),
        mode("pgsi_3cat", deterministic=True).alias("largest_risk_segment"),
    )
    panel_columns = [
        "survey_wave",
        "age_years",
        "mental_health_score",
        "net_monthly_income",
    ]
    panel_kpis = load.panel(spark, source_dir, panel_columns).agg(
        count("*").alias("panel_rows"),
        # The panel is balanced, so each person appears exactly once in any wave.
        count_if(col("survey_wave") == WAVES[0].letter).alias("panel_people"),
        count_if(col("age_years") >= min(AGE_BAND_LOWER_BOUNDS.values())).alias(
            "panel_adult_rows"
        ),
        count("mental_health_score").alias("panel_with_mental_health"),
        count("net_monthly_income").alias("panel_with_income"),
    )
    unioned = stack([health_kpis, panel_kpis])
    kpis = unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
    return kpis.selectExpr("health_rows + panel_rows AS records_analysed", "*")


@dataclass(frozen=True)
class Extract:
    """A metric or chart on a dashboard page. Rows with a missing category, series or value are excluded."""

    name: str
    category: str | None = None
    series: str | None = None
    mean_of: str | None = None
    """SQL expression to average. If unset, the value is the category's percentage of its series."""
    where: str = "true"

    @property
    def axes(self) -> list[str]:
        return [column for column in (self.category, self.series) if column]

    @property
    def entry(self) -> str:
        """SQL for a struct of this extract's partial count and sum, over rows grouped by the axis columns."""

        def build_axis_sql(column: str | None) -> str:
            return f"string({column})" if column else "'all'"

        value_sql = f"IF({self.where}, double({self.mean_of or 1}), NULL)"
        return f"""named_struct(
            'extract', {literal(self.name)}, 'category', {build_axis_sql(self.category)}, 'series', {build_axis_sql(self.series)},
            'is_share', {self.mean_of is None}, 'n', count({value_sql}), 'total', sum({value_sql}))"""


class _PageTables:
    """Loads each page's source table. Two pages share the balanced panel, which is built once on first access."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._source = (spark, source_dir)
        self._lock = Lock()
        self._panel = None

    def health(self) -> DataFrame:
        return load.harmonised_health(*self._source)

    def panel(self) -> DataFrame:
        panel_columns = [
            "survey_wave",
            "sex",
            "country",
            "region",
            "mental_health_score",
            "anxiety_level",
        ]
        with self._lock:
            if self._panel is None:
                self._panel = load.panel(
                    *self._source,
                    [*combined.SHARED_COLUMNS, *panel_columns],
                    reread=True,
                )
        return self._panel

    def harmonised(self) -> DataFrame:
        return combined.combine_surveys(self.health(), self.panel())

    def participation(self) -> DataFrame:
        return published.load_participation_rows(*self._source)

    def reasons(self) -> DataFrame:
        return published.load_reason_rows(*self._source).withColumn("sex", lower("sex"))

    def feelings(self) -> DataFrame:
        return published.load_feeling_rows(*self._source)


@dataclass(frozen=True)
class Page:
    """A dashboard page: its source table, its extracts and the sort columns for a deterministic preview."""

    name: str
    rows: Callable[[_PageTables], DataFrame]
    order: Sequence[str]
    extracts: Sequence[Extract]
    is_published: bool = False
    headlines: Callable[[DataFrame], DataFrame] | None = None
    """Computes KPIs over the full table, ignoring any filters."""


_PROBLEM_PCT = "100 * problem_gambling"
_DISTRESS_PCT = f"100 * int(ghq12_score >= {DISTRESS_THRESHOLD})"
_MISSING_PCT = "100 * (int(ghq12_score IS NULL) + int(pgsi_score IS NULL) + int(problem_gambling IS NULL)) / 3"

PAGES = (
    Page(
        "health",
        _PageTables.health,
        ["participant_id"],
        [
            Extract("rows"),
            Extract("problem_gambling_pct", mean_of=_PROBLEM_PCT),
            Extract("mean_ghq12", mean_of="ghq12_score"),
            Extract("missing_pct", mean_of=_MISSING_PCT),
            *(
                Extract(f"{name}_distribution", name)
                for name in ("sex", "age_group", "income_group", "pgsi_3cat")
            ),
            *(
                Extract(f"problem_gambling_pct_by_{by}", by, mean_of=_PROBLEM_PCT)
                for by in ("pgsi_3cat", "sex", "age_group")
            ),
            Extract(
                "problem_gambling_pct_by_age_and_sex", "age_group", "sex", _PROBLEM_PCT
            ),
            Extract("mean_ghq12_by_pgsi_3cat", "pgsi_3cat", mean_of="ghq12_score"),
            Extract("distress_pct_by_age_and_sex", "age_group", "sex", _DISTRESS_PCT),
        ],
    ),
    Page(
        "panel",
        _PageTables.panel,
        ["participant_id", "survey_wave"],
        [
            Extract("rows"),
            Extract("mean_mental_health", mean_of="mental_health_score"),
            Extract(
                "mental_health_missing_pct",
                mean_of="100 * int(mental_health_score IS NULL)",
            ),
            Extract("mean_mental_health_by_sex", "sex", mean_of="mental_health_score"),
            Extract("mean_anxiety_by_sex", "sex", mean_of="anxiety_level"),
            *(
                Extract(
                    f"mean_mental_health_by_{by}_and_sex",
                    by,
                    "sex",
                    "mental_health_score",
                )
                for by in ("country", "region")
            ),
            *(
                Extract(f"mean_anxiety_by_{by}_and_sex", by, "sex", "anxiety_level")
                for by in ("country", "region")
            ),
        ],
    ),
    Page(
        "harmonised",
        _PageTables.harmonised,
        combined.COLUMNS[::-1],
        [
            Extract("rows"),
            Extract("dataset_distribution", "dataset"),
            *(
                Extract(f"{name.removesuffix('_harmonised')}_distribution", name)
                for name in combined.SHARED_CATEGORIES
            ),
            Extract(
                "age_distribution_by_sex", "age_group_harmonised", "sex_harmonised"
            ),
        ],
    ),
    Page(
        "participation",
        _PageTables.participation,
        sheets.ROW_KEY,
        [
            Extract("rows"),
            Extract(
                "any_gambling_pct_by_age",
                "age_group",
                mean_of="pct_all",
                where="group_type = 'age'",
            ),
            Extract(
                "any_gambling_pct_by_sex",
                "sex",
                mean_of="pct_all",
                where="group_type = 'sex'",
            ),
        ],
        is_published=True,
        headlines=published.participation_headlines,
    ),
    Page(
        "reasons",
        _PageTables.reasons,
        [*sheets.ROW_KEY, "sex"],
        [Extract("rows"), Extract("pct_by_reason_and_sex", "reason", "sex", "pct")],
        is_published=True,
    ),
    Page(
        "feelings",
        _PageTables.feelings,
        sheets.ROW_KEY,
        [
            Extract("rows"),
            Extract(
                "all_gamblers_pct_by_feeling", "feeling", mean_of="pct_all_gamblers"
            ),
            Extract(
                "excluding_lottery_pct_by_feeling",
                "feeling",
                mean_of="pct_excl_lottery_only",
            ),
        ],
        is_published=True,
    ),
)


def _page_extracts(page: Page, df: DataFrame) -> DataFrame:
    """Compute all of a page's extracts from a single aggregation of ``df``, grouped by all its axis columns."""
    axes = dict.fromkeys(axis for extract in page.extracts for axis in extract.axes)
    entries_sql = ", ".join(extract.entry for extract in page.extracts)
    entries = (
        df.groupBy(*axes)
        .agg(expr(f"array({entries_sql}) AS entries"))
        .select(inline("entries"))
    )
    zero_count_df = create_small_dataframe(
        df.sparkSession, [("rows", "all", "all", True, 0, 0.0)], entries.schema.toDDL()
    )
    share = percent(
        "n",
        F.sum("n").over(
            Window.partitionBy("extract", "series", expr("IF(is_share, '', category)"))
        ),
    )
    value = (
        when(col("extract") == "rows", col("n"))
        .when(col("is_share"), share)
        .otherwise(col("mean"))
    )
    return (
        entries.filter(
            is_valid_category("category") & is_valid_category("series") & (col("n") > 0)
        )
        .union(zero_count_df)
        .groupBy("extract", "category", "series", "is_share")
        .agg(expr("sum(n) AS n"), expr("try_divide(sum(total), sum(n)) AS mean"))
        .select("extract", "category", "series", "n", value.alias("value"))
    )


def dashboard_extracts_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Refresh the extracts of every dashboard page for the given filters, as one long-format table.

    Each row is a KPI or one bar of a chart, with its ``page``, ``extract``, ``category``, ``series``,
    source row count ``n`` and ``value``. Published shares are averaged across releases. The first 50 rows
    of each page are also written to the table ``<page>_preview``.

    Every page has a ``rows`` extract with its filtered row count, even if zero, whose ``message`` lists any
    filters the page's table does not support. A page with a missing source yields one row with a ``message``
    and does not fail the other pages.
    """
    store = TableStore(spark, output_dir)
    tables = _PageTables(spark, source_dir)

    def refresh_page(page: Page) -> DataFrame:
        try:
            df = page.rows(tables)
        except MissingSourceError as exc:
            log.warning("%s; skipping the %s page", exc, page.name)
            return create_small_dataframe(
                spark,
                [(page.name, "skipped", "all", "all", 0, None, str(exc))],
                _EXTRACTS_SCHEMA,
            )
        unsupported_filters = selection.unanswered_by(df)
        filtered_df = selection.without(unsupported_filters).apply(
            df, published=page.is_published
        )
        store.publish(
            f"{page.name}_preview", filtered_df.orderBy(*page.order).limit(PREVIEW_ROWS)
        )
        metrics = stack(
            [
                _page_extracts(page, filtered_df),
                *([page.headlines(df)] if page.headlines else []),
            ]
        )
        note = lit(
            f"not filtered by {', '.join(unsupported_filters)}"
            if unsupported_filters
            else None
        ).cast("string")
        message = when(col("extract") == "rows", note)
        return metrics.select(
            lit(page.name).alias("page"), "*", message.alias("message")
        )

    return store.publish(
        "dashboard_extracts",
        stack(run_concurrently(spark, (partial(refresh_page, page) for page in PAGES))),
    )
