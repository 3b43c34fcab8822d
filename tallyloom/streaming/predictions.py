"""Streaming performance monitoring for the screening models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.codebooks import MISSING
from tallyloom.functions.quoting import literal
from tallyloom.operators.evaluation import DEFAULT_THRESHOLD
from tallyloom.plans.monitoring.screening import VALID_PREDICTION_SQL
from tallyloom.sources import raw
from tallyloom.sources.schemas import SCREENING_LOG
from tallyloom.sources.store import TableStore
from tallyloom.streaming.upsert import SummaryTable

_DAY_KEYS = ["model_name", "scored_on", "sex"]

# Each prediction's contribution to the daily metrics.
_FLAGGED_SQL = f"score >= {literal(DEFAULT_THRESHOLD)}"
_METRIC_EXPRESSIONS = {
    "tp": f"IF(usable AND {_FLAGGED_SQL} AND y_true = 1, 1L, 0L)",
    "fp": f"IF(usable AND {_FLAGGED_SQL} AND y_true = 0, 1L, 0L)",
    "fn": f"IF(usable AND NOT {_FLAGGED_SQL} AND y_true = 1, 1L, 0L)",
    "tn": f"IF(usable AND NOT {_FLAGGED_SQL} AND y_true = 0, 1L, 0L)",
    "n_unusable": "IF(usable, 0L, 1L)",
    "squared_error": "IF(usable, pow(score - y_true, 2), 0D)",
}


def read_prediction_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input stream for :func:`daily_performance`."""
    screening_df = raw.scan_stream(
        spark, source_dir, SCREENING_LOG, files_per_batch
    ).fillna(MISSING, ["sex"])
    return screening_df.selectExpr(
        "prediction_id",
        "model_name",
        "date(scored_at) AS scored_on",
        "sex",
        "y_true",
        "score",
    )


def _merge_days(days: DataFrame) -> DataFrame:
    return (
        days.groupBy(*_DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_EXPRESSIONS))
        .selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS recall",
            "try_divide(squared_error, tp + fp + fn + tn) AS brier",
        )
    )


def _summarise_days(predictions: DataFrame) -> DataFrame:
    with_validity_df = predictions.withColumn("usable", F.expr(VALID_PREDICTION_SQL))
    return _merge_days(
        with_validity_df.selectExpr(
            *_DAY_KEYS,
            *(f"{expr} AS {name}" for name, expr in _METRIC_EXPRESSIONS.items()),
        )
    )


def daily_performance(store: TableStore) -> SummaryTable:
    """Return the summary table by model, day and sex. It stores total ``squared_error`` to merge late data."""
    return SummaryTable(
        store,
        "daily_performance",
        ["prediction_id"],
        "scored_on",
        _summarise_days,
        _merge_days,
    )


def stream_prediction_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each model's daily confusion counts, recall and Brier score by sex. Late rows update their day."""
    table = daily_performance(TableStore(spark, output_dir))
    return table.catch_up(
        read_prediction_stream(spark, source_dir, files_per_batch)
    ).drop("squared_error")
