"""Test helpers for writing small raw tables, running reference SQL and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyloom.sources import schemas
from tallyloom.statements import build_statement

SOURCES = (
    *(wave.source for wave in schemas.WAVES),
    schemas.HEALTH_SURVEY,
    schemas.HEALTH_ITEM_EXPORT,
    schemas.SHEET_PARTICIPATION,
    schemas.SHEET_ACTIVITIES,
    schemas.SHEET_REASONS,
    schemas.SHEET_FEELINGS,
    schemas.SCREENING_LOG,
    schemas.VARIABLE_DICTIONARY,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(source: schemas.Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's declared schema. Columns missing from a row are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in source.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_source(folder: Path, source: schemas.Source, rows: Iterable[Mapping]) -> str:
    pq.write_table(arrow_table(source, rows), folder / f"{source.name}.parquet")
    return str(folder)


def wave_rows(wave: schemas.Wave, records: Iterable[Mapping]) -> list[dict]:
    """Add the wave prefix to wave-specific column names so the records match the raw table schema."""
    return [
        {
            name if name in schemas.RECORD_COLUMNS else wave.prefix + name: value
            for name, value in record.items()
        }
        for record in records
    ]


def run_sql(folder: str, statement_name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the raw tables in a folder."""
    with duckdb.connect() as connection:
        for source in SOURCES:
            path = Path(folder) / f"{source.name}.parquet"
            if path.exists():
                connection.register(source.name, pq.read_table(path))
        return connection.sql(build_statement(statement_name)).to_arrow_table()


def run_sql_to_pandas(folder: str, statement_name: str) -> pd.DataFrame:
    return run_sql(folder, statement_name).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded_key = [
            (value is None, float(f"{value or 0:.8g}"))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_key, rounded_key

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, non-list types and rows match, ignoring row order. Floats use a tolerance; NaN never matches."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert pa.types.is_list(left.type) or left.type == right.type, left.name
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, left, right)), (left, right)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
