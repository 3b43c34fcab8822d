"""Helpers for selecting, renaming, reordering and adding columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import NumericType, StringType, StructField

from tallyloom.errors import MissingColumnsError
from tallyloom.functions.quoting import identifier
from tallyloom.functions.text import normalize_answer

LABEL_SUFFIX = "_label"

# Characters replaced with an underscore when converting a name to snake case.
NAME_SEPARATORS = "/- \r\n"


def snake_case_columns(frame: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing slashes, dashes, spaces and line breaks with underscores.

    Duplicate names get the suffix _2, _3 and so on.
    """
    translation_table = str.maketrans(dict.fromkeys(NAME_SEPARATORS, "_"))
    new_names = []
    for name in (
        name.strip().lower().translate(translation_table) for name in frame.columns
    ):
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        new_names.append(
            next(candidate for candidate in candidates if candidate not in new_names)
        )
    return frame.toDF(*new_names)


def require_columns(frame: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``MissingColumnsError`` listing the source and all missing columns."""
    if missing_cols := [name for name in columns if name not in frame.columns]:
        raise MissingColumnsError(source, missing_cols)
    return frame


def select_existing(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping duplicates and columns that don't exist."""
    existing_cols = set(frame.columns)
    return frame.selectExpr(
        *(identifier(name) for name in dict.fromkeys(columns) if name in existing_cols)
    )


def move_columns_to_front(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return select_existing(frame, [*columns, *frame.columns])


def with_expensive_columns(
    frame: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, such as those parsed from text, evaluating each only once per row.

    Predicate pushdown inlines a column's whole expression everywhere the filter references it.
    Producing the columns from a generator prevents this.
    """
    return frame.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def include_label_columns(columns: Iterable[str]) -> list[str]:
    """Return each column name followed by the name of its label column."""
    return [column for name in columns for column in (name, name + LABEL_SUFFIX)]


def rename_with_labels(
    frame: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select and rename columns, each followed by its label column if one exists."""
    existing_cols = set(frame.columns)
    pairs = zip(
        include_label_columns(column_mapping),
        include_label_columns(column_mapping.values()),
    )
    return frame.selectExpr(
        *(
            f"{identifier(old)} AS {identifier(new)}"
            for old, new in pairs
            if old in existing_cols
        )
    )


def column_kind(field: StructField) -> str:
    """Classify a column as 'label', 'numeric' or 'categorical'."""
    if field.name.endswith(LABEL_SUFFIX):
        return "label"
    return "numeric" if isinstance(field.dataType, NumericType) else "categorical"


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalise_missing(
    frame: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Trim and lowercase string columns (all of them by default) and replace non-response values with null."""
    if columns is None:
        columns = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, StringType)
        ]
    return frame.withColumns(
        {name: normalize_answer(identifier(name)) for name in columns}
    )
