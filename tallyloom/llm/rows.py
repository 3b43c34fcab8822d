"""Helpers for adding operator results to an input DataFrame, regardless of its schema or ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import IntegralType

from tallyloom.functions.quoting import identifier
from tallyloom.runtime import materialise_to_parquet

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_column(name: str) -> Column:
    """Return a column reference, quoting the name so it may contain special characters."""
    return col(identifier(name))


def text_or_empty(name: str) -> Column:
    return coalesce(quoted_column(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    name = unique_column_name(df, "_result")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame with an added unique integer join key, in the column named by ``key``.

    Operators work on a narrow projection and join their results back on the key. Uniqueness rules out join skew.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> KeyedRows:
        """Use the ids as keys if they are unique, non-null integers.

        Otherwise, generate surrogate keys and materialise the rows so the keys stay stable.
        """
        key = unique_column_name(df, "_key")
        types = {field.name.lower(): field.dataType for field in df.schema}
        if isinstance(types.get(id_column.lower()), IntegralType):
            if df.agg(count("*") == count_distinct(quoted_column(id_column))).first()[
                0
            ]:
                return cls(
                    df.withColumn(key, quoted_column(id_column).cast("long")), key
                )
        renamed = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        keyed = materialise_to_parquet(
            renamed.withColumn(key, monotonically_increasing_id())
        )
        return cls(keyed.toDF(*df.columns, key), key)

    def select(self, **columns: Column) -> DataFrame:
        """Select the key, aliased as ``row``, and the given columns."""
        return self.rows.select(
            col(self.key).alias("row"),
            *(value.alias(name) for name, value in columns.items()),
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left-join ``results`` to the input rows on the key in ``row``. Unmatched rows get null result columns."""
        struct_name = unique_column_name(self.rows, "_results")
        fields = F.struct(*(name for name in results.columns if name != "row"))
        joined = self.rows.join(
            results.select(col("row").alias(self.key), fields.alias(struct_name)),
            self.key,
            "left",
        )
        return with_struct_fields(joined, col(struct_name)).drop(self.key, struct_name)
