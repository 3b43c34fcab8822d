"""Helpers for running NumPy code over Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import counts_to_offsets, slice_by_budget, run_offsets
from tallyloom.llm.rows import text_or_empty, with_struct_fields
from tallyloom.runtime import make_importable

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Sized so that the arrays derived from a chunk fit in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 19


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def cast_column(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([cast_column(field) for field in schema], schema=schema)


def build_list_array(counts: np.ndarray, values: np.ndarray | Columns) -> pa.Array:
    """Build a list array with ``counts[i]`` values in row i. A mapping of columns produces struct elements."""
    if isinstance(values, Mapping):
        values = pa.record_batch(dict(values)).to_struct_array()
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flat(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row lengths and flattened values of a list array."""
    return pc.list_value_length(list_array).to_numpy(), list_array.flatten().to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most roughly ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, chunk_bytes
        ):
            yield batch[row_slice]


def iter_grouped_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups, each with its group offsets. The input must be sorted by ``key``."""
    buffer: list[pa.RecordBatch] = []

    def flush_buffer() -> tuple[pa.RecordBatch, np.ndarray]:
        combined_batch = pa.concat_batches(buffer)
        buffer.clear()
        return combined_batch, run_offsets(combined_batch[key].to_numpy())

    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            buffer.append(batch[:last_group_start])
            yield flush_buffer()
        buffer.append(batch[last_group_start:])
    if buffer:
        yield flush_buffer()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings from column name to values."""
    make_importable(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def with_text_results(
    df: DataFrame, text_column: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns computed by ``func``, which returns one row per text. Only the text column is sent to Python."""
    make_importable(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        chunk_results = [
            _to_record_batch(func(chunk["text"]), arrow_schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(chunk_results, pa.struct(arrow_schema)).combine_chunks()

    # The UDF is pure. It is marked nondeterministic only to stop Spark from re-evaluating it in a downstream filter.
    text_udf = arrow_udf(process_texts, spark_schema).asNondeterministic()
    return with_struct_fields(df, text_udf(make_valid_utf8(text_or_empty(text_column))))
