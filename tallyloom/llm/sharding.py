"""Sharding that preserves the source mixture in each shard, using proportional stratified interleaving.

Rows within each source are shuffled by a seeded hash, and row r of n gets the fractional rank (r + 0.5) / n. Sorting
by fractional rank spreads every source evenly, so any contiguous range matches the overall mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tallyloom.llm.rows import KeyedRows, quoted_column, text_or_empty
from tallyloom.operators.ordering import number_rows, running_totals


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's position within its shard. Both are zero-based and slots are contiguous.

    Shard sizes differ by at most one row, so some shards are empty if there are fewer rows than shards. Null is
    treated as its own source, and ties in fractional rank are broken by source name. Duplicate rows are shuffled
    independently. Ranks are computed over slices of a narrow projection, so no task holds an entire source.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = KeyedRows.of(docs, id_column)
    rows = keyed.select(
        source=quoted_column(source_column),
        content=xxhash64(quoted_column(id_column), text_or_empty(text_column)),
    )
    hashed = number_rows(rows, ["source", "content"], ["row"], "copy").select(
        "row", "source", xxhash64(lit(seed), "content", "copy").alias("draw")
    )
    ranked = running_totals(
        hashed, ["source"], ["draw", "row"], {"rank": lit(1)}, evenly=True
    ).selectExpr("row", "source", "(rank_before + 0.5D) / rank_total AS fraction")
    interleaved = running_totals(
        ranked, [], ["fraction", "source"], {"place": lit(1)}, evenly=True
    )
    shard_offset = f"(shard * place_total + {n_shards - 1}) DIV {n_shards}"
    return keyed.attach(
        interleaved.withColumn(
            "shard", expr(f"int(place_before * {n_shards} DIV place_total)")
        ).selectExpr("row", "shard", f"place_before - {shard_offset} AS slot")
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``shard=<n>/part=<m>`` partitions to a new directory, each with one Parquet file of consecutive slots."""
    parts = sharded.withColumn("part", expr(f"slot DIV {rows_per_file}")).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)
