"""Find connected components of similar members within each group, without enumerating all pairs.

A task compares the members of a cell, skips pairs that are already connected, and emits at most one edge per member.
A small group fits in one cell. A large group is hash-partitioned into tiles, two per cell, and processed in stages:

1. Compare adjacent tiles, which connects a group of true duplicates. Members outside the group's largest component
   are considered unmatched.
2. If many are unmatched, compare them with a few tiles of that component, then prune all members that provably cannot
   link to another component.
3. Compare the remaining unmatched members with every tile.

No connection is missed, no task holds more than two tiles, and only the last stage can take superlinear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, explode, expr, xxhash64

from tallyloom.llm.arrays import (
    distinct,
    mix64,
    counts_to_parent_indices,
    slice_by_budget,
    concat_ranges,
)
from tallyloom.llm.batches import Columns, iter_grouped_batches, map_batches
from tallyloom.llm.components import EDGE_SCHEMA, find_connected_components
from tallyloom.operators.joins import join_summary
from tallyloom.runtime import materialise_to_parquet
from tallyloom.sources.files import clears_scratch

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Returns a mask of the similar pairs of row indices. Within a call, all pairs from a cell share their left member."""

Comparison = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]
"""Builds the pair predicate for a batch of rows, given each row's cell index."""

CandidateFilter = Callable[[DataFrame], DataFrame]
"""Filters a DataFrame of ``row`` and ``root``. Must retain every ``row`` similar to one with a different root."""

_SMALL_GROUP_TILES = 4


def _link_cells(
    members: pa.RecordBatch, offsets: np.ndarray, comparison: Comparison
) -> Columns:
    """Build edges by comparing each member with later, unconnected members of its cell, vectorised across cells."""
    row_ids = members["row"].to_numpy()
    cell_ids = counts_to_parent_indices(np.diff(offsets))
    are_similar = comparison(members, cell_ids)
    component_ids, _ = distinct(
        mix64(members["root"].to_numpy().view(np.uint64)) + cell_ids.view(np.uint64)
    )
    pivots = offsets[:-1]
    while len(pivots):
        n_remaining = offsets[cell_ids[pivots] + 1] - pivots - 1
        left = np.repeat(pivots, n_remaining)
        right = concat_ranges(pivots + 1, n_remaining)
        unconnected = np.flatnonzero(component_ids[left] != component_ids[right])
        left = left[unconnected]
        right = right[unconnected]
        if (is_similar := are_similar(left, right)).any():
            merged_ids = np.arange(len(row_ids))
            merged_ids[component_ids[right[is_similar]]] = component_ids[
                left[is_similar]
            ]
            component_ids = merged_ids[component_ids]
        pivots = np.unique(left[~is_similar]) + 1

    min_row_ids = np.full(len(row_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_row_ids, component_ids, row_ids)
    non_roots = np.flatnonzero(row_ids != min_row_ids[component_ids])
    return {"row": row_ids[non_roots], "root": min_row_ids[component_ids[non_roots]]}


def _find_edges(
    cells_df: DataFrame, comparison: Comparison, tile_size: int
) -> DataFrame:
    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for members, offsets in iter_grouped_batches(batches, "cell"):
            for chunk in slice_by_budget(
                np.add.reduceat(members["size"].to_numpy(), offsets[:-1]), tile_size
            ):
                bounds = offsets[chunk.start : chunk.stop + 1]
                yield _link_cells(
                    members[bounds[0] : bounds[-1]], bounds - bounds[0], comparison
                )

    return map_batches(
        cells_df.repartition("cell").sortWithinPartitions("cell", "row"),
        iter_edges,
        EDGE_SCHEMA,
    )


def _assign_neighbouring_cells(members: DataFrame) -> DataFrame:
    tiled_df = members.withColumns(
        {"root": col("row"), "tile": expr("pmod(xxhash64(family, row), n_tiles)")}
    )
    cells_sql = "array_distinct(array(greatest(tile - 1, 0), greatest(least(tile, n_tiles - 2), 0)))"
    return tiled_df.withColumn("cell", explode(expr(cells_sql))).withColumn(
        "cell", xxhash64("family", "cell")
    )


def _with_roots(members: DataFrame, components_df: DataFrame) -> DataFrame:
    return members.join(components_df, "row", "left").withColumn(
        "root", coalesce("root", "row")
    )


def _tile_unmatched_first(members: DataFrame, tile_size: int) -> tuple[DataFrame, int]:
    """Tile the groups that have unmatched members, assigning those members to the first tiles.

    Return the tiled rows and the maximum number of unmatched tiles in any group.
    """
    members = materialise_to_parquet(members)
    component_sizes_df = members.groupBy("family", "root").agg(
        count("*").alias("n"), F.sum("size").alias("size")
    )
    tile_counts_df = component_sizes_df.groupBy("family").agg(
        expr("sum(n) AS n"),
        expr("max_by(root, struct(size, root)) AS largest"),
        expr(f"ceil((sum(size) - max(size)) / {tile_size}) AS n_outer"),
        expr(f"ceil(max(size) / {tile_size}) AS n_inner"),
    )
    tile_counts_df = materialise_to_parquet(tile_counts_df.filter("n_outer > 0"))
    tile_sql = "IF(root = largest, n_outer + pmod(xxhash64(row), n_inner), pmod(xxhash64(row), n_outer))"
    tiled_df = join_summary(members, tile_counts_df, ["family"], "n").withColumn(
        "tile", expr(tile_sql)
    )
    return tiled_df, tile_counts_df.agg(F.max("n_outer")).first()[0] or 0


def _build_tile_pairs(
    tiled_df: DataFrame, first_tile_sql: str, last_tile_sql: str
) -> DataFrame:
    """Build cells that pair each unmatched tile with an inclusive range of tiles, bounded by SQL expressions."""
    paired_tiles_sql = f"IF(root = largest, sequence(0, n_outer - 1), sequence({first_tile_sql}, {last_tile_sql}))"
    return (
        tiled_df.filter(f"tile <= {last_tile_sql}")
        .withColumn("other", explode(expr(paired_tiles_sql)))
        .withColumn(
            "cell", expr("xxhash64(family, least(tile, other), greatest(tile, other))")
        )
    )


@clears_scratch
def link_within_groups(
    members: DataFrame,
    details: DataFrame,
    comparison: Comparison,
    sieve: CandidateFilter,
    tile_size: int,
) -> DataFrame:
    """Return the result of :func:`find_connected_components` for the graph of similar pairs that share a group.

    ``members`` has the columns ``family`` (the group key), ``row`` and ``size``. The sizes in a tile sum to about
    ``tile_size``. ``details`` has one record per ``row``, with the columns that ``comparison`` reads.
    """
    group_sizes_df = members.groupBy("family").agg(
        count("*").alias("n"), ceil(F.sum("size") / tile_size).alias("n_tiles")
    )
    members = materialise_to_parquet(
        join_summary(
            members,
            materialise_to_parquet(group_sizes_df.filter("n > 1")),
            ["family"],
            "n",
        )
        .drop("n")
        .join(details, "row")
    )

    def build_edges(cells_df: DataFrame) -> DataFrame:
        return _find_edges(
            cells_df.select("cell", "root", "size", *details.columns),
            comparison,
            tile_size,
        )

    components_df = find_connected_components(
        build_edges(_assign_neighbouring_cells(members))
    )
    members = members.filter("n_tiles > 2")
    if members.isEmpty():
        return components_df
    tiled_df, n_unmatched_tiles = _tile_unmatched_first(
        _with_roots(members, components_df), tile_size
    )
    if n_unmatched_tiles > _SMALL_GROUP_TILES:
        sample_cells_df = _build_tile_pairs(
            tiled_df, "n_outer", f"n_outer + least(n_inner, {_SMALL_GROUP_TILES}) - 1"
        )
        components_df = find_connected_components(
            components_df.union(build_edges(sample_cells_df))
        )
        candidates_df = sieve(
            _with_roots(members.select("row").distinct(), components_df)
        )
        tiled_df, n_unmatched_tiles = _tile_unmatched_first(
            members.join(candidates_df, "row"), tile_size
        )
    return (
        find_connected_components(
            components_df.union(
                build_edges(_build_tile_pairs(tiled_df, "0", "n_outer + n_inner - 1"))
            )
        )
        if n_unmatched_tiles
        else components_df
    )
