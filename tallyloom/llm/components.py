"""Distributed connected components for graphs of any size.

Iterations alternate between the large-star and small-star operations of Kiveris et al. (2014). Small-star is extended
to a union-find over all edges held by a task, so most graphs converge in a few iterations. Each one is materialised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyloom.llm.batches import Columns, iter_grouped_batches, map_batches
from tallyloom.operators.joins import join_summary
from tallyloom.runtime import materialise_to_parquet

EDGE_SCHEMA = "row bigint, root bigint"

_EDGES_PER_BATCH = 500_000


def _link_to_roots(edges: pa.RecordBatch) -> Columns:
    """Run union-find on a batch of edges, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        [edges["row"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints.reshape(2, -1)])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return {"row": nodes[non_roots], "root": nodes[parents[non_roots]]}


def _find_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for edges, _ in iter_grouped_batches(batches, "row"):
        buffer.append(edges)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _link_to_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _link_to_roots(pa.concat_batches(buffer))


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``row``, ``root``) edges, map each node to the smallest node in its component, omitting self-mappings."""
    edges_df = edges_df.selectExpr(
        "greatest(row, root) AS row", "least(row, root) AS root"
    )
    while True:
        partitioned_df = (
            edges_df.distinct().repartition("row").sortWithinPartitions("row")
        )
        edges_df = materialise_to_parquet(
            map_batches(partitioned_df, _find_local_components, EDGE_SCHEMA)
        )
        endpoints_df = edges_df.selectExpr(
            "stack(2, row, 0, root, 1) AS (node, is_root)", "root"
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("root").alias("lowest"),
            count("*").alias("n_links"),
            F.sum("is_root").alias("n_below"),
        )
        nodes_df = materialise_to_parquet(nodes_df.filter("n_links > 1 OR n_below > 0"))
        if nodes_df.filter("n_links > n_below").isEmpty():
            return edges_df
        roots_df = nodes_df.filter("n_below > 0").selectExpr(
            "node AS root", "lowest", "n_below"
        )
        edges_df = join_summary(edges_df, roots_df, ["root"], "n_below").selectExpr(
            "row", "lowest AS root"
        )
