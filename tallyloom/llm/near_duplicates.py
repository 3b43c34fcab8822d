"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

1. Compute a BagMinHash signature for every text in one pass, and deduplicate texts with identical bags.
2. Bucket the signatures by LSH band. Within a bucket, connect signatures with enough matching slots into candidate
   groups (``family``). These comparisons shuffle only one byte per slot, and no text.
3. Compare the texts within each candidate group, and link them based on their exact multiset overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    min_by,
)

from tallyloom.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from tallyloom.llm.bag_minhash import build_shingle_bags, compute_signatures
from tallyloom.llm.batches import (
    Columns,
    build_list_array,
    map_batches,
    iter_text_chunks,
    with_text_results,
)
from tallyloom.llm.linking import PairPredicate, link_within_groups
from tallyloom.llm.rows import KeyedRows, quoted_column, text_or_empty
from tallyloom.llm.words import TokenizedTexts, tokenize_whitespace
from tallyloom.operators.joins import join_summary
from tallyloom.runtime import materialise_to_parquet
from tallyloom.sources.files import clears_scratch

_SIGNATURE_SCHEMA = (
    "bag_high bigint, bag_low bigint, sketch binary, buckets array<bigint>"
)
_SHINGLE_SCHEMA = "row bigint, root bigint, total int, shingle bigint, weight int"
_BAG_HASH_COLUMNS = ("bag_high", "bag_low")
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates. Words are what white space separates, in lower case.

    With the defaults, a pair right at the threshold is missed four times in a million. No pair below it is linked.
    """

    shingle_size: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 5
    seed: int = 0

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_size

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching slots required. A pair at the threshold reaches it with high probability."""
        n, p = self.n_slots, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(
            probability <= _SKETCH_FALSE_NEGATIVE_RATE for probability in binomial_cdf
        )

    def shingles(self, texts: pa.Array) -> TokenizedTexts:
        return tokenize_whitespace(pc.utf8_lower(texts)).shingles(self.shingle_size)

    def sign(self, texts: pa.Array) -> Columns:
        """Compute each text's 128-bit bag hash, sketch (one byte per signature slot) and LSH band hashes."""
        shingles = self.shingles(texts)
        signatures = compute_signatures(shingles, self.n_slots, self.seed)
        slot_hashes = mix64(
            signatures + np.arange(self.n_slots, dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = slot_hashes.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        prefix_sums = (
            counts_to_offsets(hashes.view(np.int64))[shingles.offsets]
            for hashes in (shingles.hashes, mix64(shingles.hashes))
        )
        return {
            **dict(zip(_BAG_HASH_COLUMNS, map(np.diff, prefix_sums))),
            "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
            "buckets": build_list_array(np.full(len(texts), self.n_bands), buckets),
        }

    def by_sketch(self, members: pa.RecordBatch, cell_ids: np.ndarray) -> PairPredicate:
        sketches = np.frombuffer(
            b"".join(members["sketch"].to_pylist()), np.uint8
        ).reshape(len(cell_ids), -1)

        def may_be_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            slot_matches = sketches.take(left, axis=0) == sketches.take(right, axis=0)
            return slot_matches.sum(axis=1, dtype=np.uint16) >= self.least_agreement

        return may_be_similar

    def by_overlap(
        self, members: pa.RecordBatch, cell_ids: np.ndarray
    ) -> PairPredicate:
        may_be_similar = self.by_sketch(members, cell_ids)
        shingles = self.shingles(members["text"])
        doc_indices, hashes, weights = build_shingle_bags(shingles)
        sizes = np.bincount(doc_indices, minlength=len(cell_ids))
        offsets = counts_to_offsets(sizes)
        # Cells use disjoint shingle ids, so one array can hold the bag of every cell's left member.
        shingle_ids, unique_indices = distinct(
            hashes + cell_ids[doc_indices].view(np.uint64)
        )
        left_weights = np.zeros(len(unique_indices), np.int64)

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = may_be_similar(left, right)
            left, right = left[is_match], right[is_match]
            pivots = np.unique(left)
            left_entries = concat_ranges(offsets[pivots], sizes[pivots])
            right_entries = concat_ranges(offsets[right], sizes[right])
            left_weights[shingle_ids[left_entries]] = weights[left_entries]
            overlaps = np.minimum(
                left_weights[shingle_ids[right_entries]], weights[right_entries]
            )
            intersection = np.bincount(
                counts_to_parent_indices(sizes[right]), overlaps, len(right)
            )
            left_weights[shingle_ids[left_entries]] = 0
            is_match[is_match] = (
                intersection
                / (shingles.counts[left] + shingles.counts[right] - intersection)
                >= self.threshold
            )
            return is_match

        return are_similar

    def sieve(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Keep members whose weighted fraction of shingles found in any other cluster reaches the threshold.

        Sharing a passage is not by itself enough to remain a candidate.
        """

        def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_text_chunks(batches):
                shingles = self.shingles(chunk["text"])
                doc_indices, hashes, weights = build_shingle_bags(shingles)
                key_columns = {
                    name: chunk[name].take(doc_indices) for name in ("row", "root")
                }
                yield {
                    **key_columns,
                    "total": shingles.counts[doc_indices],
                    "shingle": hashes.view(np.int64),
                    "weight": weights,
                }

        shingles_df = map_batches(
            materialise_to_parquet(members.join(texts, "row")),
            explode_shingles,
            _SHINGLE_SCHEMA,
        )
        shingle_stats_df = shingles_df.groupBy("shingle").agg(
            count("*").alias("n"), expr("min(root) < max(root) AS crosses")
        )
        return (
            join_summary(
                shingles_df,
                materialise_to_parquet(shingle_stats_df.filter("crosses")),
                ["shingle"],
                "n",
            )
            .groupBy("row", "root")
            .agg(expr("sum(weight) / max(total) AS share"))
            .filter(col("share") >= self.threshold)
            .select("row", "root")
        )


@clears_scratch
def _find_cluster_members(
    texts: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return ``row``, ``class_id``, ``class_size`` and ``kept`` for rows in clusters with more than one member."""
    signatures_df = with_text_results(
        texts, "text", similarity.sign, _SIGNATURE_SCHEMA
    ).selectExpr(
        "row",
        *_BAG_HASH_COLUMNS,
        "sketch",
        "buckets",
        "1 + octet_length(text) DIV 1024 AS size",
        "struct(id IS NULL AS lacks_id, id, xxhash64(text) AS text_hash, row) AS precedence",
    )
    signatures_df = materialise_to_parquet(signatures_df)
    first_row_aggs = (
        min_by(name, "row").alias(name) for name in ("row", "size", "sketch", "buckets")
    )
    unique_bags_df = materialise_to_parquet(
        signatures_df.groupBy(*_BAG_HASH_COLUMNS).agg(
            count("*").alias("n"), *first_row_aggs
        )
    )

    candidate_filter = partial(similarity.sieve, texts.select("row", "text"))
    buckets_df = unique_bags_df.select(
        explode("buckets").alias("family"), "row", lit(1).alias("size")
    )
    groups_df = link_within_groups(
        buckets_df,
        unique_bags_df.select("row", "sketch"),
        similarity.by_sketch,
        candidate_filter,
        tile_size,
    )
    groups_df = groups_df.union(groups_df.select("root", "root").distinct()).toDF(
        "row", "family"
    )
    candidates_df = materialise_to_parquet(
        groups_df.join(unique_bags_df.select("row", "size", "sketch"), "row")
    )
    details_df = candidates_df.select("row", "sketch").join(
        texts.select("row", "text"), "row"
    )
    clusters_df = link_within_groups(
        candidates_df.drop("sketch"),
        details_df,
        similarity.by_overlap,
        candidate_filter,
        tile_size,
    )

    clusters_df = clusters_df.union(clusters_df.select("root", "root").distinct())
    roots_df = unique_bags_df.join(clusters_df, "row", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    roots_df = materialise_to_parquet(
        roots_df.selectExpr(*_BAG_HASH_COLUMNS, "n", "coalesce(root, row) AS root")
    )
    members_df = materialise_to_parquet(
        join_summary(
            signatures_df.select(*_BAG_HASH_COLUMNS, "precedence"),
            roots_df,
            _BAG_HASH_COLUMNS,
            "n",
        ).select("root", "precedence")
    )
    representatives_df = members_df.groupBy("root").agg(
        F.min("precedence").alias("leader"), count("*").alias("class_size")
    )
    return join_summary(
        members_df, materialise_to_parquet(representatives_df), ["root"], "class_size"
    ).selectExpr(
        "precedence.row AS row",
        "leader.id AS class_id",
        "class_size",
        "precedence.row = leader.row AS kept",
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the lowest id in the row's cluster), ``class_size`` and ``kept`` (true for one row per cluster).

    Near duplicates are clustered transitively. The row with the lowest id is kept; null ids sort last, and only one
    of several identical rows is kept. A text shorter than a shingle matches only texts with the same word sequence,
    and all texts with no words form one cluster. ``tile_size`` limits how much a task compares at once, in sketches or
    KiB of text, and does not affect the result.
    """
    keyed_rows = KeyedRows.of(docs, id_column)
    texts = keyed_rows.select(
        id=quoted_column(id_column), text=make_valid_utf8(text_or_empty(text_column))
    )
    clustered_df = keyed_rows.attach(
        _find_cluster_members(texts, similarity, tile_size)
    )
    singleton_defaults = {
        "class_id": quoted_column(id_column),
        "class_size": lit(1),
        "kept": lit(True),
    }
    return clustered_df.withColumns(
        {name: coalesce(name, value) for name, value in singleton_defaults.items()}
    )
