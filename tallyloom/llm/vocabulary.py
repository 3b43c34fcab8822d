"""The tokens of language models, their counts in a corpus, and the unigram baseline that these counts give.

Tokens are the runs between ASCII white space, with A to Z in lower case, and an end mark after each text.
The table of counts holds every token. Only its most common rows are broadcast, and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, log10, log2

from tallyloom.llm.arrays import rechunk_arrays, counts_to_offsets
from tallyloom.llm.batches import (
    Columns,
    build_list_array,
    map_batches,
    iter_text_chunks,
)
from tallyloom.llm.ngram_blocks import pack_block, unpack_blocks
from tallyloom.llm.words import TokenizedTexts, tokenize_whitespace
from tallyloom.runtime import materialise_to_parquet

# Logarithms are summed as fixed-point integers so that totals do not depend on summation order.
LOG_PROB_SCALE = 1e9

# Every token hash has its high bit set so it cannot collide with a rank. The end token has only that bit set.
_END_TOKEN = np.uint64(1 << 63)
_TOKENS_PER_BATCH = 1 << 21


def tokenize(texts: pa.Array) -> TokenizedTexts:
    tokens = tokenize_whitespace(pc.ascii_lower(texts))
    return TokenizedTexts(
        np.insert(tokens.hashes | _END_TOKEN, tokens.offsets[1:], _END_TOKEN),
        counts_to_offsets(tokens.counts + 1),
    )


def decode_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TokenizedTexts]]:
    """Decode each block from :meth:`Vocabulary.encode` into row ids and tokens, with token ids in place of hashes."""
    for batch in batches:
        for block in batch["data"]:
            row_ids, counts, token_ids = unpack_blocks(block.as_py())
            yield row_ids.view(np.int64), TokenizedTexts(
                token_ids, counts_to_offsets(counts.view(np.int64))
            )


def to_fixed_point_log(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * LOG_PROB_SCALE).astype(np.int64)


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Count the tokens in the ``text`` column, returning each ``token`` hash with its count ``n``."""

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for hashes in rechunk_arrays(
            (tokenize(chunk["text"]).hashes for chunk in iter_text_chunks(batches)),
            _TOKENS_PER_BATCH,
        ):
            yield dict(
                zip(
                    ("token", "n"), np.unique(hashes.view(np.int64), return_counts=True)
                )
            )

    return (
        map_batches(texts_df, count_partition_tokens, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )


@dataclass(frozen=True)
class CommonTokens:
    """Hashes and counts of the most frequent tokens, indexed by rank. Index 0 is a placeholder."""

    hashes: np.ndarray
    counts: np.ndarray

    @cached_property
    def _slots(self) -> np.ndarray:
        # On a slot collision, the less frequent token is treated as rare, which costs only a few extra bytes.
        slots = np.full(
            1 << (4 * len(self.hashes)).bit_length(), len(self.hashes) - 1, np.int32
        )
        np.minimum.at(
            slots,
            self.hashes.view(np.int64) & (len(slots) - 1),
            np.arange(len(self.hashes), dtype=np.int32),
        )
        return slots

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or 0 for rare tokens."""
        ranks = self._slots.take(hashes.view(np.int64) & (len(self._slots) - 1)).astype(
            np.int64
        )
        return ranks * (self.hashes.take(ranks) == hashes)

    def short_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return token ids: the rank for common tokens, which packs into fewer bytes, and the hash for all others."""
        ranks = self.ranks(hashes).view(np.uint64)
        return np.where(ranks, ranks, hashes)


@dataclass(frozen=True)
class Vocabulary:
    """A materialised token count table and a size-limited broadcast of its most frequent tokens."""

    table: DataFrame
    n_tokens: int
    n_types: int
    common: Broadcast[CommonTokens]

    @classmethod
    def of(cls, counts_df: DataFrame, max_common: int) -> Vocabulary:
        freq_buckets = (
            counts_df.groupBy(floor(8 * log2("n")))
            .agg(F.min("n"), count("*"), F.sum("n"))
            .collect()
        )
        n_types, n_tokens, is_common = 0, 0, lit(False)
        for _, min_count, bucket_types, bucket_tokens in sorted(
            freq_buckets, reverse=True
        ):
            n_types = n_types + bucket_types
            n_tokens = n_tokens + bucket_tokens
            is_common = col("n") >= min_count if n_types <= max_common else is_common
        common_tokens = (
            counts_df.filter(is_common)
            .toArrow()
            .sort_by([("n", "descending"), ("token", "ascending")])
        )
        hashes, counts = (
            np.append(0, common_tokens[name].to_numpy()) for name in ("token", "n")
        )
        broadcast_common = counts_df.sparkSession.sparkContext.broadcast(
            CommonTokens(hashes.view(np.uint64), counts)
        )
        return cls(counts_df, n_tokens, n_types, broadcast_common)

    def encode(self, texts_df: DataFrame) -> DataFrame:
        """Pack each ``row`` id and the token ids of its ``text`` into binary blocks for :func:`decode_batches`."""
        broadcast_common = self.common

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_text_chunks(batches):
                tokens = tokenize(chunk["text"])
                yield {
                    "data": [
                        pack_block(
                            [
                                chunk["row"].to_numpy(),
                                tokens.counts,
                                broadcast_common.value.short_ids(tokens.hashes),
                            ]
                        )
                    ]
                }

        return map_batches(
            texts_df.withColumn("row", col("row").cast("long")),
            encode_partition,
            "data array<binary>",
        )

    def unigram_scores(self, encoded_df: DataFrame) -> DataFrame:
        """Return the token count, in-vocabulary count and add-0.5 smoothed log10 probability of each ``row``."""
        broadcast_common = self.common

        def score_common_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            log_counts = np.append(
                0, to_fixed_point_log(broadcast_common.value.counts[1:] + 0.5)
            )
            for row_ids, tokens in decode_batches(batches):
                ranks = np.maximum(tokens.hashes.view(np.int64), 0)
                rare_indices = np.flatnonzero(ranks == 0)
                yield {
                    "row": row_ids,
                    "n_tokens": tokens.counts,
                    "units": np.add.reduceat(log_counts[ranks], tokens.offsets[:-1]),
                    "rare": build_list_array(
                        np.diff(np.searchsorted(rare_indices, tokens.offsets)),
                        tokens.hashes[rare_indices].view(np.int64),
                    ),
                }

        schema = "row bigint, n_tokens bigint, units bigint, rare array<bigint>"
        partial_scores_df = materialise_to_parquet(
            map_batches(encoded_df, score_common_tokens, schema)
        )
        # Both sides of this join are plain scans, so AQE can split partitions skewed by a frequent unknown token.
        rare_scores_df = (
            partial_scores_df.select("row", explode("rare").alias("token"))
            .join(self.table, "token", "left")
            .selectExpr(
                "row",
                "0",
                f"bigint(rint(log10(coalesce(n, 0) + 0.5D) * {LOG_PROB_SCALE}D))",
                "int(n IS NULL)",
            )
        )
        log_denominator = log10(lit(self.n_tokens + 0.5 * (self.n_types + 1)))
        return (
            partial_scores_df.selectExpr("row", "n_tokens", "units", "0 AS n_unknown")
            .union(rare_scores_df)
            .groupBy("row")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                expr("sum(n_tokens - n_unknown) AS n_known"),
                (
                    F.sum("units") / LOG_PROB_SCALE
                    - F.sum("n_tokens") * log_denominator
                ).alias("base_score"),
            )
        )
