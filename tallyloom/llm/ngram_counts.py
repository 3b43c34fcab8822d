"""Exact counts of all n-grams in a corpus, each paired with the count of its lower-order backoff n-gram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.llm.arrays import distinct_hashes, fingerprints, rechunk_arrays
from tallyloom.llm.batches import Columns, build_list_array, map_batches
from tallyloom.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    RECORDS_PER_BATCH,
    BucketLayout,
    aggregate_blocks,
    iter_block_groups,
    pack_block,
    iter_records,
    summed,
)
from tallyloom.llm.vocabulary import Vocabulary, decode_batches
from tallyloom.llm.words import TokenizedTexts
from tallyloom.runtime import create_small_dataframe

# Padding id for positions before a text's first token.
START_TOKEN_ID = 0
# Counts at or above this value share one count class in the statistics.
LARGE_COUNT = 7
# Sentinel bucket for blocks that hold count statistics instead of n-grams.
STATS_BUCKET = -1

_STATS_KEYS = ("context", "count_class", "lower_class")
_STATS_SUM_COLUMNS = ("n_grams", "count", "lower")


def build_ngrams(tokens: TokenizedTexts, ids: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token."""
    words = np.empty((order, len(ids)), np.uint64)
    words[-1] = ids
    for position in reversed(range(order - 1)):
        words[position, 1:] = words[position + 1, :-1]
        words[position, tokens.offsets[:-1]] = START_TOKEN_ID
    return words


def find_hot_ngrams(
    encoded: DataFrame, vocabulary: Vocabulary, order: int, threshold: int
) -> tuple[list, list]:
    """Return the words and counts of n-grams shorter than ``order`` that occur more than ``threshold`` times.

    A frequent n-gram can only contain frequent words. The empty context and start-of-text contexts are always hot.
    """
    hashes = (
        vocabulary.table.where(col("n") > threshold)
        .toArrow()["token"]
        .to_numpy()
        .view(np.uint64)
    )
    ids = np.append(
        np.uint64(START_TOKEN_ID), vocabulary.common.value.short_ids(hashes)
    )
    frequent_ids = pd.Index(ids[1:])

    def iter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, tokens in decode_batches(batches):
            indices = frequent_ids.get_indexer(tokens.hashes)
            words = build_ngrams(
                tokens,
                np.where(indices < 0, len(ids), indices + 1).view(np.uint64),
                order - 1,
            )
            yield words.take(np.flatnonzero(indices >= 0), axis=1)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for words in rechunk_arrays(iter_candidates(batches), RECORDS_PER_BATCH):
            for length in range(1, order):
                words = words.take(np.flatnonzero(words[-length] < len(ids)), axis=1)
                *ngrams, counts = summed(
                    np.vstack(
                        [ids[words[-length:]], np.ones(words.shape[1], np.uint64)]
                    )
                )
                yield {
                    "words": build_list_array(
                        np.full(len(counts), length),
                        np.ravel(ngrams, "F").view(np.int64),
                    ),
                    "n": counts,
                }

    partial_counts = map_batches(
        encoded, count_candidates, "words array<bigint>, n bigint"
    )
    hot_counts = (
        partial_counts.groupBy("words")
        .agg(F.sum("n").alias("n"))
        .where(col("n") > threshold)
    )
    hot_ngrams = sorted(
        ([word % 2**64 for word in words], n) for words, n in hot_counts.collect()
    )
    hot_ngrams += [([START_TOKEN_ID] * length, 0) for length in range(order)]
    return [words for words, _ in hot_ngrams], [n for _, n in hot_ngrams]


def _emit_entries(
    layout: BucketLayout,
    words: np.ndarray,
    counts: np.ndarray,
    backoff_counts: np.ndarray,
) -> Iterator[Columns]:
    """Yield distinct n-grams partitioned by context, then a block of statistics by hot context and count class."""
    level = len(words)
    yield layout.by_context(level, np.vstack([words, counts, backoff_counts]))

    shape = len(layout.hot_words) + 1, LARGE_COUNT + 1, LARGE_COUNT + 1
    count_classes = (
        np.minimum(values, LARGE_COUNT).view(np.int64)
        for values in (counts, backoff_counts)
    )
    contexts = layout.hot_numbers(fingerprints(words[:-1])) + 1
    codes, flat_indices = pd.factorize(
        np.ravel_multi_index((contexts, *count_classes), shape)
    )
    sums = (
        np.bincount(codes, weights).astype(np.int64)
        for weights in (None, counts, backoff_counts)
    )
    stats = np.array([*np.unravel_index(flat_indices, shape), *sums])
    yield {"level": [level], "bucket": [STATS_BUCKET], "data": [pack_block(stats)]}


def _emit_bucket_entries(
    layout: BucketLayout, records: np.ndarray
) -> Iterator[Columns]:
    """Yield final counts for one bucket's n-grams and all of their non-hot suffixes."""
    words, counts = records[:-1], records[-1]
    hot_counts = np.array(layout.hot_counts, np.uint64)
    while len(counts):
        suffix_hashes = fingerprints(words[1:])
        codes, indices = distinct_hashes(suffix_hashes)
        hot_ids = layout.hot_numbers(suffix_hashes[indices])
        backoff_counts = np.where(
            hot_ids < 0,
            np.bincount(codes, counts).astype(np.uint64),
            hot_counts[hot_ids],
        )
        yield from _emit_entries(layout, words, counts, backoff_counts[codes])
        words = words[1:].take(indices[hot_ids < 0], axis=1)
        counts = backoff_counts[hot_ids < 0]


def _emit_hot_entries(layout: BucketLayout, order: int) -> Iterator[Columns]:
    """Yield entries for the hot n-grams, whose occurrences are split across buckets."""
    counts = np.array(layout.hot_counts, np.uint64)
    for length in range(1, order):
        indices, words = layout.hot_of_length(length)
        indices, words = indices[counts[indices] > 0], words[:, counts[indices] > 0]
        yield from _emit_entries(
            layout,
            words,
            counts[indices],
            counts[layout.hot_numbers(fingerprints(words[1:]))],
        )


def count_ngrams(
    encoded: DataFrame, vocabulary: Vocabulary, layout: BucketLayout, order: int
) -> DataFrame:
    """Count all n-grams up to ``order`` and return them as blocks bucketed by context.

    Each record holds an n-gram, its count, and the count of its backoff n-gram (all words except the first).
    """

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, tokens in decode_batches(batches):
            yield np.vstack(
                [
                    build_ngrams(tokens, tokens.hashes, order),
                    np.ones_like(tokens.hashes),
                ]
            )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for records in map(
            summed, rechunk_arrays(iter_occurrences(batches), RECORDS_PER_BATCH)
        ):
            yield layout.by_ending(order, records)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, blocks in iter_block_groups(batches, "bucket"):
            yield from _emit_bucket_entries(layout, aggregate_blocks(blocks))

    partials = layout.delivered(
        map_batches(encoded, pre_aggregate, BLOCK_SCHEMA), layout.by_ending
    )
    totals = map_batches(
        partials.repartition("bucket").sortWithinPartitions("bucket"),
        merge_counts,
        BLOCK_SCHEMA,
    )
    hot_rows = (
        row
        for blocks in _emit_hot_entries(layout, order)
        for row in zip(*blocks.values())
    )
    return totals.union(
        create_small_dataframe(encoded.sparkSession, hot_rows, BLOCK_SCHEMA)
    )


def aggregate_count_stats(counts: DataFrame) -> DataFrame:
    """Sum the statistics blocks produced by :func:`count_ngrams`. Each hot context has at most 64 rows.

    ``context`` is the index into the hot n-grams, or -1 for all other contexts.
    """

    def decode_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (level,), blocks in iter_block_groups(batches, "level"):
            for records in iter_records(blocks):
                yield {
                    "level": np.full(records.shape[1], level),
                    **dict(zip(_STATS_KEYS + _STATS_SUM_COLUMNS, records)),
                }

    schema = ", ".join(
        f"{name} bigint" for name in ("level", *_STATS_KEYS, *_STATS_SUM_COLUMNS)
    )
    stats = map_batches(
        counts.where(col("bucket") == STATS_BUCKET), decode_stats, schema
    )
    totals = stats.groupBy("level", *_STATS_KEYS).agg(
        *(F.sum(name).alias(name) for name in _STATS_SUM_COLUMNS)
    )
    return totals.withColumn("context", col("context") - 1)
