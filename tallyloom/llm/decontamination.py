"""Detect benchmark contamination in training documents.

A word-level sliding window runs over each text, once per window size, and its SimHash is looked up in an index of
benchmark items. Each candidate is then verified exactly against the passage aligned with the item. Matching ignores
case, punctuation and whitespace.

Items of similar length share a window size, and each item is indexed by all of its windows of that size. An exact
copy therefore always has a window at Hamming distance 0; the search radius allows for edited copies.

No radius guarantees full recall, because the windows of a shortened copy include unrelated words. Each item is
therefore also indexed by its anchors: enough of its rarest shingles that the rest cannot reach the threshold alone.
Passages around an anchor are verified too, so no passage that meets the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
)

from tallyloom.llm.arrays import (
    SparseRows,
    distinct,
    fingerprints,
    rechunk_arrays,
    mix64,
    counts_to_offsets,
    slice_by_budget,
    concat_ranges,
    run_offsets,
)
from tallyloom.llm.batches import Columns, flat, build_list_array, with_text_results
from tallyloom.llm.rows import KeyedRows, quoted_column, text_or_empty
from tallyloom.llm.simhash import HammingIndex, WindowHasher
from tallyloom.llm.words import TokenizedTexts, tokenize_alphanumeric
from tallyloom.operators.ordering import running_totals
from tallyloom.runtime import materialise_to_parquet
from tallyloom.sources.files import clears_scratch

_MATCHES_TYPE = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"
_WINDOWS_PER_BATCH = 1 << 14
_WORDS_PER_VERIFY_BATCH = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and search settings for contamination detection."""

    shingle_size: int = 5
    """Words per shingle. Shorter items are ignored because they would match too many documents."""
    threshold: float = 0.8
    """Minimum fraction of an item's shingle weight that a passage of the same length must contain."""
    radius: int = 7
    """Maximum Hamming distance between 64-bit window hashes. Does not affect which items are found."""
    size_ratio: float = 1.25
    """Maximum ratio of item length to window size."""
    words_per_pass: int = 100_000
    """Limits the size of the broadcast index. Larger benchmarks take multiple passes over the documents."""


@dataclass(frozen=True)
class _Windows:
    """Index of same-size windows, with each window's item and its offset within that item."""

    size: int
    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


def _iter_windows_by_size(
    items: TokenizedTexts, config: MatchConfig
) -> Iterator[_Windows]:
    hasher = WindowHasher(items.hashes, items.counts.max())
    remaining = np.arange(items.n_texts)
    while len(remaining):
        min_length = int(items.counts[remaining].min())
        # Use an odd window size to avoid ties in the SimHash bit votes.
        size = min_length - 1 + min_length % 2
        in_bucket = items.counts[remaining] <= max(min_length, size * config.size_ratio)
        bucket = remaining[in_bucket]
        remaining = remaining[~in_bucket]
        n_windows = items.counts[bucket] - size + 1
        index = HammingIndex.of(
            hasher.fingerprints(size)[concat_ranges(items.offsets[bucket], n_windows)],
            config.radius,
        )
        yield _Windows(
            size, index, np.repeat(bucket, n_windows), concat_ranges(0, n_windows)
        )


def _hash_pairs(shingles: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
    return shingles + mix64(item_indices.astype(np.uint64))


class _PrefixFilter:
    """A prefix filter (Chaudhuri, Ganti and Kaushik 2006) on the weighted shingles of the items."""

    def __init__(
        self, shingles: TokenizedTexts, weights: np.ndarray, config: MatchConfig
    ):
        self.matching = config
        self.n_shingles = shingles.counts
        self.total_weights = np.bincount(shingles.owners, weights)
        codes, unique_indices = distinct(shingles.hashes)
        self.shingles = pd.Index(shingles.hashes[unique_indices])
        self.weights = weights[unique_indices]

        # Compute per-item suffix sums of the shingle weights, sorted in descending order.
        order = np.lexsort((-weights, shingles.owners))
        items = shingles.owners
        suffix_sums = (
            self.total_weights.cumsum()[items]
            - weights[order].cumsum()
            + weights[order]
        )
        is_anchor = suffix_sums / self.total_weights[items] >= config.threshold
        self.anchored = SparseRows.counted(
            codes[order][is_anchor], items[is_anchor], len(unique_indices)
        )

    def candidates(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield (text, item, first word) batches for passages with an item's anchor and enough indexed shingle weight.

        Only passages starting at an indexed shingle are checked: any other scores no higher than the next such passage.
        """
        shingles = words.shingles(self.matching.shingle_size)
        codes = self.shingles.get_indexer(shingles.hashes)
        positions = np.flatnonzero(codes >= 0)
        codes = codes[positions]
        texts = np.searchsorted(shingles.offsets, positions, "right") - 1
        first_words = positions - shingles.offsets[texts] + words.offsets[texts]
        prefix_sums = np.append(0, self.weights[codes].cumsum())
        for hits, items in self._starts(positions, codes):
            ends = np.minimum(
                positions[hits] + self.n_shingles[items],
                shingles.offsets[texts[hits] + 1],
            )
            upper_bound = (
                prefix_sums[np.searchsorted(positions, ends)] - prefix_sums[hits]
            ) / self.total_weights[items]
            yield np.stack([texts[hits], items, first_words[hits]])[
                :, upper_bound >= self.matching.threshold
            ]

    def _starts(
        self, positions: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (index into ``positions``, item) batches for passage starts within range of an item's anchor."""
        for batch in slice_by_budget(
            self.anchored.counts[codes], _WORDS_PER_VERIFY_BATCH
        ):
            postings = self.anchored.take(codes[batch])
            order = np.argsort(postings.columns, kind="stable")
            items = postings.columns[order]
            last_hits = batch.start + postings.owners[order]
            first_hits = np.searchsorted(
                positions, positions[last_hits] - self.n_shingles[items], "right"
            )
            # Skip starts already covered by the item's previous anchor.
            first_hits[1:] = np.maximum(
                first_hits[1:], np.where(items[1:] == items[:-1], last_hits[:-1] + 1, 0)
            )
            counts = last_hits - first_hits + 1
            for chunk in slice_by_budget(counts, _WORDS_PER_VERIFY_BATCH):
                yield concat_ranges(first_hits[chunk], counts[chunk]), np.repeat(
                    items[chunk], counts[chunk]
                )


class _ItemIndex:
    """Item index for one pass. ``doc_freqs`` counts how many of all ``n_items`` contain each shingle, if above 1."""

    def __init__(
        self,
        ids: pa.Array,
        items: TokenizedTexts,
        doc_freqs: pd.Series,
        n_items: int,
        config: MatchConfig,
    ):
        self.ids = ids
        self.lengths = items.counts
        self.matching = config
        self.windows = list(_iter_windows_by_size(items, config))
        shingles = items.shingles(config.shingle_size)
        # Round the IDF weights up to integers so that their sums are exact.
        weights = np.ceil(
            100
            * np.log1p(
                n_items / doc_freqs.reindex(shingles.hashes, fill_value=1).to_numpy()
            )
        )
        keys = _hash_pairs(shingles.hashes, shingles.owners)
        codes, indices = distinct(keys)
        self.shingles = pd.Index(keys[indices])
        self.counts = np.bincount(codes)
        self.weights = weights[indices]
        self.total_weights = np.bincount(shingles.owners, weights)
        self.anchors = _PrefixFilter(shingles, weights, config)

    def _candidates(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield (text, item, aligned start word) batches for windows within the Hamming radius of an item's window."""
        max_size = self.windows[-1].size
        for base in range(0, len(words.hashes), _WINDOWS_PER_BATCH):
            hasher = WindowHasher(
                words.hashes[base : base + _WINDOWS_PER_BATCH + max_size - 1], max_size
            )
            for windows in self.windows:
                queries = hasher.fingerprints(windows.size)[:_WINDOWS_PER_BATCH]
                for positions, entries in windows.index.within_radius(queries):
                    texts = words.owners[base + positions]
                    hits = np.column_stack(
                        [
                            texts,
                            windows.items[entries],
                            base + positions - windows.offsets[entries],
                        ]
                    )
                    yield hits[
                        base + positions + windows.size <= words.offsets[texts + 1]
                    ].T

    def _similarities(self, passages: TokenizedTexts, items: np.ndarray) -> np.ndarray:
        """Return the fraction of each item's shingle weight found in its passage, using multiset intersection."""
        shingles = passages.shingles(self.matching.shingle_size)
        codes = self.shingles.get_indexer(
            _hash_pairs(shingles.hashes, items[shingles.owners])
        )
        pair_keys, counts = np.unique(
            (shingles.owners * len(self.shingles) + codes)[codes >= 0],
            return_counts=True,
        )
        passage_indices, codes = np.divmod(pair_keys, len(self.shingles))
        overlap = np.bincount(
            passage_indices,
            self.weights[codes] * np.minimum(counts, self.counts[codes]),
            len(items),
        )
        return overlap / self.total_weights[items]

    def _verified(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        candidate_batches = chain(
            self._candidates(words), self.anchors.candidates(words)
        )
        for candidates in rechunk_arrays(candidate_batches, _WINDOWS_PER_BATCH):
            texts, items, starts = candidates[
                :, distinct(fingerprints(candidates.astype(np.uint64)))[1]
            ]
            ends = np.minimum(starts + self.lengths[items], words.offsets[texts + 1])
            starts = np.maximum(starts, words.offsets[texts])
            for batch in slice_by_budget(ends - starts, _WORDS_PER_VERIFY_BATCH):
                lengths = ends[batch] - starts[batch]
                passages = TokenizedTexts(
                    words.hashes[concat_ranges(starts[batch], lengths)],
                    counts_to_offsets(lengths),
                )
                similarities = self._similarities(passages, items[batch])
                columns = (
                    texts[batch],
                    items[batch],
                    starts[batch] - words.offsets[texts[batch]],
                    lengths,
                    similarities,
                )
                yield tuple(
                    values[similarities >= self.matching.threshold]
                    for values in columns
                )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching passage for each item found in each text."""
        empty_columns = (*np.zeros((4, 0), np.int64), np.zeros(0))
        verified = zip(empty_columns, *self._verified(tokenize_alphanumeric(texts)))
        text_indices, items, starts, lengths, similarities = map(
            np.concatenate, verified
        )
        order = np.lexsort((starts, -similarities, items, text_indices))
        best = order[run_offsets((text_indices * len(self.ids) + items)[order])[:-1]]
        match_fields = {
            "item_id": self.ids.take(items[best]),
            "first_word": starts[best],
            "n_words": lengths[best],
            "similarity": similarities[best],
        }
        return build_list_array(
            np.bincount(text_indices[best], minlength=len(texts)), match_fields
        )


def _build_item_indexes(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[_ItemIndex]:
    """Split the benchmark into one index per pass, each exceeding ``words_per_pass`` words by at most one item."""

    def hash_texts(texts: pa.Array) -> Columns:
        words = tokenize_alphanumeric(texts)
        columns = {"words": words, "shingles": words.shingles(config.shingle_size)}
        return {
            name: build_list_array(tokens.counts, tokens.hashes.view(np.int64))
            for name, tokens in columns.items()
        }

    items = with_text_results(
        benchmark.distinct(),
        "text",
        hash_texts,
        "words array<bigint>, shingles array<bigint>",
    )
    items = items.where(F.size("words") >= config.shingle_size).withColumn(
        "length", F.size("words")
    )
    # Order by length so that each pass needs only a few window sizes.
    items = running_totals(
        items, [], ["length", "text", "item_id"], {"length": col("length")}
    )
    items = materialise_to_parquet(
        items.withColumn("pass", expr(f"length_before DIV {config.words_per_pass}"))
    )
    n_items, pass_ids = items.agg(count("*"), sort_array(collect_set("pass"))).first()
    shared_shingles = materialise_to_parquet(
        items.select("pass", explode(array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n"), collect_set("pass").alias("passes"))
        .where("n > 1")
    )
    for pass_id in pass_ids:
        item_table = (
            items.where(col("pass") == pass_id).select("item_id", "words").toArrow()
        )
        lengths, hashes = flat(item_table["words"].combine_chunks())
        freq_table = (
            shared_shingles.where(array_contains("passes", pass_id))
            .select("shingle", "n")
            .toArrow()
        )
        doc_freqs = pd.Series(
            freq_table["n"].to_numpy(), freq_table["shingle"].to_numpy().view(np.uint64)
        )
        words = TokenizedTexts(hashes.view(np.uint64), counts_to_offsets(lengths))
        yield _ItemIndex(
            item_table["item_id"].combine_chunks(), words, doc_freqs, n_items, config
        )


def _with_matches(docs: DataFrame, index: _ItemIndex, text_column: str) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def find_matches(texts: pa.Array) -> Columns:
        return {"matches": broadcast_index.value.matches(texts)}

    return with_text_results(
        docs, text_column, find_matches, f"matches {_MATCHES_TYPE}"
    )


@clears_scratch
def _find_matches_in_passes(
    texts: DataFrame, indexes: Iterable[_ItemIndex]
) -> DataFrame:
    """Collect ``matches`` for each ``row`` that has any. Each pass uses one index and materialises only its hits."""
    pass_dfs = (_with_matches(texts, index, "text") for index in indexes)
    match_dfs = [
        materialise_to_parquet(df.select("row", explode("matches").alias("match")))
        for df in pass_dfs
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("row")
        .agg(collect_list("match").alias("matches"))
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array with the best passage for each benchmark item found.

    A match has ``item_id``, ``first_word`` (zero-based), ``n_words`` and ``similarity``. Ties go to the earliest
    candidate passage. Shingles are IDF-weighted by ln(1 + items / items containing the shingle), which down-weights
    wording common to all benchmark questions. Null and empty texts never match, duplicate items count once, and
    items with a null id are still searched for.

    If the benchmark fits in one pass, the documents are not shuffled. Otherwise the matches from all passes are
    joined back once, using the id as the join key if it uniquely identifies the rows.
    """
    item_id = quoted_column(item_id_column).cast("long")
    item_text = text_or_empty(item_text_column)
    items = benchmark.select(item_id.alias("item_id"), item_text.alias("text"))
    indexes = _build_item_indexes(items, config)
    no_matches = array().cast(_MATCHES_TYPE)
    match list(islice(indexes, 2)):
        case []:
            marked = docs.withColumn("matches", no_matches)
        case [index]:
            marked = _with_matches(docs, index, text_column)
        case first_two:
            keyed = KeyedRows.of(docs, id_column)
            marked = keyed.attach(
                _find_matches_in_passes(
                    keyed.select(text=quoted_column(text_column)),
                    chain(first_two, indexes),
                )
            )
    matches = sort_array(coalesce("matches", no_matches))
    return marked.withColumn("matches", matches).withColumn(
        "contaminated", F.size("matches") > 0
    )
