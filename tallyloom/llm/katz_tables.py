"""Per-bucket probabilities and backoff weights for the Katz backoff model (1987).

A word w seen after context h in training has probability d * c(h, w) / c(h), where d is the Good-Turing discount for
its count. Any other word has probability alpha(h) * P(w | h without its first word), where the backoff weight alpha(h)
redistributes exactly the discounted mass. A context with no discounted mass gets one pseudocount for an unseen word.
The empty context's discounted mass is the out-of-vocabulary probability. Costs are negative log10 probabilities scaled
by ``LOG_PROB_SCALE``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyloom.llm.arrays import HashIndex, distinct_hashes, fingerprints, mix64
from tallyloom.llm.ngram_blocks import BucketLayout
from tallyloom.llm.ngram_counts import LARGE_COUNT
from tallyloom.llm.vocabulary import to_fixed_point_log


def good_turing_discounts(n_grams: np.ndarray) -> np.ndarray:
    """Compute the Good-Turing discount ratio for each count from the n-gram counts of counts.

    Counts up to 5 are discounted. Sparse or heavily duplicated data can produce ratios outside (0, 1]. In that case
    the cutoff is lowered, to a minimum of 2, and any count whose ratio is still out of range is not discounted.
    """
    discounts = np.ones(LARGE_COUNT + 1)
    for cutoff in range(LARGE_COUNT - 2, 1, -1):
        counts = np.arange(1, cutoff + 2)
        token_counts = counts * n_grams[counts]
        if token_counts.all() and token_counts[-1] < token_counts[0]:
            correction = token_counts[-1] / token_counts[0]
            ratios = (token_counts[1:] / token_counts[:-1] - correction) / (
                1 - correction
            )
            in_range = (ratios > 0) & (ratios <= 1)
            if in_range.all() or cutoff == 2:
                discounts[1 : cutoff + 1] = np.where(in_range, ratios, 1)
                break
    return discounts


@dataclass(frozen=True)
class ContextStats:
    """Context fingerprints with their total counts and backoff costs."""

    keys: np.ndarray
    totals: np.ndarray
    costs: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        return HashIndex(self.keys).of(keys)

    def before(self, other: ContextStats) -> ContextStats:
        """Merge with ``other``, preferring this instance's entries for duplicate keys."""
        new_indices = np.flatnonzero(self.places(other.keys) < 0)
        pairs = (
            (self.keys, other.keys),
            (self.totals, other.totals),
            (self.costs, other.costs),
        )
        return ContextStats(
            *(np.concatenate([left, right[new_indices]]) for left, right in pairs)
        )


# The backoff target for unigrams. It assigns no probability mass to known words.
ZEROGRAM_CONTEXTS = ContextStats(
    np.zeros(1, np.uint64), np.ones(1, np.int64), np.zeros(1, np.int64)
)


@dataclass(frozen=True)
class LevelStats:
    """Statistics shared by all buckets of one n-gram length: discounts, lower-order discounts and hot contexts."""

    discounts: np.ndarray
    lower_discounts: np.ndarray
    hot: ContextStats | None = None

    def contexts(
        self,
        words: np.ndarray,
        context_ids: np.ndarray,
        counts: np.ndarray,
        count_classes: np.ndarray,
        lower_contexts: ContextStats,
    ) -> ContextStats:
        """Compute the total count and backoff cost of each context in ``words``.

        ``counts`` has one row of n-gram counts and one row of the corresponding lower-order counts.
        ``count_classes`` selects the discount for each count, and ``context_ids`` maps each n-gram to its context.
        """
        terms = (
            counts[0],
            counts[0] * (1 - self.discounts[count_classes[0]]),
            counts[1] * self.lower_discounts[count_classes[1]],
        )
        totals, leftover_mass, lower_seen_mass = (
            np.bincount(context_ids, term, words.shape[1]) for term in terms
        )
        totals = totals + (leftover_mass == 0)
        leftover_mass = leftover_mass + (leftover_mass == 0)
        lower_totals = lower_contexts.totals[
            lower_contexts.places(fingerprints(words[1:]))
        ]
        backoff_weights = (leftover_mass / totals) / (
            (lower_totals - lower_seen_mass) / lower_totals
        )
        return ContextStats(
            fingerprints(words),
            totals.astype(np.int64),
            -to_fixed_point_log(backoff_weights),
        )

    def table(
        self, records: np.ndarray, lower_contexts: ContextStats
    ) -> tuple[list[np.ndarray], ContextStats]:
        """Build the table columns for one bucket's n-gram counts, and the context statistics for the next level.

        The columns are each context's words, number of distinct successors, total count and backoff cost, followed
        by each n-gram's last word and count.
        """
        context_words = records[:-3]
        last_words = records[-3]
        counts = records[-2:].view(np.int64)
        context_ids, unique_indices = distinct_hashes(fingerprints(context_words))
        context_words = context_words.take(unique_indices, axis=1)
        stats = self.contexts(
            context_words,
            context_ids,
            counts,
            np.minimum(counts, LARGE_COUNT),
            lower_contexts,
        )
        # A bucket holds only some successors of a hot context, so use the global statistics instead.
        hot_ids = self.hot.places(stats.keys)
        stats.totals[hot_ids >= 0], stats.costs[hot_ids >= 0] = (
            self.hot.totals[hot_ids[hot_ids >= 0]],
            self.hot.costs[hot_ids[hot_ids >= 0]],
        )
        sort_indices = (
            np.sort((context_ids << 32) | np.arange(len(context_ids))) & 0xFFFFFFFF
        )
        columns = [
            *context_words,
            np.bincount(context_ids),
            stats.totals,
            stats.costs,
            last_words[sort_indices],
            counts[0][sort_indices],
        ]
        return columns, self.hot.before(stats)


def build_level_stats(
    count_stats: pd.DataFrame, layout: BucketLayout, order: int
) -> dict[int, LevelStats]:
    levels = {}
    discounts = np.ones(LARGE_COUNT + 1)
    hot_contexts = ZEROGRAM_CONTEXTS
    for length in range(1, order + 1):
        level_rows = count_stats[count_stats["level"] == length]
        counts_of_counts = np.bincount(
            level_rows["count_class"], level_rows["n_grams"], LARGE_COUNT + 1
        )
        level = LevelStats(good_turing_discounts(counts_of_counts), discounts)
        hot_ids, words = layout.hot_of_length(length - 1)
        level_rows = level_rows[level_rows["context"] >= 0]
        counts = level_rows[["count", "lower"]].to_numpy().T
        count_classes = level_rows[["count_class", "lower_class"]].to_numpy().T
        hot_contexts = level.contexts(
            words,
            np.searchsorted(hot_ids, level_rows["context"]),
            counts,
            count_classes,
            hot_contexts,
        )
        levels[length], discounts = (
            LevelStats(level.discounts, discounts, hot_contexts),
            level.discounts,
        )
    return levels


class BucketTable:
    """An in-memory n-gram lookup table built from one bucket's stored columns."""

    def __init__(self, level: LevelStats, columns: Iterable[np.ndarray]):
        *context_words, n_successors, totals, costs, last_words, counts = columns
        n_successors, totals, costs, counts = (
            values.view(np.int64) for values in (n_successors, totals, costs, counts)
        )
        keys = fingerprints(
            np.array(context_words, np.uint64).reshape(len(context_words), len(totals))
        )
        contexts = level.hot.before(ContextStats(keys, totals, costs))
        discounted_counts = counts * level.discounts[np.minimum(counts, LARGE_COUNT)]
        self._ngrams = HashIndex(mix64(np.repeat(keys, n_successors) + last_words))
        self._contexts = HashIndex(contexts.keys)
        # A lookup miss indexes the trailing 0 sentinel, so backing off from an unseen context has zero cost.
        self._costs = np.append(
            -to_fixed_point_log(discounted_counts / np.repeat(totals, n_successors)), 0
        )
        self._backoff_costs = np.append(contexts.costs, 0)

    def costs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's cost (the backoff cost if unseen) and a mask of the n-grams that need to back off."""
        context_keys = fingerprints(words[:-1])
        indices = self._ngrams.of(mix64(context_keys + words[-1]))
        costs = self._costs[indices]
        unseen = np.flatnonzero(indices < 0)
        costs[unseen] = self._backoff_costs[self._contexts.of(context_keys[unseen])]
        return costs, indices < 0
