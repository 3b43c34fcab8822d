"""Small numpy helpers for work inside a task: hashing, and lists of lists kept in flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def fingerprints(records: np.ndarray) -> np.ndarray:
    """A hash of each column of a table, taken from the last row backwards. Without rows it is 0."""
    keys = np.zeros(records.shape[1], np.uint64)
    for values in records[::-1]:
        keys = mix64(keys + values)
    return keys


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each key, in order of first appearance, and for each number one place that has it."""
    codes, values = pd.factorize(keys)
    places = np.empty(len(values), np.int64)
    places[codes] = np.arange(len(keys))
    return codes, places


def _slot_bits(n_keys: int) -> int:
    return max(14, (2 * n_keys).bit_length())


def distinct_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A faster :func:`distinct` for well mixed keys, in no set order. Their top bits tell most of them apart."""
    bits = _slot_bits(len(keys))
    own = np.arange(len(keys), dtype=np.int32)
    slots = (keys >> 64 - bits).view(np.int64)
    table = np.empty(1 << bits, np.int32)
    table[slots] = own
    twins = table.take(slots).astype(np.int64)
    others = np.flatnonzero(twins != own)
    mistaken = others[keys.take(twins.take(others)) != keys.take(others)]
    codes, places = distinct(keys.take(mistaken))
    twins[mistaken] = mistaken[places][codes]
    places = np.flatnonzero(twins == own)
    own[places] = np.arange(len(places), dtype=np.int32)
    return own.take(twins).astype(np.int64), places


class HashIndex:
    """Finds distinct, well mixed keys by their top bits. Those that share them with another take a slower way."""

    def __init__(self, keys: np.ndarray):
        self._shift = 64 - _slot_bits(len(keys))
        self._keys = np.append(np.uint64(0), keys)
        slots = (keys >> self._shift).view(np.int64)
        numbers = np.arange(1, len(keys) + 1, dtype=np.int32)
        # A slot holds the number from 1 of a key, negated if other keys have no room there.
        self._table = np.zeros(1 << 64 - self._shift, np.int32)
        self._table[slots] = numbers
        held = self._table.take(slots)
        ousted = np.flatnonzero(held != numbers)
        self._table[slots[ousted]] = -held[ousted]
        self._ousted = pd.Index(keys[ousted])
        self._ousted_numbers = np.append(ousted + 1, 0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        held = self._table.take((keys >> self._shift).view(np.int64))
        numbers = np.abs(held).astype(np.int64)
        found = self._keys.take(numbers) == keys
        numbers *= found
        if len(unsure := np.flatnonzero((held < 0) & ~found)):
            numbers[unsure] = self._ousted_numbers[
                self._ousted.get_indexer(keys[unsure])
            ]
        numbers -= 1
        return numbers


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each list starts in the flat array, and at last where the final one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``count`` steps, for one pair after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cover all elements, each within the budget unless one element exceeds it."""
    spent, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(spent, spent[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rechunk_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The same arrays joined and cut along their last axis into ones of about ``size``."""
    waiting, length = [], 0
    for array in arrays:
        waiting.append(array)
        length += array.shape[-1]
        if length >= size:
            whole = np.array_split(
                np.concatenate(waiting, axis=-1), length // size, axis=-1
            )
            waiting, length = [], 0
            while whole:
                yield whole.pop(0)
    if length:
        waiting = [np.concatenate(waiting, axis=-1)]
        yield waiting.pop()


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors. Row i has the next ``counts[i]`` of the ``columns``, in rising order, and of the ``values``."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, owners: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> SparseRows:
        """How often each row names each column. Both are below 2³¹."""
        cells, times = np.unique((owners << 32) | columns, return_counts=True)
        return cls(
            np.bincount(cells >> 32, minlength=n_rows), cells & 0xFFFFFFFF, times
        )

    @cached_property
    def owners(self) -> np.ndarray:
        return counts_to_parent_indices(self.counts)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Each row's sum of an amount given for every entry."""
        return np.bincount(self.owners, amounts, len(self.counts)).astype(np.float64)

    def of_unit_length(self, values: np.ndarray) -> SparseRows:
        """The same entries with other values, scaled row by row."""
        return SparseRows(
            self.counts,
            self.columns,
            values / np.sqrt(self.sums(values**2))[self.owners],
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        entries = concat_ranges(counts_to_offsets(self.counts)[rows], self.counts[rows])
        return SparseRows(
            self.counts[rows], self.columns[entries], self.values[entries]
        )
