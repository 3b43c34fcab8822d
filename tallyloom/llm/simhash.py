"""Sliding-window SimHash fingerprints (Charikar 2002) and exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyloom.llm.arrays import counts_to_offsets, slice_by_budget, concat_ranges

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


class WindowHasher:
    """Computes the SimHash of any window from per-bit prefix sums over a sequence of token hashes."""

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).astype(
            self._counter, copy=False
        )
        # Several counters are packed into each uint64. Prefix sums overflow into adjacent counters,
        # but the overflow cancels out in the per-window differences.
        self._running = bits.reshape(-1, 64).view(np.uint64).cumsum(axis=0)

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of the window starting at each token."""
        bit_counts = (self._running[window_size:] - self._running[:-window_size]).view(
            self._counter
        )
        return np.packbits(bit_counts > window_size // 2).view(np.uint64)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Split each fingerprint into four 16-bit blocks, offset so that each block position has its own key range."""
    return (
        fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
        + _BLOCK_VALUES * np.arange(_N_BLOCKS)[:, None]
    ).ravel()


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012).

    Two fingerprints within radius r differ by at most r // 4 bits in at least one of their four blocks. Each block
    is indexed under every key within that distance, so a query needs only four bucket lookups.
    """

    radius: int
    fingerprints: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray
    is_used: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> HammingIndex:
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        ).astype(np.int32)
        bucket_keys = (
            _split_into_blocks(fingerprints).astype(np.int32)[:, None] ^ flip_masks
        ).ravel()
        entries = (
            np.argsort(bucket_keys, kind="stable")
            // len(flip_masks)
            % len(fingerprints)
        )
        counts = np.bincount(bucket_keys, minlength=_N_BLOCKS * _BLOCK_VALUES)
        return cls(
            radius,
            fingerprints,
            entries.astype(np.int32),
            counts_to_offsets(counts).astype(np.int32),
            counts > 0,
        )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, entry indices) for all pairs within the radius. Pairs may repeat."""
        bucket_keys = _split_into_blocks(queries)
        hits = np.flatnonzero(self.is_used.take(bucket_keys))
        starts = self.offsets.take(bucket_keys[hits])
        counts = self.offsets.take(bucket_keys[hits] + 1) - starts
        for batch_slice in slice_by_budget(counts, _PAIRS_PER_BATCH):
            query_indices = np.repeat(
                hits[batch_slice] % len(queries), counts[batch_slice]
            )
            entry_indices = self.entries.take(
                concat_ranges(starts[batch_slice], counts[batch_slice])
            )
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self.fingerprints.take(entry_indices)
            )
            matches = np.flatnonzero(distances <= self.radius)
            yield query_indices[matches], entry_indices[matches]
