"""BagMinHash signatures of multisets (Ertl 2018).

Each weight level 1, 2, 3, ... of an element has a unit-rate Poisson process determined only by the element and the
level. Each point of the process maps to one signature slot, and each slot keeps the earliest point across the levels
covered by the bag's weights. The probability that two bags match in a slot equals their weighted Jaccard similarity.

Levels are grouped hierarchically: the ranges 1, 2, 3-4, 5-8, ... each start as one process with their combined rate.
A range is bisected only if its first point is early enough to affect the signature, so most elements need one draw.
"""

from __future__ import annotations

import math

import numpy as np

from tallyloom.llm.arrays import GOLDEN_GAMMA, distinct, mix64, concat_ranges
from tallyloom.llm.words import TokenizedTexts

# Sets the initial time limit so that the first pass fills all of a bag's slots with about 95% probability.
_MARGIN = 3.0


def build_shingle_bags(
    shingles: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight (occurrence count) of each distinct shingle in each text."""
    codes, unique_indices = distinct(shingles.hashes + shingles.owners.view(np.uint64))
    return (
        shingles.owners[unique_indices],
        shingles.hashes[unique_indices],
        np.bincount(codes),
    )


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    """Sample a unit-rate exponential waiting time from each seed."""
    return -np.log(((seeds >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _find_levels_below_limit(
    element_hashes: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and first arrival time of each level within the weight and time limit."""
    n_ranges = np.frexp(weights - 1)[1] + 1
    element_ids = np.repeat(np.arange(len(element_hashes)), n_ranges)
    range_ids = concat_ranges(0, n_ranges)
    lower_bounds = (1 << range_ids) >> 1
    widths = np.maximum(lower_bounds, 1)
    seeds = mix64(
        element_hashes[element_ids] + range_ids.view(np.uint64) * GOLDEN_GAMMA
    )
    times = _sample_exponential(seeds) / widths

    levels = []
    while True:
        is_active = (times < time_limits[element_ids]) & (
            lower_bounds < weights[element_ids]
        )
        leaves = np.flatnonzero(is_active & (widths == 1))
        to_split = np.flatnonzero(is_active & (widths > 1))
        levels.append((element_ids[leaves], seeds[leaves], times[leaves]))
        if not len(to_split):
            return tuple(map(np.concatenate, zip(*levels)))
        # A randomly selected half inherits the point. Its sibling has no arrivals yet, so it resumes from that time.
        half_widths = widths[to_split] // 2
        selected_seeds = mix64(seeds[to_split] + 1)
        sibling_seeds = mix64(seeds[to_split] + 2)
        is_upper = (seeds[to_split] & 1).view(np.int64)
        lower_bounds = np.concatenate(
            [
                lower_bounds[to_split] + is_upper * half_widths,
                lower_bounds[to_split] + (1 - is_upper) * half_widths,
            ]
        )
        times = np.concatenate(
            [
                times[to_split],
                times[to_split] + _sample_exponential(sibling_seeds) / half_widths,
            ]
        )
        element_ids = np.tile(element_ids[to_split], 2)
        widths = np.tile(half_widths, 2)
        seeds = np.concatenate([selected_seeds, sibling_seeds])


def _update_signature_slots(
    slots: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    time_limits: np.ndarray,
) -> None:
    """Update slot minima in place, drawing points in growing batches until each level passes its bag's time limit."""
    signature_size, n_drawn = slots.shape[1], 0
    while len(bag_ids):
        steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
        draws = mix64(seeds + (steps * GOLDEN_GAMMA)[:, None])
        # A draw's low bits select the point's slot; its high bits set the waiting time until the next point.
        slot_indices = bag_ids * signature_size + (
            ((draws & 0xFFFFFF) * signature_size) >> 24
        ).view(np.int64)
        for indices, wait_times in zip(slot_indices, _sample_exponential(draws)):
            np.minimum.at(slots.reshape(-1), indices, times)
            times = times + wait_times
        active = np.flatnonzero(times < time_limits[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = times[active]
        n_drawn = n_drawn + len(steps)


def compute_signatures(
    shingles: TokenizedTexts, signature_size: int, seed: int = 0
) -> np.ndarray:
    """Compute a row of ``signature_size`` hashes per text. All texts without shingles share the same signature."""
    bag_ids, element_hashes, weights = build_shingle_bags(shingles)
    element_hashes = element_hashes + mix64(np.array([seed]).view(np.uint64))
    slots = np.full((shingles.n_texts, signature_size), np.inf)
    time_limits = (
        signature_size
        * (math.log(signature_size) + _MARGIN)
        / np.maximum(shingles.counts, 1)
    )
    while len(bag_ids):
        element_ids, level_seeds, times = _find_levels_below_limit(
            element_hashes, weights, time_limits[bag_ids]
        )
        _update_signature_slots(
            slots, bag_ids[element_ids], level_seeds, times, time_limits
        )
        unfinished = np.flatnonzero((slots.max(axis=1) >= time_limits)[bag_ids])
        bag_ids = bag_ids[unfinished]
        element_hashes = element_hashes[unfinished]
        weights = weights[unfinished]
        time_limits = 2 * time_limits
    return mix64(slots.view(np.uint64))
