"""Tests for SimHash fingerprints, Hamming search and match verification. The benchmark items are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallyloom.llm.decontamination import MatchConfig, mark_contamination
from tallyloom.llm.jobs import benchmark_contamination
from tallyloom.llm.simhash import HammingIndex, WindowHasher
from tallyloom.runtime import create_small_dataframe
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs_from_texts,
    random_words,
    ngrams,
)
from tests.support import physical_plan, to_pandas


def _run_mark_contamination(spark, texts, items, config=MatchConfig()):
    benchmark = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), "item_id bigint, text string"
    )
    return collect_sorted_by_id(
        mark_contamination(
            make_docs_from_texts(spark, map(" ".join, texts)),
            benchmark.union(benchmark),
            config,
        )
    )


@pytest.mark.parametrize("size", [1, 13, 255, 301, 999])
def test_fingerprint_is_bitwise_majority(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 700, np.uint64)
    hashes[100:450] = hashes[100]
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    majorities = (
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(700 - size + 1)
    )
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    assert WindowHasher(hashes, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 50, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 14]) for i in range(3000)
    ]
    queries = rng.choice(entries, 3000) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for batch in HammingIndex.of(entries, radius).within_radius(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius))
    )


@pytest.mark.parametrize("words_per_pass", [100_000, 400])
def test_finds_verbatim_items_across_lengths_and_offsets(spark, words_per_pass):
    items = [
        random_words(length, length) for length in (5, 6, 14, 15, 18, 37, 59, 300, 620)
    ] + [["too", "short"], []]
    offsets = [0, 7, 16_380, 1, 40_000, 3, 0, 16_200, 9]
    texts = [
        random_words(-n, n)
        + [f"{word.upper()},\n" for word in item]
        + random_words(n, n % 2)
        for n, item in zip(offsets, items)
    ]
    texts += [
        ["too", "short"],
        items[5][:20],
        items[5][20:],
        sorted(items[6]),
        items[3] + items[2] + items[3],
    ]
    rows = _run_mark_contamination(
        spark, texts, items, MatchConfig(words_per_pass=words_per_pass)
    )
    expected = [
        [(item_id, start, len(items[item_id]), 1.0)]
        for item_id, start in enumerate(offsets)
    ]
    assert [row.matches for row in rows] == [
        *expected,
        [],
        [],
        [],
        [],
        [(2, 15, 14, 1.0), (3, 0, 15, 1.0)],
    ]
    assert all(row.contaminated == bool(row.matches) for row in rows)


def test_reports_exact_weighted_similarity_for_edited_copies(spark):
    preamble = random_words(0, 12)
    items = [preamble + random_words(seed, 30) * 2 for seed in range(1, 9)]
    edited = [
        item[: 9 * i] + ["edited"] + item[9 * i + 1 :] for i, item in enumerate(items)
    ]
    doc_freq = Counter(shingle for item in items for shingle in set(ngrams(item, 5)))

    def total_weight(bag: Counter) -> int:
        return sum(
            n * math.ceil(100 * math.log1p(len(items) / doc_freq[shingle]))
            for shingle, n in bag.items()
        )

    rows = _run_mark_contamination(
        spark,
        [random_words(99, 20) + text for text in edited]
        + [preamble + random_words(98, 80)],
        items,
    )
    for row, item, text in zip(rows, items, edited):
        item_bag = Counter(ngrams(item, 5))
        text_bag = Counter(ngrams(text, 5))
        assert [match.similarity for match in row.matches] == pytest.approx(
            [total_weight(item_bag & text_bag) / total_weight(item_bag)]
        )
    assert not rows[-1].contaminated


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(threshold=0.5, words_per_pass=600)]
)
def test_partial_copy_detection_matches_brute_force_search(spark, matching):
    items = [
        random_words(0, 8 * (n % 2)) + random_words(n, 12 + n) * (1 + (n % 5 == 0))
        for n in range(1, 31)
    ]
    # Synthetic partial copies: truncated at either end, with a word deleted, with a word inserted, and rotated.
    copies = [
        copy
        for item in items
        for cut in (1, 2, len(item) // 6, len(item) // 2)
        for head, tail in [(item[:cut], item[cut:])]
        for copy in (
            item[:-cut],
            tail,
            head + tail[1:],
            [*head, "inserted", *tail],
            tail + head,
        )
    ]
    texts = [
        random_words(1000 + n, n % 3 * 10) + copy + random_words(2000 + n, n % 4 * 10)
        for n, copy in enumerate(copies)
    ]
    bags = [Counter(ngrams(item, 5)) for item in items]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)

    def total_weight(bag: Counter) -> int:
        return sum(
            n * math.ceil(100 * math.log1p(len(items) / doc_freq[shingle]))
            for shingle, n in bag.items()
        )

    def max_similarity(shingles: list, bag: Counter) -> float:
        windows = (
            Counter(shingles[start : start + bag.total()])
            for start in range(len(shingles))
        )
        return max(total_weight(bag & window) for window in windows) / total_weight(bag)

    for row, text in zip(
        _run_mark_contamination(spark, texts, items, matching), texts, strict=True
    ):
        shingles = list(ngrams(text, 5))
        similarities = {
            item_id: max_similarity(shingles, bag)
            for item_id, bag in enumerate(bags)
            if bag.keys() & shingles
        }
        expected = {
            item_id: similarity
            for item_id, similarity in similarities.items()
            if similarity >= matching.threshold
        }
        assert {match.item_id: match.similarity for match in row.matches} == expected


@pytest.mark.parametrize("columns", [["doc_id", "text", "matches"], ["text"]])
def test_multiple_passes_handle_duplicate_null_or_missing_ids(spark, columns):
    first = " ".join(random_words(1, 20))
    second = " ".join(random_words(2, 30))
    expected_item_ids = {
        f"{second} {first}": [1, 2],
        second: [2],
        "clean": [],
        None: [],
    }
    rows = [
        (doc_id, text, "clutter")
        for text in expected_item_ids
        for doc_id in (7, 7, None)
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, matches string"
    ).select(*columns)
    benchmark = create_small_dataframe(
        spark, [(1, first), (2, second)], "item_id bigint, text string"
    )
    actual = mark_contamination(
        docs.coalesce(2), benchmark, MatchConfig(words_per_pass=10)
    ).collect()
    assert Counter(row.text for row in actual) == dict.fromkeys(expected_item_ids, 3)
    assert all(
        [match.item_id for match in row.matches] == expected_item_ids[row.text]
        for row in actual
    )


def test_documents_are_not_shuffled(spark, tiny):
    docs, benchmark = (
        spark.read.parquet(f"{tiny}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = physical_plan(mark_contamination(docs, benchmark).where("NOT contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_job_matches_substring_search(spark, small):
    def normalise(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = list(map(normalise, pd.read_parquet(f"{small}/benchmark.parquet").text))
    rows = to_pandas(benchmark_contamination(spark, small)).merge(
        pd.read_parquet(f"{small}/documents.parquet")
    )
    is_verbatim = rows.text.map(normalise).map(
        lambda text: any(item in text for item in items)
    )
    assert is_verbatim.any() and (is_verbatim == (rows.similarity == 1)).all()
    assert (rows.contaminated == (rows.similarity >= 0.8)).all() and (
        rows.contaminated & ~is_verbatim
    ).mean() < 0.005
