"""Property-based tests comparing the batch helpers with plain Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.arrays import rechunk_arrays, slice_by_budget
from tallyloom.llm.batches import iter_grouped_batches
from tallyloom.llm.ngram_blocks import pack_block, pack_blocks, unpack_blocks
from tallyloom.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    tokenize_whitespace,
)
from tests.llm.corpus import ngrams, words_of

deterministic_settings = settings(derandomize=True, database=None, deadline=None)

CHARACTERS = "aB9é漢😀— \xa0\n\x00,!"
TEXTS = st.lists(
    st.none() | st.text(CHARACTERS, max_size=40) | st.text("ab", max_size=40),
    max_size=6,
)


def _assert_hashes_one_to_one(actual: TokenizedTexts, expected: list[list]) -> None:
    assert actual.counts.tolist() == list(map(len, expected))
    tokens = [token for text_tokens in expected for token in text_tokens]
    hashes = actual.hashes.tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@deterministic_settings
@given(TEXTS)
def test_tokens_map_one_to_one_to_hashes(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    lowercased = [(text or "").lower() for text in texts]
    _assert_hashes_one_to_one(tokenize_whitespace(sliced), list(map(words_of, texts)))
    _assert_hashes_one_to_one(
        tokenize_alphanumeric(sliced), [re.findall(r"\w+", text) for text in lowercased]
    )
    _assert_hashes_one_to_one(
        tokenize_alphanumeric(sliced, symbols=True),
        [re.findall(r"\w+|[^\w\s]+", text) for text in lowercased],
    )


@deterministic_settings
@given(st.lists(st.text("ab  ", max_size=30), max_size=6), st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, size):
    expected = [
        ngrams(words, size) or [tuple(words)] * bool(words)
        for words in map(words_of, texts)
    ]
    _assert_hashes_one_to_one(
        tokenize_whitespace(pa.array(texts, pa.string())).shingles(size), expected
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**64 - 1)),
    st.sampled_from([None, 0]),
)
def test_block_packing_round_trips(values, sorted_column_index):
    column = np.array(values, np.uint64)
    split_blocks = pack_blocks(
        [column, column],
        np.unique([0, len(values) // 3, len(values)]),
        sorted_column_index,
    )
    assert [
        unpacked.tolist()
        for unpacked in unpack_blocks(
            pack_block([column, column], sorted_column_index), *split_blocks
        )
    ] == [2 * values] * 2


@deterministic_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 7))
def test_rebatching_preserves_elements_and_order(values, size):
    keys = np.sort(np.array(values, np.int64))
    chunks = [keys[start : start + size] for start in range(0, len(keys) + 1, size)]
    assert [
        key for key_slice in slice_by_budget(keys, size) for key in keys[key_slice]
    ] == list(keys)
    assert [key for chunk in rechunk_arrays(chunks, 3) for key in chunk] == list(keys)

    grouped_batches = iter_grouped_batches(
        (pa.record_batch({"key": chunk}) for chunk in chunks), "key"
    )
    assert [
        group_size for _, offsets in grouped_batches for group_size in np.diff(offsets)
    ] == list(np.unique_counts(keys).counts)
