"""Vectorized tokenization of text batches into 64-bit token hashes, without creating Python strings for tokens."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_offsets,
)

_SPACE, _LETTER, _SYMBOL = range(3)
_LOW_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened token ``hashes`` for a batch of texts. The tokens of text i start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return counts_to_parent_indices(self.counts)

    def phrases(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` tokens starting at each token, truncated at the end of its text."""
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        ngram_hashes = self.hashes.copy()
        for shift in range(1, size):
            np.copyto(
                ngram_hashes[:-shift],
                ngram_hashes[:-shift] * GOLDEN_GAMMA + self.hashes[shift:],
                where=remaining[:-shift] > shift,
            )
        return mix64(ngram_hashes)

    def shingles(self, size: int) -> TokenizedTexts:
        """Return all shingles of ``size`` tokens. A shorter text forms one shingle, and an empty text has none."""
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        return TokenizedTexts(
            self.phrases(size)[concat_ranges(self.offsets[:-1], counts)],
            counts_to_offsets(counts),
        )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = _encode_utf8(texts)
    return _split_tokens(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_alphanumeric(texts: pa.Array, *, symbols: bool = False) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens. With ``symbols``, also emit runs of punctuation and symbols."""
    data, offsets = _encode_utf8(pc.utf8_lower(texts))
    char_classes = _classify_bytes(data)
    return _split_tokens(
        data, offsets, char_classes if symbols else char_classes == _LETTER
    )


def _encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each followed by a space, and their byte offsets."""
    join_args = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), *join_args
    )
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _classify_char(character: str) -> int:
    return (
        _SPACE
        if character.isspace()
        else _LETTER if unicodedata.category(character)[0] in "LMN" else _SYMBOL
    )


_ASCII_CHAR_CLASSES = bytes(_classify_char(chr(code)) for code in range(256))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    unique_codes, inverse = np.unique(
        _sliding_uint64(data)[lead_offsets] & _LOW_BYTE_MASKS[lengths],
        return_inverse=True,
    )
    characters = (
        int(code).to_bytes(4, "little").decode(errors="replace")[0]
        for code in unique_codes
    )
    char_classes[concat_ranges(lead_offsets, lengths)] = np.repeat(
        np.fromiter(map(_classify_char, characters), np.uint8)[inverse], lengths
    )
    return char_classes


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _split_tokens(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> TokenizedTexts:
    """Hash each run of bytes with the same character class as one token, skipping runs of class 0."""
    boundaries = run_offsets(char_classes)
    token_runs = np.flatnonzero(char_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    lengths = boundaries[token_runs + 1] - starts

    windows = _sliding_uint64(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_tokens = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_tokens] - 1) // 8
    token_indices = np.repeat(long_tokens, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        windows[starts[token_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - block_offsets, 8)]
    )
    np.add.at(
        hashes, token_indices, mix64(mix64(tail_blocks) + block_offsets.view(np.uint64))
    )
    return TokenizedTexts(
        mix64(hashes + lengths.view(np.uint64)), np.searchsorted(starts, text_offsets)
    )
