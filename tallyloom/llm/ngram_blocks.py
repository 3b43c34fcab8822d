"""Block-based shuffling of n-grams.

Storing one n-gram per row would take many times the size of the corpus. Instead, each row is a block: all of a task's
records for one bucket, in a compressed columnar format. Within a task, records are a 2-D array with one row per word
position, followed by payload rows. A block's ``level`` is the n-gram length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.arrays import (
    HashIndex,
    distinct_hashes,
    fingerprints,
    mix64,
    counts_to_offsets,
)
from tallyloom.llm.batches import Columns, map_batches

BLOCK_SCHEMA = "level int, bucket bigint, data array<binary>"
RECORDS_PER_BATCH = 3 << 18

# A packed column consists of a delta-encoding flag, three 7-bit planes, and the remaining high bits.
_N_BYTE_PLANES = 3
_PARTS_PER_COLUMN = _N_BYTE_PLANES + 2
_BLOCKS_PER_BATCH = 64

# Each part starts with a 4-byte length header, whose top bit marks the payload as uncompressed.
_UNCOMPRESSED_FLAG = 1 << 31
_MAX_COMPRESSION_SAMPLE = 1 << 13
_LEAST_SAVING, _AMPLE_SAVING = 1 << 6, 1 << 9

PackedBlock = Sequence[bytes]
BlockEmitter = Callable[[int, np.ndarray, int], Columns]
"""Builds blocks from a level, its records and a shuffle stage index."""


def _should_compress(values: np.ndarray, n_chunks: int, codec: pa.Codec) -> bool:
    """Return whether an average-sized chunk is worth compressing. Short chunks and hashes rarely are."""
    length = min(len(values) // max(n_chunks, 1), _MAX_COMPRESSION_SAMPLE)
    sample = values[(len(values) - length) // 2 :][:length]
    min_saving = max(_LEAST_SAVING, min(sample.nbytes // 10, _AMPLE_SAVING))
    return (
        sample.nbytes > min_saving
        and sample.nbytes - codec.compress(sample).size > min_saving
    )


def _compress_chunks(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    codec, data = pa.Codec("zstd"), values.tobytes()
    chunks = [
        data[start:end] for start, end in pairwise((offsets * values.itemsize).tolist())
    ]
    if _should_compress(values, len(chunks), codec):
        return [
            chunk and len(chunk).to_bytes(4) + codec.compress(chunk, asbytes=True)
            for chunk in chunks
        ]
    return [
        chunk and (_UNCOMPRESSED_FLAG | len(chunk)).to_bytes(4) + chunk
        for chunk in chunks
    ]


def _uncompressed_length(part: bytes) -> int:
    return int.from_bytes(part[:4]) & ~_UNCOMPRESSED_FLAG


def _decompress_chunks(parts: Iterable[bytes], dtype: type) -> np.ndarray:
    codec, chunks = pa.Codec("zstd"), []
    for part in filter(None, parts):
        header = int.from_bytes(part[:4])
        chunks.append(
            part[4:]
            if header & _UNCOMPRESSED_FLAG
            else codec.decompress(part[4:], header, asbytes=True)
        )
    return np.frombuffer(b"".join(chunks), dtype)


def _pack_column(
    values: np.ndarray, offsets: np.ndarray, delta_encode: bool
) -> Iterator[list[bytes]]:
    """Yield each part of a column for all blocks at once. A plane stores a byte only for values that need it."""
    if delta_encode and len(values):
        base_values = values[offsets[:-1]]
        values = np.diff(values, prepend=np.uint64(0))
        values[offsets[:-1]] = base_values
    yield [bytes([delta_encode])] * (len(offsets) - 1)
    for _ in range(_N_BYTE_PLANES):
        has_more = values > 127
        yield _compress_chunks(
            values.astype(np.uint8) | (has_more.view(np.uint8) << 7), offsets
        )
        continuation_indices = np.flatnonzero(has_more)
        values = values.take(continuation_indices) >> 7
        offsets = np.searchsorted(continuation_indices, offsets)
    yield _compress_chunks(values, offsets)


def pack_blocks(
    columns: Iterable[np.ndarray], offsets: np.ndarray, rising: int | None = None
) -> list[PackedBlock]:
    """Split 64-bit columns at ``offsets`` into compressed blocks. The column at index ``rising`` is delta-encoded."""
    parts = (
        _pack_column(values.view(np.uint64), offsets, i == rising)
        for i, values in enumerate(columns)
    )
    return list(zip(*chain.from_iterable(parts)))


def pack_block(columns: Iterable[np.ndarray], rising: int | None = None) -> PackedBlock:
    """Pack columns, which may differ in length, into a single block."""
    with_offsets = (
        (values.view(np.uint64), np.array([0, len(values)])) for values in columns
    )
    return [
        part
        for i, column in enumerate(with_offsets)
        for (part,) in _pack_column(*column, i == rising)
    ]


def unpack_blocks(*blocks: PackedBlock) -> Iterator[np.ndarray]:
    """Yield each decoded column, concatenated across the given blocks."""
    parts = list(zip(*blocks))
    for flags, *planes, remainder in (
        parts[i : i + _PARTS_PER_COLUMN]
        for i in range(0, len(parts), _PARTS_PER_COLUMN)
    ):
        values = _decompress_chunks(remainder, np.uint64)
        for plane in (
            _decompress_chunks(plane, np.uint8) for plane in reversed(planes)
        ):
            high_bits = values
            values = plane.astype(np.uint64)
            if len(high_bits):
                continuation_indices = np.flatnonzero(plane > 127)
                values[continuation_indices] = (high_bits << 7) | (
                    plane.take(continuation_indices) & 127
                )
        if flags[0][0]:
            lengths = list(map(_uncompressed_length, planes[0]))
            cumsum = counts_to_offsets(values.view(np.int64))
            values = (
                cumsum[1:] - np.repeat(cumsum[counts_to_offsets(lengths)[:-1]], lengths)
            ).view(np.uint64)
        yield values


def iter_records(blocks: Iterable[PackedBlock]) -> Iterator[np.ndarray]:
    """Decode blocks and yield their records in batches of bounded size."""
    pending, n_records = [], 0
    for block in blocks:
        pending.append(block)
        n_records += _uncompressed_length(block[1])
        if n_records >= RECORDS_PER_BATCH:
            yield np.array(list(unpack_blocks(*pending)))
            pending, n_records = [], 0
    if n_records:
        yield np.array(list(unpack_blocks(*pending)))


def iter_block_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[PackedBlock]]]:
    """Group consecutive blocks by the given key columns."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple, PackedBlock]]:
        parts = batch["data"].flatten().to_numpy(zero_copy_only=False).tolist()
        spans = pairwise(counts_to_offsets(batch["data"].value_lengths().to_numpy()))
        return zip(
            zip(*(batch[key].to_pylist() for key in keys)),
            (parts[start:end] for start, end in spans),
        )

    slices = (
        batch.slice(i, _BLOCKS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _BLOCKS_PER_BATCH)
    )
    for key, group in groupby(
        chain.from_iterable(map(iter_rows, slices)), itemgetter(0)
    ):
        yield key, map(itemgetter(1), group)


def summed(records: np.ndarray) -> np.ndarray:
    """Group records by all array rows except the last, and sum the last row within each group."""
    codes, indices = distinct_hashes(fingerprints(records[:-1]))
    merged = records.take(indices, axis=1)
    merged[-1] = 0
    np.add.at(merged[-1], codes, records[-1])
    return merged


def aggregate_blocks(blocks: Iterable[PackedBlock]) -> np.ndarray:
    """Aggregate one bucket's records with :func:`summed`. Only the distinct records need to fit in memory."""
    batches = iter_records(blocks)
    return reduce(
        lambda acc, part: summed(np.hstack([acc, part])), batches, summed(next(batches))
    )


@dataclass(frozen=True)
class BucketLayout:
    """Skew-aware hash partitioning of n-grams into buckets.

    The partition key is the last word, unless that word is hot (frequent enough to skew a bucket). In that case the
    key is the last two words, and so on. All n-grams that share a non-hot suffix therefore land in the same bucket.
    There are only a few hot suffixes per bucket, so the full list can be sent to every task.
    """

    fan_out: int
    n_shuffles: int
    hot_words: list[list[int]]
    hot_counts: list[int]

    @staticmethod
    def shape(n_buckets: int, max_fan_out: int) -> tuple[int, int]:
        """Return ``(fan_out, n_shuffles)``. With many buckets, shuffling in several stages avoids tiny blocks."""
        n_shuffles = max(1, math.ceil(math.log(n_buckets, max_fan_out)))
        return math.ceil(n_buckets ** (1 / n_shuffles)), n_shuffles

    def span(self, stage: int) -> int:
        """Return the number of buckets grouped together in the given shuffle stage."""
        return self.fan_out ** (self.n_shuffles - 1 - stage)

    @cached_property
    def _hot(self) -> HashIndex:
        keys = np.zeros(len(self.hot_words), np.uint64)
        for indices, words in map(self.hot_of_length, set(map(len, self.hot_words))):
            keys[indices] = fingerprints(words)
        return HashIndex(keys)

    def hot_numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each fingerprint's index in ``hot_words``, or -1 if it is not hot."""
        return self._hot.of(keys)

    def hot_of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and words of the hot n-grams of the given length."""
        indices = [i for i, words in enumerate(self.hot_words) if len(words) == length]
        words = np.array([self.hot_words[i] for i in indices], np.uint64).reshape(
            len(indices), length
        )
        return np.array(indices, np.int64), words.T

    def buckets(self, words: Sequence[np.ndarray]) -> np.ndarray:
        keys = suffix_hashes = mix64(words[-1])
        hot_indices = None
        for word in words[-2::-1]:
            still_hot = np.flatnonzero(self.hot_numbers(suffix_hashes) >= 0)
            hot_indices = still_hot if hot_indices is None else hot_indices[still_hot]
            keys[hot_indices] = suffix_hashes = mix64(
                suffix_hashes[still_hot] + word[hot_indices]
            )
        return (keys % self.fan_out**self.n_shuffles).view(np.int64)

    def context_buckets(self, words: np.ndarray) -> np.ndarray:
        """Return the bucket of each n-gram's context. N-grams with a hot context are spread across all buckets."""
        return self.buckets([words[-1], *words[:-1]])

    def blocks(
        self,
        level: int,
        records: np.ndarray,
        buckets: np.ndarray,
        stage: int,
        rising: int | None = None,
    ) -> Columns:
        """Pack records into one block per destination bucket or bucket range."""
        span = self.span(stage)
        targets = (
            buckets if self.n_shuffles == 1 else buckets // span % self.fan_out
        ).astype(np.uint16)
        order = np.argsort(targets, kind="stable")
        sizes = np.bincount(targets)
        offsets = counts_to_offsets(sizes[sizes > 0])
        data = pack_blocks((values.take(order) for values in records), offsets, rising)
        return {
            "level": [level] * len(data),
            "bucket": buckets[order[offsets[:-1]]] // span * span,
            "data": data,
        }

    def by_ending(self, level: int, records: np.ndarray, stage: int = 0) -> Columns:
        return self.blocks(level, records, self.buckets(records[:level]), stage)

    def by_context(self, level: int, records: np.ndarray, stage: int = 0) -> Columns:
        return self.blocks(level, records, self.context_buckets(records[:level]), stage)

    def as_lookups(self, level: int, records: np.ndarray, stage: int = 0) -> Columns:
        """Partition like :meth:`by_context`, delta-encoding the document key that follows each n-gram."""
        return self.blocks(
            level, records, self.context_buckets(records[:level]), stage, rising=level
        )

    def by_document(self, level: int, records: np.ndarray, stage: int = 0) -> Columns:
        """Partition records into blocks by their leading document key."""
        return self.blocks(level, records, self.buckets(records[:1]), stage)

    def delivered(self, blocks: DataFrame, emit: BlockEmitter) -> DataFrame:
        """Run all shuffle stages except the last, so that each returned block targets a single bucket."""

        def rebucket(
            stage: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Columns]:
            for (level, _), group in iter_block_groups(batches, "level", "bucket"):
                yield from (
                    emit(level, records, stage) for records in iter_records(group)
                )

        for stage in range(1, self.n_shuffles):
            shuffled = blocks.hint("rebalance", "level", "bucket").sortWithinPartitions(
                "level", "bucket"
            )
            blocks = map_batches(shuffled, partial(rebucket, stage), BLOCK_SCHEMA)
        return blocks
