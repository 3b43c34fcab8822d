"""Idempotent streaming sinks that apply each micro-batch to a stored table exactly once.

Each table version records its last committed batch ID, so batches that Spark replays after a restart are
skipped. The streaming checkpoint is stored in the table's folder and must be kept together with the table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.runtime import materialise_to_parquet
from tallyloom.sources.files import ScratchFolder
from tallyloom.sources.store import Piece, TableStore

# A segment is compacted only once the newer segments in its bucket total at least this fraction of its size.
_COMPACTION_SIZE_RATIO = 0.5
# Limit write amplification to this multiple of the batch size. The first bucket is compacted even if it exceeds it.
_REWRITE_BUDGET = 16


@dataclass(frozen=True)
class StreamedTable(ABC):
    store: TableStore
    name: str

    @abstractmethod
    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch unless it has already been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table with one row per key."""

    def has(self, batch_id: int) -> bool:
        version = self.store.current(self.name)
        return version is not None and version.tags["batch"] >= batch_id

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. By default, process available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.store.location(self.name)}/_stream"
        )
        return writer.foreachBatch(self.upsert).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available files and return the table, which is empty until the first file arrives."""
        self.start(stream_df).awaitTermination()
        if self.store.current(self.name) is None:
            self.upsert(
                self.store.spark.createDataFrame([], stream_df.schema), batch_id=-1
            )
        return self.read()


def _group_by_bucket(segments: Iterable[Piece]) -> list[list[Piece]]:
    buckets = defaultdict(list)
    for segment in segments:
        buckets[segment.bucket].append(segment)
    return list(buckets.values())


def _total_bytes(segments: Iterable[Piece]) -> int:
    return sum(segment.n_bytes for segment in segments)


def select_segments_to_compact(segments: Sequence[Piece], budget: int) -> list[Piece]:
    """Select per-bucket runs of the newest segments to compact, longest run first. Input must be oldest first."""
    runs = []
    for remaining in _group_by_bucket(segments):
        run = [remaining.pop()]
        while (
            remaining
            and _total_bytes(run) >= _COMPACTION_SIZE_RATIO * remaining[-1].n_bytes
        ):
            run.append(remaining.pop())
        runs.append(run)
    to_compact = []
    for run in sorted(runs, key=len, reverse=True):
        if len(run) > 1 and (
            not to_compact or _total_bytes(to_compact + run) <= budget
        ):
            to_compact += run
    return to_compact


@dataclass(frozen=True)
class KeyedTable(StreamedTable):
    """A bucketed table of any size with size-tiered compaction. Each batch appends one segment per affected bucket.

    Compaction keeps segment counts and write amplification low, and a small batch rewrites at most one
    large bucket.
    """

    bucket: str
    """SQL expression for the integer bucket ID, which must be the same for all rows with the same key."""
    merge: Callable[[DataFrame], DataFrame]
    """Reduces rows to one per key."""

    def pieces(self) -> list[Piece]:
        version = self.store.current(self.name)
        return (
            [Piece(*segment) for segment in version.tags["pieces"]] if version else []
        )

    def _rows(self, segments: Iterable[Piece], schema: StructType) -> DataFrame:
        paths = [
            f"{self.store.location(self.name)}/{segment.folder}" for segment in segments
        ]
        return self.store.spark.read.schema(schema).parquet(*paths)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_and_write(df: DataFrame) -> list[Piece]:
            return self.store.write_pieces(self.name, self.merge(df), expr(self.bucket))

        if self.has(batch_id):
            return
        new_segments = merge_and_write(batch_df)
        segments = self.pieces() + new_segments
        if to_compact := select_segments_to_compact(
            segments, _REWRITE_BUDGET * _total_bytes(new_segments)
        ):
            segments = [
                segment for segment in segments if segment not in to_compact
            ] + merge_and_write(self._rows(to_compact, batch_df.schema))
        self.store.publish_pieces(
            self.name, segments, batch_df.schema, {"batch": batch_id}
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read one row per key from the given buckets (default: all). Only multi-segment buckets are merged on read."""
        schema = self.store.read(self.name).schema
        segment_groups = _group_by_bucket(
            segment
            for segment in self.pieces()
            if buckets is None or segment.bucket in buckets
        )
        compacted_df = self._rows(
            (segments[0] for segments in segment_groups if len(segments) == 1), schema
        )
        to_merge = [
            segment
            for segments in segment_groups
            if len(segments) > 1
            for segment in segments
        ]
        return (
            compacted_df.unionByName(self.merge(self._rows(to_merge, schema)))
            if to_merge
            else compacted_df
        )


@dataclass(frozen=True)
class SummaryTable(StreamedTable):
    """A small aggregate table that counts each record exactly once, even if it is duplicated or arrives late.

    Processed record IDs are bucketed by month, so a batch is deduplicated against only the months it contains.
    """

    record: Sequence[str]
    """Deduplication key columns. Records with the same key must be identical in all columns."""
    date: str
    summarise: Callable[[DataFrame], DataFrame]
    """Aggregates input records into one summary row per key."""
    merge: Callable[[DataFrame], DataFrame]
    """Merges partial aggregates into one row per key."""

    @property
    def counted(self) -> KeyedTable:
        month_expr = f"coalesce(100 * year({self.date}) + month({self.date}), 0)"
        return KeyedTable(self.store, f"{self.name}/counted", month_expr, lambda df: df)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_ids = self.counted
        if processed_ids.has(batch_id):
            return
        with ScratchFolder(self.store.spark) as scratch:
            new_df = materialise_to_parquet(
                batch_df.distinct(), scratch.child("arrived")
            )
            if processed_ids.pieces():
                months = {
                    month
                    for (month,) in new_df.selectExpr(processed_ids.bucket)
                    .distinct()
                    .collect()
                }
                new_df = materialise_to_parquet(
                    new_df.join(
                        processed_ids.read(months), list(self.record), "left_anti"
                    ),
                    scratch.child("new"),
                )
            # Commit the processed IDs last, so that a replayed batch identifies the same records as new.
            if not self.has(batch_id):
                summary_df = self.summarise(new_df)
                summary_df = (
                    self.merge(summary_df.unionByName(self.read()))
                    if self.store.current(self.name)
                    else summary_df
                )
                self.store.publish(self.name, summary_df, tags={"batch": batch_id})
            processed_ids.upsert(new_df.select(*self.record, self.date), batch_id)

    def read(self) -> DataFrame:
        return self.store.read(self.name)
