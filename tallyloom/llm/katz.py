"""A Katz backoff language model that keeps every n-gram of its training texts.

The model is a folder of Parquet tables, partitioned by the length of the n-grams and bucketed by their contexts. Only
figures of bounded size are broadcast. To score a text, each token's n-gram is sent to the bucket of its context. If
it is found there, that settles the token. If not, the token pays the backoff weight and goes on, a word shorter, to
the table below.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit

from tallyloom.llm.arrays import rechunk_arrays, counts_to_offsets, run_offsets
from tallyloom.llm.batches import Columns, map_batches
from tallyloom.llm.katz_tables import ZEROGRAM_CONTEXTS, BucketTable, build_level_stats
from tallyloom.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    RECORDS_PER_BATCH,
    BucketLayout,
    aggregate_blocks,
    iter_block_groups,
    pack_block,
    iter_records,
    summed,
    unpack_blocks,
)
from tallyloom.llm.ngram_counts import (
    STATS_BUCKET,
    count_ngrams,
    find_hot_ngrams,
    build_ngrams,
    aggregate_count_stats,
)
from tallyloom.llm.rows import KeyedRows, text_or_empty
from tallyloom.llm.vocabulary import (
    LOG_PROB_SCALE,
    Vocabulary,
    count_tokens,
    decode_batches,
)
from tallyloom.runtime import (
    new_run_folder,
    releasing_shuffles,
    shuffle_partitions,
    materialise_to_parquet,
)
from tallyloom.sources.files import Folder, ScratchFolder

_TABLE_SCHEMA = f"{BLOCK_SCHEMA}, n_tokens bigint"
# Sentinel level for blocks that hold per-document costs instead of n-grams.
_RESOLVED = 0


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and broadcast settings. None of these affects the scores."""

    tokens_per_bucket: int = 500_000
    """Limits the number of n-grams that a task holds in memory."""
    max_common: int = 1 << 20
    """Maximum number of vocabulary entries to broadcast."""
    max_hot: int = 1 << 18
    """Maximum hot n-grams to broadcast per length. Buckets become skewed once their count exceeds a quarter of this."""
    max_fan_out: int = 512
    """Maximum number of buckets that one task writes blocks for."""
    n_waves: int = 2
    """Number of sequential waves of buckets in the largest shuffles. Reduces peak disk usage by the same factor."""


def _write(df: DataFrame, path: str, *partition_by: str) -> None:
    # Blocks are large and already compressed. Small row groups limit reader memory usage.
    options = {
        "compression": "none",
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    with releasing_shuffles(df.sparkSession):
        df.write.options(**options).partitionBy(*partition_by).parquet(path)


@contextmanager
def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> Iterator[DataFrame]:
    """Materialise the token ids for the duration of a ``with`` block, to avoid tokenising the texts on every pass."""
    spark = texts.sparkSession
    encoded_df = vocabulary.encode(texts)
    with ScratchFolder(spark) as scratch:
        _write(encoded_df, scratch.location)
        yield spark.read.schema(encoded_df.schema).parquet(scratch.location)


class KatzModel:
    """A persisted Katz backoff model. Train one with :func:`train_katz`, or open an existing one with :meth:`load`."""

    def __init__(
        self,
        folder: Folder,
        order: int,
        sizing: PartitionConfig,
        layout: BucketLayout,
        vocabulary: Vocabulary,
    ):
        self.folder = folder
        self.order = order
        self.sizing = sizing
        self.layout = layout
        self.vocabulary = vocabulary
        self.spark = vocabulary.table.sparkSession
        count_stats = (
            self.spark.read.parquet(folder.child("tallies")).toArrow().to_pandas()
        )
        self.levels = self.spark.sparkContext.broadcast(
            build_level_stats(count_stats.sort_values(list(count_stats)), layout, order)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> KatzModel:
        folder = Folder(spark, location)
        settings = json.loads(folder.read_text("model.json"))
        sizing = PartitionConfig(**settings["sizing"])
        vocabulary = Vocabulary.of(
            spark.read.parquet(folder.child("vocabulary")), sizing.max_common
        )
        return cls(
            folder,
            settings["order"],
            sizing,
            BucketLayout(**settings["layout"]),
            vocabulary,
        )

    def write_tables(self, counts_df: DataFrame, wave: int) -> None:
        """Normalise and write one wave of n-gram counts. Within a bucket, each level depends on the one below."""
        levels = self.levels

        def build_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            context_cache = {}
            for (bucket, length), blocks in iter_block_groups(
                batches, "bucket", "level"
            ):
                lower_hot = (
                    levels.value[length - 1].hot if length > 1 else ZEROGRAM_CONTEXTS
                )
                records = np.hstack(list(iter_records(blocks)))
                columns, contexts = levels.value[length].table(
                    records, context_cache.get((bucket, length - 1), lower_hot)
                )
                context_cache = {(bucket, length): contexts}
                yield {
                    "level": [length],
                    "bucket": [bucket],
                    "data": [pack_block(columns)],
                    "n_tokens": [columns[-1].sum()],
                }

        bucketed_df = self.layout.delivered(
            counts_df, self.layout.by_context
        ).repartition("bucket")
        tables_df = map_batches(
            bucketed_df.sortWithinPartitions("bucket", "level"),
            build_tables,
            _TABLE_SCHEMA,
        )
        _write(tables_df, self.folder.child(f"ngrams/wave={wave}"), "level")

    def _tables(self, length: int) -> DataFrame:
        tables_df = self.spark.read.schema(f"{_TABLE_SCHEMA}, wave int").parquet(
            self.folder.child("ngrams")
        )
        return tables_df.where(col("level") == length)

    def _first_lookups(self, encoded_df: DataFrame, wave: int) -> DataFrame:
        """Build this wave's lookup blocks, pairing each token's highest-order n-gram with its document key."""
        layout = self.layout
        order = self.order
        n_waves = self.sizing.n_waves

        def iter_wave_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            wave_mask = np.arange(layout.fan_out) % n_waves == wave
            for row_ids, tokens in decode_batches(batches):
                words = build_ngrams(tokens, tokens.hashes, order)
                buckets = layout.context_buckets(words)
                wave_indices = np.flatnonzero(wave_mask.take(buckets // layout.span(0)))
                columns = *words, np.repeat(row_ids, tokens.counts), buckets
                yield np.array(
                    [values.view(np.uint64).take(wave_indices) for values in columns]
                )

        def build_lookup_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for records in rechunk_arrays(
                iter_wave_records(batches), RECORDS_PER_BATCH
            ):
                yield layout.blocks(
                    order, records[:-1], records[-1].view(np.int64), 0, rising=order
                )

        return map_batches(encoded_df, build_lookup_blocks, BLOCK_SCHEMA)

    def _beside_tables(self, lookups_df: DataFrame, tables_df: DataFrame) -> DataFrame:
        """Co-partition each bucket's table with its lookups, table first. Skewed buckets are salted across tasks."""
        task_share = (
            col("n_tokens")
            * shuffle_partitions(self.spark)
            / max(1, self.vocabulary.n_tokens)
        )
        tables_df = tables_df.withColumn(
            "n_salts", greatest(F.round(task_share).cast("int"), lit(1))
        )
        # Safe to broadcast: each skewed bucket exceeds one task's share of tokens, so there are fewer of them than tasks.
        skewed_df = broadcast(
            tables_df.where("n_salts > 1").select("bucket", "n_salts")
        )
        salted_df = lookups_df.join(skewed_df, "bucket", "left").selectExpr(
            "bucket",
            "pmod(spark_partition_id(), coalesce(n_salts, 1)) AS salt",
            "true AS is_lookup",
            "data",
        )
        combined_df = salted_df.union(
            tables_df.selectExpr(
                "bucket", "explode(sequence(0, n_salts - 1))", "false", "data"
            )
        )
        return combined_df.repartition("bucket", "salt").sortWithinPartitions(
            "bucket", "salt", "is_lookup"
        )

    def _answers(
        self, length: int, lookups_df: DataFrame, tables_df: DataFrame, path: str
    ) -> DataFrame:
        """Run one level of lookups and materialise blocks of per-document costs and lower-order lookups for misses."""
        layout, levels = self.layout, self.levels

        def probe_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            level, table_cache = levels.value[length], {}
            empty_table = BucketTable(level, [np.zeros(0, np.uint64)] * (length + 4))
            for (bucket, _, is_lookup), blocks in iter_block_groups(
                batches, "bucket", "salt", "is_lookup"
            ):
                if not is_lookup:
                    table_cache.clear()
                    table_cache[bucket] = BucketTable(
                        level, unpack_blocks(next(blocks))
                    )
                for records in iter_records(blocks):
                    costs, needs_backoff = table_cache.get(bucket, empty_table).costs(
                        records[:-1]
                    )
                    # Combine consecutive lookups from the same document into one record. Each backoff starts a new run.
                    is_run_start = needs_backoff.copy()
                    is_run_start[run_offsets(records[-1])[:-1]] = True
                    run_starts = np.flatnonzero(is_run_start)
                    costs = np.diff(
                        counts_to_offsets(costs)[np.append(run_starts, len(costs))]
                    )
                    yield np.vstack(
                        [
                            needs_backoff[run_starts],
                            records[1:].take(run_starts, axis=1),
                            costs.view(np.uint64),
                        ]
                    )

        def build_result_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for records in rechunk_arrays(probe_tables(batches), RECORDS_PER_BATCH):
                costs = summed(records[-2:])
                yield {
                    "level": [_RESOLVED],
                    "bucket": [0],
                    "data": [pack_block(costs[:, np.argsort(costs[0])], rising=0)],
                }
                if length > 1:
                    yield layout.as_lookups(
                        length - 1,
                        records[1:-1].take(np.flatnonzero(records[0]), axis=1),
                    )

        copartitioned_df = self._beside_tables(
            layout.delivered(lookups_df, layout.as_lookups), tables_df
        )
        _write(
            map_batches(copartitioned_df, build_result_blocks, BLOCK_SCHEMA),
            path,
            "level",
        )
        return (
            self.spark.read.schema(BLOCK_SCHEMA)
            .parquet(path)
            .select("level", "bucket", "data")
        )

    def _backed_off(
        self, lookups_df: DataFrame, length: int, scratch: Folder
    ) -> DataFrame:
        """Return the lookups' costs at this level and, recursively, at every lower level."""
        results_df = self._answers(
            length, lookups_df, self._tables(length), scratch.child(f"length-{length}")
        )
        resolved_df = results_df.where(col("level") == _RESOLVED)
        if length == 1:
            return resolved_df
        return resolved_df.union(
            self._backed_off(
                results_df.where(col("level") == length - 1), length - 1, scratch
            )
        )

    def _totals(self, resolved_df: DataFrame) -> DataFrame:
        """Sum ``cost`` per document across all buckets, keeping the costs packed in blocks during the shuffle."""
        layout = self.layout

        def bucket_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, blocks in iter_block_groups(batches, "level"):
                yield from (
                    layout.by_document(_RESOLVED, summed(costs))
                    for costs in iter_records(blocks)
                )

        def sum_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, blocks in iter_block_groups(batches, "bucket"):
                row_ids, costs = aggregate_blocks(blocks).view(np.int64)
                yield {"row": row_ids, "cost": costs}

        bucketed_df = layout.delivered(
            map_batches(resolved_df, bucket_by_document, BLOCK_SCHEMA),
            layout.by_document,
        ).repartition("bucket")
        return map_batches(
            bucketed_df.sortWithinPartitions("bucket"),
            sum_costs,
            "row bigint, cost bigint",
        )

    def log_probabilities(self, texts: DataFrame) -> DataFrame:
        """Return the log10 probability of each ``text`` as ``score``. ``row`` must be a unique integer key."""
        with _encode_texts(texts, self.vocabulary) as encoded_df:
            return self._log_probabilities(encoded_df)

    def _log_probabilities(self, encoded_df: DataFrame) -> DataFrame:
        cost_dfs, unresolved_dfs = [], []
        with ScratchFolder(self.spark) as scratch:
            for wave in range(self.sizing.n_waves):
                lookups_df, tables_df = self._first_lookups(
                    encoded_df, wave
                ), self._tables(self.order).where(f"wave = {wave}")
                results_df = self._answers(
                    self.order, lookups_df, tables_df, scratch.child(f"wave-{wave}")
                )
                # Aggregate each wave's costs immediately to free disk space for the next wave.
                totals_df = self._totals(results_df.where(col("level") == _RESOLVED))
                cost_dfs.append(
                    materialise_to_parquet(totals_df, scratch.child(f"costs-{wave}"))
                )
                scratch.discard(f"wave-{wave}/level={_RESOLVED}")
                unresolved_dfs.append(results_df.where(col("level") != _RESOLVED))
            cost_dfs.append(
                self._totals(
                    self._backed_off(
                        reduce(DataFrame.union, unresolved_dfs), self.order - 1, scratch
                    )
                )
            )
            return materialise_to_parquet(
                reduce(DataFrame.union, cost_dfs)
                .groupBy("row")
                .agg((-F.sum("cost") / LOG_PROB_SCALE).alias("score"))
            )

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``score``, the text's log10 probability including its end token, and per-token ``perplexity``.

        ``n_tokens`` includes the end token, which is the only token of a null or empty text. ``n_known`` counts the
        tokens seen in training, and ``base_score`` is a baseline from a unigram model with add-half smoothing.
        A model trained on an empty corpus treats every token as unknown with probability 1, so all scores are 0.
        """
        keyed_rows = KeyedRows.of(docs, id_column)
        with _encode_texts(
            keyed_rows.select(text=text_or_empty(text_column)), self.vocabulary
        ) as encoded_df:
            scores_df = self._log_probabilities(encoded_df).join(
                self.vocabulary.unigram_scores(encoded_df), "row"
            )
        return keyed_rows.attach(
            scores_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
        )


def train_katz(
    docs: DataFrame,
    location: str | None = None,
    *,
    order: int = 3,
    sizing: PartitionConfig = PartitionConfig(),
    text_column: str = "text",
) -> KatzModel:
    """Count all n-grams up to ``order`` and write the model to a new folder, by default under the shared folder.

    No n-grams are pruned, and input rows are not deduplicated.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = docs.sparkSession
    folder = Folder(spark, location or new_run_folder(spark))
    texts = docs.select(text_or_empty(text_column).alias("text"))
    _write(count_tokens(texts), folder.child("vocabulary"))
    vocabulary = Vocabulary.of(
        spark.read.parquet(folder.child("vocabulary")), sizing.max_common
    )

    n_buckets = max(
        math.ceil(vocabulary.n_tokens / sizing.tokens_per_bucket),
        shuffle_partitions(spark),
    )
    hot_threshold = vocabulary.n_tokens // min(4 * n_buckets, sizing.max_hot)

    def read_counts(wave: int) -> DataFrame:
        return (
            spark.read.schema(f"{BLOCK_SCHEMA}, wave int")
            .parquet(scratch.location)
            .where(col("wave") == wave)
        )

    with ScratchFolder(spark) as scratch:
        with _encode_texts(texts.withColumn("row", lit(0)), vocabulary) as encoded_df:
            hot_ngrams = find_hot_ngrams(encoded_df, vocabulary, order, hot_threshold)
            layout = BucketLayout(
                *BucketLayout.shape(n_buckets, sizing.max_fan_out), *hot_ngrams
            )
            wave_expr = expr(
                f"IF(bucket = {STATS_BUCKET}, -1, bucket DIV {layout.span(0)} % {sizing.n_waves})"
            )
            counts_df = count_ngrams(encoded_df, vocabulary, layout, order).withColumn(
                "wave", wave_expr
            )
            _write(counts_df, scratch.location, "wave")
        _write(aggregate_count_stats(read_counts(-1)), folder.child("tallies"))
        model = KatzModel(folder, order, sizing, layout, vocabulary)
        for wave in range(sizing.n_waves):
            model.write_tables(read_counts(wave), wave)
            scratch.discard(f"wave={wave}")
    folder.write_text(
        "model.json",
        json.dumps(
            {"order": order, "sizing": asdict(sizing), "layout": asdict(layout)}
        ),
    )
    return model
