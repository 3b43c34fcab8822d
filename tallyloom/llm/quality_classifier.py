"""A quality classifier: logistic regression on hashed word n-grams.

Training uses online FTRL-Proximal (follow the regularised leader; McMahan et al. 2013). In each epoch, every shard
starts from the same broadcast state, and Spark averages the per-shard updates (McDonald et al. 2010).
Punctuation runs count as tokens because they distinguish prose from tables and spam. A word identical to the previous
one is replaced with a sentinel token, so that weights learnt for repetition generalise to any word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyloom.llm.arrays import SparseRows, logistic, mix64, counts_to_offsets
from tallyloom.llm.batches import (
    Columns,
    map_batches,
    iter_text_chunks,
    with_text_results,
)
from tallyloom.llm.words import tokenize_alphanumeric
from tallyloom.runtime import materialise_to_parquet
from tallyloom.sources.store import TableStore

_SAME_AS_PREVIOUS = 0


@dataclass(frozen=True)
class HashingConfig:
    """Hashes n-grams of up to ``longest`` words into 2 ** ``bits`` features. Model size depends only on ``bits``."""

    longest: int = 2
    bits: int = 18

    @property
    def intercept(self) -> int:
        """Index of the intercept feature, which follows the hashed features."""
        return 1 << self.bits

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalised vectors of the square roots of the feature counts."""
        words = tokenize_alphanumeric(texts, symbols=True)
        is_repeat = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
        words.hashes[1:][is_repeat] = _SAME_AS_PREVIOUS
        ngrams = [words.shingles(size) for size in range(1, self.longest + 1)]
        hashes = np.concatenate(
            [mix64(ngram.hashes + i) for i, ngram in enumerate(ngrams)]
        )
        features = (hashes >> (64 - self.bits)).view(np.int64)
        counts = SparseRows.counted(
            np.concatenate([ngram.owners for ngram in ngrams]), features, words.n_texts
        )
        return counts.of_unit_length(np.sqrt(counts.values))


@dataclass(frozen=True)
class FtrlConfig:
    """Learning rate alpha / (beta + sqrt(n)) and L1/L2 penalties. Per-feature state is z and n, as in the paper."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one training example."""
        z, n = state[0][features], state[1][features]
        weights = self.weights(z, n)
        gradient = (logistic((weights * values).sum()) - label) * values
        state[1][features] = new_n = n + gradient**2
        state[0][features] = (
            z + gradient - weights * (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        )


@dataclass(frozen=True)
class QualityModel:
    hashing: HashingConfig
    weights: np.ndarray

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, without a shuffle. Null or empty texts use only the intercept."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            vectors = broadcast_model.value.hashing.vectors(texts)
            weights = broadcast_model.value.weights
            return {
                "score": logistic(
                    weights[-1]
                    + vectors.sums(weights[vectors.columns] * vectors.values)
                )
            }

        return with_text_results(docs, text_column, score_batch, "score double")

    def save(self, store: TableStore, name: str) -> None:
        """Publish the non-zero weights as a table."""
        nonzero_features = np.flatnonzero(self.weights)
        table = pa.table(
            {"feature": nonzero_features, "weight": self.weights[nonzero_features]}
        )
        store.publish(
            name, store.spark.createDataFrame(table), tags=asdict(self.hashing)
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> QualityModel:
        features, weights = (
            values.to_numpy() for values in store.read(name).toArrow().columns
        )
        hashing = HashingConfig(**store.current(name).tags)
        return cls(hashing, np.bincount(features, weights, hashing.intercept + 1))


def _encode_examples(
    batches: Iterable[pa.RecordBatch], hashing: HashingConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Yield ``(shard, features, values, label)`` for each example."""
    for chunk in iter_text_chunks(batches):
        vectors = hashing.vectors(chunk["text"])
        spans = pairwise(counts_to_offsets(vectors.counts))
        for shard, label, (start, end) in zip(
            chunk["shard"].to_pylist(), chunk["label"].to_pylist(), spans
        ):
            features = np.append(vectors.columns[start:end], hashing.intercept)
            yield shard, features, np.append(vectors.values[start:end], 1.0), label


def _train_epoch(
    state: np.ndarray,
    shards: DataFrame,
    n_shards: int,
    hashing: HashingConfig,
    ftrl: FtrlConfig,
) -> np.ndarray:
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def compute_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, shard in groupby(_encode_examples(batches, hashing), itemgetter(0)):
            local_state = broadcast_state.value.copy()
            for _, features, values, label in shard:
                ftrl.learn(local_state, features, values, label)
            changed = np.flatnonzero((local_state != broadcast_state.value).any(axis=0))
            # Round to multiples of 2**-30 so the floating-point sums below do not depend on aggregation order.
            z, n = (
                np.round((local_state - broadcast_state.value)[:, changed] * 2**30)
                / 2**30
            )
            yield {"feature": changed, "z": z, "n": n}

    updates = (
        map_batches(shards, compute_updates, "feature int, z double, n double")
        .groupBy("feature")
        .sum("z", "n")
    )
    # Materialising the sums frees this epoch's shuffle files before the next epoch starts.
    features, *sums = (
        values.to_numpy()
        for values in materialise_to_parquet(updates).toArrow().columns
    )
    broadcast_state.unpersist()
    return (
        state
        + np.array([np.bincount(features, total, state.shape[1]) for total in sums])
        / n_shards
    )


def fit_quality(
    examples: DataFrame,
    *,
    hashing: HashingConfig = HashingConfig(),
    ftrl: FtrlConfig = FtrlConfig(),
    epochs: int = 4,
    examples_per_shard: int = 2_500,
    seed: int = 0,
) -> QualityModel:
    """Train on the output of ``sample_labelled_examples``, with a new seeded shuffle each epoch.

    With no examples, the model scores every text 0.5.
    """
    n_shards = max(1, math.ceil(examples.count() / examples_per_shard))
    state = np.zeros((2, hashing.intercept + 1))
    for epoch in range(epochs):
        shuffle_key = xxhash64(lit(seed), lit(epoch), "example_id")
        assigned = examples.withColumn(
            "shard", pmod(shuffle_key, lit(n_shards)).cast("int")
        )
        shards = assigned.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", shuffle_key
        )
        state = _train_epoch(state, shards, n_shards, hashing, ftrl)
    return QualityModel(hashing, ftrl.weights(*state))
