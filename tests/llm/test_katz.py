from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, udf

from tallyloom.llm.arrays import HashIndex, distinct_hashes, mix64
from tallyloom.llm.jobs import language_model_scores
from tallyloom.llm.katz import KatzModel, PartitionConfig, train_katz
from tallyloom.llm.katz_tables import good_turing_discounts
from tallyloom.llm.ngram_blocks import pack_blocks, unpack_blocks
from tests.llm.corpus import (
    LEXICON,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_from_texts,
    ngrams,
    words_of,
)

START, END = " start", " end"


def _tokenise(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words_of(text)] + [END]


class _ReferenceKatz:
    """Dictionary-based reference implementation of the published Katz backoff recursion."""

    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for ngram in ngrams([START] * (order - 1) + _tokenise(text), order):
                for start in range(order):
                    self.followers[ngram[start:-1]][ngram[-1]] += 1
        counts_of_counts = np.zeros((order, 8))
        for context, counts in self.followers.items():
            for count in counts.values():
                counts_of_counts[len(context), min(count, 7)] += 1
        self.discounts = list(map(good_turing_discounts, counts_of_counts))
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def _seen(self, context: tuple) -> dict[str, float]:
        counts = self.followers.get(context, Counter())
        discounted = {
            word: count * self.discounts[len(context)][min(count, 7)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def _weight(self, context: tuple) -> float:
        seen_probs = self.seen(context)
        return (1 - math.fsum(seen_probs.values())) / (
            1 - math.fsum(self.chance(context[1:], word) for word in seen_probs)
        )

    def chance(self, context: tuple, word: str) -> float:
        seen_probs = self.seen(context)
        if word in seen_probs:
            return seen_probs[word]
        return (
            self.weight(context) * self.chance(context[1:], word)
            if context
            else self.unknown
        )

    @cached_property
    def unknown(self) -> float:
        return 1 - math.fsum(self.seen(()).values())

    def figures(self, text: str | None) -> tuple:
        tokens = _tokenise(text)
        counts = self.followers[()]
        denominator = counts.total() + 0.5 * (len(counts) + 1)
        text_ngrams = ngrams([START] * (self.order - 1) + tokens, self.order)
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            math.fsum(
                math.log10((counts[token] + 0.5) / denominator) for token in tokens
            ),
            math.fsum(
                math.log10(self.chance(ngram[:-1], ngram[-1])) for ngram in text_ngrams
            ),
        )


def _generate_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts with Zipfian word frequencies, where one phrase makes up about a third of the tokens."""
    rng = random.Random(seed)
    vocabulary = ["Of THE same old", *LEXICON]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(40)))
        for _ in range(n_texts)
    ]


TRAINING_TEXTS = [*_generate_texts(0, 200), *EDGE_CASE_TEXTS[:5]]
SCORING_TEXTS = [
    *_generate_texts(1, 40),
    *TRAINING_TEXTS[:10],
    *EDGE_CASE_TEXTS,
    "never seen before",
    "ÜNÏ cödé",
]


def _assert_scores_match(rows, model: _ReferenceKatz, texts) -> None:
    actual = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    np.testing.assert_allclose(actual, list(map(model.figures, texts)), rtol=1e-8)


def test_discounted_mass_equals_singleton_count():
    counts_of_counts = np.array([0, 1000, 300, 150, 90, 60, 40, 500])
    discounts = good_turing_discounts(counts_of_counts)
    assert (
        discounts[1] == pytest.approx((2 * 300 / 1000 - 0.24) / (1 - 0.24))
        and (discounts[6:] == 1).all()
    )
    assert (counts_of_counts * np.arange(8) * (1 - discounts)).sum() == pytest.approx(
        1000
    )


@pytest.mark.parametrize(
    "spectrum",
    [[0] * 8, [0, 9] + [0] * 6, [0, 10, 500, 1, 90, 3, 0, 7], [0, 99, 9, 9] * 2],
)
def test_discounts_stay_in_range_on_sparse_or_duplicated_data(spectrum):
    discounts = good_turing_discounts(np.array(spectrum))
    assert ((discounts > 0) & (discounts <= 1)).all()


def test_reference_probabilities_sum_to_one_for_each_context():
    model = _ReferenceKatz(TRAINING_TEXTS, 3)
    assert all(discounts[1] < 1 for discounts in model.discounts)
    for context in [*list(model.followers)[:60], ("of", "the"), ("never", "seen")]:
        assert math.fsum(
            model.chance(context, word) for word in [*model.followers[()], "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "sizing"),
    [
        (2, PartitionConfig(max_common=0, n_waves=1)),
        (3, PartitionConfig(tokens_per_bucket=400, max_common=20, max_fan_out=4)),
        (4, PartitionConfig(tokens_per_bucket=700)),
    ],
)
def test_saved_model_scores_match_reference(spark, tmp_path, order, sizing):
    train_katz(
        make_docs_from_texts(spark, TRAINING_TEXTS),
        str(tmp_path / "model"),
        order=order,
        sizing=sizing,
    )
    rows = collect_sorted_by_id(
        KatzModel.load(spark, str(tmp_path / "model")).score(
            make_docs_from_texts(spark, SCORING_TEXTS)
        )
    )
    _assert_scores_match(rows, _ReferenceKatz(TRAINING_TEXTS, order), SCORING_TEXTS)


def test_texts_are_read_twice_to_train_and_once_to_score(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return f"one two {doc_id % 3} three"

    docs = spark.range(10, numPartitions=2).select(
        col("id").alias("doc_id"), read_text("id").alias("text")
    )
    model = train_katz(docs, order=2)
    assert read_count.value == 2 * 10
    assert len(model.score(docs).select("score", "base_score").collect()) == 10
    assert read_count.value == 3 * 10


def test_compresses_blocks_only_when_smaller_and_unpacks_mixed_blocks():
    noise = np.random.default_rng(0).integers(0, 128, 200, np.uint64)
    ones = np.ones(4000, np.uint64)
    raw_blocks = pack_blocks([noise], np.arange(0, 201, 20))
    compressed_blocks = pack_blocks([ones], np.array([0, 2000, 4000]))
    assert [block[1][4:] for block in raw_blocks] == [
        chunk.tobytes() for chunk in noise.astype(np.uint8).reshape(10, 20)
    ]
    assert all(sum(map(len, block)) < 50 for block in compressed_blocks)
    assert next(unpack_blocks(*raw_blocks, *compressed_blocks)).tolist() == [
        *noise,
        *ones,
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 30_000])
def test_distinguishes_keys_with_same_high_bits(n_keys):
    small_keys = np.random.default_rng(0).integers(0, 20_000, n_keys, np.uint64)
    keys = np.concatenate([small_keys, mix64(small_keys)])
    codes, unique_indices = distinct_hashes(keys)
    assert (keys[unique_indices][codes] == keys).all() and len(unique_indices) == len(
        set(keys.tolist())
    )
    queries = np.concatenate([keys, keys + 1, np.zeros(1, np.uint64)])
    assert (
        HashIndex(keys[unique_indices]).of(queries)
        == pd.Index(keys[unique_indices]).get_indexer(queries)
    ).all()


def test_model_trained_on_empty_corpus_scores_zero(spark):
    (row,) = (
        train_katz(make_docs_from_texts(spark, []), order=2)
        .score(make_docs_from_texts(spark, ["two words"]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.score) == (
        3,
        0,
        0,
    ) and row.base_score == pytest.approx(0, abs=1e-8)


def test_job_excludes_held_out_fold_from_training(spark, tiny):
    docs = pd.read_parquet(f"{tiny}/documents.parquet").sort_values("doc_id")
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1)
    model = _ReferenceKatz(docs.text[~held_out], 3)
    rows = collect_sorted_by_id(language_model_scores(spark, tiny))
    _assert_scores_match(rows, model, docs.text)
    assert [row.held_out for row in rows] == list(held_out) and rows[
        0
    ].train_tokens == model.followers[()].total()
