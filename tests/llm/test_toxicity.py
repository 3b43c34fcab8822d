"""Tests for block-max search and k-NN toxicity scoring. The "insults" are nonsense words, made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from tallyloom.llm.arrays import SparseRows
from tallyloom.llm.block_max import BlockMaxIndex
from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.jobs import toxicity_scores
from tallyloom.llm.toxicity import TermSelectionConfig, fit_toxicity
from tests import brute_force as brute
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs,
    make_labels,
    make_docs_from_texts,
    random_words,
)
from tests.support import collect_sorted_rows, to_pandas

INSULTS = ["grak", "snerl", "blorp", "zugg", "vrek"]


def _to_sparse(dense: np.ndarray) -> SparseRows:
    return SparseRows((dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0])


@pytest.mark.parametrize(("n_rows", "k"), [(0, 3), (5, 9), (64, 1), (700, 12)])
def test_search_is_exact_and_breaks_ties_by_row_index(n_rows, k):
    rng = np.random.default_rng(n_rows)
    vectors, queries = (
        rng.integers(1, 4, (n, 25)) * (rng.random((n, 25)) < 0.1) * 1.0
        for n in (n_rows, 80)
    )
    actual_indices, products = BlockMaxIndex.of(_to_sparse(vectors), 25).nearest(
        _to_sparse(queries), k
    )
    exact_products = np.pad(queries @ vectors.T, ((0, 0), (0, k)))
    expected_indices = np.argsort(-exact_products, axis=1, kind="stable")[:, :k]
    assert (
        products == np.take_along_axis(exact_products, expected_indices, axis=1)
    ).all()
    assert (actual_indices == np.where(products > 0, expected_indices, -1)).all()


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    scanned_blocks = []
    original_products = BlockMaxIndex._products
    monkeypatch.setattr(
        BlockMaxIndex,
        "_products",
        lambda *args: scanned_blocks.append(args[-1]) or original_products(*args),
    )
    index = BlockMaxIndex.of(_to_sparse(np.arange(1.0, 3201)[:, None]), 1)
    assert index.nearest(_to_sparse(np.ones((1, 1))), 2)[0].tolist() == [
        [3199, 3198]
    ] and scanned_blocks == [1]


def test_evidence_lists_nearest_examples_by_corpus_wide_tf_idf(spark):
    rng = random.Random(0)
    doc_tokens = [
        random_words(doc_id, 30) + rng.choices(INSULTS, k=4 * (doc_id % 4 == 0))
        for doc_id in range(240)
    ] + [[]]
    docs = make_docs_from_texts(
        spark, (", ".join(tokens).title() for tokens in doc_tokens)
    )
    labels = make_labels(
        spark, ((doc_id, int(doc_id % 4 == 0)) for doc_id in range(160))
    )
    model = fit_toxicity(
        sample_labelled_examples(docs, labels, "label"),
        docs,
        n_neighbours=5,
        terms=TermSelectionConfig(min_significance=20),
    )
    term_counts = np.array(
        [[tokens.count(insult) for insult in INSULTS] for tokens in doc_tokens]
    )
    idf = 1 + np.log((1 + len(doc_tokens)) / (1 + (term_counts > 0).sum(axis=0)))
    vectors = (term_counts > 0) * (1 + np.log(np.maximum(term_counts, 1))) * idf
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True) + 30)
    for row, cosines in zip(
        collect_sorted_by_id(model.score(docs)), vectors @ vectors[:160].T, strict=True
    ):
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            sorted(cosines[cosines > 0])[:-6:-1]
        )
        assert all(
            neighbour.similarity == pytest.approx(cosines[neighbour.example_id])
            for neighbour in row.evidence
        )
        assert row.score > 0.9 if cosines.any() else row.score < 0.02


def test_large_near_duplicate_cluster_does_not_mask_toxic_terms(spark):
    doc_tokens = [
        random_words(doc_id, 30) + INSULTS * (doc_id % 4 == 0) for doc_id in range(160)
    ]
    # Synthetic cluster of near-duplicates, all labelled toxic except the first.
    near_duplicates = [
        [*(f"word{position}" for position in range(1000)), f"copy{i}"]
        for i in range(1100)
    ]
    docs = make_docs_from_texts(spark, map(" ".join, doc_tokens + near_duplicates))
    labels = make_labels(spark, enumerate([1, 0, 0, 0] * 40 + [0] + [1] * 1099))
    model = fit_toxicity(sample_labelled_examples(docs, labels, "label"), docs)
    toxic_row, clean_row = collect_sorted_by_id(
        model.score(
            make_docs_from_texts(
                spark,
                map(" ".join, [random_words(500, 30) + INSULTS, random_words(501, 30)]),
            )
        )
    )
    assert toxic_row.score > 0.9 and clean_row.score < 0.1
    assert len(toxic_row.evidence) == 15 and all(
        neighbour.example_id < 160 for neighbour in toxic_row.evidence
    )


def test_indexes_all_significant_terms_in_large_vocabulary(spark):
    insults = [f"grak{i}" for i in range(52_000)]
    toxic_doc_tokens = [
        random.Random(seed).sample(insults, len(insults)) for seed in range(20)
    ]
    docs = make_docs_from_texts(
        spark,
        map(
            " ".join, toxic_doc_tokens + [random_words(seed, 30) for seed in range(20)]
        ),
    )
    model = fit_toxicity(
        sample_labelled_examples(
            docs, make_labels(spark, enumerate([1] * 20 + [0] * 20)), "label"
        ),
        docs,
    )
    assert (len(model.space.terms), len(model.index.rows)) == (52_000, 20 * 52_000)


def test_example_sampling_resolves_conflicts_and_respects_max_examples(spark):
    docs = make_docs(
        spark,
        [
            (1, "b", ""),
            (1, "a", ""),
            (2, None, ""),
            (3, "a", ""),
            (4, "c", ""),
            (None, "d", ""),
        ],
    )
    labels = make_labels(
        spark, [(1, 0), (1, 1), (2, 0), (3, 1), (4, None), (4, 7), (None, 1), (9, 1)]
    )
    assert collect_sorted_rows(sample_labelled_examples(docs, labels, "label")) == [
        ("", 0, 2),
        ("a", 1, 1),
    ]
    clean_docs = make_docs_from_texts(spark, map(str, range(50)))
    clean_labels = make_labels(spark, ((doc_id, 0) for doc_id in range(50)))
    examples = sample_labelled_examples(
        clean_docs, clean_labels, "label", max_examples=18
    )
    assert examples.count() == 18
    assert fit_toxicity(examples, clean_docs).score(
        clean_docs
    ).first().score == pytest.approx(1 / 20, abs=0.001)


def test_held_out_scores_are_accurate_and_calibrated(spark, medium):
    scored_pdf = to_pandas(toxicity_scores(spark, medium))
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    )
    test_pdf = scored_pdf.merge(pd.read_parquet(f"{medium}/labels.parquet")).query(
        "held_out"
    )
    assert (
        brute.auc(test_pdf.toxic, test_pdf.score) > 0.95
        and test_pdf.toxic[test_pdf.predicted == 1].mean() > 0.97
    )
    assert (
        test_pdf.predicted[test_pdf.toxic == 1].mean() > 0.85
        and ((test_pdf.score - test_pdf.toxic) ** 2).mean() < 0.02
    )
