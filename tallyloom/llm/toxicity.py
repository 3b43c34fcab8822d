"""Toxicity scoring by k-nearest-neighbour voting over labelled examples.

Texts are TF-IDF vectors, and neighbours are retrieved by exact cosine similarity from a block-max index. A few words
can make a text toxic, so similarity over the full vocabulary would only capture its topic. The terms are therefore
restricted to words that are far more frequent in toxic examples; clean examples containing them provide negative
evidence. Other words never match but add to the vector norm, so an isolated term in a long text has little weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log, make_valid_utf8

from tallyloom.llm.arrays import SparseRows, logistic, counts_to_offsets
from tallyloom.llm.batches import (
    CHUNK_BYTES,
    Columns,
    flat,
    build_list_array,
    map_batches,
    iter_text_chunks,
    with_text_results,
)
from tallyloom.llm.block_max import BlockMaxIndex
from tallyloom.llm.near_duplicates import near_duplicate_classes
from tallyloom.llm.rows import text_or_empty
from tallyloom.llm.words import TokenizedTexts, tokenize_alphanumeric
from tallyloom.sources.files import clears_scratch

_RESULT_SCHEMA = "score double, evidence array<struct<example_id: bigint, label: int, similarity: double>>"


@dataclass(frozen=True)
class TermSelectionConfig:
    """Feature selection thresholds. Every word that meets both is selected as a term."""

    min_lift: float = 10.0
    """Minimum ratio of a word's relative document frequency in toxic examples to that in clean examples."""
    min_significance: float = 6.63
    """Minimum G-test statistic for that difference. The default corresponds to p = 0.01."""


@dataclass(frozen=True)
class TermSpace:
    """A TF-IDF feature space: term hashes and their inverse document frequencies."""

    terms: pd.Index
    idf: np.ndarray

    def frequencies(self, tokens: TokenizedTexts) -> SparseRows:
        term_ids = self.terms.get_indexer(tokens.hashes.view(np.int64))
        return SparseRows.counted(
            tokens.owners[term_ids >= 0], term_ids[term_ids >= 0], tokens.n_texts
        )

    def weighted(self, term_freqs: SparseRows, n_tokens: np.ndarray) -> SparseRows:
        """Return the term components of L2-normalised TF-IDF vectors.

        Terms have weight (1 + ln tf) * idf. Every other token has weight 1 and contributes only to the norm.
        """
        weights = (1 + np.log(term_freqs.values)) * self.idf[term_freqs.columns]
        norms = np.sqrt(term_freqs.sums(weights**2 - term_freqs.values) + n_tokens)
        return SparseRows(
            term_freqs.counts, term_freqs.columns, weights / norms[term_freqs.owners]
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        tokens = tokenize_alphanumeric(texts)
        return self.weighted(self.frequencies(tokens), tokens.counts)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: indexed examples and the calibration weights that map their votes to log odds."""

    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    calibration: np.ndarray

    def votes(self, neighbours: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return each text's vote features: an intercept and log1p of the cosine-weighted toxic and clean totals."""
        is_toxic = np.append(self.labels, 0)[neighbours]
        totals = (similarities * is_toxic).sum(axis=1), (
            similarities * (1 - is_toxic)
        ).sum(axis=1)
        return np.column_stack([np.ones(len(similarities)), *np.log1p(totals)])

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and ``evidence``, its neighbours, nearest first.

        Texts with no selected terms, including null and empty texts, get empty evidence and the intercept-only score.
        Ties are broken deterministically by index order. No shuffle is required.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            model = broadcast_model.value
            neighbours, similarities = model.index.nearest(
                model.space.vectors(texts), model.n_neighbours
            )
            is_match = neighbours >= 0
            evidence = {
                "example_id": model.example_ids[neighbours[is_match]],
                "label": model.labels[neighbours[is_match]],
                "similarity": np.minimum(similarities[is_match], 1),
            }
            log_odds = (model.votes(neighbours, similarities) * model.calibration).sum(
                axis=1
            )
            return {
                "score": logistic(log_odds),
                "evidence": build_list_array(is_match.sum(axis=1), evidence),
            }

        return with_text_results(docs, text_column, score_batch, _RESULT_SCHEMA)


@clears_scratch
def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """The example with the lowest id for each label in each class of near duplicates."""
    clustered_df = near_duplicate_classes(examples, id_column="example_id")
    min_ids_df = clustered_df.groupBy("class_id", "label").agg(
        F.min("example_id").alias("example_id")
    )
    return examples.join(
        broadcast(min_ids_df.select("example_id")), "example_id", "left_semi"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        tokens = tokenize_alphanumeric(chunk["text"])
        codes, unique_hashes = pd.factorize(tokens.hashes)
        term_freqs = SparseRows.counted(tokens.owners, codes, tokens.n_texts)
        toxic_freqs = np.bincount(
            term_freqs.columns, chunk["label"].to_numpy()[term_freqs.owners]
        )
        yield {
            "term": unique_hashes.view(np.int64),
            "toxic": toxic_freqs,
            "clean": np.bincount(term_freqs.columns) - toxic_freqs,
        }


def _select_discriminative_terms(
    examples: DataFrame, config: TermSelectionConfig
) -> pa.Table:
    """Select terms by lift and G-test. ``is_firm`` flags those that still qualify with one fewer toxic example."""
    n_toxic, n_clean = map(
        lit, examples.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )
    clean_freq = col("clean")

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    def g_statistic(toxic_freq: Column) -> Column:
        cell_sum = sum_x_log_x(
            toxic_freq,
            clean_freq,
            n_toxic - toxic_freq,
            n_clean - clean_freq,
            n_toxic + n_clean,
        )
        return 2 * (
            cell_sum
            - sum_x_log_x(
                toxic_freq + clean_freq,
                n_toxic + n_clean - toxic_freq - clean_freq,
                n_toxic,
                n_clean,
            )
        )

    def is_discriminative(toxic_freq: Column) -> Column:
        meets_min_lift = toxic_freq * n_clean >= config.min_lift * clean_freq * n_toxic
        return meets_min_lift & (
            F.abs(g_statistic(toxic_freq)) >= config.min_significance
        )

    toxic_freq = col("toxic")
    return (
        map_batches(
            examples.select("text", "label"),
            _count_words,
            "term bigint, toxic double, clean double",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(is_discriminative(toxic_freq))
        .select(
            "term",
            g_statistic(toxic_freq).alias("significance"),
            is_discriminative(toxic_freq - 1).alias("is_firm"),
        )
        .toArrow()
        .sort_by([("significance", "descending"), ("term", "ascending")])
    )


def _build_term_space(terms: pd.Index, texts_df: DataFrame) -> TermSpace:
    """Build the term space with inverse document frequencies computed over all texts."""
    broadcast_space = texts_df.sparkSession.sparkContext.broadcast(
        TermSpace(terms, np.ones(len(terms)))
    )

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra element after the last term holds the total document count.
        totals = np.zeros(len(broadcast_space.value.terms) + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            np.add.at(
                totals,
                broadcast_space.value.frequencies(
                    tokenize_alphanumeric(chunk["text"])
                ).columns,
                1,
            )
            totals[-1] += len(chunk)
        yield {"place": np.flatnonzero(totals), "n": totals[totals > 0]}

    doc_freqs = (
        map_batches(texts_df, count_doc_freqs, "place bigint, n bigint")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    totals = np.bincount(
        doc_freqs[0].to_numpy(), doc_freqs[1].to_numpy(), len(terms) + 1
    )
    return TermSpace(terms, 1 + np.log((1 + totals[-1]) / (1 + totals[:-1])))


def _index_examples(
    examples: DataFrame, space: TermSpace, n_neighbours: int
) -> ToxicityModel:
    """Build an uncalibrated model. Collects one posting per term per example to the driver."""

    def vectorize_batch(texts: pa.Array) -> Columns:
        tfidf = space.vectors(texts)
        return {
            "terms": build_list_array(tfidf.counts, tfidf.columns),
            "weights": build_list_array(tfidf.counts, tfidf.values),
        }

    vectors_df = with_text_results(
        examples, "text", vectorize_batch, "terms array<bigint>, weights array<double>"
    )
    table = (
        vectors_df.where("size(terms) > 0")
        .select("example_id", "label", "terms", "weights")
        .toArrow()
    )
    vectors = SparseRows(
        *flat(table["terms"].combine_chunks()),
        flat(table["weights"].combine_chunks())[1],
    )
    ids = table["example_id"].to_numpy()
    labels = table["label"].to_numpy()

    # Sort so that examples with the same highest-weighted term share index blocks.
    top_term_positions = np.lexsort((-vectors.values, vectors.owners))[
        counts_to_offsets(vectors.counts)[:-1]
    ]
    order = np.lexsort(
        (ids, -vectors.values[top_term_positions], vectors.columns[top_term_positions])
    )
    index = BlockMaxIndex.of(vectors.take(order), len(space.terms))
    return ToxicityModel(
        space, index, ids[order], labels[order], n_neighbours, np.zeros(3)
    )


def _compute_leave_one_out_votes(
    examples: DataFrame, model: ToxicityModel, is_stable_term: np.ndarray
) -> pa.Table:
    """Compute each example's votes, excluding self-matches and terms that would not be selected without it.

    Votes are rounded to two decimals and aggregated, which bounds the result size regardless of the example count.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = broadcast_model.value
        for chunk in iter_text_chunks(batches):
            labels = chunk["label"].to_numpy()
            tokens = tokenize_alphanumeric(chunk["text"])
            term_freqs = model.space.frequencies(tokens)
            keep_mask = is_stable_term[term_freqs.columns] | (
                labels[term_freqs.owners] == 0
            )
            term_freqs = SparseRows(
                term_freqs.sums(keep_mask).astype(np.int64),
                term_freqs.columns[keep_mask],
                term_freqs.values[keep_mask],
            )
            neighbours, similarities = model.index.nearest(
                model.space.weighted(term_freqs, tokens.counts), model.n_neighbours + 1
            )
            is_not_self = (
                np.append(model.example_ids, 0)[neighbours]
                != chunk["example_id"].to_numpy()[:, None]
            )
            votes = model.votes(
                neighbours,
                similarities
                * (is_not_self & (is_not_self.cumsum(axis=1) <= model.n_neighbours)),
            )
            yield {
                "label": labels,
                "toxic": votes[:, 1].round(2),
                "clean": votes[:, 2].round(2),
            }

    votes_df = map_batches(
        examples, compute_votes, "label int, toxic double, clean double"
    )
    return (
        votes_df.groupBy(*votes_df.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in votes_df.columns])
    )


def _fit_platt_scaling(votes: pa.Table, l2_penalty: float = 1e-3) -> np.ndarray:
    """Fit logistic regression weights to the votes using Newton's method and smoothed targets (Platt 1999)."""
    labels, toxic_votes, clean_votes, counts = (
        column.to_numpy() for column in votes.columns
    )
    features = np.column_stack([np.ones(len(labels)), toxic_votes, clean_votes])
    targets = np.where(
        labels == 1, 1 - 1 / (counts @ labels + 2), 1 / (counts @ (1 - labels) + 2)
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(3)
    for _ in range(100):
        probs = logistic(features @ weights)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probs - targets)) + l2_penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_toxicity(
    examples: DataFrame,
    corpus: DataFrame,
    *,
    n_neighbours: int = 15,
    terms: TermSelectionConfig = TermSelectionConfig(),
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a calibrated model on the output of ``sample_labelled_examples``, with IDF computed over the full corpus.

    Near duplicates with the same label are deduplicated, since a heavily copied text would otherwise make its
    ordinary words look discriminative. If no terms are selected, such as when all examples have the same label,
    every text's score is the smoothed proportion of toxic examples, or 0.5 if there are no examples.
    """
    examples = _deduplicate_examples(examples)
    selected_terms = _select_discriminative_terms(examples, terms)
    texts_df = corpus.select(make_valid_utf8(text_or_empty(text_column)).alias("text"))
    model = _index_examples(
        examples,
        _build_term_space(pd.Index(selected_terms["term"].to_numpy()), texts_df),
        n_neighbours,
    )
    return replace(
        model,
        calibration=_fit_platt_scaling(
            _compute_leave_one_out_votes(
                examples, model, selected_terms["is_firm"].to_numpy()
            )
        ),
    )
