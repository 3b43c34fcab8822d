from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyloom.llm.arrays import mix64, counts_to_offsets
from tallyloom.llm.bag_minhash import compute_signatures
from tallyloom.llm.components import EDGE_SCHEMA, find_connected_components
from tallyloom.llm.jobs import document_classes
from tallyloom.llm.linking import link_within_groups
from tallyloom.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from tallyloom.llm.words import TokenizedTexts
from tallyloom.runtime import create_small_dataframe
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs,
    make_docs_from_texts,
    random_words,
    ngrams,
    random_text,
    words_of,
)
from tests.support import collect_sorted_rows


def _connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def _brute_force_duplicate_classes(texts: list[str | None]) -> list[int]:
    bags = [
        Counter(ngrams(words, 5) or [tuple(words)])
        for words in (words_of((t or "").lower()) for t in texts)
    ]
    inverted_index = defaultdict(list)
    for doc_index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_index)
    candidate_pairs = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    similar_pairs = (
        (a, b)
        for a, b in candidate_pairs
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    )
    return _connected_components(len(texts), similar_pairs)


def _minhash_signatures(bags: list[list[int]], size: int) -> np.ndarray:
    elements = np.concatenate(
        [
            np.repeat(np.arange(len(weights), dtype=np.uint64), weights)
            for weights in bags
        ]
    )
    return compute_signatures(
        TokenizedTexts(mix64(elements), counts_to_offsets(list(map(sum, bags)))), size
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [2]),
        ([5], [7]),
        ([700, 3], [1000, 0]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        ([9, 0], [0, 9]),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard_similarity(first, second):
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    agreement = np.equal(*_minhash_signatures([first, second], 8192)).mean()
    assert (
        abs(agreement - similarity)
        <= 3.5 * (similarity * (1 - similarity) / 8192) ** 0.5
    )


def test_signature_is_independent_of_batch_and_search_margin(monkeypatch):
    bags = [[3, 1, 40], [1] * 500, [0], [2]]
    batch_signatures = _minhash_signatures(bags, 160)
    monkeypatch.setattr("tallyloom.llm.bag_minhash._MARGIN", -4.5)
    assert (
        batch_signatures == np.vstack([_minhash_signatures([bag], 160) for bag in bags])
    ).all()


def test_finds_connected_components_across_partitions(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(200, 300)),
        (5, 5),
        (398, 398),
    ]
    edges += [(rng.randrange(300, 398), rng.randrange(300, 398)) for _ in range(50)]
    expected = [
        (row, root)
        for row, root in enumerate(_connected_components(400, edges))
        if row != root
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(
                create_small_dataframe(session, edges, EDGE_SCHEMA)
            )
        )
        == expected
    )


def test_splits_skewed_group_across_tasks_without_losing_links(spark):
    values = [0] * 150 + [3 * (i // 2) + i % 2 + 1 for i in range(100)]
    random.Random(0).shuffle(values)

    def make_within_one_predicate(members, cells):
        assert np.bincount(cells).max() <= 50
        member_values = members["value"].to_numpy()
        return lambda left, right: abs(member_values[left] - member_values[right]) <= 1

    details = create_small_dataframe(
        spark, enumerate(values), "row bigint, value bigint"
    )
    members = details.selectExpr("7 AS family", "row", "1 AS size")
    actual_df = link_within_groups(
        members, details, make_within_one_predicate, lambda df: df, tile_size=12
    )
    edges = (
        (a, b)
        for a, b in combinations(range(250), 2)
        if abs(values[a] - values[b]) <= 1
    )
    assert collect_sorted_rows(actual_df) == [
        (row, root)
        for row, root in enumerate(_connected_components(250, edges))
        if row != root
    ]


@pytest.mark.parametrize(
    ("session", "tile_size"), [("spark", 4096), ("large_spark", 10)]
)
def test_duplicate_classes_match_brute_force(request, session, tile_size):
    rng, texts = random.Random(1), []
    for seed, n_copies in enumerate([70, 12, 5, 2, 2, 2]):
        variants = [random_words(seed, 100)]
        for _ in range(n_copies):
            variants.append(rng.choice(variants).copy())
            for position in rng.sample(range(100), rng.randrange(4)):
                variants[-1][position] = f"edit{len(variants)}"
        texts += map(" ".join, variants)
    passage = random_text(50, 60)
    at_threshold = random_words(51, 54)
    texts += [f"{passage} {random_text(100 + i, 30)}" for i in range(90)]
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:44]),
        " ".join(at_threshold[:35]),
    ]
    texts += [
        "la " * 104,
        "la " * 90,
        "la " * 30,
        None,
        "",
        " ",
        "Short one",
        "short\tONE",
        "short two",
    ]
    rng.shuffle(texts)

    rows = collect_sorted_by_id(
        near_duplicate_classes(
            make_docs_from_texts(request.getfixturevalue(session), texts),
            tile_size=tile_size,
        )
    )
    class_ids = _brute_force_duplicate_classes(texts)
    expected = [
        (class_id, class_ids.count(class_id), class_id == doc_id)
        for doc_id, class_id in enumerate(class_ids)
    ]
    assert [(row.class_id, row.class_size, row.kept) for row in rows] == expected


def test_candidate_filter_drops_texts_sharing_only_a_passage_with_other_classes(spark):
    passage = random_text(0, 60)
    texts = [
        f"{passage} {random_text(seed, n_words)}"
        for seed, n_words in [(1, 30), (1, 31), (2, 15), (3, 14), (4, 0)]
    ]
    members = create_small_dataframe(spark, enumerate([0, 0, 2, 3, 4]), EDGE_SCHEMA)
    assert collect_sorted_rows(
        SimilarityConfig().sieve(
            make_docs_from_texts(spark, texts).toDF("row", "text"), members
        )
    ) == [(3, 3), (4, 4)]


def test_keeps_one_row_per_class_with_null_ids_and_duplicate_rows(spark):
    docs = make_docs(
        spark,
        [
            (None, "a", ""),
            (7, "a", ""),
            (7, "a", ""),
            (7, "b", ""),
            (None, "c", ""),
            (None, "c", ""),
        ],
    )
    deduplicated_df = (
        near_duplicate_classes(docs)
        .where("kept")
        .select("text", "doc_id", "class_size")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        ("a", 7, 3),
        ("b", 7, 1),
        ("c", None, 2),
    ]


def test_job_matches_brute_force(spark, small):
    docs = pd.read_parquet(f"{small}/documents.parquet").sort_values("doc_id")
    expected = docs.doc_id.iloc[_brute_force_duplicate_classes(docs.text.tolist())]
    assert [
        row.class_id for row in collect_sorted_by_id(document_classes(spark, small))
    ] == expected.tolist()
