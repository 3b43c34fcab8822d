from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.jobs import source_mix
from tallyloom.llm.mixing import (
    assign_cyclic_weights,
    allocate_targets,
    mix_sources,
    repeat_rows,
)
from tallyloom.runtime import create_small_dataframe
from tests.llm.corpus import make_docs, random_text
from tests.support import collect_sorted_rows, to_pandas


def _reference_water_filling(
    sizes: list[int], weights: list[float], total_epochs: float, max_epochs: float
) -> list[float]:
    """Allocate the budget by weight, repeatedly clamping one source over its cap and redistributing the rest."""
    targets, budget = {
        i: 0 for i, weight in enumerate(weights) if not weight
    }, total_epochs * sum(sizes)
    while unallocated := [i for i in range(len(sizes)) if i not in targets]:
        shares = {
            i: budget * weights[i] / sum(weights[j] for j in unallocated)
            for i in unallocated
        }
        over_cap = [i for i in unallocated if shares[i] > max_epochs * sizes[i]]
        targets |= (
            {over_cap[0]: max_epochs * sizes[over_cap[0]]} if over_cap else shares
        )
        budget = total_epochs * sum(sizes) - sum(targets.values())
    return [targets[i] for i in range(len(sizes))]


@pytest.mark.parametrize("total_epochs", [0.01, 1.5, 3])
def test_redistributes_excess_until_no_source_exceeds_cap(spark, total_epochs):
    sizes = [10, 300, 420, 1000, 0, 50, 1000]
    weights = [5.0, 3.0, 2.0, 1.0, 4.0, 0.0, 1.0]
    sources = create_small_dataframe(
        spark,
        zip(range(7), sizes, weights),
        "place int, source_size bigint, weight double",
    )
    targets = [
        row[-1]
        for row in collect_sorted_rows(allocate_targets(sources, total_epochs, 2))
    ]
    assert targets == pytest.approx(
        _reference_water_filling(sizes, weights, total_epochs, 2)
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_docs(
        spark, ((0, "", source) for source in [None, "b", "", "B", "😀", "ｚ", "b"])
    )
    assert dict(assign_cyclic_weights(docs, [5, 2, 1, 7]).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "ｚ": 7,
        "😀": 5,
        None: 2,
    }


def test_sampled_sizes_are_within_half_a_document_of_targets(any_spark):
    sources = ["hot"] * 200 + [None] * 60 + ["rare"] * 5 + ["unweighted"] * 35
    docs = make_docs(
        any_spark,
        (
            (doc_id, random_text(doc_id, doc_id % 17), source)
            for doc_id, source in enumerate(sources)
        ),
    )
    weights = create_small_dataframe(
        any_spark,
        [("hot", 2), (None, 1), ("rare", 9), ("absent", 9)],
        "source string, weight int",
    )
    mixed = mix_sources(docs, weights, total_epochs=0.9, max_epochs=3)
    rows = to_pandas(mixed).fillna({"source": "null"})
    targets = rows.groupby("source").target.first()
    assert (rows["size"] == rows.doc_id % 17).all() and targets.sum() == pytest.approx(
        0.9 * rows["size"].sum()
    )
    assert (
        targets["hot"] == pytest.approx(2 * targets["null"])
        and targets["unweighted"] == 0
    )
    assert ((rows.groupby("source").taken.sum() - targets).abs() <= 8).all()
    copies = rows.groupby("source").copies.agg(set).to_dict()
    assert copies == {"hot": {0, 1}, "null": {1, 2}, "rare": {3}, "unweighted": {0}}
    expected = [
        (row.doc_id, epoch) for row in rows.itertuples() for epoch in range(row.copies)
    ]
    assert collect_sorted_rows(repeat_rows(mixed).select("doc_id", "epoch")) == sorted(
        expected
    )


def test_different_seeds_sample_different_documents(spark):
    docs = make_docs(spark, ((doc_id, None, "web") for doc_id in range(40)))
    weights = assign_cyclic_weights(docs, [1])
    first, second = (
        collect_sorted_rows(
            repeat_rows(
                mix_sources(docs, weights, total_epochs=0.5, size=lit(1), seed=seed)
            )
        )
        for seed in (0, 1)
    )
    assert len(first) == len(second) == 20 and first != second


def test_job_meets_reference_targets_within_epoch_cap(spark, small):
    rows = to_pandas(source_mix(spark, small))
    by_source = rows.groupby("source")
    sizes = by_source["size"].sum().tolist()
    assert by_source.target.first().tolist() == pytest.approx(
        _reference_water_filling(sizes, [5, 2, 1] * 7, 1.5, 2)
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (rows.taken <= 2 * rows["size"]).all()
