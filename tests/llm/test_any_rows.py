"""Invariants that every document operator must satisfy for any input."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, create_map, lit

from tallyloom.llm.decontamination import mark_contamination
from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.html_extraction import extract_main_text
from tallyloom.llm.katz import train_katz
from tallyloom.llm.mixing import assign_cyclic_weights, mix_sources
from tallyloom.llm.near_duplicates import near_duplicate_classes
from tallyloom.llm.quality_classifier import fit_quality
from tallyloom.llm.quality_rules import apply_policy, evaluate_rules
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs


def _make_labelled_examples(docs):
    return sample_labelled_examples(
        docs, docs.selectExpr("doc_id", "pmod(doc_id, 3) AS label"), "label"
    )


def _extract_as_html(docs):
    extracted = extract_main_text(docs.withColumn("html", col("text")))
    return extracted.withColumnRenamed("text", "article").withColumnRenamed(
        "html", "text"
    )


OPERATORS = {
    "language model": lambda docs: train_katz(docs).score(docs),
    "near duplicates": near_duplicate_classes,
    "mixing": lambda docs: mix_sources(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), total_epochs=1.5
    ),
    "toxicity": lambda docs: fit_toxicity(_make_labelled_examples(docs), docs).score(
        docs
    ),
    "quality": lambda docs: fit_quality(_make_labelled_examples(docs), epochs=1).score(
        docs
    ),
    "decontamination": lambda docs: mark_contamination(
        docs, docs.filter("length(text) < 999"), item_id_column="doc_id"
    ),
    "extraction": _extract_as_html,
    "rules": lambda docs: apply_policy(evaluate_rules(docs)),
    "sharding": lambda docs: assign_shards(docs, 4),
}

# Names that collide with output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """score SIZE kept shard slot class_id matches contaminated n_words n_tokens target copies evidence
row root doc draw n label _key _result _results _slice _found _mix a.b x`y""".split()


def _row_multiset(df, columns) -> Counter:
    return Counter(repr([row[name] for name in columns]) for row in df.collect())


def _assert_preserves_rows_and_ignores_partitioning_and_extra_columns(
    spark, operator
) -> None:
    docs = make_docs(spark, EDGE_CASE_ROWS).coalesce(1)
    baseline_df = operator(docs)
    output_columns = [name for name in baseline_df.columns if name not in docs.columns]
    rows = baseline_df.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert all(
        row[name] is not None and row[name] == row[name]
        for row in rows
        for name in set(output_columns) - {"class_id"}
    )

    extra_columns = (
        create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS
    )
    actual_df = operator(
        make_docs(spark, EDGE_CASE_ROWS[::-1])
        .repartition(3)
        .select("*", *extra_columns)
    )
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in output_columns
    ]
    expected = Counter(
        repr([*row, *({name: 1} for name in passthrough_columns)]) for row in rows
    )
    assert sorted(actual_df.columns) == sorted(
        [*baseline_df.columns, *passthrough_columns]
    )
    assert (
        _row_multiset(actual_df, [*baseline_df.columns, *passthrough_columns])
        == expected
    )


def _assert_handles_empty_input(spark, operator) -> None:
    result = operator(make_docs(spark, []))
    assert result.collect() == [] and len(result.columns) > 3


PROPERTY_CHECKS = [
    _assert_preserves_rows_and_ignores_partitioning_and_extra_columns,
    _assert_handles_empty_input,
]


@pytest.fixture(scope="module")
def trials(request, spark):
    """Run the selected checks in a thread pool, since each spends most of its time waiting for Spark."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["promise"]): pool.submit(
                case["promise"], spark, OPERATORS[case["name"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("promise", PROPERTY_CHECKS)
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_invariants(trials, name, promise):
    trials[name, promise].result()
