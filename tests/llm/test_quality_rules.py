from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
import pytest

from tallyloom.llm import quality_rules as rules
from tallyloom.llm.jobs import rule_verdicts
from tallyloom.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_from_texts,
    run_sql,
    ngrams,
    random_text,
    words_of,
)
from tests.support import assert_same_table, physical_plan, collect_sorted_rows


def _reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    word_ngrams = ngrams(words, 8)
    ngram_counts = Counter(word_ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "é😀 ", "a\n", "<#>\r\n", "\n", " \x0c"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    actual = collect_sorted_by_id(
        rules.evaluate_rules(make_docs_from_texts(spark, texts))
    )
    assert [tuple(row[2:7]) for row in actual] == list(
        map(_reference_quality_metrics, texts)
    )


def test_each_rule_sets_its_failure_bit_and_policy_determines_verdict(spark):
    clean_text = random_text(0, 60)
    cases = [
        (clean_text, [], True),
        (random_text(0, 19), [rules.TOO_SHORT], False),
        (f"{clean_text} {clean_text}", [rules.REPEATED_PASSAGES], False),
        (clean_text.replace(" ", "# "), [rules.MANY_SYMBOLS], False),
        (clean_text.upper(), [rules.EXCESSIVE_UPPERCASE], False),
        (" ".join(map(str, range(1000, 1060))), [rules.FEW_LETTERS], False),
        (clean_text + "\nread more" * 3, [rules.REPEATED_LINES], True),
        (clean_text.replace(" ", "lengthened "), [rules.ODD_WORD_LENGTH], True),
        (
            clean_text.replace(" ", "lengthened\n"),
            [rules.ODD_WORD_LENGTH, rules.SHORT_LINES],
            False,
        ),
    ]
    actual = collect_sorted_by_id(
        rules.apply_policy(
            rules.evaluate_rules(
                make_docs_from_texts(spark, (text for text, _, _ in cases))
            )
        )
    )
    expected = [
        (sum(1 << rule.bit for rule in failed_rules), kept)
        for _, failed_rules, kept in cases
    ]
    assert [(row.failure_bits, row.kept) for row in actual] == expected


def test_ablations_and_policy_comparison_need_only_rule_results(spark):
    bitmasks = [0, 0b1, 0b1, 0b101, 0b1100, 0b100000, 0b1100000]
    rule_results_df = create_small_dataframe(
        spark, ((bits, 10) for bits in bitmasks), "failure_bits bigint, n_words bigint"
    )
    ablations = {
        row.rule: tuple(row[2:])
        for row in rules.compute_rule_ablations(rule_results_df).collect()
    }
    assert ablations["too_short"] == (3, 2, 20, 0, 0b100)
    assert ablations["shouting"] == (1, 0, 0, 0b100, 0b100)
    assert ablations["repeated_lines"] == (2, 1, 10, 0, 0b1000000)
    assert ablations["short_lines"] == (0, 0, 0, None, None)
    comparison_df = rules.compare_policies(
        rule_results_df, rules.BASE_POLICY, rules.CURRENT_POLICY
    )
    assert collect_sorted_rows(comparison_df) == [
        (False, False, 3, 30),
        (True, False, 2, 20),
        (True, True, 2, 20),
    ]


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.evaluate_rules(
            make_docs_from_texts(spark, []),
            [rules.TOO_SHORT, rules.Rule(0, "other", "true")],
        )


def test_verdict_filter_computes_metrics_once_without_shuffle_or_python_udfs(
    spark, tiny
):
    rule_results_df = rules.evaluate_rules(
        spark.read.parquet(f"{tiny}/documents.parquet")
    )
    plan = physical_plan(rules.apply_policy(rule_results_df).where("kept"))
    assert plan.count("split(") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_rule_verdicts_match_reference_sql_and_labels(spark, small):
    verdicts = rule_verdicts(spark, small).toArrow()
    assert_same_table(verdicts, run_sql(small, "documents", "rule_verdicts"))
    labelled_pdf = (
        verdicts.to_pandas()
        .merge(pd.read_parquet(f"{small}/labels.parquet"))
        .query("not base_failed")
    )
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() > 0.98
