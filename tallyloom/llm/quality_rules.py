"""Text quality rules, with failures recorded as a bitmask.

Text metrics are computed once, and each failed rule sets one bit. The results are small enough to persist, so
applying another policy or running a rule ablation needs only bitwise operations, with no rescan of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    col,
    explode_outer,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyloom.llm.rows import WORD_PATTERN, text_or_empty, with_struct_fields

REPEAT_WINDOW = 8
SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Stored results depend on ``bit``, so never reuse it for another rule."""

    bit: int
    name: str
    fails_if: str


TOO_SHORT = Rule(0, "too_short", "n_words < 20")
REPEATED_PASSAGES = Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words")
MANY_SYMBOLS = Rule(2, "many_symbols", "100 * n_symbols > 20 * n_words")
EXCESSIVE_UPPERCASE = Rule(3, "shouting", "100 * n_capitals > 40 * n_letters")
FEW_LETTERS = Rule(4, "few_letters", "100 * n_letters < 50 * word_chars")
REPEATED_LINES = Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
ODD_WORD_LENGTH = Rule(
    6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
SHORT_LINES = Rule(7, "short_lines", "n_words < 3 * n_lines")

RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    MANY_SYMBOLS,
    EXCESSIVE_UPPERCASE,
    FEW_LETTERS,
    REPEATED_LINES,
    ODD_WORD_LENGTH,
    SHORT_LINES,
)


def _rule_bitmask(*rules: Rule) -> int:
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Rejects a text that fails any ``fatal`` rule or more than ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: Sequence[Rule]
    minor: Sequence[Rule] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        n_minor = bit_count(bits.bitwiseAND(_rule_bitmask(*self.minor)))
        return (bits.bitwiseAND(_rule_bitmask(*self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=(TOO_SHORT, REPEATED_PASSAGES))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, MANY_SYMBOLS, EXCESSIVE_UPPERCASE, FEW_LETTERS),
    minor=(REPEATED_LINES, ODD_WORD_LENGTH, SHORT_LINES),
    tolerated=1,
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), body)[0]


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                get(sorted_windows, i - 1)["text"], get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def sum_coverage(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    indexed_windows = transform(
        windows, lambda text, start: struct(text.alias("text"), start.alias("start"))
    )
    return _let(_let(sort_array(indexed_windows), find_duplicate_starts), sum_coverage)


def _count_repeated_words(words: Column) -> Column:
    def count_if_duplicated(windows: Column) -> Column:
        return when(
            size(array_distinct(windows)) < size(windows), _count_covered_words(windows)
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return when(
        size(words) > REPEAT_WINDOW, _let(windows, count_if_duplicated)
    ).otherwise(0)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": F.length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_column: str = "text"
) -> DataFrame:
    """Add text metrics and ``failure_bits`` without a shuffle. All metrics are 0 for a null text.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total code points;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any repeated 8-gram, including its first occurrence;
    - ``n_symbols``, ``n_letters`` and ``n_capitals``: character counts by class.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own from 0 to 62")
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    with_metrics = with_struct_fields(
        docs, explode_outer(array(_compute_text_metrics(text_or_empty(text_column))))
    )
    failure_exprs = (
        f"IF({rule.fails_if}, {_rule_bitmask(rule)}L, 0L)" for rule in rules
    )
    return with_metrics.withColumn(
        "failure_bits", expr(" | ".join(["0L", *failure_exprs]))
    )


def apply_policy(results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return results.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def _count_by_failure_bits(results: DataFrame) -> DataFrame:
    return results.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def compute_rule_ablations(
    results: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each rule, count the texts that fail it and the additional texts and words the policy would keep without it.

    ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all or any of the failing texts,
    respectively. Both are null if no text fails the rule.
    """
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"),
            lit(_rule_bitmask(rule)).cast("long").alias("mask"),
        )
        for rule in rules
    )
    bits = col("failure_bits")
    other_bits = expr("failure_bits & ~mask")
    fails_rule = bits != other_bits
    is_recovered = policy.keeps(other_bits) & ~policy.keeps(bits)
    return (
        _count_by_failure_bits(results)
        .select("*", inline(array(*rule_structs)))
        .groupBy("rule", "mask")
        .agg(
            F.sum(fails_rule.cast("int") * col("n_docs")).alias("n_failed"),
            F.sum(is_recovered.cast("int") * col("n_docs")).alias("n_rescued"),
            F.sum(is_recovered.cast("int") * col("n_words")).alias("words_rescued"),
            bit_and(when(fails_rule, other_bits)).alias("always_with"),
            bit_or(when(fails_rule, other_bits)).alias("ever_with"),
        )
    )


def compare_policies(results: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count texts and words for each combination of ``kept_before`` and ``kept_after``."""
    bits = col("failure_bits")
    return (
        _count_by_failure_bits(results)
        .groupBy(
            before.keeps(bits).alias("kept_before"),
            after.keeps(bits).alias("kept_after"),
        )
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )
