"""Convert chat logs into training text.

A service that logs the full conversation after every turn produces a series of snapshots, each a prefix of the next.
Training on all of them would repeat the early turns many times, so only maximal conversations are rendered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyloom.llm.rows import text_or_empty
from tallyloom.operators.ordering import number_rows, running_totals
from tallyloom.runtime import materialise_to_parquet
from tallyloom.sources.files import clears_scratch

_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, the role, a newline, the text, ``closing`` and a final newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape each marker in the text with a space after its first character to prevent turn injection."""
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
            if marker
        )
        pattern = "|".join(marker_patterns)
        return regexp_replace(text, pattern, "$0 ") if pattern else text


def _hash_turn(role: Column, text: Column) -> Column:
    return unhex(md5(concat(md5(role), text))).alias("digest")


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = text_or_empty("text")
    return turns_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        _hash_turn(role, text),
    )


@clears_scratch
def _deduplicate_and_number_turns(logged: DataFrame) -> DataFrame:
    """Deduplicate turns, dropping their text, and add each turn's one-based position as ``place``."""
    distinct_df = logged.select("conv_id", "turn", "digest").distinct()
    return number_rows(distinct_df, ["conv_id"], ["turn", "digest"], "place")


@clears_scratch
def _drop_prefix_conversations(placed: DataFrame) -> DataFrame:
    # A prefix hash is the sum of its (position, turn) hashes, so it can be computed as a running total.
    turn_hashes = {
        half: xxhash64(lit(half), "place", "digest").cast("decimal(28, 0)")
        for half in _HASH_HALVES
    }
    totals_df = running_totals(
        placed, ["conv_id"], ["place"], {**turn_hashes, "turns": lit(1)}
    )
    prefixes_df = totals_df.select(
        "conv_id",
        "place",
        (col("place") == col("turns_total")).alias("is_whole"),
        *(
            (col(f"{half}_before") + turn_hash).alias(half)
            for half, turn_hash in turn_hashes.items()
        ),
    )
    prefix_key = ["place", *_HASH_HALVES]
    conversations_df = (
        prefixes_df.filter("is_whole")
        .groupBy(*prefix_key)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n"))
    )
    proper_prefixes_df = (
        prefixes_df.filter("NOT is_whole").select(*prefix_key).distinct()
    )
    return conversations_df.join(
        proper_prefixes_df, prefix_key, "left_anti"
    ).selectExpr("conv_id", "place AS n_turns", "n AS n_copies")


def find_maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text`` columns; any others are ignored. Identical
    conversations are deduplicated to the lowest ID, and turns with a null ID form one conversation. Only the relative
    order of turn numbers matters. Duplicate rows count once. Distinct turns sharing a number are all kept, ordered by
    hash, and null turn numbers sort first. A null role is treated as "unknown" and null text as an empty string.
    """
    return _drop_prefix_conversations(
        _deduplicate_and_number_turns(_normalize_turns(turns_df))
    )


def _sort_turns(turns: Column) -> Column:
    """Sort collected turns in the same order as :func:`_deduplicate_and_number_turns`.

    Digests are incompressible, so they are recomputed rather than shuffled.
    """

    def with_sort_key(turn: Column) -> Column:
        message_fields = [turn[name].alias(name) for name in ("role", "text")]
        return struct(
            turn["turn"], _hash_turn(turn["role"], turn["text"]), *message_fields
        )

    return sort_array(transform(turns, with_sort_key))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(template.opening), template.defused(turn["role"]), lit("\n")
            ).alias("head"),
            concat(template.defused(turn["text"]), lit(template.closing)).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    return transform(turns, render_turn)


def _compute_training_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_state = expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return aggregate(rendered_turns, initial_state, accumulate_spans)["spans"]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the result of :func:`find_maximal_conversations`, adding ``part``, ``text`` and ``trained_spans``.

    Spans are ``[start, end)`` code point ranges covering the trained role's messages, including the closing marker.
    Conversations longer than ``turns_per_part`` turns are split across rows with a zero-based ``part`` index, so no
    task has to hold an unbounded conversation. Concatenating the parts in order gives the full text.
    """
    logged = _normalize_turns(turns_df)
    placed = _deduplicate_and_number_turns(logged)

    def get_part_index(position_column: str) -> Column:
        return expr(f"int(({position_column} - 1) DIV {turns_per_part})")

    # Struct join keys are null-safe. Few turns fall beyond the first part, so materialising them gives Spark the
    # size statistics it needs to broadcast them and avoid shuffling the text for this join.
    turn_key = struct("conv_id", "turn", "digest")
    part_key = struct("conv_id", "part")
    later_parts_df = materialise_to_parquet(
        placed.select(
            turn_key.alias("key"), get_part_index("place").alias("part")
        ).filter("part > 0")
    )
    parts_df = (
        logged.withColumn("key", turn_key)
        .join(later_parts_df, "key", "left")
        .fillna({"part": 0})
        .groupBy(part_key.alias("key"))
        .agg(collect_set(struct("turn", "role", "text")).alias("turns"))
    )
    maximal_df = _drop_prefix_conversations(placed).withColumn(
        "part", explode(sequence(lit(0), get_part_index("n_turns")))
    )
    maximal_parts_df = parts_df.join(maximal_df.withColumn("key", part_key), "key")
    rendered_df = maximal_parts_df.withColumn(
        "turns", _render_turns(_sort_turns(col("turns")), template)
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit("\n"))
    )
    return rendered_df.select(
        *maximal_df.columns,
        array_join(turn_texts, "").alias("text"),
        _compute_training_spans(col("turns")).alias("trained_spans"),
    )
