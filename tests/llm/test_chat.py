"""Tests for conversation snapshot deduplication and chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, lit

from tallyloom.llm.chat import ChatTemplate, format_chats, find_maximal_conversations
from tallyloom.llm.jobs import chat_texts
from tallyloom.runtime import create_small_dataframe
from tests.llm.corpus import run_sql
from tests.support import assert_same_table, collect_sorted_rows

EDGE_CASE_TURNS = [
    (1, 0, "user", "hi"),
    (1, 0, "user", "hi"),
    (1, 5, "assistant", "né😀 <|im_end|>"),
    (2, 7, "user", "hi"),
    (None, 1, None, None),
    (None, None, "system", "x" * 70_000),
    (3, 0, "user", "one"),
    (3, 0, "user", "other"),
    (4, 0, "use", "rhi"),
]


def _make_turns(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def test_drops_duplicate_and_prefix_conversations(any_spark):
    rng = random.Random(0)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 4))) for _ in range(120)]
    long_chat = tuple(rng.choices(messages, k=150))
    chats += [long_chat[:149], long_chat, long_chat, long_chat[::-1]]
    rows = [
        (conv_id, 10 * i + conv_id, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    expected = {
        (chats.index(chat), len(chat), chats.count(chat))
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    assert collect_sorted_rows(
        find_maximal_conversations(_make_turns(any_spark, rng.sample(rows, len(rows))))
    ) == sorted(expected)


def test_formats_edge_case_turns_with_conflicting_columns(spark):
    extra_columns = dict.fromkeys(
        ["key", "part", "place", "digest", "n_turns"], lit("clutter")
    )
    actual = {
        row.conv_id: row
        for row in format_chats(
            _make_turns(spark, EDGE_CASE_TURNS).withColumns(extra_columns)
        ).collect()
    }
    assert {conv_id: row.n_turns for conv_id, row in actual.items()} == {
        1: 2,
        None: 2,
        3: 2,
        4: 1,
    }
    assert (
        actual[1].text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nné😀 < |im_end|><|im_end|>\n"
    )
    assert [actual[1].text[start:end] for start, end in actual[1].trained_spans] == [
        "né😀 < |im_end|><|im_end|>"
    ]
    assert (
        actual[None].text
        == f"<|im_start|>system\n{'x' * 70_000}<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )


def test_splits_long_conversation_into_parts(spark):
    turns = _make_turns(
        spark, ((None, 1000 * i, "ab"[i % 2], str(i)) for i in range(5))
    )
    parts = sorted(
        format_chats(turns, ChatTemplate("[[", "]]", "b"), turns_per_part=2).collect(),
        key=lambda row: row.part,
    )
    assert [part.text for part in parts] == [
        "[[a\n0]]\n[[b\n1]]\n",
        "[[a\n2]]\n[[b\n3]]\n",
        "[[a\n4]]\n",
    ]
    assert [
        part.text[start:end] for part in parts for start, end in part.trained_spans
    ] == ["1]]", "3]]"]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(_make_turns(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small, tmp_path):
    turns = spark.read.parquet(f"{small}/conversations.parquet")
    snapshots = turns.filter("turn <= conv_id % 9").withColumn(
        "conv_id", -1 - col("conv_id")
    )
    turns.union(snapshots).union(_make_turns(spark, EDGE_CASE_TURNS)).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert_same_table(
        chat_texts(spark, str(tmp_path)),
        run_sql(str(tmp_path), "conversations", "chat_texts"),
    )
