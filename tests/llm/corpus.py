"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime import create_small_dataframe
from tallyloom.statements import build_statement

_SYLLABLES = "ba co di fé gu ha jo ki lu mä no pe ri so tu ve".split()
LEXICON = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in _SYLLABLES
]


def random_words(seed: int, n_words: int, vocab_size: int = len(LEXICON)) -> list[str]:
    return random.Random(seed).choices(LEXICON[:vocab_size], k=n_words)


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[start:] for start in range(size))))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé 😀 \x00 İß 漢字",
    "x" * 70_000,
    "again " * 3_000,
]

# (doc_id, text, source) rows covering nulls in every column, a long text, duplicate IDs and duplicate rows.
EDGE_CASE_ROWS = [
    *((doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (-(2**63), random_text(1, 90_000), "books"),
    (2**63 - 1, random_text(2, 40), ""),
    (None, random_text(3, 40), None),
    (None, random_text(4, 40), "web"),
    (None, None, None),
    (50, random_text(5, 40), "books"),
    (50, random_text(6, 40), None),
    *[(60, random_text(7, 40), "web")] * 3,
]


def make_docs(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )


def make_docs_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(3)


def make_labels(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_small_dataframe(spark, labels, "doc_id bigint, label int")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def run_sql(folder: str, table: str, statement_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(folder) / f"{table}.parquet"))
        return connection.sql(build_statement(statement_name)).to_arrow_table()
