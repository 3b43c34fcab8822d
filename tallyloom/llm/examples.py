"""Sample labelled training examples for text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, make_valid_utf8, xxhash64

from tallyloom.llm.rows import quoted_column, text_or_empty
from tallyloom.runtime import materialise_to_parquet


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    max_examples: int = 50_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a materialised table of ``example_id``, ``text`` and ``label`` for up to ``max_examples`` documents.

    Ids are cast to long and sampled by a seeded hash if they exceed the limit. Null ids and labels other than 0 and 1
    are dropped. Duplicate ids resolve to the highest label and the first text in code point order. The result is
    deduplicated on text and label. The documents are scanned but not shuffled.
    """
    example_id = quoted_column(id_column).cast("long").alias("example_id")
    sampled = (
        labels.select(
            example_id, quoted_column(label_column).try_cast("double").alias("label")
        )
        .filter("example_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("example_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64(lit(seed), "example_id"))
        .limit(max_examples)
    )
    texts = docs.select(example_id, text_or_empty(text_column).alias("text")).join(
        broadcast(sampled), "example_id"
    )
    deduped_by_id = texts.groupBy("example_id", "label").agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
    return materialise_to_parquet(
        deduped_by_id.groupBy("text", "label").agg(
            F.min("example_id").alias("example_id")
        )
    )
