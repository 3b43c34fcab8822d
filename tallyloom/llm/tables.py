"""Schemas and readers for the tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import raw
from tallyloom.sources.files import Folder
from tallyloom.sources.schemas import Source

DOCUMENTS = Source(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    optional=frozenset({"lang", "n_chars"}),
)
LABELS = Source("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Source("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Source("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = Source(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

_SMALL_TABLE_BYTES = 128 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return raw.read(spark, folder, DOCUMENTS)


def read_repartitioned(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a table for expensive per-row processing.

    Small tables with few files are repartitioned, since they would otherwise run as a single task.
    """
    df = raw.read(spark, folder, source)
    n_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    is_small = (
        len(files) < n_cores
        and sum(Folder(spark, file).n_bytes() for file in files) <= _SMALL_TABLE_BYTES
    )
    return df.repartition(n_cores) if is_small else df
