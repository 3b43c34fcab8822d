"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the corpus directory. It returns only the columns of
``read_documents``; the final stage also adds ``shard`` and ``slot``. Nulls, empty text and duplicate rows are handled
as documented by each operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.llm.decontamination import mark_contamination
from tallyloom.llm.jobs import (
    N_SHARDS,
    TOXIC_FROM,
    build_standard_mix,
    train_toxicity_model,
)
from tallyloom.llm.mixing import repeat_rows
from tallyloom.llm.near_duplicates import near_duplicate_classes
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.tables import BENCHMARK, DOCUMENTS, read_documents
from tallyloom.runtime import run_folders_under, materialise_to_parquet
from tallyloom.sources import raw
from tallyloom.sources.files import ScratchFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled examples in ``sf_dir``."""
    return (
        train_toxicity_model(spark, sf_dir)
        .score(docs)
        .filter(col("score") < TOXIC_FROM)
        .select(*DOCUMENTS.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document, that with the lowest id, from each class of near duplicates."""
    return (
        near_duplicate_classes(docs.select(*DOCUMENTS.columns))
        .filter("kept")
        .select(*DOCUMENTS.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    flagged_df = mark_contamination(
        docs.select(*DOCUMENTS.columns), raw.read(spark, sf_dir, BENCHMARK)
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENTS.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each source's target proportion. Upsampled documents appear once per copy."""
    return repeat_rows(build_standard_mix(docs.select(*DOCUMENTS.columns))).select(
        *DOCUMENTS.columns
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, preserving the source mixture within every shard."""
    return assign_shards(docs.select(*DOCUMENTS.columns), N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising intermediate results to Parquet.

    A stage's output is deleted once the next stage's is written, so at most two copies of the corpus are stored.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    scratch = ScratchFolder(spark)
    for index, stage in enumerate(intermediate_stages):
        with run_folders_under(scratch.child(f"stage-{index}")):
            docs = materialise_to_parquet(stage(spark, docs, sf_dir))
        if index:
            scratch.discard(f"stage-{index - 1}")
    return final_stage(spark, docs, sf_dir)
