"""Jobs that run each operator on its full input table in a corpus folder, using production settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length

from tallyloom.llm.chat import format_chats
from tallyloom.llm.decontamination import mark_contamination
from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.html_extraction import extract_main_text
from tallyloom.llm.katz import train_katz
from tallyloom.llm.mixing import assign_cyclic_weights, mix_sources
from tallyloom.llm.near_duplicates import near_duplicate_classes
from tallyloom.llm.quality_classifier import fit_quality
from tallyloom.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from tallyloom.llm.rows import text_or_empty
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    read_documents,
    read_repartitioned,
)
from tallyloom.llm.toxicity import ToxicityModel, fit_toxicity
from tallyloom.sources import raw


@dataclass(frozen=True)
class Holdout:
    """A fold of documents excluded from training and reserved for evaluation."""

    n_folds: int
    fold: int

    @property
    def applies(self) -> Column:
        """Whether the row is in the holdout fold, based on the CRC-32 of its id as a string. False for null ids."""
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.fold
        )


TOXICITY_HOLDOUT, TOXIC_FROM = Holdout(3, 1), 0.7
QUALITY_HOLDOUT, GOOD_FROM = Holdout(5, 0), 0.3
LANGUAGE_MODEL_HOLDOUT = Holdout(5, 1)
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2
N_SHARDS = 24


def _load_training_examples(
    spark: SparkSession, folder: str, label_column: str, holdout: Holdout
) -> DataFrame:
    return sample_labelled_examples(
        read_documents(spark, folder),
        raw.read(spark, folder, LABELS).filter(~holdout.applies),
        label_column,
    )


def _prediction_columns(holdout: Holdout, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        holdout.applies.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(
        _load_training_examples(spark, folder, "toxic", TOXICITY_HOLDOUT),
        read_documents(spark, folder),
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        total_epochs=TOTAL_EPOCHS,
        max_epochs=MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, along with its source's target."""
    mixed = build_standard_mix(read_documents(spark, folder))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its similarity to the nearest labelled example."""
    return (
        train_toxicity_model(spark, folder)
        .score(read_documents(spark, folder))
        .select(
            *_prediction_columns(TOXICITY_HOLDOUT, TOXIC_FROM),
            expr(
                "size(filter(evidence, example -> example.label = 1)) AS n_toxic_neighbours"
            ),
            expr("coalesce(array_max(evidence.similarity), 0) AS nearest_similarity"),
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted probability that each document is of good quality."""
    model = fit_quality(
        _load_training_examples(spark, folder, "quality", QUALITY_HOLDOUT)
    )
    return model.score(read_documents(spark, folder)).select(
        *_prediction_columns(QUALITY_HOLDOUT, GOOD_FROM)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on the corpus and a unigram baseline."""
    docs = read_repartitioned(spark, folder, DOCUMENTS).withColumn(
        "held_out", LANGUAGE_MODEL_HOLDOUT.applies
    )
    model = train_katz(docs.filter("NOT held_out"))
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum similarity."""
    return mark_contamination(
        read_repartitioned(spark, folder, DOCUMENTS), raw.read(spark, folder, BENCHMARK)
    ).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page."""
    extracted = extract_main_text(read_repartitioned(spark, folder, PAGES))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one to keep."""
    clustered = near_duplicate_classes(read_repartitioned(spark, folder, DOCUMENTS))
    return clustered.select("doc_id", "class_id", "class_size", "kept")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and results under the base and current policies."""
    return apply_policy(
        evaluate_rules(read_repartitioned(spark, folder, DOCUMENTS))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size in bytes (including the id) and text checksum.

    ``law`` records that shards are balanced by row count. Adding a shard moves every boundary, so ``grown_shard``,
    the document's assignment after adding one shard, is not guaranteed and is left null.
    """
    text = text_or_empty("text")
    docs_with_metadata = read_documents(spark, folder).withColumns(
        {"size": octet_length(text).cast("long") + 8, "text_crc32": crc32(text)}
    )
    return assign_shards(docs_with_metadata, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format the maximal conversations as training texts and count the characters in their assistant turns."""
    return format_chats(raw.read(spark, folder, CONVERSATIONS)).selectExpr(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        "text",
        "aggregate(trained_spans, 0L, (total, span) -> total + span.end - span.start) AS trained_chars",
    )


JOB_GROUPS = {
    "extraction": (page_main_texts, chat_texts),
    "scoring": (rule_verdicts, quality_scores, toxicity_scores, language_model_scores),
    "overlap": (document_classes, benchmark_contamination),
    "assembly": (source_mix, shard_manifest),
}
