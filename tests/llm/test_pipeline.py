"""Tests for the pipeline stages on a synthetic corpus with known cases. Nonsense words stand in for toxic terms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyloom.llm.jobs import N_SHARDS
from tallyloom.llm.tables import DOCUMENTS, read_documents
from tallyloom.runtime import run_folders_under, create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, random_words, random_text

BENCHMARK_ITEM = random_text(9000, 25)
# Clean and toxic documents share a small vocabulary, so that only the toxic terms distinguish them.
CLEAN_DOCS = {
    doc_id: " ".join(random_words(doc_id, 120, 200)) for doc_id in range(100, 220)
}
TOXIC_DOCS = {
    doc_id: " ".join([*random_words(doc_id, 120, 200), "grak", "snerl"])
    for doc_id in range(300, 330)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[100],
    401: CLEAN_DOCS[101].upper(),
    402: f"{CLEAN_DOCS[102]} and more",
}
CONTAMINATED_DOCS = {
    500: f"{random_text(500, 60)} {BENCHMARK_ITEM} {random_text(501, 60)}"
}


def _make_documents(spark, rows):
    columns = (
        "doc_id",
        "text",
        "string(NULL) AS lang",
        "source",
        "bigint(length(text)) AS n_chars",
    )
    return make_docs(spark, rows).selectExpr(*columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = _make_documents(
        spark,
        (
            (doc_id, text, "web")
            for doc_id, text in (
                CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
            ).items()
        ),
    )
    tables = {
        "documents": docs,
        "labels": docs.filter("doc_id % 4 > 0").selectExpr(
            "doc_id", "1 AS quality", "int(doc_id DIV 100 = 3) AS toxic"
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def scratch(tmp_path_factory):
    return tmp_path_factory.mktemp("scratch")


@pytest.fixture(scope="module")
def result(spark, folder, scratch):
    with run_folders_under(str(scratch)):
        return corpus_pipeline.run_pipeline(spark, folder)


@contextmanager
def _simulate_shuffle_loss(spark) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle output once per job. Yield the set of affected job IDs."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.02):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def test_pipeline_mixes_and_shards_exactly_the_clean_documents(result):
    assert result.columns == [*DOCUMENTS.columns, "shard", "slot"]
    rows = result.collect()
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 60, 2: 60}
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(N_SHARDS)
    ]
    assert all(slots in (list(range(7)), list(range(8))) for slots in slots_by_shard)


def test_pipeline_retains_only_the_stage_output_backing_the_result(result, scratch):
    assert [stage_dir.name for stage_dir in scratch.glob("*/stage-*")] == ["stage-3"]


def test_result_is_unchanged_after_shuffle_loss(spark, folder, result):
    with _simulate_shuffle_loss(spark) as affected_job_ids:
        rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in filter(None, map(tracker.getJobInfo, affected_job_ids))
        for stage_id in job.stageIds
    }
    assert any(
        stage.currentAttemptId
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )
    assert Counter(rows) == Counter(result.collect())


def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder
):
    extra_columns = dict.fromkeys(
        ["score", "kept", "contaminated", "copies", "shard"], lit("clutter")
    )
    edge_case_docs = _make_documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    expected_dtypes = read_documents(spark, folder).dtypes

    def count_output_rows(stage, docs) -> int:
        output_df = stage(spark, docs, folder)
        assert (
            output_df.dtypes[: len(expected_dtypes)] == expected_dtypes
            and len(output_df.columns) <= len(expected_dtypes) + 2
        )
        return len(output_df.collect())

    with ThreadPoolExecutor(max_workers=5) as pool:
        stages = [stage for _, stage in corpus_pipeline.STAGES]
        edge_case_counts, empty_input_counts = (
            pool.map(count_output_rows, stages, [docs] * len(stages))
            for docs in (edge_case_docs, edge_case_docs.filter("false"))
        )
        toxicity, near_duplicates, decontamination, mixing, sharding = edge_case_counts
    assert toxicity == decontamination == sharding == len(
        EDGE_CASE_ROWS
    ) <= mixing and set(empty_input_counts) == {0}
    # Deduplication keeps one of the four texts with no words and one of the three identical rows.
    assert near_duplicates == len(EDGE_CASE_ROWS) - 3 - 2
