"""Streams must end at the batch result however their files arrive and wherever they are stopped."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyloom.sources.schemas import SCREENING_LOG, WAVES
from tallyloom.sources.store import Piece
from tallyloom.streaming.panel import stream_monthly_mental_health, stream_panel_intake
from tallyloom.streaming.predictions import daily_performance, stream_prediction_monitor
from tallyloom.streaming.upsert import KeyedTable, select_segments_to_compact
from tests.support import assert_same_table, collect_sorted_rows, run_sql

JOBS = [stream_panel_intake, stream_monthly_mental_health, stream_prediction_monitor]
TABLES = [
    f"{source.name}.parquet"
    for source in (SCREENING_LOG, *(wave.source for wave in WAVES))
]
NUM_BATCHES = 3


@pytest.fixture
def inbox(tmp_path) -> Path:
    for table in TABLES:
        (tmp_path / "inbox" / table).mkdir(parents=True)
    return tmp_path / "inbox"


def _write_batch(number: int, source_dir: str, inbox: Path) -> None:
    """One of a few random parts of each table, so that copies and earlier records fall into later parts."""
    for table in TABLES:
        rows = pq.read_table(Path(source_dir) / table)
        parts = np.array_split(
            np.random.default_rng(0).permutation(rows.num_rows), NUM_BATCHES
        )
        pq.write_table(
            rows.take(parts[number]), inbox / table / f"part-{number}.parquet"
        )


@pytest.mark.parametrize(
    ("job", "all_written"),
    [*((job, True) for job in JOBS), (stream_prediction_monitor, False)],
)
def test_a_stop_between_writing_and_noting_a_batch_loses_and_doubles_nothing(
    spark, odd, inbox, store, monkeypatch, job, all_written
):
    upsert = KeyedTable.upsert

    def upsert_and_stop(self, batch, batch_id):
        if all_written:
            upsert(self, batch, batch_id)
        raise InterruptedError

    _write_batch(0, odd, inbox)
    job(spark, str(inbox), store.root)
    _write_batch(1, odd, inbox)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_stop)
        job(spark, str(inbox), store.root)
    _write_batch(2, odd, inbox)
    assert_same_table(
        job(spark, str(inbox), store.root, files_per_batch=1),
        run_sql(odd, job.__name__),
    )
    assert not list(Path(store.root).glob("*/_stream/state"))


@pytest.mark.parametrize("job", JOBS)
def test_before_the_first_file_there_are_no_rows(spark, inbox, empty, job):
    assert_same_table(job(spark, str(inbox)), run_sql(empty, job.__name__))


def test_pieces_are_merged_on_reading_and_compacted_in_time(spark, store):
    def add_up(rows):
        return rows.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable(store, "totals", "pmod(id, 2)", add_up)
    n_pieces = []
    for batch_id, n_rows in ((0, 20_000), (1, 2), (1, 2), (2, 2), (3, 0), (4, 20_000)):
        table.upsert(spark.range(n_rows).withColumn("n", lit(1).cast("long")), batch_id)
        n_pieces.append(len(table.pieces()))
        assert table.read().count() == 20_000
    assert n_pieces == [2, 4, 4, 4, 4, 2] and collect_sorted_rows(
        table.read([1]).filter("id < 4")
    ) == [(1, 4), (3, 2)]
    # Ten pieces, and the folder of the empty batch.
    assert len(store.superseded("totals")) == 11


def test_small_batches_rewrite_one_large_bucket_at_most_and_leave_few_pieces():
    pieces, rewritten = [Piece(bucket, "base", 1000) for bucket in range(8)], []
    for batch in range(2000):
        pieces += [Piece(bucket, f"batch {batch}", 1) for bucket in range(8)]
        due = select_segments_to_compact(pieces, budget=128)
        sizes = {
            piece.bucket: sum(
                other.n_bytes for other in due if other.bucket == piece.bucket
            )
            for piece in due
        }
        pieces = [piece for piece in pieces if piece not in due]
        pieces += [
            Piece(bucket, f"merged {batch}", size) for bucket, size in sizes.items()
        ]
        rewritten.append(sum(sizes.values()))
        assert len(pieces) <= 8 * 10 and rewritten[-1] <= 1001 + batch
    assert sum(rewritten) < 12 * 8 * 2000


def test_a_batch_is_held_only_against_the_months_that_it_touches(spark, tiny, store):
    stream_prediction_monitor(spark, tiny, store.root)
    files = daily_performance(store).counted.read([202403]).inputFiles()
    assert files and all("=202403/" in file for file in files)
