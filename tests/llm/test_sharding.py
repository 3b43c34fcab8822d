from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tallyloom.llm.jobs import N_SHARDS, shard_manifest
from tallyloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_docs
from tests.support import physical_plan, collect_sorted_rows, to_pandas

SOURCE_SIZES = {"hot": 210, None: 70, "books": 45, "code": 14, "single": 1}


def test_sources_are_interleaved_by_fractional_rank(any_spark):
    docs = make_docs(
        any_spark,
        (
            (doc_id, "", source)
            for doc_id, source in enumerate(Counter(SOURCE_SIZES).elements())
        ),
    )
    sharded_pdf = to_pandas(assign_shards(docs, 7)).sort_values(["shard", "slot"])
    expected_order = sorted(
        ((rank + 0.5) / n, source or "")
        for source, n in SOURCE_SIZES.items()
        for rank in range(n)
    )
    assert sharded_pdf.source.fillna("").tolist() == [
        source for _, source in expected_order
    ]
    assert (sharded_pdf.slot == sharded_pdf.groupby("shard").cumcount()).all() and set(
        sharded_pdf.shard.value_counts()
    ) == {48, 49}
    source_counts = pd.crosstab(sharded_pdf.shard, sharded_pdf.source.fillna(""))
    assert ((source_counts - source_counts.sum() / 7).abs() <= 1.5).all(axis=None)
    hot_doc_ids = sharded_pdf.doc_id[sharded_pdf.source == "hot"]
    assert abs(np.corrcoef(hot_doc_ids, np.arange(len(hot_doc_ids)))[0, 1]) < 0.25


def test_duplicates_are_spread_across_shards_and_assignment_depends_on_seed(spark):
    docs = make_docs(
        spark,
        [(0, "again", "web")] * 60 + [(doc_id, "", "web") for doc_id in range(1, 121)],
    )
    first_run, second_run = (
        collect_sorted_rows(assign_shards(docs, 4, seed=seed).where("doc_id = 0"))
        for seed in (0, 1)
    )
    assert (
        first_run != second_run
        and min(Counter(row[3] for row in first_run)[shard] for shard in range(4)) >= 7
    )


def test_fewer_rows_than_shards(spark):
    rows = assign_shards(make_docs(spark, [(1, "a", "x"), (2, "b", "x")]), 5).collect()
    assert len({row.shard for row in rows}) == 2 and {row.slot for row in rows} == {0}


def test_manifest_avoids_python_udfs_and_written_shards_match_documents(
    spark, tiny, tmp_path
):
    manifest_df = shard_manifest(spark, tiny)
    assert not re.search("Python|Pandas|Arrow", physical_plan(manifest_df))
    write_shards(manifest_df, str(tmp_path / "shards"), rows_per_file=5)
    joined_pdf = pd.read_parquet(tmp_path / "shards").merge(
        pd.read_parquet(f"{tiny}/documents.parquet"), how="outer"
    )
    assert joined_pdf.shard.nunique() == N_SHARDS and joined_pdf.doc_id.is_unique
    assert joined_pdf["size"].tolist() == [
        len(text.encode()) + 8 for text in joined_pdf.text
    ]
    assert joined_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in joined_pdf.text
    ]
    (part_file,) = (tmp_path / "shards" / "shard=3" / "part=0").glob("*.parquet")
    assert pq.read_table(part_file)["slot"].to_pylist() == [0, 1, 2, 3, 4]
