"""Test reading raw tables in their source formats and publishing derived tables."""

from __future__ import annotations

import gzip
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from tallyloom.errors import MissingColumnsError, MissingSourceError
from tallyloom.plans.build.health import health_item_scoring, item_export_tidy
from tallyloom.runtime import (
    run_folders_under,
    create_small_dataframe,
    materialise_to_parquet,
)
from tallyloom.sources import raw, schemas
from tallyloom.sources.files import clears_scratch
from tests.support import (
    arrow_table,
    assert_same_table,
    collect_sorted_rows,
    write_source,
)

SURVEY = schemas.HEALTH_SURVEY


def test_read_matches_columns_case_insensitively_and_casts_to_schema(spark, tmp_path):
    table = (
        arrow_table(SURVEY, [{"seriala": 1, "bmi": float("nan")}])
        .drop_columns("sex")
        .append_column("sex", [[2.0]])
    )
    uppercase_table = table.rename_columns(
        [name.upper() for name in table.column_names]
    )
    pq.write_table(
        uppercase_table.append_column("extra", [["x"]]),
        tmp_path / "health_survey.parquet",
    )
    assert_same_table(
        raw.read(spark, str(tmp_path), SURVEY),
        arrow_table(SURVEY, [{"seriala": 1, "sex": 2}]),
    )


def test_read_error_lists_all_missing_columns(spark, tmp_path):
    pq.write_table(
        arrow_table(SURVEY, []).drop_columns(["sex", "bmi"]),
        tmp_path / "health_survey.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match="health_survey lacks the required columns: sex, bmi"
    ):
        raw.read(spark, str(tmp_path), SURVEY)


def test_missing_source_raises_if_required_and_warns_if_optional(
    spark, tmp_path, caplog
):
    with pytest.raises(MissingSourceError, match="health_survey was not found"):
        raw.read(spark, str(tmp_path), SURVEY)
    with caplog.at_level(logging.WARNING):
        assert raw.read_if_present(spark, str(tmp_path), SURVEY) is None
    assert "skipping" in caplog.text


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        (
            ' SERIALA ,Remarks, GHQCONC,PGSI1 ,pgsi2\n1,"two\n""lines"", 9",1, 3 ,-9\n2,,x,,\n',
            [(1, 1, 3), (2, None, None)],
        ),
        (
            "seriala,ghqconc,ghq12scr,pgsisc\r\n1,1,12,8\r\n2,,5,-1\r\n",
            [(1, 1, 8), (2, None, None)],
        ),
        ("seriala,sex\n1,m\n", [(1, None, None)]),
    ],
    ids=["items", "ready-made score", "no scores"],
)
def test_item_export_as_csv(spark, tmp_path, text, scores):
    # The exports are synthetic.
    (tmp_path / "health_item_export.csv").write_bytes(text.encode())
    assert (
        collect_sorted_rows(
            health_item_scoring(spark, str(tmp_path)).select(
                "seriala", "ghq12_score", "pgsi_score"
            )
        )
        == scores
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    # The source files are synthetic.
    source_files = {
        "plain.csv": b"seriala,pgsi1\n1,2\n",
        "the same [100%].csv": b"seriala,pgsi1\n2,3\n",
        "spaced.csv": b'"Any\nremarks", PGSI1 , SERIALA \r\n"two\nlines",1,3\r\n',
        "scores.csv.gz": gzip.compress(b"seriala,ghq12scr,pgsisc\n4,5,9\n"),
        "nothing.csv": b"",
    }
    (tmp_path / "health_item_export.csv").mkdir()
    for name, content in source_files.items():
        (tmp_path / "health_item_export.csv" / name).write_bytes(content)
    scores_df = health_item_scoring(spark, str(tmp_path)).select(
        "seriala", "ghq12_score", "pgsi_score"
    )
    assert collect_sorted_rows(scores_df) == [
        (1, None, 2),
        (2, None, 3),
        (3, None, 1),
        (4, 5, 9),
    ]


def test_tidy_export_preserves_all_columns_and_is_idempotent(spark, tmp_path, store):
    # The export is synthetic.
    (tmp_path / "health_item_export.csv").write_text(
        "Age Text,Own/Rent,WT-int,SerialA\n 20 To 24 ,DK, -9 ,7\n"
    )
    tidy_df = item_export_tidy(spark, str(tmp_path), store.root)
    assert tidy_df.columns == ["seriala", "wt_int", "age_text", "own_rent"]
    assert collect_sorted_rows(store.read("item_export_tidy")) == [
        (7, "-9", "20 to 24", None)
    ]
    partially_cleaned_df = item_export_tidy(
        spark, str(tmp_path), first=["own_rent"], cleaned=["wt_int"]
    )
    assert collect_sorted_rows(partially_cleaned_df) == [("DK", " 20 To 24 ", "-9", 7)]
    tidy_df.write.parquet(str(tmp_path / "again" / "health_item_export.parquet"))
    assert (
        item_export_tidy(spark, str(tmp_path / "again")).collect() == tidy_df.collect()
    )


def test_unanswered_items_can_count_as_zero(spark, tmp_path):
    source_dir = write_source(tmp_path, schemas.HEALTH_ITEM_EXPORT, [{"seriala": 1}])
    assert collect_sorted_rows(
        health_item_scoring(spark, source_dir, unanswered_is_zero=True)
    ) == [(1, 0, 0, 0, 0, "Non-problem gambler")]


def test_fingerprint_changes_only_when_source_files_change(spark, tmp_path):
    def compute_fingerprint() -> str:
        return raw.fingerprint(spark, str(tmp_path), [SURVEY])

    fingerprints = [compute_fingerprint()]
    (tmp_path / "health_survey.parquet").mkdir()
    for name, serials in (("a", [1]), ("b", [2]), ("a", [1, 3])):
        rows = ({"seriala": serial} for serial in serials)
        pq.write_table(
            arrow_table(SURVEY, rows),
            tmp_path / "health_survey.parquet" / f"{name}.parquet",
        )
        fingerprints.append(compute_fingerprint())
    assert len(set(fingerprints)) == 4 and compute_fingerprint() == fingerprints[-1]


@pytest.mark.parametrize("method", ["publish", "publish_csv"])
def test_failed_write_preserves_previous_version(spark, store, method):
    publish = getattr(store, method)
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        publish("numbers", failing_df)
    with pytest.raises(MissingSourceError, match=store.location("numbers")):
        store.read("numbers")

    publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        publish("numbers", failing_df)
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,), (2,)]


def test_update_does_not_affect_readers_of_previous_version(spark, store):
    previous_df = store.publish("numbers", spark.range(2))
    store.update("numbers", lambda df: df.withColumn("twice", 2 * col("id")))
    assert collect_sorted_rows(previous_df) == [(0,), (1,)] and collect_sorted_rows(
        store.read("numbers")
    ) == [(0, 0), (1, 2)]
    (superseded_path,) = store.superseded("numbers")
    assert collect_sorted_rows(spark.read.parquet(superseded_path)) == [(0,), (1,)]


def test_latest_version_is_resolved_without_directory_listing(
    spark, store, monkeypatch
):
    monkeypatch.delattr("tallyloom.sources.files.Folder.names")
    for version in range(1, 20):
        store.publish_pieces("numbers", [], spark.range(0).schema, {})
        assert store.current("numbers").number == version


def test_csv_round_trip_preserves_special_characters_and_precision(spark, store):
    texts = [
        None,
        "",
        " padded ",
        'a "quoted", text',
        "two\nlines",
        "return\r\nand\rfeed",
        "back\\slash\\",
        "\\N",
        "🙂",
    ]
    rows = [(2**63 - 1 - i, 0.1 + 0.2 * i, text) for i, text in enumerate(texts)]
    df = create_small_dataframe(spark, rows, "id bigint, score double, text string")
    assert collect_sorted_rows(
        store.publish_csv("texts", df, line_breaks=True)
    ) == sorted(rows)


def test_publish_report_writes_single_sorted_csv_with_header(spark, store):
    store.publish_report(
        "report",
        spark.createDataFrame(pa.table({"n": [2, 3, 1]})).repartition(3),
        ["n"],
    )
    (csv_path,) = Path(store.location("report")).rglob("*.csv")
    assert csv_path.read_text() == "n\n1\n2\n3\n"


def test_nested_scratch_cleanup_keeps_only_input_and_result(spark, tmp_path):
    @clears_scratch
    def double_ids(df, iterations):
        doubled_df = materialise_to_parquet(df.selectExpr("2 * id AS id"))
        return double_ids(doubled_df, iterations - 1) if iterations > 1 else doubled_df

    with run_folders_under(str(tmp_path)):
        input_df = materialise_to_parquet(spark.range(3))
        result_df = double_ids(input_df, 2)
    assert collect_sorted_rows(input_df) == [(0,), (1,), (2,)] and collect_sorted_rows(
        result_df
    ) == [(0,), (4,), (8,)]
    assert len(list(tmp_path.iterdir())) == 2


def test_failed_step_cleans_up_scratch_files(spark, tmp_path):
    @clears_scratch
    def materialise_and_fail(df):
        materialise_to_parquet(df)
        raise LookupError

    with run_folders_under(str(tmp_path)), pytest.raises(LookupError):
        materialise_and_fail(spark.range(3))
    assert not any(tmp_path.iterdir())


def test_partitioned_write_preserves_rows_outside_known_values(spark, store):
    rows = [(1, "K"), (2, "a/b 5%"), (3, "other"), (4, None)]
    df = create_small_dataframe(spark, rows, "id int, part string")
    assert (
        collect_sorted_rows(
            store.publish(
                "table", df, partition_by=["part"], known_values=["K", "L", "a/b 5%"]
            )
        )
        == rows
    )
