"""Check the generic operators against NumPy and pandas on skewed data, where one hot key has a third of the rows."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tallyloom.errors import DataCheckError
from tallyloom.operators import columns
from tallyloom.operators.distributions import Bins, histogram
from tallyloom.operators.joins import join_summary
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.quality import duplicate_counts, repeated_rows
from tallyloom.operators.quantiles import quantile_cut_points, describe, compute_medians
from tallyloom.operators.sampling import stratified_split
from tallyloom.operators.scaling import min_max_scale, standardise_within
from tallyloom.operators.selection import is_valid_category
from tallyloom.runtime import collect_small, create_small_dataframe
from tests.support import physical_plan, collect_sorted_rows, to_pandas


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    keys = (
        ["hot"] * 200
        + [None] * 100
        + [f"key {number}" for number in rng.integers(0, 90, 300)]
    )
    return pd.DataFrame(
        {
            "id": rng.permutation(600),
            "key": keys,
            "value": rng.normal(size=600).round(1) + 0.0,
        }
    )


def _to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(3)


def test_running_totals(any_spark, skewed):
    totals_df = running_totals(
        _to_spark(any_spark, skewed),
        ["key"],
        ["id"],
        {"id": col("id")},
        descending=True,
    )
    actual = to_pandas(totals_df).sort_values("id", ascending=False)
    groups = actual.groupby("key", dropna=False).id
    assert len(actual) == len(skewed)
    assert (actual.id_before == groups.cumsum() - actual.id).all() and (
        actual.id_total == groups.transform("sum")
    ).all()


def test_running_totals_split_into_ranges_only_with_large_group(large_spark, skewed):
    def get_plan(pdf: pd.DataFrame) -> str:
        return physical_plan(
            running_totals(
                _to_spark(large_spark, pdf), ["key"], ["id"], {"id": col("id")}
            )
        )

    assert "_slice" in get_plan(skewed) and "_slice" not in get_plan(
        skewed.dropna().query("key != 'hot'")
    )


def test_quantiles_are_exact(any_spark, skewed):
    actual = to_pandas(
        describe(_to_spark(any_spark, skewed), ["key"], "value")
    ).sort_values("key")
    expected = skewed.groupby("key", dropna=False).value.describe()
    stats = actual[["n", "mean", "sd", "minimum", "q1", "median", "q3", "maximum"]]
    np.testing.assert_allclose(stats, expected, atol=1e-12)


def test_weighted_medians_by_search(spark, skewed):
    weighted = skewed.assign(copies=skewed.id % 4 + 1)
    actual = to_pandas(
        compute_medians(
            _to_spark(spark, weighted), ["key"], "value", "middle", weight="copies"
        )
    )
    expected = (
        weighted.loc[weighted.index.repeat(weighted.copies)]
        .groupby("key", dropna=False)
        .value.median()
    )
    np.testing.assert_allclose(actual.sort_values("key").middle, expected, atol=1e-12)


@pytest.mark.parametrize(
    "values",
    [
        np.append(1e9 + np.arange(40_000) * 1e-6, 1e9 + 5e4),
        np.concatenate(
            [
                np.full(20_000, 5.0),
                np.linspace(4.99, 5.01, 20_001),
                [-np.inf, np.inf, np.nan],
            ]
        ),
        np.concatenate(
            [-(0.99 ** np.arange(3_000)), [0.0, -0.0], 0.99 ** np.arange(12_000)]
        ),
        np.array([-7.5]),
    ],
    ids=["dense cluster", "heavy tie", "crowding at zero", "one value"],
)
def test_cut_points_are_exact_for_edge_case_distributions(spark, values):
    cut_points = quantile_cut_points(
        spark.createDataFrame(pa.table({"value": values})), "value", 5
    )
    np.testing.assert_allclose(
        cut_points, np.nanquantile(values, [0.2, 0.4, 0.6, 0.8]), rtol=1e-13
    )
    assert [(values < cut_point).sum() for cut_point in cut_points] == [
        (values < cut_point).sum()
        for cut_point in np.nanpercentile(values, [20, 40, 60, 80])
    ]


def test_standardise_within_groups(any_spark, skewed):
    actual = to_pandas(
        standardise_within(_to_spark(any_spark, skewed), ["key"], "value")
    )
    groups = actual.groupby("key", dropna=False).value
    assert len(actual) == len(skewed)
    np.testing.assert_allclose(
        actual.z,
        (actual.value - groups.transform("mean")) / groups.transform("std"),
        atol=1e-12,
    )


def test_large_summary_uses_salted_join(spark, large_spark, skewed):
    def get_plan(session) -> str:
        df = _to_spark(session, skewed)
        return physical_plan(
            join_summary(df, df.groupBy("key").count(), ["key"], "count")
        )

    assert "_salt" in get_plan(large_spark) and "_salt" not in get_plan(spark)


def test_stratified_split_is_exact_with_multiple_passes(spark):
    df = spark.range(2_500_001).withColumn("label", expr("int(id % 1000 = 0)"))
    split = stratified_split(
        df, "id", "label", [Fraction(1, 7), Fraction(6, 7)], 1, "test"
    )
    assert split.sizes == {0: 2_497_500, 1: 2_501}
    assert collect_sorted_rows(df.where(split.part == 1).groupBy("label").count()) == [
        (0, 356_786),
        (1, 357),
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    counts_df = create_small_dataframe(
        spark, ((step / 10, 1) for step in range(-1, 12)), "value double, n bigint"
    )
    assert [
        row[3] for row in collect_sorted_rows(histogram(counts_df, Bins(0.0, 1.0, 10)))
    ] == [1] * 9 + [2]


def test_min_max_scale_handles_single_value_and_constant_columns(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, 7.0, 2.0), (3.0, None, 2.0), (5.0, None, 2.0)],
        "a double, lone double, equal double",
    )
    scaled_df = min_max_scale(df, df.columns).drop(*df.columns)
    assert collect_sorted_rows(scaled_df) == [
        (0.0, 7.0, None),
        (0.5, None, None),
        (1.0, None, None),
    ]


def test_long_strings_differing_in_last_character_count_as_conflicts(spark):
    texts = ["x" * 30_000 + suffix for suffix in "aab"] + ["", None, None]
    df = create_small_dataframe(
        spark, zip([1, 1, 1, 2, 2, 3], texts), "id int, text string"
    )
    assert collect_sorted_rows(duplicate_counts(df, "id")) == [(6, 1, 3, 2)]


def test_collect_small_raises_above_row_limit(spark):
    with pytest.raises(DataCheckError, match="at most 3 levels"):
        collect_small(spark.range(4), 3, "levels")


def test_snake_case_and_reorder_columns(spark):
    df = create_small_dataframe(spark, [], "a int, b int, c int, d int").toDF(
        " Pct All/Men ", "Sex", "age-\ngroup", "sex "
    )
    reordered_df = columns.move_columns_to_front(
        columns.snake_case_columns(df), ["sex", "absent"]
    )
    assert reordered_df.columns == ["sex", "pct_all_men", "age__group", "sex_2"]


def test_normalises_missing_values_and_filters_invalid_categories(spark):
    df = create_small_dataframe(
        spark,
        enumerate([" Yes ", "Refused", "N/A", "Missing", None]),
        "id int, answer string",
    )
    assert [
        answer for _, answer in collect_sorted_rows(columns.normalise_missing(df))
    ] == ["yes", None, None, "missing", None]
    assert collect_sorted_rows(df.where(is_valid_category("answer")).select("id")) == [
        (0,),
        (1,),
    ]


def test_hash_collisions_are_not_counted_as_duplicates(any_spark):
    colliding_rows = [(1.0, None), (None, 1.0)]
    duplicate_rows = [
        (0.0, 2.0),
        (-0.0, 2.0),
        *[(float("nan"), None)] * 3,
        *[(None, None)] * 2,
    ]
    df = create_small_dataframe(
        any_spark, [*colliding_rows, *duplicate_rows, (3.0, 4.0)], "a double, b double"
    )
    assert collect_sorted_rows(repeated_rows(df)) == [(4,)]
