"""Test that every job with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyloom.catalog import JOBS
from tallyloom.plans.build.rebuild import survey_layers_rebuild
from tallyloom.statements import statement_names
from tests.support import assert_same_table, run_sql

JOBS_WITH_SQL = sorted(set(JOBS) & statement_names())

# Reports that are also run against prebuilt derived tables instead of the raw tables.
DERIVED_TABLE_JOBS = (
    "harmonised_validation",
    "sheet_validation",
    "missing_reason_distribution",
    "combined_composition",
    "triangulation_table",
    "top_gambling_reasons",
    "sample_profile_table",
    "anxiety_trends",
)


def _assert_job_matches_sql(spark, name: str, source_dir: str, raw_dir: str) -> None:
    assert_same_table(JOBS[name](spark, source_dir), run_sql(raw_dir, name))


@pytest.fixture(scope="module")
def outcomes(
    request, spark, large_spark, small, odd, empty
) -> dict[tuple[str, str], Future]:
    """Run the selected checks in a thread pool and yield their futures. Threads help as each mostly waits on Spark."""
    dataset_configs = {
        "generated": (spark, small),
        "odd": (large_spark, odd),
        "empty": (spark, empty),
    }
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [
        item.callspec.params for item in module_tests if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {}
        for case in selected_cases:
            session, source_dir = dataset_configs[case["tables"]]
            futures[case["tables"], case["name"]] = pool.submit(
                _assert_job_matches_sql, session, case["name"], source_dir, source_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
def test_job_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("built"))
    survey_layers_rebuild(spark, odd, output_dir)
    return output_dir


@pytest.mark.parametrize("name", DERIVED_TABLE_JOBS)
def test_report_on_derived_tables_matches_reference_sql(spark, built, odd, name):
    _assert_job_matches_sql(spark, name, built, odd)
