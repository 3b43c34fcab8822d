"""Tests for the CLI, run with the shared test SparkSession."""

from __future__ import annotations

import pytest

from tallyloom import cli
from tallyloom.catalog import JOBS
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert list(descriptions) == list(JOBS) and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_run_applies_filters_and_stores_result(odd, store):
    assert (
        cli.main(
            [
                "run",
                "health_category_shares",
                "--source",
                odd,
                "--output",
                store.root,
                "--sexes",
                "male",
            ]
        )
        == 0
    )
    sex_shares_df = store.read("results/health_category_shares").filter(
        "variable = 'sex'"
    )
    assert collect_sorted_rows(sex_shares_df.select("category", "pct")) == [
        ("male", 100.0)
    ]


def test_failed_job_reports_error(tmp_path, capsys):
    assert cli.main(["run", "sex_by_age_table", "--source", str(tmp_path)]) == 1
    assert (
        "sex_by_age_table stopped: health_survey was not found"
        in capsys.readouterr().err
    )


def test_unsupported_job_option_is_rejected(odd, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "sex_by_age_table", "--source", odd, "--seed", "1"])
    assert "takes no seed" in capsys.readouterr().err
