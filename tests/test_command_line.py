"""Tests for running jobs from the command line."""

from pathlib import Path

import pytest

from tallyworks.__main__ import main
from tallyworks.plans.catalog import get_jobs
from tests.checks import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in get_jobs())


def test_job_docs_match_docstring_summaries():
    job_docs = (Path(__file__).parents[1] / "docs" / "JOBS.md").read_text("utf-8")
    for name, job in get_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("``", "`")
        assert f"### {name}\n\n{summary}" in job_docs


def test_passes_settings_to_job_and_saves_result(spark, small_data, out):
    assert main(["closest_races", small_data, "top=2", "--save", out]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(out).select("race_rank").distinct()
    ) == [(1,), (2,)]


def test_job_error_prints_message_and_returns_nonzero_exit_code(
    spark, small_data, capsys
):
    assert main(["build_feature_table", small_data, "secondary_type=Legislatives"]) == 1
    assert "Two years of 'Legislatives' results" in capsys.readouterr().err


def test_unknown_setting_is_named_in_error_message(small_data, capsys):
    with pytest.raises(SystemExit):
        main(["party_results", small_data, "colour=blue"])
    assert "colour" in capsys.readouterr().err
