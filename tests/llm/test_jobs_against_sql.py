"""Tests that corpus jobs with a SQL equivalent return the same rows as DuckDB."""

import pytest
from pyspark.sql.functions import expr

from tallyworks.llm import jobs
from tallyworks.llm.expected import load_expected_sql
from tests.builders import make_data_folder
from tests.checks import assert_rows, connect_duckdb


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.near_duplicates, jobs.repeated_windows]
)
def test_job_matches_reference_sql(spark, small_data, tmp_path, job):
    text_with_blanks = expr(
        "CASE doc_id % 50 WHEN 1 THEN NULL WHEN 2 THEN ' ' ELSE text END"
    )
    folder = make_data_folder(
        tmp_path,
        documents=jobs.read_corpus_table(spark, small_data).withColumn(
            "text", text_with_blanks
        ),
        benchmark=jobs.read_corpus_table(spark, small_data, "benchmark"),
    )
    result = job(spark, folder)
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_expected_sql(job.__name__))
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
