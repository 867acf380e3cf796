"""Tests for every corpus job on stored tables that are empty or have nulls, duplicates and extra columns."""

import pytest
from pyspark.sql.functions import col, expr

from tallyworks.llm.__main__ import JOBS
from tests.builders import make_data_folder
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.mark.parametrize("n_rows", [len(EDGE_CASE_ROWS), 0])
@pytest.mark.parametrize("job", JOBS)
def test_job_returns_a_result_for_every_document(
    spark, odd_docs, tmp_path, job, n_rows
):
    docs = odd_docs.limit(n_rows)
    label = expr("nullif(pmod(doc_id, 3), 2)")
    folder = make_data_folder(
        tmp_path,
        documents=docs.withColumn("lang", label.cast("string")),
        labels=docs.withColumns({"quality": label, "toxic": label}),
        benchmark=docs.withColumn("item_id", col("doc_id")),
    )
    result_ids = {row.doc_id for row in job(spark, folder).collect()}
    assert result_ids - {None} == {doc_id for doc_id, _ in EDGE_CASE_ROWS[:n_rows]} - {
        None
    }
