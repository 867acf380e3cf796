"""Tests for encoding rows as feature vectors."""

import pytest
from pyspark.ml.functions import vector_to_array
from tallyworks.ml.encoding import MAX_DENSE_INDICATORS, fit_encoder
from tallyworks.storage import checkpoint
from tests.checks import collect_sorted_rows


@pytest.mark.parametrize("categories", [3, MAX_DENSE_INDICATORS + 1])
def test_encoder_and_pipeline_produce_same_vectors(frame, categories):
    rows = [(n, 7, f"c'{n % categories}") for n in range(40)] + [
        (40, 7, None),
        (41, 8, "new"),
    ]
    df = frame(rows, "id int, constant int, kind string")
    encoder = fit_encoder(df.filter("id < 40"), df.columns)
    encoder_rows, pipeline_rows = (
        collect_sorted_rows(
            encoded_df.select("id", vector_to_array(encoded_df.features))
        )
        for encoded_df in (encoder.transform(df), encoder.pipeline().transform(df))
    )
    assert encoder_rows == pipeline_rows
