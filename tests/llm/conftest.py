"""Fixtures for document DataFrames."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    a b block bucket col contaminated copy count digest document earlier found grade held_out
    item_ids kept labels length measures n_hit n_removed n_words node offset piece pos quality
    removed_spans root row score sequence_id start statistics text_key toxic words
""".split()


@pytest.fixture
def docs_of(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a document DataFrame from texts, with ids starting at 0."""
    return lambda *texts: frame(enumerate(texts), DOCS_SCHEMA)


@pytest.fixture
def odd_docs(frame) -> DataFrame:
    """Return the edge-case documents, with extra columns to test for name collisions."""
    return frame(EDGE_CASE_ROWS, DOCS_SCHEMA).withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("extra"))
    )


@pytest.fixture(scope="session")
def stored() -> Callable[..., list[dict]]:
    """Return a function that reads a Parquet table from a data folder without Spark."""
    return lambda folder, name="documents": pq.read_table(
        f"{folder}/{name}.parquet"
    ).to_pylist()
