"""Helpers for applying Python functions to DataFrame rows in bounded Arrow batches.

Each Python step in a task needs its own worker process, which the executor keeps alive. Operators
therefore separate Python steps with a shuffle or a materialized table, so one worker per core is enough.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyworks.llm.frames import unique_column_name
from tallyworks.llm.words import text_bytes

# Limits the number of rows held as Python objects at once.
_ROWS_PER_BATCH = 1024


def annotate(
    docs: DataFrame,
    row_func: Callable[..., tuple],
    schema: str,
    *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``row_func(utf8_text, *input_cols)`` on each row.

    Requires no shuffle. Only the text and ``input_cols`` are serialized to Python.
    """
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = starmap(row_func, _as_tuples(columns))
        return pa.concat_arrays(
            [pa.array([], arrow_type), *_as_arrays(results, arrow_type)]
        )

    result_col = unique_column_name(docs, "found")
    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    udf_expr = annotate_batch.asNondeterministic()(text_bytes(), *input_cols)
    return (
        docs.withColumn(result_col, udf_expr)
        .withColumns({name: col(result_col)[name] for name in return_type.names})
        .drop(result_col)
    )


def map_rows(
    df: DataFrame,
    partition_func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition as tuples through ``partition_func``, which may yield any number of rows."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _as_tuples(batch.columns))
        yield from map(
            pa.RecordBatch.from_struct_array,
            _as_arrays(partition_func(rows), arrow_type),
        )

    return df.mapInArrow(map_partition, schema)


def _as_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    # Workers are reused across tasks, so each memory pool would otherwise retain its peak allocation.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield from zip(
            *(column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns)
        )


def _as_arrays(
    rows: Iterable[tuple], arrow_type: pa.StructType
) -> Iterator[pa.StructArray]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.array(batch, arrow_type)
