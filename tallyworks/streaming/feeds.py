"""Streaming sources, and helpers for replaying a stored table as a stream."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallyworks import storage
from tallyworks.cleaning.presidential import ROUND_KEY, STATION_KEY
from tallyworks.operators.frames import require_columns
from tallyworks.operators.slots import slot_columns
from tallyworks.sources.station_files import STATION_COUNTS
from tallyworks.sources.versions import StoredTable
from tallyworks.streaming.sinks import LiveTable, append_batch

DEFAULT_NUM_DELIVERIES = 3
MAX_BYTES_PER_BATCH = 256 << 30

# Schemas of the two station feeds. Streams that ignore candidates do not need slot columns.
PRESIDENTIAL_COLUMNS = {
    "line_id": "bigint",
    **dict.fromkeys(ROUND_KEY, "int"),
    **dict.fromkeys(STATION_KEY, "string"),
    **dict.fromkeys(("code_circonscription", *STATION_COUNTS), "bigint"),
    **dict.fromkeys(("counted_at", "received_at"), "timestamp"),
}
MUNICIPAL_COLUMNS = {
    "file_path": "string",
    **dict.fromkeys(("row_no", *ROUND_KEY), "int"),
    "num_circ": "bigint",
    "candidate_cells": "array<struct<header: string, cell: string>>",
    "received_at": "timestamp",
}


def with_slot_columns(
    columns: Mapping[str, str], slots: Sequence[int]
) -> dict[str, str]:
    """Return ``columns`` extended with the surname and vote columns of each candidate slot."""
    surname_columns = dict.fromkeys(slot_columns(["nom"], slots), "string")
    return {
        **columns,
        **surname_columns,
        **dict.fromkeys(slot_columns(["voix"], slots), "bigint"),
    }


def read_landing_stream(
    spark: SparkSession, landing_dir: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream Parquet files from a landing folder, using ``columns`` as the schema."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    storage.make_folder(spark, landing_dir)
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=MAX_BYTES_PER_BATCH, **storage.WATCH_OPTIONS)
        .parquet(landing_dir)
    )


def pre_reduce_batches(
    stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame], folder: str
) -> LiveTable:
    """Build an upstream stage that reduces each micro-batch. Its ``read`` streams the output.

    Stateful operators shuffle all rows for a key to one task. Within a micro-batch, a regular
    aggregation can combine rows before the shuffle, which mitigates skew from hot keys. Output is
    at-least-once after a failure, so the downstream stage must tolerate duplicates.
    """
    spark = stream.sparkSession
    folder = f"{folder}/thinned"
    table = StoredTable(spark, f"{folder}/rows")
    columns = dict(reduce_batch(stream).dtypes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(table, reduce_batch(batch_df), batch_id)

    return LiveTable(
        stream,
        process_batch,
        folder,
        lambda: read_landing_stream(spark, table.path, columns),
    )


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], columns: Sequence[str], folder: str
) -> LiveTable:
    """Build an upstream stage whose ``read`` streams ``key`` and ``columns`` once per new key."""
    distinct_stage = pre_reduce_batches(
        stream.select(*key, *columns), lambda df: df.distinct(), folder
    )
    return replace(
        distinct_stage, read=lambda: distinct_stage.read().dropDuplicates(list(key))
    )


def split_by_arrival_time(
    df: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into consecutive ``received_at`` ranges with roughly equal row counts."""
    received_at = col("received_at")
    probabilities = [n / num_deliveries for n in range(1, num_deliveries)]
    micros_df = df.select(unix_micros(received_at).alias("micros"))
    bounds = sorted(set(micros_df.approxQuantile("micros", probabilities, 0.01)))
    splits = []
    for start, end in pairwise(
        [None, *(timestamp_micros(lit(int(b))) for b in bounds), None]
    ):
        split_df = df if start is None else df.filter(received_at > start)
        splits.append(split_df if end is None else split_df.filter(received_at <= end))
    return splits


def replay(
    df: DataFrame,
    columns: Mapping[str, str],
    folder: str,
    stream_job: Callable[[DataFrame, str], LiveTable],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay stored rows through a streaming job in arrival order and return its output table.

    The stream stops after each delivery and resumes from its checkpoint for the next. Only rows
    that have not yet landed in ``folder`` are delivered, preserving duplicates, so a replay can be
    rerun after an interruption or on a table that has grown.
    """
    spark = df.sparkSession
    pending_df = require_columns(df, columns, "the rows to replay").select(*columns)
    landing_table = StoredTable(spark, f"{folder}/landing")
    if storage.glob(spark, f"{landing_table.path}/*"):
        # Read every file, as the stream does, including those from uncommitted deliveries.
        landed_df = spark.read.schema(pending_df.schema).parquet(
            landing_table.path, recursiveFileLookup=True
        )
        pending_df = storage.materialize(pending_df.exceptAll(landed_df))
    live_table = stream_job(
        read_landing_stream(spark, landing_table.path, columns), folder
    )
    for delivery_df in split_by_arrival_time(pending_df, num_deliveries):
        landing_table.append(delivery_df)
        live_table.catch_up()
    return live_table.read()
