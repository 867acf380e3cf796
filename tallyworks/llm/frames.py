"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, transform, xxhash64

from tallyworks.llm.words import text_bytes, text_or_empty
from tallyworks.storage import materialize, create_scratch_folder, short_lived_scratch

# A hash table of this many ids uses about 50 MB.
MAX_BROADCAST_IDS = 1_000_000

_MATERIALIZE_CONF = {
    # Without this, shuffle files from every step accumulate until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is copied several times off-heap during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize_with_cleanup(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and eagerly clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for key, value in _MATERIALIZE_CONF.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return materialize(df, folder)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    folder = create_scratch_folder(spark)
    with short_lived_scratch():
        return materialize_with_cleanup(compute(), folder)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table, coalescing to one file per core to avoid small files."""
    return materialize_with_cleanup(
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_key() -> Column:
    """Return a text hash that distinguishes rows with the same ``doc_id`` but different text."""
    return xxhash64(text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and UTF-8 encoded text for documents with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_key().alias("text_key"), text_bytes()
    )


def join_by_id(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow lookup table on ``doc_id``.

    The table is materialized and counted. Up to :data:`MAX_BROADCAST_IDS` rows, it is broadcast to
    avoid shuffling document text. Above that, both sides are shuffled.
    """
    lookup = materialize_with_cleanup(lookup)
    can_broadcast = lookup.count() <= MAX_BROADCAST_IDS
    return docs.join(broadcast(lookup) if can_broadcast else lookup, "doc_id", how)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element.

    A regular column is not enough: Catalyst may inline its expression into an array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]
