"""Streaming table sinks that write each micro-batch exactly once.

Each batch is stored as a table version numbered by its batch id. If Spark replays a batch after a
failure, that version already exists and the write is skipped.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.frames import local_frame
from tallyworks.operators.joins import last_per_key
from tallyworks.sources.versions import StoredTable

# Streaming state holds one key per record. The default state store would keep them all on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The key count only appears in progress metrics, and costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Minimum number of batches in an upsert table before they are compacted into one version.
COMPACT_AFTER = 20


@dataclass(frozen=True)
class RunningQueries:
    """The active streaming queries for a live table, ordered from upstream to downstream."""

    queries: Sequence[StreamingQuery]

    def wait_until_current(self) -> None:
        """Block until all available data is written to the table. Raises if a query has failed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all the queries."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class LiveTable:
    """A streaming query definition and its target table.

    ``absorb`` receives each micro-batch and its id; for an aggregation, the batch holds only the
    updated groups. Checkpoints are stored in ``folder``, so each run resumes from the previous one.
    If the stream reads another stream's output, that stream is ``upstream`` and is run with it.
    """

    stream: DataFrame
    absorb: Callable[[DataFrame, int], None]
    folder: str
    read: Callable[[], DataFrame]
    upstream: Self | None = None

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        if self.upstream:
            self.upstream.catch_up()
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> RunningQueries:
        """Process new data at each trigger interval until the returned queries are stopped."""
        upstream_queries = (
            self.upstream.follow(interval).queries if self.upstream else []
        )
        return RunningQueries([*upstream_queries, self._start(processingTime=interval)])

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.stream.sparkSession
        empty_df = local_frame(spark, [], self.stream.schema)

        def process_in_original_session(batch_df: DataFrame, batch_id: int) -> None:
            # The batch's session disables adaptive query execution, which handles skewed joins.
            self.absorb(empty_df.union(batch_df), batch_id)

        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            process_in_original_session
        )
        # A query copies the session configuration at startup.
        with _temporary_default_settings(spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def append_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch to a table, unless it has already been written."""
    if batch_id >= table.next_number():
        table.append(batch_df, batch_id)
    else:
        # A stateful stream commits its state only when the batch is fully evaluated.
        batch_df.write.format("noop").mode("append").save()


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``order_by`` for each key.

    Ties go to the latest write. Each batch appends its rows without reading the table, and reads
    deduplicate by key. Versions are compacted each time the batch count doubles, so all compactions
    combined process at most twice as many rows as the batches wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
    ):
        self._log = StoredTable(spark, path)
        self._key = list(key)
        self._order = [*order_by, "batch_id"]
        self._compact_after = compact_after

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, unless it has already been written."""
        versioned_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        versions = self._log.current()
        should_compact = (
            len(versions) >= self._compact_after and len(versions) >= versions[0].number
        )
        if should_compact and batch_id > versions[-1].number:
            self._log.replace(
                self._merged(self._log.read().unionByName(versioned_df)), batch_id
            )
        else:
            append_batch(self._log, versioned_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._log.read()).drop("batch_id")

    def _merged(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._key, self._order)


class TotalsTable(UpsertTable):
    """An upsert table that totals rows by key, using aggregates aliased to their input columns."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], *agg_exprs: Column
    ):
        super().__init__(spark, path, key)
        self._totals = agg_exprs

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._key).agg(
            *self._totals, F.max("batch_id").alias("batch_id")
        )


def upsert_aggregate(
    aggregated_df: DataFrame,
    key: Sequence[str],
    folder: str,
    upstream: LiveTable | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Store a streaming aggregation by upserting the groups updated in each batch.

    ``transform`` is applied to those groups before the upsert. A join there processes far fewer
    rows than it would before the aggregation.
    """
    table = UpsertTable(aggregated_df.sparkSession, f"{folder}/table", key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform(batch_df), batch_id)

    return LiveTable(aggregated_df, process_batch, folder, table.read, upstream)
