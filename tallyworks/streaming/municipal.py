"""Streaming jobs for incoming municipal sheet rows and workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tallyworks import storage
from tallyworks.cleaning import municipal
from tallyworks.cleaning.municipal import DISTRICT_KEY, SHEET_ROW_KEY
from tallyworks.functions.numbers import total, vote_count
from tallyworks.functions.text import candidate_name
from tallyworks.operators.frames import local_frame
from tallyworks.sources import workbooks
from tallyworks.sources.delivery import Delivery, list_delivery, path_matches
from tallyworks.sources.versions import StoredTable
from tallyworks.streaming.feeds import deduplicate_stream
from tallyworks.streaming.sinks import (
    LiveTable,
    TotalsTable,
    append_batch,
    upsert_aggregate,
)


def district_results(
    rows: DataFrame, folder: str, lookup: DataFrame, rules: DataFrame
) -> LiveTable:
    """Sum votes by district and candidate across files, deduplicating redelivered sheet rows."""
    key = (*DISTRICT_KEY, "candidate")
    valid_df = municipal.filter_complete_keys(rows)
    dedup_stage = deduplicate_stream(
        valid_df, SHEET_ROW_KEY, [*DISTRICT_KEY, "candidate_cells"], folder
    )
    # Count each station once per candidate, even if the candidate has two columns in a sheet.
    votes = (
        dedup_stage.read()
        .withColumn("names", F.transform("candidate_cells.header", candidate_name))
        .selectExpr(
            *DISTRICT_KEY,
            "names",
            "posexplode(candidate_cells.cell) AS (position, cell)",
        )
        .withColumn("candidate", expr("names[position]"))
        .filter("candidate IS NOT NULL")
        .groupBy(*key)
        .agg(
            expr(
                "count_if(array_position(names, candidate) = position + 1) AS n_stations"
            ),
            total(vote_count(col("cell"))).alias("nb_voix"),
        )
    )

    def enrich_updates(updates_df: DataFrame) -> DataFrame:
        enriched_df = municipal.enrich_candidates(updates_df, lookup, rules)
        return enriched_df.select(
            *key, "nom", "prenom", "bord_pol", "n_stations", "nb_voix"
        )

    return upsert_aggregate(votes, key, folder, dedup_stage, enrich_updates)


def unmapped_candidates(rows: DataFrame, folder: str, lookup: DataFrame) -> LiveTable:
    """Track candidate names missing from the lookup, with their votes and first occurrence."""
    first_occurrence = F.min(struct("first_seen", "first_file"))
    unmapped_table = TotalsTable(
        rows.sparkSession,
        f"{folder}/table",
        ["name"],
        *(F.sum(column).alias(column) for column in ("n_cells", "votes")),
        *(
            first_occurrence[column].alias(column)
            for column in ("first_seen", "first_file")
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmapped_table.upsert(_find_unmapped_candidates(batch_df, lookup), batch_id)

    cells = rows.select("file_path", "received_at", "candidate_cells")
    return LiveTable(cells, process_batch, folder, unmapped_table.read)


def _find_unmapped_candidates(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return cell counts and votes for unmapped candidates by file, header and arrival time."""
    return (
        municipal.explode_candidate_cells(rows, "received_at", "file_path")
        .withColumnsRenamed({"received_at": "first_seen", "file_path": "first_file"})
        .groupBy("header", "first_seen", "first_file")
        .agg(count("*").alias("n_cells"), total(vote_count(col("cell"))).alias("votes"))
        .withColumn("name", candidate_name("header"))
        # An anti join would be pushed below the aggregation and shuffle every cell.
        .join(lookup, col("name") == col("full_name"), "left")
        .filter("full_name IS NULL AND name != ''")
        .select("name", "n_cells", "votes", "first_seen", "first_file")
    )


def stream_workbook_results(
    landing_dir: str, folder: str, lookup: DataFrame, rules: DataFrame
) -> LiveTable:
    """Stream cleaned results for each new workbook in a landing folder, regardless of file name.

    Each trigger finds paths missing from the ``taken`` file log and records them before processing,
    so a replayed batch reads the same files. Corrupt and empty files are listed in ``unreadable``.
    Each file is aggregated independently within a single batch, so no other state is needed.
    """
    spark = lookup.sparkSession
    root = storage.qualify_path(spark, landing_dir)

    def compute_results(sheet_rows: DataFrame) -> DataFrame:
        return municipal.district_results(
            workbooks.parse_station_rows(sheet_rows), lookup, rules
        )

    empty_df = local_frame(spark, [], workbooks.SHEET_ROWS_SCHEMA)
    results_table, unreadable_table = (
        StoredTable(spark, f"{folder}/{name}", transform(empty_df).schema)
        for name, transform in (
            ("table", compute_results),
            ("unreadable", workbooks.damaged_workbooks),
        )
    )
    file_log = StoredTable(spark, f"{folder}/taken", list_delivery(spark, root).schema)

    def process_batch(_: DataFrame, batch_id: int) -> None:
        if batch_id >= file_log.next_number():
            landed_files = list_delivery(spark, root).filter(
                path_matches(workbooks.file_pattern())
            )
            with storage.cached(
                landed_files.join(file_log.read(), "file_path", "left_anti")
            ) as new_files:
                if new_files.isEmpty():
                    return
                file_log.append(new_files, batch_id)
        delivery = Delivery(root, file_log.read_versions(file_log.versions()[-1:]))
        with storage.cached(workbooks.read_workbooks(delivery)) as sheet_rows:
            append_batch(results_table, compute_results(sheet_rows), batch_id)
            append_batch(
                unreadable_table, workbooks.damaged_workbooks(sheet_rows), batch_id
            )

    # Spark's file stream source skips some file names, so a rate source triggers the batches.
    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return LiveTable(trigger_stream, process_batch, folder, results_table.read)
