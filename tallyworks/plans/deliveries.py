"""Jobs that read a folder of raw files.

Each job reads from ``delivery_dir``, or unpacks the ``source_files`` table if it is not given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cleaning import files
from tallyworks.operators.slots import unpivot_slots
from tallyworks.plans.inputs import Inputs
from tallyworks.quality.deliveries import build_manifest
from tallyworks.sources import station_files, workbooks
from tallyworks.sources.workbooks import ROUNDS, YEARS
from tallyworks.storage import resolve_output_folder


def scan_results_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Read the presidential station files into one typed row per line and candidate slot.

    Lines that do not match their file's header are written to ``malformed_lines``.
    """
    delivery = Inputs(spark, data_dir).delivery(delivery_dir)
    stations_df = files.presidential_stations(
        delivery, resolve_output_folder(spark, output_dir)
    )
    id_columns = ["file_path", "annee", "tour", *station_files.STATION_HEADERS]
    return unpivot_slots(stations_df, id_columns, ["pct_voix_ins"])


def scan_workbook_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
    years: Sequence[int] = YEARS,
    rounds: Sequence[int] = ROUNDS,
) -> DataFrame:
    """Parse the municipal workbooks into one row per non-empty cell, with its position and header.

    Files that cannot be read are listed in ``unreadable_workbooks``.
    """
    delivery = Inputs(spark, data_dir).delivery(delivery_dir)
    folder = resolve_output_folder(spark, output_dir)
    return workbooks.extract_non_empty_cells(
        files.load_sheet_rows(delivery, folder, years, rounds)
    )


def clean_presidential_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Clean the presidential station files into one row per round, district and candidate.

    If ``department`` is set, only lines whose department label contains that pattern are kept.
    Writes ``malformed_lines`` and ``rejected_stations``, with each row's source file and reason.
    """
    inputs = Inputs(spark, data_dir)
    delivery = inputs.delivery(delivery_dir)
    folder = resolve_output_folder(spark, output_dir)
    return files.presidential_results(
        delivery, folder, inputs.table("surname_rules"), department
    )


def clean_municipal_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
    years: Sequence[int] = YEARS,
    rounds: Sequence[int] = ROUNDS,
) -> DataFrame:
    """Clean the municipal workbooks into one row per file, round, district and candidate.

    Files that cannot be read are listed in ``unreadable_workbooks``.
    """
    inputs = Inputs(spark, data_dir)
    delivery = inputs.delivery(delivery_dir)
    folder = resolve_output_folder(spark, output_dir)
    sheet_rows_df = files.load_sheet_rows(delivery, folder, years, rounds)
    return inputs.municipal_results(workbooks.parse_station_rows(sheet_rows_df))


def source_file_manifest(
    spark: SparkSession, data_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Build a manifest of the delivered files: how each is read, if at all, and its data volume."""
    return build_manifest(Inputs(spark, data_dir).delivery(delivery_dir))
