"""Ingest a delivery directory, quarantining invalid records under ``reports_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.cleaning import presidential
from tallyworks.sources import workbooks
from tallyworks.sources.delivery import Delivery
from tallyworks.sources.station_files import read_station_files
from tallyworks.sources.versions import save_table
from tallyworks.storage import materialize


def presidential_stations(delivery: Delivery, reports_dir: str) -> DataFrame:
    """Load station rows from the presidential files and write the ``malformed_lines`` report."""
    files = read_station_files(delivery)
    save_table(files.malformed_lines(), f"{reports_dir}/malformed_lines")
    return files.stations()


def presidential_results(
    delivery: Delivery,
    reports_dir: str,
    rules: DataFrame,
    department: str | None = None,
) -> DataFrame:
    """Build district results from the presidential files. Also writes ``rejected_stations``."""
    stations = presidential.filter_department(
        presidential_stations(delivery, reports_dir), department
    )
    save_table(
        presidential.rejected_stations(stations), f"{reports_dir}/rejected_stations"
    )
    return presidential.district_results(stations, rules)


def load_sheet_rows(
    delivery: Delivery,
    reports_dir: str,
    years: Sequence[int] = workbooks.YEARS,
    rounds: Sequence[int] = workbooks.ROUNDS,
) -> DataFrame:
    """The sheet rows of the workbooks, each decoded once. Writes ``unreadable_workbooks``."""
    sheet_rows = materialize(workbooks.read_workbooks(delivery, years, rounds))
    save_table(
        workbooks.damaged_workbooks(sheet_rows), f"{reports_dir}/unreadable_workbooks"
    )
    return sheet_rows
