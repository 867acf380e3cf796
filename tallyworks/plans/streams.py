"""Jobs that replay a stored table through a streaming query and return its output table.

Rows are delivered in arrival order, and the query is stopped and resumed between batches.
Rerunning a job with the same ``output_dir`` processes only new rows. To consume a live feed
instead, use :mod:`tallyworks.streaming` directly.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.slots import get_slot_numbers
from tallyworks.plans.inputs import Inputs
from tallyworks.sources.delivery import unpack_delivery
from tallyworks.storage import resolve_output_folder
from tallyworks.streaming import municipal, presidential
from tallyworks.streaming.feeds import (
    MUNICIPAL_COLUMNS,
    PRESIDENTIAL_COLUMNS,
    split_by_arrival_time,
    replay,
    with_slot_columns,
)
from tallyworks.warehouse.schema import DISTRICTS, ELECTIONS, TURNOUT


def stream_district_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per district, deduplicating redelivered lines."""
    lines = Inputs(spark, data_dir).table("presidential_stations")
    folder = resolve_output_folder(spark, output_dir)
    return replay(lines, PRESIDENTIAL_COLUMNS, folder, presidential.district_totals)


def stream_latest_station_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest report per station; a recount replaces the earlier report."""
    lines = Inputs(spark, data_dir).table("presidential_stations")
    folder = resolve_output_folder(spark, output_dir)
    return replay(lines, PRESIDENTIAL_COLUMNS, folder, presidential.latest_reports)


def stream_district_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each district's leading party, retracting a station's earlier votes on a recount."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    lines = inputs.table("presidential_stations")
    job = partial(presidential.district_leaders, rules=inputs.table("surname_rules"))
    return replay(
        lines,
        with_slot_columns(PRESIDENTIAL_COLUMNS, get_slot_numbers(lines)),
        folder,
        job,
    )


def stream_reporting_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count finished and late-reporting stations per department and 15-minute window."""
    lines = Inputs(spark, data_dir).table("presidential_stations")
    folder = resolve_output_folder(spark, output_dir)
    return replay(lines, PRESIDENTIAL_COLUMNS, folder, presidential.reporting_progress)


def stream_turnout_against_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each incoming station's turnout with its district's in the previous election."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    tables = inputs.warehouse(ELECTIONS, DISTRICTS, TURNOUT)
    job = partial(presidential.turnout_against_history, tables=tables)
    return replay(
        inputs.table("presidential_stations"), PRESIDENTIAL_COLUMNS, folder, job
    )


def stream_municipal_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming municipal sheet rows and aggregate votes per district and candidate."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    lookup = inputs.table("party_lookup")
    rules = inputs.table("surname_rules")
    job = partial(municipal.district_results, lookup=lookup, rules=rules)
    return replay(inputs.table("municipal_stations"), MUNICIPAL_COLUMNS, folder, job)


def stream_unmapped_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track incoming candidate names that have no party mapping, with their vote totals."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = partial(municipal.unmapped_candidates, lookup=inputs.table("party_lookup"))
    return replay(inputs.table("municipal_stations"), MUNICIPAL_COLUMNS, folder, job)


def stream_workbook_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a landing folder for delivered files and clean each workbook once.

    Corrupt and empty workbooks are listed in ``unreadable``.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    landing_folder = f"{folder}/landing"
    lookup = inputs.table("party_lookup")
    rules = inputs.table("surname_rules")
    stream = municipal.stream_workbook_results(landing_folder, folder, lookup, rules)
    for delivery in split_by_arrival_time(inputs.table("source_files")):
        unpack_delivery(delivery, landing_folder)
        stream.catch_up()
    return stream.read()
