"""Jobs that clean results and load them into the warehouse at ``output_dir``.

Jobs that build on the stored warehouse copy it there on first use; the input tables are never
modified. Votes that cannot be loaded go to ``rejected_votes``, alongside the six warehouse tables.

Jobs that accept a ``Database`` as ``output_dir`` also accept a JDBC URL. They create the tables
there on first use, and write their reports to the database's ``reports_dir``.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.cleaning import files, presidential
from tallyworks.functions.text import match_key, match_key_of
from tallyworks.plans.inputs import DEFAULT_DEPARTMENT, Inputs
from tallyworks.quality.stations import require_unshared_district_codes
from tallyworks.session import run_concurrently
from tallyworks.sources.workbooks import parse_station_rows
from tallyworks.storage import materialize, resolve_output_folder, create_scratch_folder
from tallyworks.warehouse import constraints, keys, load, maintenance, repair, views
from tallyworks.warehouse.database import Database, open_store
from tallyworks.warehouse.load import DistrictCounts
from tallyworks.warehouse.schema import (
    CANDIDATES,
    DISTRICTS,
    ELECTIONS,
    MUNICIPAL,
    PARTIES,
    PRESIDENTIAL,
    TURNOUT,
    VOTES,
)
from tallyworks.warehouse.store import Store, Warehouse, row_counts


def ingest_presidential(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | Database | None = None,
    department: str = DEFAULT_DEPARTMENT,
    refuse_shared_codes: bool = False,
) -> DataFrame:
    """Load one department's presidential results into a newly created warehouse.

    With ``refuse_shared_codes``, nothing is loaded if two departments share a district code.
    Otherwise the six tables are dropped first, even in a database. Returns the stored vote facts.
    """
    inputs = Inputs(spark, data_dir)
    stations_df = presidential.filter_department(
        inputs.table("presidential_stations"), department
    )
    if refuse_shared_codes:
        require_unshared_district_codes(stations_df)
    staged_df = load.stage_load_rows(
        load.presidential_load_rows(inputs.presidential_results(stations_df))
    )
    warehouse = open_store(spark, output_dir).create()
    load.load_results(warehouse, staged_df)
    return views.vote_facts(warehouse.tables()).drop("vote_id", "election_type")


def ingest_municipal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | Database | None = None,
    district_counts: DistrictCounts = "first_file",
) -> DataFrame:
    """Incrementally load new municipal results into the warehouse; return the inserted facts."""
    warehouse = open_store(spark, output_dir)
    report = _load_municipal(Inputs(spark, data_dir), warehouse, district_counts)
    facts_df = views.vote_facts(warehouse.tables(), require_party=False)
    inserted_df = facts_df.filter(col("vote_id") > report.last_ids[VOTES])
    return inserted_df.drop("vote_id", "election_type", "party_label")


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | Database | None = None,
    district_counts: DistrictCounts = "first_file",
    department: str | None = None,
) -> DataFrame:
    """Clean both station tables, load them into one warehouse and enforce its key constraints.

    The warehouse is created on first use. ``department`` is a pattern that filters the presidential
    rows; municipal rows have no department. Returns the stored vote facts.
    """
    inputs = Inputs(spark, data_dir)
    stations_df = presidential.filter_department(
        inputs.table("presidential_stations"), department
    )
    result_dfs = inputs.presidential_results(stations_df), inputs.municipal_results()
    return _load_both(open_store(spark, output_dir), *result_dfs, district_counts)


def ingest_all_summed_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``ingest_all``, but a municipal district's counts are summed over its files.

    Counts and votes then come from the same files, so a district's votes exceed its valid ballots
    only if they already do in one of those files, for example when a count is missing.
    """
    return ingest_all(spark, data_dir, output_dir, district_counts="sum")


def ingest_source_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | Database | None = None,
    delivery_dir: str | None = None,
    district_counts: DistrictCounts = "first_file",
    department: str | None = None,
    recreate: bool = False,
) -> DataFrame:
    """Like ``ingest_all``, but read a folder of raw presidential files and municipal workbooks.

    Unreadable files, malformed lines and rejected rows are reported alongside the warehouse tables.
    With ``recreate``, the six tables are dropped and recreated after the files have been read.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = open_store(spark, output_dir)
    delivery = inputs.delivery(delivery_dir)
    reports_dir = warehouse.reports_folder()
    rules_df = inputs.table("surname_rules")
    result_dfs = run_concurrently(
        spark,
        lambda: files.presidential_results(delivery, reports_dir, rules_df, department),
        lambda: inputs.municipal_results(
            parse_station_rows(files.load_sheet_rows(delivery, reports_dir))
        ),
    )
    return _load_both(
        warehouse.create() if recreate else warehouse, *result_dfs, district_counts
    )


def reconcile_warehouse_with_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored vote facts with those of a fresh ingest, by their natural keys.

    Reports facts that earlier loads left missing, duplicated or stale. The warehouse is unchanged.
    """
    expected_df = ingest_all(spark, data_dir, create_scratch_folder(spark))
    return repair.compare_facts(
        views.vote_facts(Inputs(spark, data_dir).warehouse()), expected_df
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a municipal load failing before it writes votes, then resume it and rerun it.

    Returns each table's row count at the start, after the resumed load and after the rerun.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    with suppress(_SimulatedFailure):
        _load_municipal(inputs, _FailOnVotesWarehouse(spark, folder))

    tables_by_stage = {"rows_before": inputs.warehouse()}
    for stage in ("rows_after", "rows_after_repeat"):
        warehouse = Warehouse(spark, folder)
        _load_municipal(inputs, warehouse)
        tables_by_stage[stage] = warehouse.tables()
    return row_counts(**tables_by_stage)


def reload_one_election(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2020
) -> DataFrame:
    """Replace one year's municipal election with freshly cleaned results; return its vote facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    stations_df = inputs.table("municipal_stations").filter(col("annee") == year)
    staged_df, _ = run_concurrently(
        spark,
        lambda: load.stage_load_rows(
            load.municipal_load_rows(inputs.municipal_results(stations_df))
        ),
        lambda: warehouse.open_or_copy(inputs.warehouse()),
    )
    maintenance.delete_election(warehouse, MUNICIPAL, year)
    load.load_results(warehouse, staged_df)

    is_municipal = match_key("election_type") == match_key_of(MUNICIPAL)
    return (
        views.vote_facts(warehouse.tables(), require_party=False)
        .filter(is_municipal & (col("annee") == year))
        .drop("vote_id", "election_type", "annee", "party_label")
    )


def load_new_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new municipal candidates and parties into the warehouse; return the new candidates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    staged_df, _ = run_concurrently(
        spark,
        lambda: load.stage_load_rows(
            load.municipal_load_rows(inputs.municipal_results())
        ),
        lambda: warehouse.open_or_copy(inputs.warehouse(PARTIES, CANDIDATES)),
    )
    loader = load.Loader(warehouse)
    loader.add_parties(staged_df)
    loader.add_candidates(staged_df)
    candidates_df = views.candidates_with_party(warehouse.tables([PARTIES, CANDIDATES]))
    return candidates_df.filter(col("id") > loader.last_ids[CANDIDATES])


def resolve_keys_strict(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Before a presidential load, report which results match exactly one stored row for each key.

    With ``strict``, raise unless all of them do. The warehouse is not modified.
    """
    inputs = Inputs(spark, data_dir)
    tables = inputs.warehouse(ELECTIONS, DISTRICTS, CANDIDATES, TURNOUT)
    resolved_df = keys.resolve_keys(tables, inputs.presidential_results(), PRESIDENTIAL)
    if strict:
        resolved_df = materialize(resolved_df)
        keys.require_resolved(resolved_df)
    return resolved_df


def _load_municipal(
    inputs: Inputs, warehouse: Store, district_counts: DistrictCounts = "first_file"
) -> load.LoadReport:
    staged_df, _ = run_concurrently(
        inputs.spark,
        lambda: load.stage_load_rows(
            load.municipal_load_rows(inputs.municipal_results())
        ),
        lambda: warehouse.exists() or warehouse.open_or_copy(inputs.warehouse()),
    )
    return load.load_results(warehouse, staged_df, district_counts)


def _load_both(
    warehouse: Store,
    presidential_results: DataFrame,
    municipal_results: DataFrame,
    district_counts: DistrictCounts,
) -> DataFrame:
    presidential_df, municipal_df, _ = run_concurrently(
        warehouse.spark,
        lambda: load.stage_load_rows(load.presidential_load_rows(presidential_results)),
        lambda: load.stage_load_rows(load.municipal_load_rows(municipal_results)),
        warehouse.open_or_create,
    )
    load.load_results(
        warehouse, presidential_df.unionByName(municipal_df), district_counts
    )
    tables = warehouse.tables()
    constraints.enforce_constraints(tables)
    return views.vote_facts(tables).drop("vote_id")


class _SimulatedFailure(Exception):
    """An injected failure used to test load recovery."""


class _FailOnVotesWarehouse(Warehouse):
    """A warehouse that raises when a load appends to the votes table."""

    def append(self, name: str, df: DataFrame) -> None:
        if name == VOTES:
            raise _SimulatedFailure
        super().append(name, df)
