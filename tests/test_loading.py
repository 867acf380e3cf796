"""Tests for warehouse loads: precedence, idempotency, failure recovery and surrogate keys."""

import pytest
from pyspark.sql import functions as F

from tallyworks.cleaning import municipal, presidential
from tallyworks.errors import IntegrityError, TallyError
from tallyworks.plans import ingest, reports
from tallyworks.plans.inputs import Inputs
from tallyworks.sources.station_files import STATION_HEADERS
from tallyworks.sources.versions import StoredTable
from tallyworks.warehouse import constraints, load, views
from tallyworks.warehouse.database import embedded_database
from tallyworks.warehouse.schema import (
    CANDIDATES,
    TABLE_LOAD_ORDER,
    PARTIES,
    TURNOUT,
    VOTES,
)
from tallyworks.warehouse.store import Warehouse
from tests.builders import (
    LOOKUP_SCHEMA,
    RULES_SCHEMA,
    SHEET_ROWS_SCHEMA,
    STATIONS_SCHEMA,
    make_data_folder,
    make_sheet_row,
    make_station_row,
    make_warehouse_tables,
)
from tests.checks import assert_rows, collect_sorted_rows


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {name: collect_sorted_rows(df) for name, df in warehouse.tables().items()}


@pytest.fixture
def municipal_rows(frame):
    """Return staged rows for one district split across two files.

    Includes an alternate spelling of a name and a candidate with no party.
    """
    second_file_cells = [("ORME Lise", "40"), ("INCONNU Paul", "30"), ("IF Zoé", "5")]
    rows = [
        make_sheet_row("a", 2, ("ORMÉ Lise", "1"), ("PIN Luc", "0")),
        make_sheet_row("b", 2, *second_file_cells, nb_inscr=300),
    ]
    lookup_df = frame(
        [("ORME Lise", "g "), ("PIN Luc", "éco"), ("IF Zoé", "ECO")], LOOKUP_SCHEMA
    )
    results_df = municipal.district_results(
        frame(rows, SHEET_ROWS_SCHEMA), lookup_df, frame([], RULES_SCHEMA)
    )
    return load.stage_load_rows(load.municipal_load_rows(results_df))


def test_create_seeds_warehouse_and_drops_loaded_rows(spark, out, municipal_rows):
    warehouse = Warehouse(spark, out).create()
    seeded_tables = collect_tables(warehouse)
    assert [len(seeded_tables[name]) for name in TABLE_LOAD_ORDER] == [
        11,
        18,
        4,
        0,
        0,
        0,
    ]
    load.load_results(warehouse, municipal_rows)
    assert collect_tables(warehouse.open_or_create()) != seeded_tables
    assert collect_tables(warehouse.create()) == seeded_tables


@pytest.mark.parametrize(
    ("district_counts", "registered"), [("first_file", 100), ("sum", 400)]
)
def test_load_aggregates_votes_across_files_and_name_variants(
    spark, out, municipal_rows, district_counts, registered
):
    warehouse = Warehouse(spark, out).create()
    report = load.load_results(warehouse, municipal_rows, district_counts)
    facts_df = views.vote_facts(warehouse.tables())
    assert_rows(
        facts_df.select("nom", "party_label", "voix", "inscrits", "abstentions"),
        [
            (
                *fact,
                registered,
                registered - (60 if district_counts == "first_file" else 120),
            )
            for fact in [("ORME", "G", 41), ("PIN", "ECO", 0), ("IF", "ECO", 5)]
        ],
    )
    assert collect_sorted_rows(report.rejected, "nom", "voix") == [("INCONNU", 30)]


def test_database_load_matches_file_based_load(spark, out, municipal_rows):
    warehouse = Warehouse(spark, out).create()
    with embedded_database(spark) as database:
        database.copy_warehouse(warehouse.tables())
        for store in (warehouse, database, database):
            assert load.load_results(store, municipal_rows).rejected.count() == 1
        expected = views.vote_facts(warehouse.tables()).drop("vote_id").collect()
        assert_rows(views.vote_facts(database.tables()).drop("vote_id"), expected)


def test_load_filters_by_department(spark, frame, tmp_path):
    labels = ["Paris", "Ailleurs", None]
    stations = [
        make_station_row(n, libelle_departement=label) for n, label in enumerate(labels)
    ]
    data_dir = make_data_folder(
        tmp_path,
        presidential_stations=frame(stations, STATIONS_SCHEMA),
        municipal_stations=frame(
            [make_sheet_row("a", 2, ("ORME Lise", "7"))], SHEET_ROWS_SCHEMA
        ),
        surname_rules=frame([("ORME", None, "G")], RULES_SCHEMA),
        party_lookup=frame([], LOOKUP_SCHEMA),
    )
    assert collect_sorted_rows(
        ingest.ingest_all(spark, data_dir, department="PARIS"), "voix"
    ) == [(7,), (100,)]


def test_loaded_warehouse_is_queryable_with_sql(spark, out, municipal_rows):
    warehouse = Warehouse(spark, out).create()
    load.load_results(warehouse, municipal_rows)
    views.register_views(warehouse.tables())
    query = "SELECT sum(voix) FROM votes UNION ALL SELECT sum(voix) FROM vote_facts"
    assert collect_sorted_rows(spark.sql(query)) == [(46,), (46,)]


def test_invalid_district_counts_mode_raises_before_any_write(
    spark, out, municipal_rows
):
    with pytest.raises(TallyError, match="district_counts"):
        load.load_results(Warehouse(spark, out), municipal_rows, "last_file")
    assert not Warehouse(spark, out).exists([PARTIES])


def test_candidate_party_comes_from_latest_presidential_row(
    spark, frame, out, municipal_rows
):
    stations = [make_station_row(1, ("Orme", "Lise", 1), annee=2017)]
    stations.append(make_station_row(2, ("orme", "LISE", 2), tour=2))
    rules_df = frame([("Orme", None, "C"), ("orme", None, "D")], RULES_SCHEMA)
    results_df = presidential.district_results(
        frame(stations, STATIONS_SCHEMA), rules_df
    )
    warehouse = Warehouse(spark, out).create()
    staged_df = municipal_rows.unionByName(
        load.stage_load_rows(load.presidential_load_rows(results_df))
    )
    load.load_results(warehouse, staged_df)
    facts_df = views.vote_facts(warehouse.tables()).filter("lower(nom) = 'orme'")
    assert (
        collect_sorted_rows(facts_df, "nom", "prenom", "party_label")
        == [("orme", "LISE", "D")] * 3
    )


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(spark, out, municipal_rows):
    existing_tables = make_warehouse_tables(
        spark, candidats=[(1, 2, "HÊTRE", "Ada")], votes=[(2**40, 2, 1, 9)]
    )
    warehouse = Warehouse(spark, out).open_or_copy(existing_tables)
    load.load_results(warehouse, municipal_rows)
    existing_violations = constraints.find_violations(existing_tables).collect()
    assert_rows(constraints.find_violations(warehouse.tables()), existing_violations)
    assert collect_sorted_rows(warehouse.read(VOTES), "id") == list(
        zip(range(2**40, 2**40 + 4))
    )


@pytest.mark.parametrize("table", TABLE_LOAD_ORDER)
def test_load_can_be_retried_after_failure_on_any_table(
    spark, out, municipal_rows, table
):
    class FailingWarehouse(Warehouse):
        def append(self, name, df):
            if name == table:
                raise OSError("a made-up outage")
            super().append(name, df)

    warehouse = Warehouse(spark, out).create(seeded=False)
    with pytest.raises(OSError):
        load.load_results(FailingWarehouse(spark, out), municipal_rows)
    partial_tables = collect_tables(warehouse)
    constraints.enforce_constraints(warehouse.tables())

    load.load_results(warehouse, municipal_rows)
    final_tables = collect_tables(warehouse)
    assert [len(final_tables[name]) for name in TABLE_LOAD_ORDER] == [2, 1, 1, 3, 1, 3]
    assert all(
        set(partial_tables[name]) <= set(final_tables[name])
        for name in TABLE_LOAD_ORDER
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_all,
        ingest.ingest_municipal,
        ingest.ingest_source_files,
        ingest.load_new_candidates,
    ],
)
def test_ingest_jobs_are_idempotent(spark, small_data, out, job):
    job(spark, small_data, out)
    first_run_tables = collect_tables(Warehouse(spark, out))
    job(spark, small_data, out)
    assert collect_tables(Warehouse(spark, out)) == first_run_tables


def test_vote_totals_reconcile_across_cleaning_load_and_reports(spark, small_data, out):
    def sum_votes(df, column="voix"):
        return df.agg(F.sum(column)).first()[0]

    inputs = Inputs(spark, small_data)
    cleaned_total = sum_votes(inputs.presidential_results()) + sum_votes(
        inputs.municipal_results(), "nb_voix"
    )
    loaded_total = sum_votes(ingest.ingest_all(spark, small_data, out))
    rejected_total = sum_votes(StoredTable(spark, f"{out}/rejected_votes").read())
    assert rejected_total > 0
    assert loaded_total + rejected_total == cleaned_total
    assert sum_votes(reports.party_results(spark, out), "votes") == loaded_total


def test_reload_is_idempotent_and_preserves_other_elections(spark, small_data, out):
    first_run_rows = collect_sorted_rows(
        ingest.reload_one_election(spark, small_data, out, year=2014)
    )
    assert (
        collect_sorted_rows(
            ingest.reload_one_election(spark, small_data, out, year=2014)
        )
        == first_run_rows
    )
    other_elections_filter = "NOT (election_type = 'Municipales' AND annee = 2014)"
    before_df = views.vote_facts(Inputs(spark, small_data).warehouse()).filter(
        other_elections_filter
    )
    assert_rows(
        views.vote_facts(Warehouse(spark, out).tables()).filter(other_elections_filter),
        before_df.collect(),
    )


def test_load_can_reject_district_codes_shared_across_departments(
    spark, frame, tmp_path, out
):
    stations_df = frame(
        [make_station_row(1), make_station_row(2, code_departement="07")],
        STATIONS_SCHEMA,
    )
    data_dir = make_data_folder(
        tmp_path,
        presidential_stations=stations_df,
        surname_rules=frame([], RULES_SCHEMA),
    )
    with pytest.raises(IntegrityError, match="several departments"):
        ingest.ingest_presidential(spark, data_dir, out, refuse_shared_codes=True)
    assert not Warehouse(spark, out).exists([PARTIES])


def test_strict_key_resolution_requires_unique_match(spark, frame, tmp_path):
    def make_data_dir(name: str, candidates: list[tuple]) -> str:
        warehouse_tables = make_warehouse_tables(
            spark,
            scrutins=[(1, "présidentielle ", 2022, 1)],
            circonscriptions=[(5, 1)],
            **{TURNOUT: [(7, 1, 5, 0, 0, 0, 0, 0)], CANDIDATES: candidates},
        )
        stations_df = frame([make_station_row(1, ("ORME", "Lise", 1))], STATIONS_SCHEMA)
        tables = {
            "presidential_stations": stations_df,
            "surname_rules": frame([], RULES_SCHEMA),
            **warehouse_tables,
        }
        return make_data_folder(tmp_path / name, **tables)

    unique_match_dir = make_data_dir(
        "single", [(3, 1, "Ormé", "Lise"), (4, 1, "OR%", "Lise")]
    )
    assert_rows(
        ingest.resolve_keys_strict(spark, unique_match_dir, strict=True),
        [(2022, 1, 1, "ORME", "Lise", "ok", 3, 7)],
    )
    ambiguous_match_dir = make_data_dir(
        "twins", [(3, 1, "Ormé", "Lise"), (4, 1, "ORME ", "Lise")]
    )
    with pytest.raises(IntegrityError, match="candidate_ambiguous"):
        ingest.resolve_keys_strict(spark, ambiguous_match_dir, strict=True)
