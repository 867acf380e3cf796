"""Tests for data quality checks on polling stations, sheets and candidate names."""

from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from tallyworks.plans import audits
from tallyworks.plans import names as name_jobs
from tallyworks.quality import names, sheets, stations
from tallyworks.sources.versions import StoredTable
from tests.brute_force import edit_distance, lowest_reachable, without_case_or_accents
from tests.builders import (
    LOOKUP_SCHEMA,
    SHEET_ROWS_SCHEMA,
    STATIONS_SCHEMA,
    make_data_folder,
    make_sheet_row,
    make_station_row,
)
from tests.checks import assert_rows, collect_sorted_rows


def read_roster_and_lookup(data_dir: str) -> tuple[set[str], dict[str, str]]:
    lines = pq.read_table(f"{data_dir}/roster_lines.parquet")["line_text"].to_pylist()
    lookup = pq.read_table(f"{data_dir}/party_lookup.parquet").to_pydict()
    return {line.strip() for line in lines} - {""}, dict(
        zip(lookup["full_name"], lookup["party"])
    )


def test_each_station_row_is_either_valid_or_quarantined(spark, frame, tmp_path, out):
    rows = [
        make_station_row(1),
        make_station_row(2, abstentions=None, blancs=-3),
        make_station_row(
            3, (None, "Lise", 140), code_bureau=None, libelle_circonscription="unique"
        ),
    ]
    data_dir = make_data_folder(
        tmp_path, presidential_stations=frame(rows + rows, STATIONS_SCHEMA)
    )
    assert_rows(
        audits.validate_station_rows(spark, data_dir, out).select(
            "line_id", "rule", "gap"
        ),
        [
            (2, "missing_count", None),
            (2, "negative_count", None),
            (2, "ballot_sum", 6),
            (3, "missing_place", None),
            (3, "bad_district_label", None),
            (3, "missing_name", None),
            (3, "vote_sum", 5),
        ],
    )
    assert collect_sorted_rows(
        StoredTable(spark, f"{out}/valid").read(), "line_id"
    ) == [(1,), (1,)]
    assert StoredTable(spark, f"{out}/quarantine").read().count() == 4


def test_percentages_are_compared_without_rounding(frame):
    published = [
        "12,51",
        "12,510000001",
        "12,49",
        "12,489999999",
        " 12.5\xa0",
        "",
        None,
    ]
    rows = [
        make_station_row(n, ("ORME", "Lise", 25, text))
        for n, text in enumerate(published)
    ]
    rows.append(
        make_station_row(7, ("ORME", "Lise", 10**18, "12,51"), inscrits=8 * 10**18)
    )
    rows.append(
        make_station_row(8, ("ORME", "Lise", 10**18, "12,51"), inscrits=8 * 10**18 + 1)
    )
    rows.append(make_station_row(9, ("ORME", "Lise", 25, None), inscrits=0))
    assert_rows(
        stations.find_invalid_percentages(frame(rows, STATIONS_SCHEMA)).select(
            "line_id", "problem"
        ),
        [
            (1, "mismatch"),
            (3, "mismatch"),
            (5, "unreadable"),
            (6, "missing"),
            (8, "mismatch"),
        ],
    )


def test_sheet_audit_counts_duplicate_rows_once(frame):
    cells = [("M. PIN Luc", "x"), ("PIN Luc ", "1"), (None, "x"), ("", None)]
    duplicate = make_sheet_row("a", 2, *cells, tour=2)
    rows = [
        duplicate,
        duplicate,
        make_sheet_row("a", 3, num_circ=None),
        make_sheet_row("b", 2, annee=None),
    ]
    assert_rows(
        sheets.audit_sheets(frame(rows, SHEET_ROWS_SCHEMA)),
        [
            ("data/2020/1/a", 2, 1, 1, 1, 1, 2, 1, 1),
            ("data/2020/1/b", 1, 0, 1, 0, 1, 0, 0, 0),
        ],
    )


def test_roster_audit_reads_text_roster_and_csv_lookup(spark, tmp_path):
    (tmp_path / "party_lookup.csv").write_text(
        "full_name,party\nORME Lise,G\nPIN Luc ,D\n"
    )
    roster_path = tmp_path / "roster.txt"
    roster_path.write_bytes(
        "\tORME Lise\xa0\r\n\nÉRABLE Zoé\nÉRABLE Zoé \n".encode("utf-8-sig")
    )
    assert_rows(
        name_jobs.audit_roster(spark, str(tmp_path), roster_file=str(roster_path)),
        [("ÉRABLE Zoé", "missing_from_lookup", 2), ("PIN Luc ", "unused_in_lookup", 0)],
    )


def test_suggestions_match_brute_force(spark, medium_data):
    roster, lookup = read_roster_and_lookup(medium_data)
    expected = []
    for name in roster - lookup.keys():
        ranked_entries = sorted(
            (edit_distance(name, entry, 2), entry) for entry in lookup
        )
        distance, entry = ranked_entries[0]
        n_nearest = sum(
            other_distance == distance for other_distance, _ in ranked_entries
        )
        best_match = (entry, lookup[entry], distance, n_nearest)
        expected.append(
            (name, *best_match) if distance <= 2 else (name, None, None, None, 0)
        )
    assert_rows(name_jobs.suggest_lookup_matches(spark, medium_data), expected)


def test_suggestions_break_ties_lexicographically(frame):
    lookup_df = frame(
        [("PIN Luc", "G"), ("PAN Luc", "D"), ("PAN Lux", "C")], LOOKUP_SCHEMA
    )
    roster_df = frame(
        [("PÎN Luc",), ("PÎN Luc",), ("PIN Luc",), ("IF",)], "name string"
    )
    assert_rows(
        names.suggest_matches(roster_df, lookup_df),
        [("PÎN Luc", "PAN Luc", "D", 1, 2), ("IF", None, None, None, 0)],
    )


def test_name_clusters_match_brute_force(spark, small_data):
    roster, lookup = read_roster_and_lookup(small_data)
    normalized = {
        name: without_case_or_accents(name)
        for name in roster | set(map(str.strip, lookup))
    }
    pairs = combinations(normalized, 2)
    edges = [
        (a, b) for a, b in pairs if edit_distance(normalized[a], normalized[b], 1) <= 1
    ]
    roots = lowest_reachable(edges + [(name, name) for name in normalized])
    members = defaultdict(set)
    parties = defaultdict(set)
    for name, root in roots.items():
        members[root].add(name)
    for entry, party in lookup.items():
        parties[roots[entry.strip()]].add(party)
    assert_rows(
        name_jobs.candidate_name_clusters(spark, small_data),
        [
            (name, root, len(members[root]), len(parties[root]))
            for name, root in roots.items()
        ],
    )


def test_name_clustering_is_transitive_over_long_typo_chain(frame):
    chain = [("É" * n + "x" * (40 - n),) for n in range(41)]
    lookup_df = frame(
        [(" " + "e" * 40, "G"), ("x" * 40, "g"), ("PIN Luc", "G"), (" ", "D")],
        LOOKUP_SCHEMA,
    )
    clusters_df = names.cluster_names(frame(chain, "name string"), lookup_df)
    assert_rows(
        clusters_df.drop("name").distinct(), [("e" * 40, 42, 2), ("PIN Luc", 1, 1)]
    )
