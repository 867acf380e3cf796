"""Property-based tests for election results with internally consistent station counts."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.analysis import results
from tallyworks.cleaning import municipal, presidential
from tallyworks.operators.frames import local_frame
from tallyworks.quality.stations import with_rule_violations
from tests.builders import (
    LOOKUP_SCHEMA,
    PARTY_VOTES_SCHEMA,
    RULES_SCHEMA,
    SHEET_ROWS_SCHEMA,
    STATIONS_SCHEMA,
    make_sheet_row,
    make_station_row,
)
from tests.checks import collect_sorted_rows

# Limit the number of examples because each one runs Spark jobs.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

counts = st.integers(0, 10**8)
districts = st.integers(1, 3)
surnames = st.sampled_from(["ORME", "ORNE", "PIN", "", " PIN"])
ballots = st.lists(st.tuples(surnames, st.just("Lise"), counts), min_size=1, max_size=3)
returns = st.lists(
    st.tuples(districts, ballots, counts, counts), min_size=1, max_size=12
)


def make_balanced_station(
    line_id: int, district: int, slots: list, abstentions: int, blank_ballots: int
) -> tuple:
    valid_ballots = sum(votes for _, _, votes in slots)
    return make_station_row(
        line_id,
        *slots,
        libelle_circonscription=f"{district}eme",
        inscrits=abstentions + blank_ballots + valid_ballots,
        abstentions=abstentions,
        votants=blank_ballots + valid_ballots,
        blancs=blank_ballots,
        nuls=0,
        exprimes=valid_ballots,
    )


@few_examples
@given(returns)
def test_district_totals_reconcile_for_any_slot_order_and_partitioning(spark, records):
    def build_district_results(order_slots, n_partitions):
        rows = [
            make_balanced_station(n, district, order_slots(slots), *other_counts)
            for n, (district, slots, *other_counts) in enumerate(records)
        ]
        stations_df = local_frame(spark, rows, STATIONS_SCHEMA).repartition(
            n_partitions
        )
        assert (
            with_rule_violations(stations_df).filter("size(broken_rules) > 0").isEmpty()
        )
        rules_df = local_frame(spark, [("ORNE", "ORME", None)], RULES_SCHEMA)
        return presidential.district_results(stations_df, rules_df)

    baseline_df = build_district_results(list, 1)
    assert collect_sorted_rows(
        build_district_results(sorted, 5)
    ) == collect_sorted_rows(baseline_df)
    count_columns = ("inscrits", "abstentions", "votants", "exprimes", "blancs_nuls")
    for row in (
        baseline_df.groupBy("district_code", *count_columns)
        .agg(F.sum("voix"))
        .collect()
    ):
        assert row.inscrits == row.abstentions + row.votants
        assert row.votants == row.exprimes + row.blancs_nuls
        assert row.exprimes == row["sum(voix)"]


@few_examples
@given(
    st.lists(st.tuples(districts, st.lists(st.tuples(st.text(), counts))), min_size=1)
)
def test_municipal_cleaning_preserves_vote_total_for_any_header(spark, records):
    rows = [
        make_sheet_row(
            "a",
            n,
            *((header, str(votes)) for header, votes in cells),
            num_circ=district,
        )
        for n, (district, cells) in enumerate(records)
    ]
    lookup_dfs = local_frame(spark, [("", "G")], LOOKUP_SCHEMA), local_frame(
        spark, [("", "X", None)], RULES_SCHEMA
    )
    cleaned_df = municipal.district_results(
        local_frame(spark, rows, SHEET_ROWS_SCHEMA), *lookup_dfs
    )
    cleaned_total = sum(
        votes for (votes,) in collect_sorted_rows(cleaned_df, "nb_voix")
    )
    assert cleaned_total == sum(votes for _, cells in records for _, votes in cells)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(1, 2), districts, st.sampled_from("CDG"), st.integers(0, 2)
        )
    )
)
def test_every_district_has_exactly_one_winner(spark, records):
    votes_df = local_frame(
        spark, [("Municipales", 2020, *v, 9, 9, 9) for v in records], PARTY_VOTES_SCHEMA
    )
    winners_df = results.district_winners(results.party_results(votes_df))
    assert collect_sorted_rows(winners_df, "district_code") == sorted(
        {(district,) for _, district, _, _ in records}
    )
