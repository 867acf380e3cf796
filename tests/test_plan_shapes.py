"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from tallyworks.operators.joins import join_lookup
from tallyworks.operators.numbering import number_rows
from tallyworks.plans import reports
from tallyworks.plans.catalog import get_jobs
from tallyworks.plans.inputs import Inputs
from tallyworks.warehouse import maintenance, views
from tallyworks.warehouse.schema import CANDIDATES, VOTES
from tests.builders import make_warehouse_tables
from tests.checks import configured, final_plan

# Lower the thresholds so Spark plans a few thousand rows as it would terabytes of data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_scanned_columns(df: DataFrame) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", final_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(scans)))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_applies_with_aggregated_lookup(skewed, how):
    lookup_df = skewed.groupBy("key").count()
    assert "skew=true" in final_plan(join_lookup(skewed, lookup_df, "key", how))


def test_vote_joins_use_skew_join_for_hot_candidate_key(spark, skewed):
    tables = make_warehouse_tables(
        spark,
        bords_politiques=[(1, "G")],
        circonscriptions=[(1, 1)],
        scrutins=[(1, "Presidentielle", 2022, 1)],
        candidats=[(0, 1, "ORME", "Lise")],
        scrutins_circonscriptions=[(1, 1, 1, 0, 0, 0, 0, 0)],
    )
    tables[VOTES] = skewed.selectExpr(
        "id", "key AS id_candidat", "id % 2 AS id_scrutin_circonscription", "id AS voix"
    )
    id_maps = {CANDIDATES: maintenance.build_sequential_id_map(tables[CANDIDATES])}
    for votes_df in (
        views.flat_votes(tables),
        maintenance.delete_rows(tables, {CANDIDATES: tables[CANDIDATES]})[VOTES],
        maintenance.rekey(tables, id_maps).tables[VOTES],
    ):
        assert "(skew=true) [id_candidat" in final_plan(votes_df)


def test_number_rows_distributes_hot_key_across_tasks(skewed):
    hot_key_df = number_rows(skewed, "n", ["key", "id"]).filter("key = 0")
    assert hot_key_df.select(input_file_name()).distinct().count() > 5


@pytest.mark.parametrize(
    "name",
    [
        "district_winners",
        "party_swing",
        "closest_races",
        "results_rollup",
        "build_feature_table",
        "station_turnout_outliers",
        "resolve_keys_strict",
        "suggest_lookup_matches",
        "reconcile_municipal_votes",
    ],
)
def test_plan_avoids_single_partition_broadcast_cross_join_and_python_udf(
    spark, small_data, name
):
    plan = final_plan(get_jobs()[name](spark, small_data))
    assert not re.findall("SinglePartition|Broadcast|CartesianProduct|EvalPython", plan)


def test_closest_races_applies_window_limit_before_shuffle(spark, small_data):
    assert "row_number(), 20, Partial" in final_plan(
        reports.closest_races(spark, small_data)
    )


def test_scans_prune_unused_columns(spark, small_data):
    with configured(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        presidential_cols = get_scanned_columns(
            Inputs(spark, small_data).presidential_results()
        )
        turnout_cols = get_scanned_columns(
            reports.municipal_turnout_across_files(spark, small_data)
        )
        party_cols = get_scanned_columns(reports.party_results(spark, small_data))
    assert "voix12" in presidential_cols and not presidential_cols & {
        "libelle_commune",
        "pct_voix_ins",
    }
    assert "nb_inscr" in turnout_cols and "candidate_cells" not in turnout_cols
    assert "label" in party_cols and not party_cols & {"nom", "prenom", "abstentions"}
