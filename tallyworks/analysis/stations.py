"""Metrics computed directly from station rows, bypassing the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    nullif,
    percentile_approx,
)

from tallyworks.cleaning import municipal, presidential
from tallyworks.cleaning.presidential import ROUND_KEY
from tallyworks.functions.numbers import safe_ratio
from tallyworks.functions.text import candidate_name
from tallyworks.operators.slots import (
    SLOT_FIELDS,
    slot_columns,
    get_slot_numbers,
    unpivot_slots,
)
from tallyworks.operators.statistics import SKETCH_PRECISION

# The rank error of an approximate quantile is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 1_000


def with_turnout(stations: DataFrame) -> DataFrame:
    """Add ``turnout`` to presidential station rows, dropping rows where it is undefined."""
    return stations.filter("inscrits > 0 AND votants IS NOT NULL").withColumn(
        "turnout", safe_ratio("votants", "inscrits")
    )


def recompute_turnout(stations: DataFrame) -> DataFrame:
    """Sum the five turnout counts per round and ``district_code`` from the latest station reports."""
    return (
        presidential.get_latest_district_reports(stations, presidential.STATION_COUNTS)
        .groupBy(*ROUND_KEY, col("code_circonscription").alias("district_code"))
        .agg(*presidential.turnout_aggregates())
    )


def results_rollup(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Roll up the latest reports into party votes and shares by district, department and nation."""
    district_key = [*ROUND_KEY, "code_departement", "code_circonscription"]
    reports = presidential.get_latest_district_reports(
        stations, slot_columns(SLOT_FIELDS, get_slot_numbers(stations))
    )
    votes_by_surname = (
        unpivot_slots(reports, district_key)
        .filter("voix IS NOT NULL")
        .groupBy(*district_key, "nom")
        .agg(F.sum("voix").alias("votes"))
    )
    area_levels_expr = """stack(3,
        'nation', 'all',
        'department', code_departement,
        'district', concat(code_departement, '/', code_circonscription)
    ) AS (area_level, area)"""
    area_key = [*ROUND_KEY, "area_level", "area"]
    return (
        presidential.with_party_label(votes_by_surname, rules)
        .selectExpr(*ROUND_KEY, area_levels_expr, "party_label", "votes")
        .groupBy(*area_key, "party_label")
        .agg(F.sum("votes").alias("votes"))
        .withColumn(
            "vote_share",
            safe_ratio("votes", F.sum("votes").over(Window.partitionBy(*area_key))),
        )
    )


def turnout_quantiles(stations: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of station turnout per round and department."""
    group_cols = [*ROUND_KEY, "code_departement"]
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        with_turnout(stations.filter("code_departement IS NOT NULL"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("turnout", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            *group_cols, "n_rows", "posexplode(quantiles) AS (position, turnout)"
        )
        .withColumn("percentile", lit(list(percentiles))[col("position")])
        .select(*group_cols, "percentile", "n_rows", "turnout")
    )


def municipal_turnout(stations: DataFrame) -> DataFrame:
    """Return each municipal district's turnout totals across files, plus its first file's counts."""
    return (
        municipal.aggregate_file_counts(stations)
        .groupBy(*municipal.DISTRICT_KEY)
        .agg(
            count("*").alias("n_files"),
            F.min("file_path").alias("first_file"),
            min_by("nb_inscr", "file_path").alias("first_inscrits"),
            min_by("nb_exprim", "file_path").alias("first_exprimes"),
            F.sum("nb_inscr").alias("inscrits"),
            (F.sum("nb_inscr") - F.sum("nb_votant")).alias("abstentions"),
            F.sum("nb_votant").alias("votants"),
            F.sum("nb_exprim").alias("exprimes"),
            F.sum("nb_bl_nul").alias("blancs_nuls"),
        )
        .withColumn("turnout", safe_ratio("votants", "inscrits"))
    )


def estimate_roster_sizes(stations: DataFrame) -> DataFrame:
    """Estimate the number of distinct municipal candidate names per round, per year and overall.

    Cells are scanned once to build a HyperLogLog sketch per round. The yearly and overall
    estimates merge those sketches.
    """
    round_sketches = (
        stations.dropna(subset=ROUND_KEY)
        .select(*ROUND_KEY, explode("candidate_cells.header").alias("header"))
        .withColumn("name", nullif(candidate_name("header"), lit("")))
        .groupBy(*ROUND_KEY)
        .agg(
            count("name").alias("n_cells"),
            hll_sketch_agg("name", SKETCH_PRECISION).alias("sketch"),
        )
        .filter("n_cells > 0")
    )
    scopes_expr = (
        "explode(array(concat(annee, '/', tour), string(annee), 'all')) AS scope"
    )
    return (
        round_sketches.selectExpr(scopes_expr, "n_cells", "sketch")
        .groupBy("scope")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_names"),
        )
    )
