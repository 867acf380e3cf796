"""Jobs that profile the raw station tables and run data quality checks on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.analysis import stations as station_figures
from tallyworks.cleaning import presidential
from tallyworks.cleaning.presidential import ROUND_KEY
from tallyworks.operators.statistics import estimate_cardinalities, profile_columns
from tallyworks.plans.inputs import Inputs
from tallyworks.quality import sheets, stations
from tallyworks.session import run_concurrently
from tallyworks.sources.versions import save_table
from tallyworks.storage import materialize, resolve_output_folder
from tallyworks.warehouse.schema import CANDIDATES


def profile_station_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, populated count and range of each presidential station column."""
    return profile_columns(Inputs(spark, data_dir).table("presidential_stations"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each presidential column's cardinality per round, to detect misaligned columns."""
    return estimate_cardinalities(
        Inputs(spark, data_dir).table("presidential_stations"), ROUND_KEY
    )


def approx_turnout_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate station turnout quantiles per department and presidential round."""
    stations_df = Inputs(spark, data_dir).table("presidential_stations")
    return station_figures.turnout_quantiles(stations_df, percentiles)


def approx_roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of municipal candidates per round, per year and overall."""
    stations_df = Inputs(spark, data_dir).table("municipal_stations")
    return station_figures.estimate_roster_sizes(stations_df)


def validate_station_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split presidential station rows into ``valid`` and ``quarantine``; return rule violations."""
    checked_df = stations.with_rule_violations(
        Inputs(spark, data_dir).table("presidential_stations")
    )
    valid_df = checked_df.filter("size(broken_rules) = 0").drop("broken_rules")
    folder = resolve_output_folder(spark, output_dir)
    quarantine_df, _ = run_concurrently(
        spark,
        lambda: save_table(
            checked_df.filter("size(broken_rules) > 0"), f"{folder}/quarantine"
        ),
        lambda: save_table(valid_df, f"{folder}/valid"),
    )
    violations_df = quarantine_df.selectExpr(
        "line_id", *ROUND_KEY, "inline(broken_rules)"
    )
    return violations_df.select("line_id", "rule", *ROUND_KEY, "gap").distinct()


def audit_published_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published percentages that are missing, unparseable or inconsistent with the counts."""
    return stations.find_invalid_percentages(
        Inputs(spark, data_dir).table("presidential_stations")
    )


def district_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district codes that several departments claim, and that a load would merge."""
    return stations.find_district_code_conflicts(
        Inputs(spark, data_dir).table("presidential_stations")
    )


def missing_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that reported in only one of a presidential election's two rounds."""
    return stations.find_missing_reports(
        Inputs(spark, data_dir).table("presidential_stations")
    )


def station_turnout_outliers(
    spark: SparkSession, data_dir: str, max_gap: float = 0.25
) -> DataFrame:
    """Find station turnout outliers relative to the district median, which are likely typos."""
    stations_df = Inputs(spark, data_dir).table("presidential_stations")
    return stations.find_turnout_outliers(stations_df, max_gap)


def surnames_without_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find presidential surnames that match no party rule, with the affected vote counts."""
    return presidential.find_unmatched_surnames(
        Inputs(spark, data_dir).presidential_results()
    )


def audit_municipal_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, unkeyed or misfiled rows, name collisions and invalid cells per workbook."""
    return sheets.audit_sheets(Inputs(spark, data_dir).table("municipal_stations"))


def reconcile_municipal_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per district how many municipal votes a load would keep, recover by name, or drop."""
    inputs = Inputs(spark, data_dir)
    results_df = materialize(inputs.municipal_results())
    return sheets.reconcile_votes(results_df, inputs.warehouse_table(CANDIDATES))
