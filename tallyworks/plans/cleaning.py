"""Jobs that clean the station tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.cleaning import municipal, presidential
from tallyworks.cleaning.presidential import LOCATION_COLUMNS, ROUND_KEY
from tallyworks.operators.numbering import number_rows
from tallyworks.operators.slots import slot_column, get_slot_numbers, unpivot_slots
from tallyworks.operators.statistics import correlation_matrix
from tallyworks.plans.inputs import DEFAULT_DEPARTMENT, Inputs
from tallyworks.session import run_concurrently
from tallyworks.sources import exports
from tallyworks.sources.versions import save_table
from tallyworks.storage import exists, materialize, resolve_output_folder
from tallyworks.warehouse.schema import TURNOUT_COUNTS

log = logging.getLogger(__name__)


def clean_presidential_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    department: str = DEFAULT_DEPARTMENT,
) -> DataFrame:
    """Aggregate one department's presidential stations into district extracts, one CSV per round.

    ``department`` is a pattern matched within the department label. Writes ``extracts``, and
    returns its content unpivoted to one row per extract row and candidate slot.
    """
    inputs = Inputs(spark, data_dir)
    stations_df = presidential.filter_department(
        inputs.table("presidential_stations"), department
    )
    extracts_df = materialize(
        presidential.district_extracts(stations_df, inputs.table("surname_rules"))
    )
    exports.write_extracts(
        extracts_df, f"{resolve_output_folder(spark, output_dir)}/extracts"
    )
    row_key = [*ROUND_KEY, "row_index"]
    return unpivot_slots(
        extracts_df, [*row_key, *LOCATION_COLUMNS, *TURNOUT_COUNTS], ["bord"]
    ).select(
        *row_key,
        "slot",
        *LOCATION_COLUMNS,
        "nom",
        "prenom",
        "bord",
        "voix",
        *TURNOUT_COUNTS,
    )


def clean_presidential_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all presidential station rows to one row per round, district and candidate.

    Writes ``results``, ``rejected_stations`` with their reasons, and ``surnames_without_party``.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    stations_df = inputs.table("presidential_stations")
    results_df, _ = run_concurrently(
        spark,
        lambda: save_table(
            inputs.presidential_results(stations_df), f"{folder}/results"
        ),
        lambda: save_table(
            presidential.rejected_stations(stations_df), f"{folder}/rejected_stations"
        ),
    )
    save_table(
        presidential.find_unmatched_surnames(results_df),
        f"{folder}/surnames_without_party",
    )
    return results_df


def clean_municipal_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate municipal sheet rows to one row per file, round, district and candidate.

    Writes the CSV ``municipal_results``, plus ``dropped_rows`` and ``non_numeric_cells`` reports.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    stations_df = inputs.table("municipal_stations")
    results_df, *_ = run_concurrently(
        spark,
        lambda: materialize(inputs.municipal_results(stations_df)),
        lambda: save_table(
            municipal.find_rows_missing_keys(stations_df), f"{folder}/dropped_rows"
        ),
        lambda: save_table(
            municipal.find_non_numeric_cells(stations_df), f"{folder}/non_numeric_cells"
        ),
    )
    exports.write_csv(
        results_df.select(*municipal.RESULT_COLUMNS), f"{folder}/municipal_results"
    )
    return results_df


def extract_candidate_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted, distinct candidate names from the municipal sheets to ``roster``."""
    names_df = municipal.candidate_roster(
        Inputs(spark, data_dir).table("municipal_stations")
    )
    roster_df = number_rows(names_df, "line_no", ["name"], start=1)
    path, n_names = run_concurrently(
        spark,
        lambda: exports.write_name_list(
            roster_df, f"{resolve_output_folder(spark, output_dir)}/roster"
        ),
        roster_df.count,
    )
    log.info("Wrote %d candidate names to %s", n_names, path)
    return roster_df


def extract_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2022,
    tour: int = 1,
) -> DataFrame:
    """Save a round's nationwide extract to ``extracts``, and correlate its numeric columns.

    The matrix shows how candidate votes and turnout counts correlate across districts.
    """
    inputs = Inputs(spark, data_dir)
    stations_df = inputs.table("presidential_stations")
    round_df = stations_df.filter((col("annee") == year) & (col("tour") == tour))
    extracts_df = materialize(
        presidential.district_extracts(round_df, inputs.table("surname_rules"))
    )
    folder = exports.write_extracts(
        extracts_df, f"{resolve_output_folder(spark, output_dir)}/extracts"
    )

    path = f"{folder}/{year}/{tour}"
    saved_df = exports.read_extract(spark, path) if exists(spark, path) else extracts_df
    saved_columns = saved_df.columns
    vote_columns = {
        f"voix{slot}": slot_column("voix", slot)
        for slot in get_slot_numbers(stations_df)
    }
    numeric_df = saved_df.selectExpr(
        *TURNOUT_COUNTS,
        *(
            f"{column if column in saved_columns else 'NULL'} AS {alias}"
            for alias, column in vote_columns.items()
        ),
        *ROUND_KEY,
    )
    return correlation_matrix(numeric_df, numeric_df.columns)
