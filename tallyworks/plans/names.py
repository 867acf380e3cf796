"""Jobs that reconcile the candidate roster, the party lookup and the stored candidates."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cleaning import municipal
from tallyworks.plans.inputs import Inputs
from tallyworks.quality import names
from tallyworks.sources import exports
from tallyworks.storage import materialize, resolve_output_folder
from tallyworks.warehouse.schema import CANDIDATES, PARTIES


def audit_roster(
    spark: SparkSession, data_dir: str, roster_file: str | None = None
) -> DataFrame:
    """Find roster names missing from the party lookup, and unused lookup entries.

    The roster is the ``roster_lines`` table, or a UTF-8 ``roster_file`` with one name per line.
    """
    inputs = Inputs(spark, data_dir)
    if roster_file:
        roster = names.parse_roster_names(exports.read_name_list(spark, roster_file))
    else:
        roster = _read_roster(inputs)
    return names.compare_with_lookup(roster, inputs.table("party_lookup"))


def audit_sheet_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a new ``roster`` from the municipal sheet headers and audit it against the lookup."""
    inputs = Inputs(spark, data_dir)
    roster = materialize(municipal.candidate_roster(inputs.table("municipal_stations")))
    exports.write_name_list(
        roster, f"{resolve_output_folder(spark, output_dir)}/roster"
    )
    return names.compare_with_lookup(roster, inputs.table("party_lookup"))


def match_names_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each roster line to stored candidates by name, ignoring case and accents."""
    inputs = Inputs(spark, data_dir)
    return names.match_stored_candidates(
        _read_roster(inputs), inputs.warehouse_table(CANDIDATES)
    )


def candidate_party_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates whose stored party differs from the lookup. Loads keep the stored party."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.warehouse(PARTIES, CANDIDATES)
    return names.find_party_conflicts(tables, inputs.table("party_lookup"))


def suggest_lookup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest lookup entry and its party for each unmatched roster name."""
    inputs = Inputs(spark, data_dir)
    return names.suggest_matches(_read_roster(inputs), inputs.table("party_lookup"))


def candidate_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each candidate name so they can share one lookup entry."""
    inputs = Inputs(spark, data_dir)
    return names.cluster_names(_read_roster(inputs), inputs.table("party_lookup"))


def _read_roster(inputs: Inputs) -> DataFrame:
    return names.parse_roster_names(inputs.table("roster_lines"))
