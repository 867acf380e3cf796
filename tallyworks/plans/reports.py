"""Jobs that report on election results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.analysis import parties, results, stations
from tallyworks.operators.frames import require_rows, union_all
from tallyworks.operators.statistics import profile_columns
from tallyworks.plans.inputs import Inputs
from tallyworks.session import map_concurrently, run_concurrently
from tallyworks.sources.versions import save_table
from tallyworks.storage import materialize, resolve_output_folder
from tallyworks.warehouse import views
from tallyworks.warehouse.schema import PRESIDENTIAL, VOTES

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
PROBED_VOTES = 1_000


def flat_vote_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the six warehouse tables into one row per vote fact; raise if the result is empty."""
    tables = Inputs(spark, data_dir).warehouse()
    flat_votes = views.flat_votes(tables)
    # A small sample almost always proves the join is non-empty, without shuffling all votes twice.
    if views.flat_votes({**tables, VOTES: tables[VOTES].limit(PROBED_VOTES)}).isEmpty():
        require_rows(
            flat_votes, "The warehouse holds no vote whose references are all stored"
        )
    return flat_votes


def full_vote_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vote fact across all rounds, with all five district-level counts."""
    return views.full_votes(Inputs(spark, data_dir).warehouse())


def export_round_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the vote facts into the ``round_1`` and ``round_2`` datasets.

    Also writes the column ``profile`` of the joined table and logs a preview of each dataset.
    """
    votes = materialize(full_vote_view(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)

    def export_round(election_round: int) -> DataFrame:
        name = f"round_{election_round}"
        df = save_table(
            votes.filter(col("tour") == election_round).drop("tour"), f"{folder}/{name}"
        )
        log.info("%s begins:\n%s", name, "\n".join(map(str, df.take(PREVIEW_ROWS))))
        return df.select(lit(name).alias("dataset"), "*")

    datasets, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, export_round, (1, 2)),
        lambda: save_table(profile_columns(votes), f"{folder}/profile"),
    )
    return union_all(datasets)


def party_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes, vote share and turnout per party, election round and district."""
    return Inputs(spark, data_dir).party_results()


def district_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning party per district and election, with its vote share and the turnout."""
    return results.district_winners(party_results(spark, data_dir))


def latest_winners(
    spark: SparkSession, data_dir: str, election_type: str = PRESIDENTIAL
) -> DataFrame:
    """Return the winning party per district in the latest election of ``election_type``."""
    return results.district_winners(
        Inputs(spark, data_dir).latest_results({election_type: 1})
    )


def last_two_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each election type's last two years with results, and whether models can use it."""
    return results.last_two_years(views.flat_votes(Inputs(spark, data_dir).warehouse()))


def party_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-round share change per party and district since the previous election."""
    return results.party_swing(_first_round_results(spark, data_dir))


def district_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the districts each party held, or lost to each rival, between consecutive elections."""
    return results.district_flips(materialize(district_winners(spark, data_dir)))


def closest_races(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return each election's districts with the smallest vote gap between the top two parties."""
    return results.closest_races(party_results(spark, data_dir), top)


def cross_election_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate first-round municipal and presidential vote shares by party."""
    return parties.cross_election_correlation(_first_round_results(spark, data_dir))


def runoff_vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each party's first-round votes transferred in the latest presidential runoff."""
    return parties.runoff_transfers(
        Inputs(spark, data_dir).latest_results({PRESIDENTIAL: 1})
    )


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up presidential votes and shares by district, department and nation, after recounts."""
    inputs = Inputs(spark, data_dir)
    return stations.results_rollup(
        inputs.table("presidential_stations"), inputs.table("surname_rules")
    )


def municipal_turnout_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipal district's counts across all files with those of its first file."""
    return stations.municipal_turnout(
        Inputs(spark, data_dir).table("municipal_stations")
    )


def _first_round_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(party_results(spark, data_dir).filter("election_round = 1"))
