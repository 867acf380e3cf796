"""Party-level results and the winners, swings and margins derived from them.

Window functions here run only over the election calendar or over aggregated party results, which
have one row per district, party and round regardless of the number of votes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    least,
    min_by,
    row_number,
    struct,
)

from tallyworks.functions.numbers import safe_ratio
from tallyworks.operators.joins import join_lookup

ELECTION_KEY = ("election_type", "election_year")
CONTEST_KEY = (*ELECTION_KEY, "district_code")


def party_results(flat_votes: DataFrame) -> DataFrame:
    """Compute votes, vote share and turnout per election round, district and party.

    District counts are repeated on every vote row, so they are aggregated with max instead of sum.
    """
    return (
        flat_votes.groupBy(
            *ELECTION_KEY, "election_round", "district_code", "party_label"
        )
        .agg(
            F.sum("votes").alias("votes"),
            *(
                F.max(column).alias(column)
                for column in ("inscrits", "votants", "exprimes")
            ),
        )
        .withColumns(
            {
                "vote_share": safe_ratio("votes", "exprimes"),
                "turnout": safe_ratio("votants", "inscrits"),
            }
        )
    )


def filter_election(
    results: DataFrame,
    election_type: str,
    year: int | None = None,
    election_round: int | None = None,
) -> DataFrame:
    """Filter results by election type and, optionally, by year and round."""
    filters = {
        "election_type": election_type,
        "election_year": year,
        "election_round": election_round,
    }
    for column, value in filters.items():
        if value is not None:
            results = results.filter(col(column) == value)
    return results


def filter_latest_election(results: DataFrame, election_type: str) -> DataFrame:
    """Filter to the latest year of an election type. The result is empty if the type has no rows."""
    (year,) = (
        filter_election(results, election_type).agg(F.max("election_year")).first()
    )
    return filter_election(results, election_type, year)


def winner_sort_key() -> Column:
    """Return a key that sorts a district's winner first: last round, highest share, lowest label."""
    return expr("struct(-election_round, -vote_share, party_label)")


def district_winners(results: DataFrame) -> DataFrame:
    """Return the top party by share in each district's final round; ties go to the lowest label."""
    winner = struct("election_round", "party_label", "votes", "vote_share", "turnout")
    max_tied_label = expr(
        "max(struct(election_round, vote_share, party_label)).party_label"
    )
    return (
        results.groupBy(*CONTEST_KEY)
        .agg(
            min_by(winner, winner_sort_key()).alias("winner"),
            max_tied_label.alias("rival"),
        )
        .selectExpr(
            *CONTEST_KEY,
            "winner.election_round AS final_round",
            "winner.party_label AS winner_party",
            "winner.votes",
            "winner.vote_share",
            "winner.turnout",
            "rival != winner.party_label AS tied",
        )
    )


def election_years(results: DataFrame) -> DataFrame:
    """Return each distinct election with the ``previous_year`` and ``next_year`` of its type."""
    year_window = Window.partitionBy("election_type").orderBy("election_year")
    return (
        results.select(*ELECTION_KEY)
        .distinct()
        .withColumn("previous_year", lag("election_year").over(year_window))
        .withColumn("next_year", lead("election_year").over(year_window))
    )


def last_two_years(results: DataFrame) -> DataFrame:
    """Return each election type's two latest years, marked ``usable`` for modeling if both exist."""
    return (
        election_years(results)
        .groupBy("election_type")
        .agg(
            count("*").cast("int").alias("n_years"),
            F.max("previous_year").alias("previous_year"),
            F.max("election_year").alias("latest_year"),
            (count("*") >= 2).alias("usable"),
        )
    )


def party_swing(results: DataFrame) -> DataFrame:
    """Compute each party's change in share per district since the last election of the same type.

    ``results`` must contain a single round. Only districts present in both elections are compared.
    """
    aligned = _align_with_previous_election(
        results, "party_label", "vote_share"
    ).repartition(*CONTEST_KEY)
    district_window = Window.partitionBy(*CONTEST_KEY)
    return (
        aligned.groupBy(*CONTEST_KEY, "party_label", "previous_year")
        .agg(
            expr("max(vote_share) FILTER (WHERE is_now) AS now"),
            expr("max(vote_share) FILTER (WHERE NOT is_now) AS before"),
        )
        .withColumn(
            "in_both",
            least(*(count(c).over(district_window) for c in ("now", "before"))) > 0,
        )
        .filter("in_both")
        .selectExpr(
            *CONTEST_KEY,
            "party_label",
            "previous_year",
            "coalesce(now, 0D) AS vote_share",
            "coalesce(before, 0D) AS previous_share",
            "coalesce(now, 0D) - coalesce(before, 0D) AS swing",
            "CASE WHEN before IS NULL THEN 'new' WHEN now IS NULL THEN 'gone' ELSE 'both' END"
            " AS presence",
        )
    )


def district_flips(winners: DataFrame) -> DataFrame:
    """Count the districts each party held or lost to each rival since the previous election."""
    transitions = (
        _align_with_previous_election(winners, "winner_party")
        .groupBy(*CONTEST_KEY, "previous_year")
        .agg(
            expr("max(winner_party) FILTER (WHERE NOT is_now) AS from_party"),
            expr("max(winner_party) FILTER (WHERE is_now) AS to_party"),
        )
        .dropna()
    )
    n_previously_held = F.sum("n_districts").over(
        Window.partitionBy(*ELECTION_KEY, "from_party")
    )
    return (
        transitions.groupBy(*ELECTION_KEY, "from_party", "to_party", "previous_year")
        .agg(count("*").alias("n_districts"))
        .withColumn("fraction", col("n_districts") / n_previously_held)
    )


def closest_races(results: DataFrame, top: int) -> DataFrame:
    """Return each election's ``top`` districts with the smallest winning margin in votes."""
    party_rank_window = Window.partitionBy(*CONTEST_KEY).orderBy(
        desc("election_round"), desc("votes"), "party_label"
    )
    runner_up = lead(struct("election_round", "party_label", "votes")).over(
        party_rank_window
    )
    races = (
        results.withColumns(
            {"place": row_number().over(party_rank_window), "second": runner_up}
        )
        .filter("place = 1 AND votes > 0 AND second.election_round = election_round")
        .selectExpr(
            *CONTEST_KEY,
            "election_round AS final_round",
            "party_label AS first_party",
            "second.party_label AS second_party",
            "votes AS first_votes",
            "second.votes AS second_votes",
            "votes - second.votes AS margin",
        )
    )
    # Spark applies this rank limit per task before the shuffle, so no task sorts a whole election.
    margin_window = Window.partitionBy(*ELECTION_KEY).orderBy("margin", "district_code")
    return races.select(
        *ELECTION_KEY,
        row_number().over(margin_window).alias("race_rank"),
        *races.drop(*ELECTION_KEY).columns,
    ).filter(col("race_rank") <= top)


def _align_with_previous_election(df: DataFrame, *value_cols: str) -> DataFrame:
    """Emit each row for its own election (``is_now``) and for the next election of the same type."""
    alignment_expr = """inline(array(
        struct(election_year, previous_year, true AS is_now),
        struct(next_year AS election_year, election_year AS previous_year, false AS is_now)
    ))"""
    return (
        join_lookup(df, election_years(df), ELECTION_KEY)
        .selectExpr("election_type", "district_code", *value_cols, alignment_expr)
        .filter("election_year IS NOT NULL AND previous_year IS NOT NULL")
    )
