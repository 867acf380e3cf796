"""Feature engineering: one labelled row per district and party in a target election."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, when

from tallyworks.analysis.results import winner_sort_key
from tallyworks.errors import NoDataError, TallyError
from tallyworks.operators.frames import collect_bounded
from tallyworks.warehouse.schema import MUNICIPAL, PRESIDENTIAL

log = logging.getLogger(__name__)

ROW_KEY = ("district_code", "party_label")
TARGET = "winning_party"
WON, LOST = "Won", "Lost"
ROUNDS = (1, 2)


class Election(NamedTuple):
    """An election identified by type and year, covering all of its rounds."""

    type: str
    year: int

    def matches(self) -> Column:
        """Return a predicate that selects this election's party results."""
        return (col("election_type") == self.type) & (col("election_year") == self.year)


@dataclass(frozen=True)
class ElectionRoles:
    """The target election used for labels and the three elections used for features."""

    target: Election
    target_year_1: Election
    secondary_year_1: Election
    secondary_year_2: Election

    def column_patterns(self) -> Mapping[str, Election]:
        """Map each feature column name template to its source election."""
        return {
            "target_{measure}_year_1_tour_{tour}": self.target_year_1,
            "secondary_{measure}_year_1_tour_{tour}": self.secondary_year_1,
            "secondary_{measure}_year_2_tour_{tour}": self.secondary_year_2,
        }


class ElectionHistory:
    """Historical party results, with an index of the elections and rounds they contain."""

    def __init__(self, party_results: DataFrame):
        self.results = party_results
        rounds_df = self.results.select(
            "election_type", "election_year", "election_round"
        ).distinct()
        self.rounds: dict[Election, list[int]] = {}
        for election_type, year, round_num in sorted(
            collect_bounded(rounds_df, "election rounds")
        ):
            self.rounds.setdefault(Election(election_type, year), []).append(round_num)
        if not self.rounds:
            raise NoDataError("The warehouse holds no results")

    def last_two(
        self, election_type: str, before: int | None = None
    ) -> tuple[Election, Election]:
        """Return the two latest elections of a type, oldest first, optionally before a year."""
        elections = [
            election
            for election in self.rounds
            if election.type == election_type
            and (before is None or election.year < before)
        ]
        if len(elections) < 2:
            period = "" if before is None else f" before {before}"
            raise NoDataError(
                f"Two years of {election_type!r} results{period} are needed; found {len(elections)}"
            )
        return elections[-2], elections[-1]

    def roles(
        self,
        target_type: str = PRESIDENTIAL,
        secondary_type: str = MUNICIPAL,
        target_year: int | None = None,
        past_only: bool = False,
    ) -> ElectionRoles:
        """Select the target and feature elections. The target defaults to the latest of its type.

        The secondary elections are the two latest of ``secondary_type``. With ``past_only``, they
        are the two latest before the target year, so future data cannot leak into the features.
        """
        if target_type == secondary_type:
            raise TallyError(
                "The two election types must differ, or the target becomes a feature"
            )
        if (
            target_year is not None
            and Election(target_type, target_year) not in self.rounds
        ):
            raise NoDataError(f"There are no {target_type!r} results for {target_year}")
        previous, target = self.last_two(target_type, target_year and target_year + 1)
        secondary = self.last_two(secondary_type, target.year if past_only else None)
        roles = ElectionRoles(target, previous, *secondary)
        rounds = {
            election: self.rounds[election] for election in (previous, *secondary)
        }
        log.info(
            "Building features with %s, of which these rounds were held: %s",
            roles,
            rounds,
        )
        return roles

    def feature_table(
        self, roles: ElectionRoles | None = None, rounds: Sequence[int] | None = ROUNDS
    ) -> DataFrame:
        """Build a labelled row per target district and party, with vote share and turnout by round.

        ``rounds=None`` creates columns for every round of each election. Turnout is a district
        feature, so it is set even where a party did not run. Missing values are filled with 0.0.

        Needs a single shuffle by district; each district has one row per party and election round.
        """
        roles = roles or self.roles()
        district_window = Window.partitionBy("district_code")
        agg_exprs = [
            F.min(when(roles.target.matches(), winner_sort_key())).alias("standing")
        ]
        features = {}
        for pattern, election in roles.column_patterns().items():
            in_election = election.matches()
            for round_num in self.rounds[election] if rounds is None else rounds:
                share_col = pattern.format(measure="share", tour=round_num)
                turnout_col = pattern.format(measure="turnout", tour=round_num)
                in_round = in_election & expr(f"election_round = {round_num}")
                agg_exprs.append(
                    F.max(when(in_round, col("vote_share"))).alias(share_col)
                )
                agg_exprs.append(
                    F.max(when(in_round, col("turnout"))).alias(turnout_col)
                )
                turnout_sql = f"min_by({turnout_col}, IF({turnout_col} IS NULL, NULL, party_label))"
                features[share_col] = col(share_col)
                features[turnout_col] = expr(turnout_sql).over(district_window)

        elections = [roles.target, *roles.column_patterns().values()]
        is_winner = col("standing") == F.min("standing").over(district_window)
        return (
            self.results.filter(
                reduce(or_, (election.matches() for election in elections))
            )
            .repartition("district_code")
            .groupBy(*ROW_KEY)
            .agg(*agg_exprs)
            .withColumns({TARGET: when(is_winner, WON).otherwise(LOST), **features})
            .filter("standing IS NOT NULL")
            .select(*ROW_KEY, TARGET, *features)
            .fillna(0.0, list(features))
        )


def build_district_table(features: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Pivot a feature table to one row per district with its winner, turnouts and party shares."""
    turnout_cols = [column for column in features.columns if "_turnout_" in column]
    share_cols = [column for column in features.columns if "_share_" in column]
    party_no = array_position(lit(list(parties)), col("party_label"))
    return (
        features.withColumn("party_no", party_no)
        .groupBy("district_code")
        .agg(
            expr(f"max(party_label) FILTER (WHERE {TARGET} = '{WON}') AS winner_party"),
            *(F.max(column).alias(column) for column in turnout_cols),
            *(
                expr(
                    f"sum(IF(party_no = {number}, {column}, 0D)) AS {column}_party_{number}"
                )
                for number in range(1, len(parties) + 1)
                for column in share_cols
            ),
        )
    )
