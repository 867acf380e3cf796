"""Denormalized views over the six warehouse tables.

The joins have no broadcast hints, since the candidate and turnout tables grow with the data. Spark
broadcasts a side if it is small enough, and otherwise splits partitions skewed by a hot candidate.
"""

from pyspark.sql import DataFrame

from tallyworks.warehouse.keys import keyed_turnout
from tallyworks.warehouse.schema import (
    CANDIDATES,
    PARTIES,
    TURNOUT_COUNTS,
    VOTES,
    Tables,
)


def register_views(tables: Tables) -> None:
    """Register the tables and ``vote_facts`` as temporary views for ``spark.sql``."""
    for name, df in {**tables, "vote_facts": vote_facts(tables)}.items():
        df.createOrReplaceTempView(name)


def candidates_with_party(tables: Tables, how: str = "inner") -> DataFrame:
    """Return the ``id``, ``nom``, ``prenom`` and ``party_label`` of the stored candidates."""
    joined = tables[CANDIDATES].join(_party_labels(tables), "id_bord_politique", how)
    return joined.select("id", "nom", "prenom", "party_label")


def vote_facts(tables: Tables, require_party: bool = True) -> DataFrame:
    """Return the votes whose foreign keys all resolve, with natural keys replacing those ids.

    Turnout is joined to elections and districts first, so votes are shuffled at most twice.
    """
    turnout = keyed_turnout(tables).withColumnRenamed(
        "id", "id_scrutin_circonscription"
    )
    return (
        tables[VOTES]
        .join(tables[CANDIDATES].withColumnRenamed("id", "id_candidat"), "id_candidat")
        .join(
            _party_labels(tables),
            "id_bord_politique",
            "inner" if require_party else "left",
        )
        .join(turnout, "id_scrutin_circonscription")
        .selectExpr(
            "id AS vote_id",
            "type AS election_type",
            "annee",
            "tour",
            "district_code",
            "nom",
            "prenom",
            "party_label",
            "voix",
            *TURNOUT_COUNTS,
        )
    )


def flat_votes(tables: Tables) -> DataFrame:
    """Select the nine vote fact columns used as input to all downstream analysis."""
    return vote_facts(tables).selectExpr(
        "election_type",
        "annee AS election_year",
        "tour AS election_round",
        "district_code",
        "party_label",
        "voix AS votes",
        "inscrits",
        "votants",
        "exprimes",
    )


def full_votes(tables: Tables) -> DataFrame:
    """Return the vote facts with all five turnout counts, using the export column names."""
    return vote_facts(tables).selectExpr(
        "party_label AS bord_politique",
        "tour",
        "annee",
        "election_type AS type",
        "district_code AS code_circo",
        "voix",
        "abstentions",
        "votants",
        "exprimes",
        "blancs_nuls",
        "inscrits",
    )


def _party_labels(tables: Tables) -> DataFrame:
    return tables[PARTIES].selectExpr("id AS id_bord_politique", "label AS party_label")
