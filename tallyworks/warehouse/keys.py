"""Surrogate key lookups by natural key. Text matching ignores case, accents and trailing spaces.

Loads use the lowest id when a natural key is duplicated. :func:`resolve_keys` is the strict
alternative, which reports such keys as ambiguous.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyworks.errors import IntegrityError
from tallyworks.functions.text import match_key, match_key_of
from tallyworks.operators.joins import join_lookup
from tallyworks.warehouse.schema import (
    CANDIDATES,
    DISTRICTS,
    ELECTIONS,
    PARTIES,
    TURNOUT,
    Tables,
)

NAME_KEY = ("nom_key", "prenom_key")
ELECTION_KEY = ("type_key", "annee", "tour")
TURNOUT_KEY = (*ELECTION_KEY, "district_code")


def with_name_key(df: DataFrame) -> DataFrame:
    """Add normalized join keys for ``nom`` and ``prenom``."""
    return df.withColumns(
        {"nom_key": match_key("nom"), "prenom_key": match_key("prenom")}
    )


def parties_by_key(tables: Tables) -> DataFrame:
    """Return a lookup from ``party_key`` to ``id_bord_politique``."""
    parties = tables[PARTIES].withColumn("party_key", match_key("label"))
    return _min_id_by_key(parties, ["party_key"], "id_bord_politique")


def candidates_by_key(tables: Tables) -> DataFrame:
    """Return a lookup from :data:`NAME_KEY` to ``id_candidat``."""
    return _min_id_by_key(with_name_key(tables[CANDIDATES]), NAME_KEY, "id_candidat")


def elections_by_key(tables: Tables) -> DataFrame:
    """Return a lookup from :data:`ELECTION_KEY` to ``id_scrutin``."""
    return _min_id_by_key(_keyed_elections(tables), ELECTION_KEY, "id_scrutin")


def districts_by_key(tables: Tables) -> DataFrame:
    """Return a lookup from ``district_code`` to ``id_circonscription``."""
    return _min_id_by_key(
        _keyed_districts(tables), ["district_code"], "id_circonscription"
    )


def turnout_by_key(tables: Tables) -> DataFrame:
    """``id_scrutin_circonscription`` by :data:`TURNOUT_KEY`."""
    return _min_id_by_key(
        keyed_turnout(tables), TURNOUT_KEY, "id_scrutin_circonscription"
    )


def keyed_turnout(tables: Tables) -> DataFrame:
    """Inner join turnout to elections and districts, adding ``type`` and :data:`TURNOUT_KEY`."""
    elections = _keyed_elections(tables).withColumnRenamed("id", "id_scrutin")
    districts = _keyed_districts(tables).withColumnRenamed("id", "id_circonscription")
    return (
        tables[TURNOUT]
        .join(elections, "id_scrutin")
        .join(districts, "id_circonscription")
    )


def resolve_keys(tables: Tables, results: DataFrame, election_type: str) -> DataFrame:
    """Look up each result's election, district, turnout row and candidate, in that order.

    ``status`` is ``ok``, or identifies the first lookup without exactly one match, such as
    ``district_missing`` or ``candidate_ambiguous``. The ids are null unless it is ``ok``.
    """
    parent_keys = ["id_scrutin", "id_circonscription"]
    lookups = {
        "election": (_keyed_elections(tables), ELECTION_KEY, "id_scrutin"),
        "district": (_keyed_districts(tables), ["district_code"], "id_circonscription"),
        "turnout": (tables[TURNOUT], parent_keys, "id_scrutin_circonscription"),
        "candidate": (with_name_key(tables[CANDIDATES]), NAME_KEY, "id_candidat"),
    }
    df = with_name_key(results).withColumn("type_key", match_key_of(election_type))
    failure_exprs = []
    for name, (lookup_df, key, id_column) in lookups.items():
        matches = lookup_df.groupBy(*key).agg(
            F.min("id").alias(id_column), count("*").alias(name)
        )
        df = join_lookup(df, matches, key, "left")
        match_count = col(name)
        failure_exprs.append(
            when(match_count.isNull(), f"{name}_missing").when(
                match_count > 1, f"{name}_ambiguous"
            )
        )
    return df.withColumn("status", coalesce(*failure_exprs, lit("ok"))).selectExpr(
        "annee",
        "tour",
        "district_code",
        "nom",
        "prenom",
        "status",
        "IF(status = 'ok', id_candidat, NULL) AS id_candidat",
        "IF(status = 'ok', id_scrutin_circonscription, NULL) AS id_scrutin_circonscription",
    )


def require_resolved(resolved_df: DataFrame) -> None:
    """Raise ``IntegrityError`` unless :func:`resolve_keys` matched every key exactly once."""
    failure_counts = dict(
        resolved_df.filter("status != 'ok'").groupBy("status").count().collect()
    )
    if failure_counts:
        raise IntegrityError(
            f"Some results do not resolve to stored ids: {failure_counts}"
        )


def _keyed_elections(tables: Tables) -> DataFrame:
    return tables[ELECTIONS].withColumn("type_key", match_key("type"))


def _keyed_districts(tables: Tables) -> DataFrame:
    return tables[DISTRICTS].withColumnRenamed("code", "district_code")


def _min_id_by_key(df: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    return df.groupBy(*key).agg(F.min("id").alias(id_column))
