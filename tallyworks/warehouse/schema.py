"""Warehouse table schemas and constraints."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PARTIES = "bords_politiques"
DISTRICTS = "circonscriptions"
ELECTIONS = "scrutins"
CANDIDATES = "candidats"
TURNOUT = "scrutins_circonscriptions"
VOTES = "votes"

# The election types of the two sources.
PRESIDENTIAL = "Presidentielle"
MUNICIPAL = "Municipales"

# Registered voters, abstentions, ballots cast, valid ballots, and blank or spoiled ballots.
TURNOUT_COUNTS = ("inscrits", "abstentions", "votants", "exprimes", "blancs_nuls")

MAX_TEXT_LENGTH = 100

# Some or all of the warehouse tables, keyed by table name.
Tables = Mapping[str, DataFrame]


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(*column) for column in {"id": LongType(), **columns}.items()]
    )


SCHEMAS = {
    PARTIES: _table(label=StringType()),
    DISTRICTS: _table(code=LongType()),
    ELECTIONS: _table(type=StringType(), annee=IntegerType(), tour=IntegerType()),
    CANDIDATES: _table(
        id_bord_politique=LongType(), nom=StringType(), prenom=StringType()
    ),
    TURNOUT: _table(
        id_scrutin=LongType(),
        id_circonscription=LongType(),
        **dict.fromkeys(TURNOUT_COUNTS, LongType()),
    ),
    VOTES: _table(
        id_candidat=LongType(), id_scrutin_circonscription=LongType(), voix=LongType()
    ),
}

# Each table only references tables in earlier levels.
DEPENDENCY_LEVELS = ((PARTIES, DISTRICTS, ELECTIONS), (CANDIDATES, TURNOUT), (VOTES,))
TABLE_LOAD_ORDER = tuple(name for level in DEPENDENCY_LEVELS for name in level)


class ForeignKey(NamedTuple):
    """A foreign key to a parent table's id, with ON DELETE CASCADE or RESTRICT semantics."""

    child: str
    column: str
    parent: str
    cascades: bool


FOREIGN_KEYS = (
    ForeignKey(CANDIDATES, "id_bord_politique", PARTIES, cascades=False),
    ForeignKey(TURNOUT, "id_scrutin", ELECTIONS, cascades=False),
    ForeignKey(TURNOUT, "id_circonscription", DISTRICTS, cascades=False),
    ForeignKey(VOTES, "id_candidat", CANDIDATES, cascades=True),
    ForeignKey(VOTES, "id_scrutin_circonscription", TURNOUT, cascades=True),
)

UNIQUE_KEYS = {
    PARTIES: ("label",),
    CANDIDATES: ("nom", "prenom"),
    TURNOUT: ("id_scrutin", "id_circonscription"),
}


def text_columns(table_name: str) -> list[str]:
    """Return the names of a table's string columns."""
    return [
        field.name for field in SCHEMAS[table_name] if field.dataType == StringType()
    ]
