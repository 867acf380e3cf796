"""Load cleaned results into the warehouse.

Both sources are first mapped to a common *load row* schema: ``election_type``, ``annee``, ``tour``,
``district_code``, ``nom``, ``prenom``, ``bord_pol``, ``voix``, the five turnout counts, the source
``file_path`` of those counts, and ``precedence``, a sort key that determines row priority.

Every table is loaded the same way: derive its rows, filter out existing natural keys, assign ids
and append. Existing rows are never updated, so loads are idempotent: rerunning or restarting one
inserts only the missing rows.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyworks.errors import TallyError
from tallyworks.functions.text import match_key
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import first_per_key, join_lookup
from tallyworks.operators.numbering import number_rows
from tallyworks.session import run_concurrently
from tallyworks.storage import materialize
from tallyworks.warehouse import keys
from tallyworks.warehouse.keys import ELECTION_KEY, NAME_KEY, TURNOUT_KEY
from tallyworks.warehouse.schema import (
    CANDIDATES,
    DISTRICTS,
    ELECTIONS,
    FOREIGN_KEYS,
    MAX_TEXT_LENGTH,
    MUNICIPAL,
    TABLE_LOAD_ORDER,
    PARTIES,
    PRESIDENTIAL,
    TURNOUT,
    TURNOUT_COUNTS,
    VOTES,
)
from tallyworks.warehouse.store import Store

log = logging.getLogger(__name__)

# Strategy for deriving turnout counts when a district spans multiple files.
DistrictCounts = Literal["first_file", "sum"]


def presidential_load_rows(results: DataFrame) -> DataFrame:
    """Convert presidential results to load rows, ranked before municipal rows, latest year first."""
    return results.select(
        lit(PRESIDENTIAL).alias("election_type"),
        "annee",
        "tour",
        "district_code",
        "nom",
        "prenom",
        "bord_pol",
        "voix",
        *TURNOUT_COUNTS,
        lit("").alias("file_path"),
        _precedence(0, -col("annee"), col("tour"), "nom", "prenom"),
    )


def municipal_load_rows(results: DataFrame) -> DataFrame:
    """Convert municipal results to load rows, ranked by file path and then candidate name."""
    return results.select(
        lit(MUNICIPAL).alias("election_type"),
        "annee",
        "tour",
        "nom",
        "prenom",
        "bord_pol",
        "file_path",
        col("num_circ").alias("district_code"),
        col("nb_voix").alias("voix"),
        col("nb_inscr").alias("inscrits"),
        (col("nb_inscr") - col("nb_votant")).alias("abstentions"),
        col("nb_votant").alias("votants"),
        col("nb_exprim").alias("exprimes"),
        col("nb_bl_nul").alias("blancs_nuls"),
        _precedence(1, lit(0), lit(0), "file_path", "candidate"),
    )


def _precedence(
    source_rank: int, year: Column, tour: Column, first_col: str, second_col: str
) -> Column:
    return struct(
        lit(source_rank).alias("source"),
        year.alias("year"),
        tour.alias("tour"),
        col(first_col).alias("first_text"),
        col(second_col).alias("second_text"),
    ).alias("precedence")


def stage_load_rows(load_rows: DataFrame) -> DataFrame:
    """Add normalized join keys and materialize the load rows for reuse by every load step."""
    return materialize(
        keys.with_name_key(load_rows).withColumns(
            {"type_key": match_key("election_type"), "party_key": match_key("bord_pol")}
        )
    )


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. Inserted rows have ids above their table's entry in ``last_ids``."""

    last_ids: Mapping[str, int]
    rejected: DataFrame


def load_results(
    warehouse: Store,
    staged_df: DataFrame,
    district_counts: DistrictCounts = "first_file",
) -> LoadReport:
    """Insert new rows from ``staged_df`` into all six tables, parent tables first.

    Rows for a candidate who is not stored and has no party in any row go to ``rejected_votes``.
    So do rows whose name or party is too long for a database, though their turnout is still loaded.
    """
    turnout = aggregate_district_turnout(staged_df, district_counts)
    if warehouse.has_narrow_columns:
        within_limit = (
            greatest(*map(length, ("nom", "prenom", "bord_pol"))) <= MAX_TEXT_LENGTH
        )
        staged_df = staged_df.withColumns(
            {key: when(within_limit, col(key)) for key in (*NAME_KEY, "party_key")}
        )
    spark, loader = warehouse.spark, Loader(warehouse)

    def load_parties_and_candidates() -> None:
        loader.add_parties(staged_df)
        loader.add_candidates(staged_df)

    def load_turnout_with_dimensions() -> None:
        run_concurrently(
            spark,
            lambda: loader.add_elections(staged_df),
            lambda: loader.add_districts(staged_df),
        )
        loader.add_turnout(turnout)

    run_concurrently(spark, load_parties_and_candidates, load_turnout_with_dimensions)
    _, rejected_df = run_concurrently(
        spark,
        lambda: loader.add_votes(staged_df),
        lambda: _quarantine_rejected_votes(warehouse, staged_df),
    )
    return LoadReport(loader.last_ids, rejected_df)


def _quarantine_rejected_votes(warehouse: Store, staged_df: DataFrame) -> DataFrame:
    candidates = keys.candidates_by_key(warehouse.tables([CANDIDATES]))
    # Candidates with a party are already loaded, so only the few rows without one need the join.
    rejected_df = join_lookup(
        staged_df.filter("party_key IS NULL"), candidates, NAME_KEY, "left_anti"
    ).select(
        "election_type",
        "annee",
        "tour",
        "district_code",
        "file_path",
        "nom",
        "prenom",
        "voix",
    )
    return warehouse.set_aside("rejected_votes", rejected_df)


def aggregate_district_turnout(
    staged_df: DataFrame, district_counts: DistrictCounts
) -> DataFrame:
    """Aggregate staged rows into one set of turnout counts per election round and district."""
    counts = staged_df.select(*TURNOUT_KEY, "file_path", *TURNOUT_COUNTS)
    if district_counts == "first_file":
        return first_per_key(counts, TURNOUT_KEY, ["file_path"])
    if district_counts == "sum":
        sum_exprs = (F.sum(column).alias(column) for column in TURNOUT_COUNTS)
        return counts.distinct().groupBy(*TURNOUT_KEY).agg(*sum_exprs)
    raise TallyError(
        f"district_counts must be 'first_file' or 'sum', not {district_counts!r}"
    )


class Loader:
    """Runs the steps of a single load. Each step takes staged rows and writes its table once."""

    def __init__(self, warehouse: Store):
        self.warehouse = warehouse
        self._ids_in_use = _get_max_ids(warehouse)
        self.last_ids = dict.fromkeys(TABLE_LOAD_ORDER, 0) | self._ids_in_use

    def add_parties(self, staged_df: DataFrame) -> None:
        """Insert new party labels, using the spelling that sorts first."""
        labels = (
            staged_df.filter("party_key IS NOT NULL")
            .groupBy("party_key")
            .agg(F.min("bord_pol").alias("label"))
        )
        existing_df = keys.parties_by_key(self.warehouse.tables([PARTIES]))
        self.insert(PARTIES, self._lacking(PARTIES, labels, existing_df, ["party_key"]))

    def add_candidates(self, staged_df: DataFrame) -> None:
        """Insert new candidates, taking the spelling and party from their first row with a party."""
        tables = self.warehouse.tables([PARTIES, CANDIDATES])
        with_party_df = staged_df.filter("party_key IS NOT NULL").select(
            *NAME_KEY, "nom", "prenom", "party_key", "precedence"
        )
        candidates = first_per_key(with_party_df, NAME_KEY, ["precedence"])
        new_df = self._lacking(
            CANDIDATES, candidates, keys.candidates_by_key(tables), NAME_KEY
        )
        resolved_df = join_lookup(new_df, keys.parties_by_key(tables), "party_key")
        self.insert(CANDIDATES, resolved_df, order_by=["precedence"])

    def add_elections(self, staged_df: DataFrame) -> None:
        """Insert new election rounds."""
        elections = staged_df.groupBy(*ELECTION_KEY).agg(
            F.min("election_type").alias("type")
        )
        existing_df = keys.elections_by_key(self.warehouse.tables([ELECTIONS]))
        self.insert(
            ELECTIONS, self._lacking(ELECTIONS, elections, existing_df, ELECTION_KEY)
        )

    def add_districts(self, staged_df: DataFrame) -> None:
        """Insert new district codes."""
        codes = staged_df.selectExpr("district_code AS code").distinct()
        existing_df = self.warehouse.read(DISTRICTS).select("code").distinct()
        self.insert(DISTRICTS, self._lacking(DISTRICTS, codes, existing_df, ["code"]))

    def add_turnout(self, turnout: DataFrame) -> None:
        """Insert rows from :func:`aggregate_district_turnout` for new round and district pairs."""
        tables = self.warehouse.tables([ELECTIONS, DISTRICTS, TURNOUT])
        new_df = self._lacking(
            TURNOUT, turnout, keys.turnout_by_key(tables), TURNOUT_KEY
        )
        new_df = join_lookup(new_df, keys.elections_by_key(tables), ELECTION_KEY)
        self.insert(
            TURNOUT, new_df.join(keys.districts_by_key(tables), "district_code")
        )

    def add_votes(self, staged_df: DataFrame) -> None:
        """Insert vote totals per stored candidate and turnout row, skipping existing facts."""
        tables = self.warehouse.tables()
        fact_key = ["id_candidat", "id_scrutin_circonscription"]
        facts = join_lookup(staged_df, keys.candidates_by_key(tables), NAME_KEY)
        facts = join_lookup(facts, keys.turnout_by_key(tables), TURNOUT_KEY)
        vote_totals = facts.groupBy(*fact_key).agg(F.sum("voix").alias("voix"))
        self.insert(VOTES, self._lacking(VOTES, vote_totals, tables[VOTES], fact_key))

    def insert(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Append rows to a table, assigning ids above the highest id in use.

        By default, rows are written in one pass, leaving id gaps between partitions. Consecutive
        ids cost a second write and are used only with ``order_by`` or a database target.
        """
        first_id = self.last_ids[name] + 1
        if order_by or self.warehouse.has_narrow_columns:
            numbered_df = number_rows(df, "id", order_by, start=first_id)
            if numbered_df.isEmpty():
                return
        else:
            numbered_df = df.withColumn("id", first_id + monotonically_increasing_id())
        self.warehouse.append(name, numbered_df)
        log.info("Loaded %s", name)

    def _lacking(
        self, name: str, df: DataFrame, existing_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return rows whose key is not in the table. The initial load skips the anti join."""
        return (
            df.join(existing_df, list(key), "left_anti")
            if name in self._ids_in_use
            else df
        )


def _get_max_ids(warehouse: Store) -> dict[str, int]:
    """Return the highest id in use for each table that has one.

    Foreign key values are included, so a new row never reuses an id that an orphan row references.
    """
    tables = warehouse.tables()
    id_sources = [(name, name, "id") for name in TABLE_LOAD_ORDER]
    id_sources += [(fk.parent, fk.child, fk.column) for fk in FOREIGN_KEYS]
    ids = union_all(
        tables[table].selectExpr(f"'{owner}' AS owner", f"{column} AS id")
        for owner, table, column in id_sources
    )
    return dict(ids.groupBy("owner").max("id").collect())
