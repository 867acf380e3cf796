"""Foreign-key-aware deletes, rekeying, deduplication and upserts for warehouse tables.

Most functions here do not modify the warehouse: they take tables and return the changed ones,
for :meth:`Warehouse.replace` to write.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from tallyworks.errors import IntegrityError
from tallyworks.functions.text import match_key, match_key_of
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import first_per_key, join_lookup
from tallyworks.operators.numbering import number_rows
from tallyworks.session import run_concurrently
from tallyworks.storage import materialize
from tallyworks.warehouse.keys import districts_by_key, keyed_turnout
from tallyworks.warehouse.load import Loader
from tallyworks.warehouse.schema import (
    CANDIDATES,
    DISTRICTS,
    ELECTIONS,
    FOREIGN_KEYS,
    PARTIES,
    TURNOUT,
    TURNOUT_COUNTS,
    VOTES,
    ForeignKey,
    Tables,
)
from tallyworks.warehouse.store import Warehouse


def delete_rows(tables: Tables, requests: Mapping[str, DataFrame]) -> Tables:
    """Delete the requested ``id`` values from each table and return the changed tables.

    Deleting a candidate or turnout row cascades to its votes. Parties, elections and districts
    that are still referenced are not deleted; :func:`evaluate_deletions` reports which.
    """
    changed_tables: dict[str, DataFrame] = {}

    def delete_matching(table: str, column: str, ids: DataFrame) -> None:
        df = changed_tables.get(table, tables[table])
        remaining = join_lookup(df, ids.toDF(column), column, "left_anti")
        changed_tables[table] = remaining.select(df.columns)

    for name, request_df in requests.items():
        ids = tables[name].select("id").join(request_df.select("id"), "id", "left_semi")
        for fk in _references_to(name, cascades=False):
            referenced_ids = (
                tables[fk.child].selectExpr(f"{fk.column} AS id").distinct()
            )
            ids = ids.join(referenced_ids, "id", "left_anti")
        delete_matching(name, "id", ids)
        for fk in _references_to(name, cascades=True):
            delete_matching(fk.child, fk.column, ids)
    return changed_tables


def evaluate_deletions(tables: Tables, requests: Mapping[str, DataFrame]) -> DataFrame:
    """Return the blocking reference count and ``outcome`` of each :func:`delete_rows` request."""
    entries = []
    for name, request_df in requests.items():
        entries.append(
            request_df.selectExpr(f"'{name}' AS table_name", "id", "true AS is_request")
        )
        entries += [
            tables[fk.child].selectExpr(
                f"'{name}' AS table_name", f"{fk.column} AS id", "false AS is_request"
            )
            for fk in _references_to(name, cascades=False)
        ]
    return (
        union_all(entries)
        .groupBy("table_name", "id")
        .agg(
            expr("any(is_request) AS asked"),
            expr("count_if(NOT is_request) AS n_references"),
        )
        .filter("asked")
        .selectExpr(
            "table_name",
            "id",
            "n_references",
            "IF(n_references > 0, 'refused', 'deleted') AS outcome",
        )
    )


def delete_election(warehouse: Warehouse, election_type: str, year: int) -> None:
    """Delete the votes, then the turnout rows, for every round of one election."""
    tables = warehouse.tables([ELECTIONS, TURNOUT, VOTES])
    type_matches = match_key("type") == match_key_of(election_type)
    elections = tables[ELECTIONS].filter(type_matches & (col("annee") == year))
    turnout = _children_of(tables[TURNOUT], "id_scrutin", elections)
    warehouse.replace(delete_rows(tables, {TURNOUT: turnout}), children_first=True)


def candidates_of_party(tables: Tables, label: str) -> DataFrame:
    """Return the candidates whose party label exactly matches ``label``."""
    party = tables[PARTIES].filter(col("label") == label)
    return _children_of(tables[CANDIDATES], "id_bord_politique", party)


def turnout_of_oldest_year(tables: Tables) -> DataFrame:
    """Return the turnout rows for the earliest stored election year."""
    (year,) = tables[ELECTIONS].agg(F.min("annee")).first()
    earliest_elections = tables[ELECTIONS].filter(col("annee") == year)
    return _children_of(tables[TURNOUT], "id_scrutin", earliest_elections)


def build_sequential_id_map(df: DataFrame) -> DataFrame:
    """Map each ``old_id``, in ascending order, to a sequential ``new_id`` starting at 1."""
    return number_rows(df.selectExpr("id AS old_id"), "new_id", ["old_id"], start=1)


@dataclass(frozen=True)
class RekeyResult:
    """The rekeyed tables and the orphaned rows excluded from each child table."""

    tables: Tables
    stranded: Tables


def rekey(tables: Tables, id_maps: Mapping[str, DataFrame]) -> RekeyResult:
    """Apply ``old_id`` to ``new_id`` mappings to primary and foreign keys simultaneously.

    Unmapped ids are unchanged. Orphaned rows are returned separately, because a dangling
    foreign key could otherwise end up pointing to an unrelated rekeyed row.
    """
    full_maps = {
        name: _complete_map(tables[name], id_map) for name, id_map in id_maps.items()
    }
    _require_one_to_one(full_maps)

    maps_by_table = {name: {"id": id_map} for name, id_map in full_maps.items()}
    for fk in FOREIGN_KEYS:
        if fk.parent in full_maps:
            maps_by_table.setdefault(fk.child, {})[fk.column] = full_maps[fk.parent]

    changed_tables, orphans = {}, {}
    for name, column_maps in maps_by_table.items():
        df, columns = tables[name], tables[name].columns
        for column, id_map in column_maps.items():
            df = join_lookup(df, id_map.toDF(column, f"new_{column}"), column, "left")
        all_keys_mapped = " AND ".join(
            f"new_{column} IS NOT NULL" for column in column_maps
        )
        select_exprs = (f"new_{c} AS {c}" if c in column_maps else c for c in columns)
        changed_tables[name] = df.filter(all_keys_mapped).selectExpr(*select_exprs)
        if column_maps.keys() != {"id"}:
            orphans[name] = df.filter(f"NOT ({all_keys_mapped})").select(columns)
    return RekeyResult(changed_tables, orphans)


@dataclass(frozen=True)
class DeduplicationResult:
    """The deduplicated tables, and the surviving votes with their original number of ``copies``."""

    tables: Tables
    counted_votes: DataFrame


def merge_duplicates(tables: Tables) -> DeduplicationResult:
    """Deduplicate after repeated loads: elections and districts, then turnout, then votes.

    Each group keeps its lowest id, and foreign keys are remapped to it. Values are not summed.
    """
    elections = _with_survivor_id(tables[ELECTIONS], ["type", "annee", "tour"])
    districts = _with_survivor_id(tables[DISTRICTS], ["code"])
    turnout = _remap_foreign_key(tables[TURNOUT], "id_scrutin", elections)
    turnout = _remap_foreign_key(turnout, "id_circonscription", districts)
    turnout = materialize(
        _with_survivor_id(turnout, ["id_scrutin", "id_circonscription"])
    )
    votes = materialize(
        _remap_foreign_key(tables[VOTES], "id_scrutin_circonscription", turnout)
        .groupBy("id_candidat", "id_scrutin_circonscription", "voix")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    parents = {ELECTIONS: elections, DISTRICTS: districts, TURNOUT: turnout}
    deduped = {
        name: df.filter("id = survivor").drop("survivor")
        for name, df in parents.items()
    }
    return DeduplicationResult({**deduped, VOTES: votes.drop("copies")}, votes)


def upsert_turnout(
    warehouse: Warehouse, source_df: DataFrame, election_type: str
) -> DataFrame:
    """Upsert counts into the turnout table by ``annee``, ``tour`` and ``district_code``.

    Existing rows keep their ids. If several match a round and district, the lowest id is updated.
    Returns the source counts with the ``action`` taken and the ``old_votants`` they replaced.
    """
    join_keys = ["annee", "tour", "district_code"]
    tables = warehouse.tables([ELECTIONS, DISTRICTS, TURNOUT])
    target_df = keyed_turnout(tables).filter(col("type") == election_type)
    matches = first_per_key(
        target_df.select(*join_keys, "id", struct(*TURNOUT_COUNTS).alias("old")),
        join_keys,
        ["id"],
    )
    action = (
        when(col("id").isNull(), "inserted")
        .when(col("old") == struct(*TURNOUT_COUNTS), "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        source_df.join(matches, join_keys, "left").withColumn("action", action)
    )

    new_counts = struct(*TURNOUT_COUNTS).alias("new")
    updated = (
        tables[TURNOUT]
        .join(
            changes.filter("action = 'updated'").select("id", new_counts), "id", "left"
        )
        .withColumns(
            {column: coalesce(f"new.{column}", column) for column in TURNOUT_COUNTS}
        )
    )
    loader = Loader(warehouse)
    inserts = _ensure_parent_ids(
        loader, changes.filter("action = 'inserted'").drop("id"), election_type
    )
    warehouse.replace({TURNOUT: updated})
    loader.insert(TURNOUT, inserts)
    return changes.selectExpr(
        *join_keys, "action", "old.votants AS old_votants", *TURNOUT_COUNTS
    )


def _ensure_parent_ids(
    loader: Loader, turnout: DataFrame, election_type: str
) -> DataFrame:
    """Insert missing elections (by exact type match) and districts, then look up their ids."""
    warehouse = loader.warehouse
    join_keys = ["type", "annee", "tour"]
    df = turnout.withColumn("type", lit(election_type))
    missing = (
        df.select(join_keys)
        .distinct()
        .join(warehouse.read(ELECTIONS), join_keys, "left_anti")
    )
    run_concurrently(
        warehouse.spark,
        lambda: loader.insert(ELECTIONS, missing),
        lambda: loader.add_districts(df),
    )
    tables = warehouse.tables([ELECTIONS, DISTRICTS])
    elections = (
        tables[ELECTIONS].groupBy(join_keys).agg(F.min("id").alias("id_scrutin"))
    )
    return join_lookup(df, elections, join_keys).join(
        districts_by_key(tables), "district_code"
    )


def _children_of(
    child_df: DataFrame, fk_column: str, parent_df: DataFrame
) -> DataFrame:
    return child_df.join(
        parent_df.selectExpr(f"id AS {fk_column}"), fk_column, "left_semi"
    )


def _references_to(parent: str, cascades: bool) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if (fk.parent, fk.cascades) == (parent, cascades)]


def _complete_map(df: DataFrame, id_map: DataFrame) -> DataFrame:
    ids = df.selectExpr("id AS old_id").join(id_map, "old_id", "left")
    return ids.selectExpr("old_id", "coalesce(new_id, old_id) AS new_id")


def _require_one_to_one(id_maps: Mapping[str, DataFrame]) -> None:
    unpivot_expr = "stack(2, 'old', old_id, 'new', new_id) AS (side, id)"
    ids = union_all(
        id_maps[name].selectExpr(f"'{name}' AS name", unpivot_expr) for name in id_maps
    )
    dup = ids.groupBy("name", "side", "id").count().filter("count > 1").first()
    if dup:
        raise IntegrityError(
            f"The id map for {dup.name} repeats the {dup.side} id {dup.id}"
        )


def _with_survivor_id(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``survivor``, the lowest id among the rows with the same key."""
    return join_lookup(
        df, df.groupBy(*key_columns).agg(F.min("id").alias("survivor")), key_columns
    )


def _remap_foreign_key(
    child_df: DataFrame, fk_column: str, parent_df: DataFrame
) -> DataFrame:
    """Remap ``fk_column`` to the surviving parent ids. Only duplicate parents are joined."""
    id_map = parent_df.filter("id != survivor").selectExpr(
        f"id AS {fk_column}", "survivor"
    )
    return (
        child_df.join(id_map, fk_column, "left")
        .withColumn(fk_column, coalesce("survivor", fk_column))
        .select(child_df.columns)
    )
