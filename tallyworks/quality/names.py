"""Reconciliation of the roster, the party lookup and the stored candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from tallyworks.functions.text import fold, full_name, match_key, trim_whitespace
from tallyworks.operators.components import connected_components
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import first_per_key, join_lookup
from tallyworks.operators.similarity import find_one_edit_edges, join_within_two_edits
from tallyworks.storage import materialize
from tallyworks.warehouse.schema import Tables
from tallyworks.warehouse.views import candidates_with_party


def parse_roster_names(lines: DataFrame) -> DataFrame:
    """Return non-blank lines with their trimmed text as ``name``. Duplicates are kept."""
    return (
        lines.withColumn("name", trim_whitespace("line_text"))
        .filter("name != ''")
        .drop("line_text")
    )


def compare_with_lookup(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return names found only in the roster or only in the party lookup, using exact matching."""
    name_counts = roster.groupBy("name").agg(count("*").alias("n_lines"))
    entries = lookup.selectExpr("full_name AS name", "true AS has_entry")
    return (
        name_counts.join(entries, "name", "full")
        .filter("n_lines IS NULL OR has_entry IS NULL")
        .selectExpr(
            "name",
            "IF(has_entry, 'unused_in_lookup', 'missing_from_lookup') AS status",
            "coalesce(n_lines, 0) AS n_lines",
        )
    )


def match_stored_candidates(roster: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each roster line to stored candidates by name, ignoring case and accents."""
    stored_names = candidates.select("id", full_name("nom", "prenom").alias("name"))
    match_counts = stored_names.groupBy(fold("name").alias("folded")).agg(
        count("*").alias("n_matches"), F.min("id").alias("id_candidat")
    )
    spellings = stored_names.selectExpr("name", "true AS same_spelling").distinct()
    matched = join_lookup(
        roster.withColumn("folded", fold("name")), match_counts, "folded", "left"
    )
    return (
        join_lookup(matched, spellings, "name", "left")
        .fillna({"n_matches": 0, "same_spelling": False})
        .select(*roster.columns, "n_matches", "id_candidat", "same_spelling")
    )


def find_party_conflicts(tables: Tables, lookup: DataFrame) -> DataFrame:
    """Find candidates whose stored party differs from that of a matching lookup entry."""
    stored_candidates = candidates_with_party(tables, "left").select(
        match_key(full_name("nom", "prenom")).alias("name_key"),
        col("id").alias("id_candidat"),
        col("party_label").alias("stored_party"),
    )
    entries = lookup.select(
        match_key("full_name").alias("name_key"),
        "full_name",
        col("party").alias("lookup_party"),
    )
    return (
        stored_candidates.join(entries, "name_key")
        .filter(~match_key("stored_party").eqNullSafe(match_key("lookup_party")))
        .select("id_candidat", "full_name", "stored_party", "lookup_party")
    )


def suggest_matches(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest the closest lookup entry within two edits, and its party, for each unmatched name.

    ``n_nearest`` counts the entries at that edit distance; ties are broken lexicographically.
    """
    entries = lookup.selectExpr("full_name AS entry")
    queries = roster.selectExpr("name AS query").distinct()
    unmatched = materialize(queries.join(entries.toDF("query"), "query", "left_anti"))
    matches_by_distance = (
        join_within_two_edits(unmatched, entries)
        .groupBy("query", "distance")
        .agg(F.min("entry").alias("suggestion"), count("*").alias("n_nearest"))
    )
    nearest = first_per_key(matches_by_distance, ["query"], ["distance"]).join(
        lookup.selectExpr("full_name AS suggestion", "party"), "suggestion"
    )
    return unmatched.join(nearest, "query", "left").selectExpr(
        "query AS name",
        "suggestion",
        "party",
        "distance",
        "coalesce(n_nearest, 0) AS n_nearest",
    )


def cluster_names(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cluster roster and lookup names into connected components of spellings one edit apart.

    Case and accents are ignored. Each cluster is named after its lexicographically first spelling.
    """
    entries = lookup.select(trim_whitespace("full_name").alias("name"), "party").filter(
        "name != ''"
    )
    spellings = materialize(
        union_all([entries, roster.select("name")])
        .distinct()
        .withColumn("node", fold("name"))
    )
    roots = connected_components(
        find_one_edit_edges(spellings.selectExpr("node AS text").distinct())
    )
    members = spellings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        F.min("name").alias("cluster_name"),
        count_distinct("name").alias("cluster_size"),
        count_distinct("party").alias("n_parties"),
    )
    return join_lookup(
        members.select("name", "root").distinct(), clusters, "root"
    ).drop("root")
