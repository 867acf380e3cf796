"""Exact Jaccard similarity join across neighbourhoods, using the rarest set members as join keys.

The prefix and positional filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection" (2008). Members are ordered by ascending frequency. Two similar sets must
share a member early enough in that order that the remaining members can reach the required overlap.
Boilerplate shared by many sets sorts last, so it only produces candidates among sets that contain
little else. Neither filter causes false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tallyworks.llm.frames import materialize_with_cleanup
from tallyworks.operators.joins import join_lookup


def find_cross_neighbourhood_pairs(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return all cross-neighbourhood pairs ``(a, b)`` that are at least ``min_percent`` similar.

    ``sets`` is a materialized DataFrame with ``neighbourhood``, ``doc_id`` and ``members``, an
    array of distinct 64-bit values.
    """
    candidates_df = materialize_with_cleanup(
        _find_candidate_pairs(
            materialize_with_cleanup(_explode_prefixes(sets, min_percent))
        )
    )
    with_a_members_df = join_lookup(
        candidates_df, sets.selectExpr("doc_id AS a", "members AS ours"), "a"
    )
    set_pairs_df = join_lookup(
        with_a_members_df, sets.selectExpr("doc_id AS b", "members AS theirs"), "b"
    )
    overlap = array_size(array_intersect("ours", "theirs")).cast("long")
    total_size = array_size("ours").cast("long") + array_size("theirs")
    matches_df = set_pairs_df.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    )
    return materialize_with_cleanup(matches_df.select("a", "b"))


def _explode_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per prefix ``member``, one that could be the rarest shared with a similar set.

    ``need`` is the set's size times ``min_percent``. ``room`` is the upper bound on ``need`` for a
    candidate whose first shared member is this one: a larger set cannot reach the threshold even if
    it contains all later members.
    """
    members_df = sets.selectExpr(
        "neighbourhood",
        "doc_id",
        "bigint(size(members)) AS size",
        "explode(members) AS member",
    )
    shared_counts_df = materialize_with_cleanup(
        members_df.groupBy("member").count().filter("count > 1")
    )
    ranked_df = (
        join_lookup(members_df, shared_counts_df, "member")
        .groupBy("neighbourhood", "doc_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "member")), asc=False).alias(
                "ranked"
            )
        )
        .select("neighbourhood", "doc_id", "size", posexplode("ranked.member"))
        .withColumnsRenamed({"pos": "n_commoner", "col": "member"})
    )
    return ranked_df.filter(
        f"100L * (n_commoner + 1) >= {min_percent} * size"
    ).selectExpr(
        "member",
        "neighbourhood",
        "doc_id",
        f"{min_percent} * size AS need",
        f"(100L + {min_percent}) * (n_commoner + 1) - {min_percent} * size AS room",
    )


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return the pairs ``(a, b)`` that pass the positional filter at a shared prefix member.

    The smaller set is ``a``. Sets are first joined to per-neighbourhood bounds, so pairs within the
    same neighbourhood are never generated.
    """
    smaller_df = prefixes.filter("need <= room").selectExpr(
        "member",
        "neighbourhood AS home",
        "doc_id AS a",
        "need AS a_need",
        "room AS a_room",
    )
    bounds_df = prefixes.groupBy("member", "neighbourhood").agg(
        F.min("need").alias("least_need"), F.max("room").alias("most_room")
    )
    probes_df = smaller_df.join(materialize_with_cleanup(bounds_df), "member").filter(
        "home != neighbourhood AND least_need <= a_room AND a_need <= most_room"
    )
    return (
        probes_df.join(prefixes, ["member", "neighbourhood"])
        .filter("need <= a_room AND a_need <= room")
        .filter("a_need < need OR a_need = need AND a < doc_id")
        .selectExpr("a", "doc_id AS b")
        .distinct()
    )
