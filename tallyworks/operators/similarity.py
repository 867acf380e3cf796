"""Exact edit-distance search using equi-joins instead of a cross join."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, lag, length, levenshtein, when, xxhash64

from tallyworks.operators.frames import union_all
from tallyworks.storage import materialize

# These settings do not affect results; they trade off signature count against false positives.
INITIAL_SEGMENTS = 6
MAX_BUCKET_SIZE = 128


def join_within_two_edits(
    queries: DataFrame, entries: DataFrame, **options: int
) -> DataFrame:
    """Return every ``(query, entry, distance)`` with a Levenshtein distance of at most 2.

    ``queries`` and ``entries`` hold distinct strings in ``query`` and ``entry`` respectively.
    ``options`` are passed to :func:`find_candidate_matches`.
    """
    return (
        find_candidate_matches(queries, entries, **options)
        .withColumn("distance", levenshtein("query", "entry", 2))
        .filter("distance >= 0")
        .distinct()
    )


def find_candidate_matches(
    queries: DataFrame,
    entries: DataFrame,
    segments: int = INITIAL_SEGMENTS,
    crowd_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return a superset of the ``(query, entry)`` pairs within two edits, with duplicates.

    Each entry is split evenly into segments. Two edits affect at most two segments, so a matching
    query equals the entry once those are masked. Each choice of two masked segments gives a
    *signature*, used as the join key. The number of signatures does not grow with string length.

    A signature shared by more than ``crowd_size`` entries would pair all of them with every query
    in that bucket. These skewed entries are searched again with the segment length halved, down to
    single characters if necessary.
    """
    candidates = []
    while True:
        skewed = materialize(_find_skewed_entries(entries, segments, crowd_size))
        if skewed.isEmpty():
            candidates.append(_find_signature_matches(queries, entries, segments))
            break
        candidates.append(
            _find_signature_matches(
                queries, entries.join(skewed, "entry", "left_anti"), segments
            )
        )
        queries = materialize(_queries_with_hits(queries, skewed, segments))
        entries, segments = skewed, 2 * segments
    return union_all(candidates).select("query", "entry")


def _find_signature_matches(
    queries: DataFrame, entries: DataFrame, segments: int
) -> DataFrame:
    return _join_signatures(
        _build_probes(queries, segments), _build_index(entries, segments), "inner"
    )


def _queries_with_hits(
    queries: DataFrame, entries: DataFrame, segments: int
) -> DataFrame:
    signatures = _build_index(entries, segments).select("signature").distinct()
    probes = _join_signatures(
        _build_probes(queries, segments), signatures.hint("rebalance"), "left_semi"
    )
    return probes.select("query").distinct()


def _find_skewed_entries(
    entries: DataFrame, segments: int, crowd_size: int
) -> DataFrame:
    """Return entries in oversized signature buckets that are long enough to split further."""
    index = _build_index(entries.filter(length("entry") > segments), segments)
    hot_keys = materialize(
        index.groupBy("signature").count().filter(col("count") > crowd_size)
    )
    return index.join(hot_keys, "signature", "left_semi").select("entry").distinct()


def _join_signatures(probes: DataFrame, index: DataFrame, how: str) -> DataFrame:
    # Force a sort-merge join: the planner uses the pre-explode size and would broadcast the index.
    return probes.join(index.hint("merge"), "signature", how)


def _build_index(entries: DataFrame, segments: int) -> DataFrame:
    masks = _with_masked_segments(entries, "entry", segments)
    return _with_signature(
        masks.selectExpr("*", "0 AS grow_i", "0 AS grow_j"), "entry", segments
    )


def _build_probes(queries: DataFrame, segments: int) -> DataFrame:
    """Generate the signatures needed to find every entry within two edits of each query.

    Each masked segment may be one character shorter or longer in the query than in the entry. For
    adjacent segments only the total length change matters, so each total is generated once.
    """
    deltas = (
        f"struct({a} AS grow_i, {b} AS grow_j)"
        for a, b in product((-1, 0, 1), repeat=2)
    )
    masks = (
        _with_masked_segments(queries, "query", segments)
        .selectExpr("*", f"inline(array({', '.join(deltas)}))")
        .filter("j > i + 1 OR grow_j - grow_i IN (0, 1)")
    )
    return _with_signature(masks, "query", segments)


def _with_masked_segments(df: DataFrame, column: str, segments: int) -> DataFrame:
    """Explode each string into one row per pair of segment indices to mask, with ``i < j``."""
    return (
        _repartition_across_cores(df, column)
        .selectExpr(column, f"length({column}) AS text_length")
        .selectExpr("*", f"explode(sequence(1, {segments - 1})) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
    )


def _with_signature(masks: DataFrame, column: str, segments: int) -> DataFrame:
    """Hash the three unmasked substrings with the mask indices and the implied entry length."""
    return (
        masks.selectExpr("*", "text_length - grow_i - grow_j AS entry_length")
        .filter("entry_length >= 0")
        .selectExpr(
            "*",
            f"int(i * entry_length div {segments}) AS head_end",
            f"int((i + 1) * entry_length div {segments}) + grow_i AS middle_start",
            f"int(j * entry_length div {segments}) + grow_i AS middle_end",
            f"int((j + 1) * entry_length div {segments}) + grow_i + grow_j AS tail_start",
        )
        .selectExpr(
            column,
            f"""xxhash64(
                entry_length, i, j,
                substr({column}, 1, head_end),
                substr({column}, middle_start + 1, middle_end - middle_start),
                substr({column}, tail_start + 1)
            ) AS signature""",
        )
    )


def find_one_edit_edges(df: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``text`` values that are one edit apart.

    Each string is indexed by itself (position 0) and by its single-character deletion variants. A
    variant that is itself an input string indicates an insertion. Strings with the same variant at
    the same position differ by a substitution; linking each to its predecessor gives the same
    connected components as linking all pairs. A variant has at most one string per position and
    character, which bounds the window size.
    """
    variant_window = Window.partitionBy("rest_hash", "rest").orderBy("position", "text")
    position = col("position")
    is_insertion = (position > 0) & (first(position).over(variant_window) == 0)
    is_substitution = position == lag(position).over(variant_window)
    neighbour = when(is_insertion, col("rest")).when(
        is_substitution, lag("text").over(variant_window)
    )
    return (
        _repartition_across_cores(df, "text")
        .selectExpr("text", "explode(sequence(0, length(text))) AS position")
        .selectExpr(
            "*", "IF(position = 0, text, overlay(text, '', position, 1)) AS rest"
        )
        # Sorting by a hash first is much faster than comparing strings with common prefixes.
        .withColumn("rest_hash", xxhash64("rest"))
        .select(col("text").alias("a"), neighbour.alias("b"))
        .filter("b IS NOT NULL")
    )


def _repartition_across_cores(df: DataFrame, column: str) -> DataFrame:
    """Repartition so that a subsequent explode uses every core, even when its input is small."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, column)
