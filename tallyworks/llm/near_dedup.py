"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Generate candidate pairs with an LSH forest. Their connected components are the neighbourhoods.
3. Verify edges against the full shingle sets within each neighbourhood.
4. Run an exact similarity join across neighbourhoods for sets in dense regions of the forest.
5. Return the connected components of the verified edges as the groups.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json

from tallyworks.llm.components import find_component_roots
from tallyworks.llm.frames import (
    select_keyed_texts,
    join_by_id,
    materialize_with_cleanup,
    materialize_narrow,
    materialize_result,
    text_key,
    unique_column_name,
)
from tallyworks.llm.lsh_forest import candidate_pairs, compute_signature
from tallyworks.llm.prefix_join import find_cross_neighbourhood_pairs
from tallyworks.llm.set_links import SETS_PER_BLOCK, find_spanning_edges
from tallyworks.llm.tasks import map_rows
from tallyworks.llm.words import window_hashes, word_hashes
from tallyworks.operators.joins import first_per_key, last_per_key

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

_SIGNATURE_SCHEMA = "doc_id long, text_key long, n_shingles long, digest binary, paths binary, sketch binary"
_PACKED_SETS_SCHEMA = "neighbourhood long, doc_id long, members binary"
_ARRAY_SETS_SCHEMA = "neighbourhood long, doc_id long, members array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Transitively group documents whose shingle sets are at least ``min_percent`` similar.

    Returns each ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``kept`` (whether it has that id). A shingle is ``shingle_words`` consecutive
    whitespace-delimited words, with ASCII letters lowercased. A shorter text is a single shingle,
    and a text without words matches nothing. Rows that share an id are treated as one document,
    using the text with the most shingles. Rows with a null id are excluded.
    """
    texts_df = select_keyed_texts(docs)

    def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text in rows:
            shingles = shingle_set(text, shingle_words)
            yield doc_id, key, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), *compute_signature(shingles)

    def build_packed_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for neighbourhood, doc_id, text in rows:
            yield neighbourhood, doc_id, shingle_set(text, shingle_words).tobytes()

    def build_array_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for neighbourhood, doc_id, text in rows:
            yield neighbourhood, doc_id, shingle_set(text, shingle_words).view(np.int64)

    signatures_df = materialize_with_cleanup(
        last_per_key(
            map_rows(texts_df, compute_signatures, _SIGNATURE_SCHEMA),
            ["doc_id"],
            ["n_shingles", "text_key"],
        )
    )
    distinct_df = materialize_with_cleanup(
        first_per_key(signatures_df.filter("n_shingles > 0"), ["digest"], ["doc_id"])
    )
    canonical_df = distinct_df.selectExpr("digest", "doc_id AS b")
    duplicate_edges_df = (
        signatures_df.selectExpr("digest", "doc_id AS a")
        .join(canonical_df, "digest")
        .select("a", "b")
    )

    def lookup_texts(nodes: DataFrame) -> DataFrame:
        keys_df = nodes.toDF("doc_id", "neighbourhood").join(
            distinct_df.selectExpr("doc_id", "text_key AS wanted_key"), "doc_id"
        )
        return (
            join_by_id(texts_df, keys_df, "inner")
            .filter("text_key = wanted_key")
            .select("neighbourhood", "doc_id", "text")
        )

    pairs_df = candidate_pairs(distinct_df, min_percent / 100)
    neighbourhoods_df = find_component_roots(pairs_df.filter("a != b"))
    sets_df = materialize_with_cleanup(
        map_rows(
            lookup_texts(neighbourhoods_df), build_packed_sets, _PACKED_SETS_SCHEMA
        )
    )
    edges_df = find_spanning_edges(sets_df, min_percent, block_size).union(
        duplicate_edges_df
    )

    dense_nodes_df = materialize_narrow(
        pairs_df.filter("a = b").selectExpr("a AS node")
    )
    if not dense_nodes_df.isEmpty():
        assigned_df = dense_nodes_df.join(neighbourhoods_df, "node", "left").selectExpr(
            "node", "nvl(root, node)"
        )
        dense_sets_df = materialize_with_cleanup(
            map_rows(lookup_texts(assigned_df), build_array_sets, _ARRAY_SETS_SCHEMA)
        )
        edges_df = edges_df.union(
            find_cross_neighbourhood_pairs(dense_sets_df, min_percent)
        )

    roots_df = find_component_roots(edges_df)
    return (
        signatures_df.join(
            roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the document with the lowest id in each group from :func:`find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated. Rows with a null id are otherwise retained.
    """
    groups_df = materialize_result(
        docs.sparkSession,
        lambda: find_near_duplicate_groups(docs, shingle_words, min_percent),
    )
    retained_df = join_by_id(
        docs, groups_df.filter("NOT kept").select("doc_id"), "left_anti"
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained_df
    row_num_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy("doc_id", text_key()).orderBy(
        to_json(struct("*"))
    )
    return (
        retained_df.withColumn(row_num_col, row_number().over(dedup_window))
        .filter(f"{row_num_col} = 1")
        .drop(row_num_col)
    )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return hashes
    shingles = np.sort(window_hashes(hashes, min(shingle_words, len(hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
