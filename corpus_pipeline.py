"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing labels
and benchmark items. All stages except the last preserve the input columns.

Null text is treated as an empty document: it is never dropped as a duplicate or as contaminated,
and is packed as a single end token. Rows with a null id are filtered on their text but are not
compared with other documents. The near-duplicate stage also deduplicates identical rows. Empty
input produces empty output, and extra columns pass through unchanged, whatever their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.frames import materialize_result
from tallyworks.llm.jobs import read_corpus_table, train_toxicity_model
from tallyworks.llm.near_dedup import drop_near_duplicates
from tallyworks.llm.packing import pack_pieces
from tallyworks.llm.substring_dedup import remove_repeated_windows
from tallyworks.llm.tokens import tokenize_pieces
from tallyworks.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop the documents it predicts as toxic."""
    scored = score_toxicity(_wrap_documents(docs), train_toxicity_model(spark, sf_dir))
    return scored.filter("NOT toxic").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(_wrap_documents(docs)).select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 13-word windows that appear in an earlier document, and update ``n_chars``.

    Documents that have all their words removed are dropped.
    """
    deduplicated = remove_repeated_windows(_wrap_documents(docs, without_text=True))
    is_modified = col("n_removed") > 0
    document = col("document")
    document = document.withField("text", when(document["text"], col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    return (
        deduplicated.filter(~is_modified | (col("n_removed") < col("n_words")))
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    flagged = find_contamination(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces, with their token ids, into 2048-token sequences."""
    return pack_pieces(
        tokenize_pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all :data:`STAGES` on the documents in ``sf_dir``, materializing each result as Parquet.

    Each result is deleted once the next is written, to avoid storing five copies of the corpus.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _wrap_documents(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Select the id and text, and nest the row in ``document`` to avoid column name collisions.

    With ``without_text``, the nested text becomes a not-null flag, so text is not shuffled twice.
    """
    document = struct("*")
    if without_text:
        document = document.withField("text", col("text").isNotNull())
    return docs.select("doc_id", "text", document.alias("document"))
