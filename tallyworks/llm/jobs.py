"""Jobs that run each corpus operator on the tables in a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet``
(``doc_id``, and ``quality`` and ``toxic`` as 0 or 1) and ``benchmark.parquet`` (``item_id``,
``text``). Each job reads only the tables it needs. When an operator's output is as large as the
corpus, most jobs return a digest instead, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tallyworks.llm import (
    decontamination,
    language,
    licenses,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    tokens,
    toxicity,
)
from tallyworks.llm.frames import join_by_id, materialize_with_cleanup
from tallyworks.llm.words import SPACED_WORD_PATTERN, find_words


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, including line-wrapped notices."""
    docs = read_corpus_table(spark, data_dir)
    return licenses.scan_licenses(docs, join_wrapped=True).drop("matches")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the three quarters not ``held_out``."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    profiles = language.fit_language_profiles(docs.filter("NOT held_out"))
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the number of matched items."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = suffix_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir)
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", "text")


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the fixed quality rules and resemble those labelled high quality."""
    docs = read_corpus_table(spark, data_dir)
    positive_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    reference = join_by_id(docs, positive_ids.distinct(), "left_semi")
    scored = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_log_ratios(reference, docs)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a three-grade toxicity model (harmless, mild, severe) from the binary labels."""
    grades = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir), grades, split_top_grade=True
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (harmless) to 2 (severe)."""
    model = train_toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(read_corpus_table(spark, data_dir), model)
    return scored.select("doc_id", "severity", "grade", "toxicity", "toxic")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 80% similarity threshold on two-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=2
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2048-token training sequence."""
    pieces = tokens.tokenize_pieces(read_corpus_table(spark, data_dir), tokenizer_path)
    digests = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of the two thirds not ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    features = materialize_with_cleanup(
        quality_classifier.with_statistics(docs).select("doc_id", "statistics")
    )
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_quality_model(features, labels)
    return quality_classifier.score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that appear in an earlier document and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeated_windows(
        read_corpus_table(spark, data_dir)
    )
    digest = sha2(array_join(find_words(col("text"), SPACED_WORD_PATTERN), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
