"""Manually curated spelling corrections and optional party mappings, matched on the full surname."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def correct_surnames(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace ``nom`` with its correction on an exact match. Corrections are not chained."""
    corrections = rules.select("nom", "corrected_nom").dropna()
    return (
        df.join(corrections, "nom", "left")
        .withColumn("nom", coalesce("corrected_nom", "nom"))
        .select(*df.columns)
    )


def apply_surname_rules(
    df: DataFrame, rules: DataFrame, party_column: str
) -> DataFrame:
    """Correct ``nom``, then add the party mapped to the corrected name, or null if unmatched."""
    parties = rules.select("nom", col("party").alias(party_column)).dropna()
    return correct_surnames(df, rules).join(parties, "nom", "left")
