"""Repair constraint violations in stored tables and reconcile the tables with their sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    min_by,
    struct,
    when,
)

from tallyworks.functions.text import match_key
from tallyworks.operators.joins import join_lookup
from tallyworks.session import map_concurrently
from tallyworks.storage import materialize
from tallyworks.warehouse.constraints import unique_key
from tallyworks.warehouse.keys import NAME_KEY, TURNOUT_KEY, with_name_key
from tallyworks.warehouse.schema import (
    FOREIGN_KEYS,
    DEPENDENCY_LEVELS,
    MAX_TEXT_LENGTH,
    SCHEMAS,
    TURNOUT_COUNTS,
    UNIQUE_KEYS,
    VOTES,
    Tables,
    text_columns,
)


def classify_rows(tables: Tables) -> Tables:
    """Annotate each row with its ``outcome``, surviving id (``kept_id``) and ``repaired`` values.

    The outcome is the first that applies: ``too_long`` for text over the length limit, ``orphan``
    if a parent is missing or is itself too long or an orphan, ``merged`` if a valid row with a
    lower id has the same unique key, otherwise ``kept``. Foreign keys in ``repaired`` point to the
    surviving parents.
    """
    classified: dict[str, DataFrame] = {}

    def classify(name: str) -> DataFrame:
        return materialize(_classify_table_rows(name, tables[name], classified))

    for level in DEPENDENCY_LEVELS:
        classified.update(
            zip(level, map_concurrently(tables[VOTES].sparkSession, classify, level))
        )
    return classified


def _classify_table_rows(name: str, df: DataFrame, parents: Tables) -> DataFrame:
    columns = SCHEMAS[name].names
    foreign_keys = {fk.column: fk.parent for fk in FOREIGN_KEYS if fk.child == name}
    for column, parent in foreign_keys.items():
        id_map = parents[parent].selectExpr(
            f"id AS {column}", f"kept_id AS kept_{column}"
        )
        df = df.join(id_map, column, "left")

    violation = coalesce(
        *(
            when(length(column) > MAX_TEXT_LENGTH, "too_long")
            for column in text_columns(name)
        ),
        *(when(col(f"kept_{column}").isNull(), "orphan") for column in foreign_keys),
        lit(None).cast("string"),
    )
    if name in UNIQUE_KEYS:
        df = df.withColumn("unique_key", unique_key(name))
        min_ids = (
            df.filter(violation.isNull())
            .groupBy("unique_key")
            .agg(F.min("id").alias("lowest"))
        )
        df = join_lookup(df, min_ids, "unique_key", "left")
    else:
        df = df.withColumn("lowest", col("id"))

    repaired_columns = (
        col(f"kept_{c}" if c in foreign_keys else c).alias(c) for c in columns
    )
    return df.select(
        *columns,
        coalesce(violation, expr("IF(id = lowest, 'kept', 'merged')")).alias("outcome"),
        when(violation.isNull(), col("lowest")).alias("kept_id"),
        struct(*repaired_columns).alias("repaired"),
    )


def compare_facts(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Reconcile vote facts, with one row per election round, district and candidate in either set.

    ``source_df`` must be unique on that key. ``stored_df`` may contain duplicates and must
    include ``vote_id``.
    """
    join_keys = [*TURNOUT_KEY, *NAME_KEY]

    def add_comparison_columns(facts: DataFrame) -> DataFrame:
        return with_name_key(facts).withColumns(
            {
                "type_key": match_key("election_type"),
                "spelling": struct("election_type", "nom", "prenom"),
                "party": match_key("party_label"),
                "counts": struct(*TURNOUT_COUNTS),
            }
        )

    # All stored values in a group match the source if and only if both the min and max do.
    stored_agg = (
        add_comparison_columns(stored_df)
        .groupBy(join_keys)
        .agg(
            count("*").alias("n_stored"),
            F.sum("voix").alias("stored_voix"),
            min_by("spelling", "vote_id").alias("stored_spelling"),
            *(
                array(F.min(c), F.max(c)).alias(f"{c}_range")
                for c in ("party", "counts")
            ),
        )
    )
    return (
        stored_agg.join(add_comparison_columns(source_df), join_keys, "full")
        .withColumn("spelling", coalesce("spelling", "stored_spelling"))
        .selectExpr(
            "spelling.election_type",
            "annee",
            "tour",
            "district_code",
            "spelling.nom",
            "spelling.prenom",
            """CASE WHEN n_stored IS NULL THEN 'fresh_only' WHEN voix IS NULL THEN 'stored_only'
               ELSE 'both' END AS presence""",
            "coalesce(n_stored, 0) AS n_stored",
            "stored_voix",
            "voix AS fresh_voix",
            "stored_voix = voix AS same_voix",
            "party_range[0] = party AND party_range[1] = party AS same_party",
            "counts_range[0] = counts AND counts_range[1] = counts AS same_counts",
        )
    )
