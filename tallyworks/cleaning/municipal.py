"""Clean municipal station rows, which use candidate names as column headers.

Each row stores its candidate columns in ``candidate_cells``, an array of ``(header, cell)``. Cells
are pre-aggregated by raw header, so names are parsed once per header and district instead of once
per cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, inline

from tallyworks.cleaning.surnames import correct_surnames
from tallyworks.functions.numbers import total, vote_count
from tallyworks.functions.text import candidate_name, family_name, given_name
from tallyworks.operators.joins import join_lookup

DISTRICT_KEY = ("annee", "tour", "num_circ")
FILE_DISTRICT_KEY = ("file_path", *DISTRICT_KEY)
SHEET_ROW_KEY = ("file_path", "row_no")
COUNT_COLUMNS = ("nb_inscr", "nb_votant", "nb_exprim", "nb_bl_nul")
# Columns of the published results table.
RESULT_COLUMNS = ("nom", "prenom", "bord_pol", *DISTRICT_KEY, *COUNT_COLUMNS, "nb_voix")


def filter_complete_keys(stations: DataFrame) -> DataFrame:
    """Keep rows with a non-null year, round and district."""
    return stations.filter(" AND ".join(f"{key} IS NOT NULL" for key in DISTRICT_KEY))


def find_rows_missing_keys(stations: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops because their year, round or district is null."""
    return stations.filter(" OR ".join(f"{key} IS NULL" for key in DISTRICT_KEY))


def explode_candidate_cells(stations: DataFrame, *id_cols: str) -> DataFrame:
    """Explode candidate cells into ``id_cols``, ``header`` and ``cell``, dropping null headers."""
    return stations.select(*id_cols, inline("candidate_cells")).filter(
        "header IS NOT NULL"
    )


def find_non_numeric_cells(stations: DataFrame) -> DataFrame:
    """Return non-null vote cells that fail to parse, which cleaning counts as 0.

    Only rows with complete keys are checked.
    """
    cell = col("cell")
    cells = explode_candidate_cells(filter_complete_keys(stations), *SHEET_ROW_KEY)
    return cells.filter(cell.isNotNull() & vote_count(cell).isNull())


def aggregate_file_counts(stations: DataFrame) -> DataFrame:
    """Sum the four count columns per file and district.

    Sheets report blank and spoiled ballots either separately or combined. The separate columns
    take precedence when both are non-null.
    """
    blank_or_spoiled = coalesce(col("nb_blanc") + col("nb_nul"), "nb_bl_nul")
    return (
        filter_complete_keys(stations)
        .withColumn("nb_bl_nul", blank_or_spoiled)
        .groupBy(*FILE_DISTRICT_KEY)
        .agg(*(total(column).alias(column) for column in COUNT_COLUMNS))
    )


def enrich_candidates(df: DataFrame, lookup: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``nom``, ``prenom`` and ``bord_pol`` based on the ``candidate`` column.

    The party lookup joins on the original name, before surname corrections are applied.
    """
    parties = lookup.selectExpr("full_name AS candidate", "party AS bord_pol")
    enriched = df.join(parties, "candidate", "left").withColumns(
        {"nom": family_name("candidate"), "prenom": given_name("candidate")}
    )
    return correct_surnames(enriched, rules)


def district_results(
    stations: DataFrame, lookup: DataFrame, rules: DataFrame
) -> DataFrame:
    """Sum votes per file, round, district and candidate, and join the file's district counts."""
    votes = (
        explode_candidate_cells(filter_complete_keys(stations), *FILE_DISTRICT_KEY)
        .groupBy(*FILE_DISTRICT_KEY, "header")
        .agg(total(vote_count(col("cell"))).alias("nb_voix"))
        .groupBy(*FILE_DISTRICT_KEY, candidate_name("header").alias("candidate"))
        .agg(F.sum("nb_voix").alias("nb_voix"))
    )
    votes_with_counts = join_lookup(
        votes, aggregate_file_counts(stations), FILE_DISTRICT_KEY
    )
    return enrich_candidates(votes_with_counts, lookup, rules).select(
        "file_path", "candidate", *RESULT_COLUMNS
    )


def candidate_roster(stations: DataFrame) -> DataFrame:
    """Return each distinct non-empty candidate ``name`` in the headers, regardless of row values."""
    header_arrays = stations.select(
        col("candidate_cells.header").alias("headers")
    ).distinct()
    headers = header_arrays.select(explode("headers").alias("header"))
    return (
        headers.select(candidate_name("header").alias("name"))
        .filter("name != ''")
        .distinct()
    )
