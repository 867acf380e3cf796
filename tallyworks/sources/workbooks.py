"""Reader for municipal workbooks, where each file has its own candidate columns.

Files are decoded in parallel into *sheet rows* with a fixed schema: ``file_path``, ``row_no``, and
the arrays ``headers`` and ``cells``, both indexed by column position. Row 1 has headers only. All
downstream steps are native Spark, and the query plan does not grow with the number of candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, count, expr, lit, size, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.functions.numbers import whole_number
from tallyworks.operators.frames import quoted
from tallyworks.sources import xlsx
from tallyworks.sources.delivery import Delivery

YEARS = (2014, 2020)
ROUNDS = (1, 2)

# Non-candidate headers: keys and counts with their data types, followed by metadata.
NUMERIC_HEADERS = {
    "ANNEE": "int",
    "TOUR": "int",
    "NUM_CIRC": "bigint",
    "NB_INSCR": "bigint",
    "NB_VOTANT": "bigint",
    "NB_EXPRIM": "bigint",
    "NB_BL_NUL": "bigint",
    "NB_BLANC": "bigint",
    "NB_NUL": "bigint",
}
METADATA_HEADERS = (
    "ID_BVOTE",
    "SCRUTIN",
    "DATE",
    "NUM_QUARTIER",
    "NUM_ARROND",
    "NUM_BUREAU",
    "NB_PROCU",
    "NB_EMARG",
)
KNOWN_HEADERS = (*NUMERIC_HEADERS, *METADATA_HEADERS)

SHEET_ROWS_SCHEMA = from_arrow_schema(xlsx.SHEET_ROWS)


def file_pattern(years: Sequence[int] = YEARS, rounds: Sequence[int] = ROUNDS) -> str:
    """Build a regex matching workbook paths directly under the given year/round folders."""
    folders = "|".join(f"{year}/{round_no}" for year in years for round_no in rounds)
    return rf"data/({folders})/[^/]*\.xlsx?"


def read_workbooks(
    delivery: Delivery, years: Sequence[int] = YEARS, rounds: Sequence[int] = ROUNDS
) -> DataFrame:
    """Read each workbook's first sheet as sheet rows. A corrupt file yields one ``problem`` row."""
    return delivery.matching(file_pattern(years, rounds)).decoded(
        xlsx.decode_batches, SHEET_ROWS_SCHEMA
    )


def to_sheet_rows(sheet: DataFrame, file_path: str) -> DataFrame:
    """Convert a DataFrame with one column per header to sheet rows with a null ``row_no``."""
    cells = (col(quoted(header)).cast("string") for header in sheet.columns)
    return sheet.select(
        lit(file_path).alias("file_path"),
        lit(None).cast("int").alias("row_no"),
        lit(sheet.columns).alias("headers"),
        array(*cells).alias("cells"),
    )


def extract_non_empty_cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-empty data cell."""
    return (
        sheet_rows.selectExpr(
            "file_path", "row_no", "headers", "posexplode(cells) AS (n, value)"
        )
        .where("value IS NOT NULL")
        .selectExpr(
            "file_path",
            "row_no",
            "n + 1 AS col_no",
            "get(headers, n) AS header",
            "value",
        )
    )


def parse_station_rows(
    sheet_rows: DataFrame, known_headers: Sequence[str] = KNOWN_HEADERS
) -> DataFrame:
    """Parse typed station keys and counts, collecting unknown columns as candidate cells."""
    numeric_columns = []
    for header, data_type in NUMERIC_HEADERS.items():
        cell = expr(f"get(cells, int(array_position(headers, '{header}')) - 1)")
        numeric_columns.append(whole_number(cell, data_type).alias(header.lower()))
    header_cell_pairs = arrays_zip(
        col("headers").alias("header"), col("cells").alias("cell")
    )
    candidate_cells = F.filter(
        header_cell_pairs, lambda pair: ~pair["header"].isin(*known_headers)
    )
    return sheet_rows.where("cells IS NOT NULL").select(
        "file_path",
        "row_no",
        *numeric_columns,
        candidate_cells.alias("candidate_cells"),
    )


def compute_workbook_sizes(sheet_rows: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_candidates`` for each readable workbook."""
    candidate_count = size(
        F.filter("headers", lambda header: ~header.isin(*KNOWN_HEADERS))
    )
    return (
        sheet_rows.where("problem IS NULL")
        .groupBy("file_path")
        .agg(
            count("cells").alias("n_rows"),
            F.max(when(col("row_no") == 1, candidate_count)).alias("n_candidates"),
        )
    )


def damaged_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``problem`` for files that could not be decoded."""
    return sheet_rows.where("problem IS NOT NULL").select("file_path", "problem")
