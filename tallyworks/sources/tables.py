"""Reader for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks import storage
from tallyworks.errors import NoDataError
from tallyworks.operators.frames import require_columns
from tallyworks.sources.exports import read_csv

# The minimum columns each input table must have, regardless of the job.
REQUIRED_COLUMNS = {
    "presidential_stations": ("annee", "tour"),
    "municipal_stations": ("file_path", "annee", "tour", "num_circ", "candidate_cells"),
    "source_files": ("file_path", "content"),
    "party_lookup": ("full_name", "party"),
    "surname_rules": ("nom", "corrected_nom", "party"),
    "roster_lines": ("line_no", "line_text"),
}

# These tables are maintained manually, so they may be provided as ``<name>.csv`` instead.
MANUAL_TABLES = ("party_lookup", "surname_rules")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate that it has the required columns."""
    path = f"{data_dir}/{name}"
    if storage.exists(spark, f"{path}.parquet"):
        df = spark.read.parquet(f"{path}.parquet")
    elif name in MANUAL_TABLES and storage.exists(spark, f"{path}.csv"):
        df = read_csv(spark, f"{path}.csv")
    else:
        raise NoDataError(f"There is no table {name} in {data_dir}")
    return require_columns(df, REQUIRED_COLUMNS[name], name)
