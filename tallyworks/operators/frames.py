"""Helpers for validating, collecting, creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.errors import MissingColumnsError, NoDataError, TooManyValuesError

# Elections, parties and classes have only dozens of distinct values, regardless of data volume.
MAX_COLLECTED_VALUES = 10_000
MAX_COLLECTED_SETTING = "spark.tallyworks.maxListedValues"


def require_columns(rows: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return ``rows``, or raise an error listing all missing ``columns``."""
    present = set(rows.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"Expected columns are absent from {source}: {', '.join(missing)}"
        )
    return rows


def require_rows(rows: DataFrame, message: str) -> DataFrame:
    """Return ``rows``, or raise with ``message`` if the DataFrame is empty."""
    if rows.isEmpty():
        raise NoDataError(message)
    return rows


def collect_bounded(
    rows: DataFrame, description: str, at_most: int | None = None
) -> list[Row]:
    """Collect up to ``at_most`` rows to the driver, raising instead of truncating on overflow.

    The limit defaults to the session's :data:`MAX_COLLECTED_SETTING`.
    """
    error_hint = ""
    if at_most is None:
        at_most = int(
            rows.sparkSession.conf.get(MAX_COLLECTED_SETTING, str(MAX_COLLECTED_VALUES))
        )
        error_hint = f"; raise {MAX_COLLECTED_SETTING} if that is intended"
    collected = rows.limit(at_most + 1).collect()
    if len(collected) > at_most:
        raise TooManyValuesError(f"Found more than {at_most} {description}{error_hint}")
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct non-null values of a low-cardinality column in ascending order."""
    values = (
        rows.select(quoted(column)).where(f"{quoted(column)} IS NOT NULL").distinct()
    )
    return sorted(value for (value,) in collect_bounded(values, f"values of {column}"))


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which needs no Python worker and has a known size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in expressions, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
