"""The warehouse storage interface and an implementation backed by Parquet tables in one folder."""

from collections.abc import Sequence
from contextlib import ExitStack
from typing import ClassVar, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyworks.operators.frames import local_frame, union_all
from tallyworks.session import map_concurrently
from tallyworks.sources.versions import StoredTable, save_table
from tallyworks.warehouse.schema import (
    DISTRICTS,
    ELECTIONS,
    TABLE_LOAD_ORDER,
    PARTIES,
    PRESIDENTIAL,
    SCHEMAS,
    Tables,
)

# Seed data for a new warehouse: the parties, the districts of Paris and two elections.
SEED_PARTIES = ("EXG", "RG", "COM", "G", "CG", "C", "EXD", "RD", "SOU", "D", "CD")
SEED_DISTRICTS = range(1, 19)
SEED_ELECTIONS = [
    (PRESIDENTIAL, year, round_no) for year in (2022, 2017) for round_no in (1, 2)
]


class Store(Protocol):
    """The storage interface required to load the six warehouse tables."""

    spark: SparkSession
    # Whether the backend limits id range and string length, as database column types do.
    has_narrow_columns: ClassVar[bool] = False

    def exists(self, names: Sequence[str] = TABLE_LOAD_ORDER) -> bool:
        """Return whether all the named tables exist."""

    def create(self, seeded: bool = True) -> Self:
        """Create all six tables, replacing any existing data."""

    def clear(self) -> list[str]:
        """Truncate every table, children first, and return their names in that order."""

    def open_or_copy(self, tables: Tables) -> Self:
        """Open the existing tables, or initialize them from ``tables`` on first use."""

    def reports_folder(self) -> str:
        """Return the folder for reports and other output stored outside the warehouse tables."""

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def stored_columns(self, name: str) -> list[str]:
        """Return the column names in a table's physical schema."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Their ids must already be assigned."""

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Save rows under ``name`` in the reports folder and read them back."""
        return save_table(df, f"{self.reports_folder()}/{name}")

    def open_or_create(self) -> Self:
        """Open the existing tables, or create and seed them on first use."""
        return self if self.exists() else self.create()

    def tables(self, names: Sequence[str] = TABLE_LOAD_ORDER) -> Tables:
        """Read the named tables."""
        return {name: self.read(name) for name in names}


class Warehouse(Store):
    """Reads and writes the tables at ``location``. Writes are atomic per table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def exists(self, names: Sequence[str] = TABLE_LOAD_ORDER) -> bool:
        """Return whether all the named tables have been written."""
        return all(self._table(name).versions() for name in names)

    def create(self, seeded: bool = True) -> Self:
        """Create all six tables, replacing any existing data."""
        self.replace(
            build_initial_tables(self.spark, seeded), children_first=self.exists()
        )
        return self

    def open_or_copy(self, tables: Tables) -> Self:
        """Open the existing tables, initializing any missing ones from ``tables``."""
        self.replace(
            {name: df for name, df in tables.items() if not self.exists([name])}
        )
        return self

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self._table(name).read()

    def stored_columns(self, name: str) -> list[str]:
        """Return the column names in a table's Parquet files."""
        return StoredTable(self.spark, self._table(name).path).read().columns

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Their ids must already be assigned."""
        self._table(name).append(df)

    def reports_folder(self) -> str:
        """Return the warehouse root, where reports are stored alongside the tables."""
        return self.location

    def replace(self, tables: Tables, children_first: bool = False) -> None:
        """Overwrite tables concurrently, committing only after all writes have finished.

        Parent tables are committed first. Use ``children_first`` for changes that delete rows.
        """
        load_order = [name for name in TABLE_LOAD_ORDER if name in tables]
        with ExitStack() as commit_stack:
            # ExitStack unwinds in LIFO order, so the last table entered is committed first.
            paths = {
                name: commit_stack.enter_context(self._table(name).new_version())
                for name in (load_order if children_first else reversed(load_order))
            }

            def write_table(name: str) -> None:
                self._table(name).write(tables[name], paths[name])

            map_concurrently(self.spark, write_table, load_order)

    def clear(self) -> list[str]:
        """Truncate every table, children first, and return their names in that order."""
        truncate_order = list(reversed(TABLE_LOAD_ORDER))
        for name in truncate_order:
            self._table(name).replace(local_frame(self.spark, [], SCHEMAS[name]))
        return truncate_order

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name}", SCHEMAS[name])


def build_initial_tables(spark: SparkSession, seeded: bool = True) -> Tables:
    """Build the six tables of a new warehouse, optionally with seed data."""
    seeds = {
        PARTIES: [(label,) for label in SEED_PARTIES],
        DISTRICTS: [(code,) for code in SEED_DISTRICTS],
        ELECTIONS: SEED_ELECTIONS,
    }
    tables = {}
    for name, schema in SCHEMAS.items():
        rows = enumerate(seeds.get(name, []) if seeded else [], start=1)
        tables[name] = local_frame(
            spark, [(id_, *row) for id_, row in rows], schema
        ).coalesce(1)
    return tables


def row_counts(**stages: Tables) -> DataFrame:
    """Return one row per ``table_name``, with a row count column for each named stage."""
    counts = union_all(
        df.select(lit(name).alias("table_name"), count("*").alias(stage))
        for stage, tables in stages.items()
        for name, df in tables.items()
    )
    return counts.groupBy("table_name").agg(
        *(F.max(stage).alias(stage) for stage in stages)
    )
