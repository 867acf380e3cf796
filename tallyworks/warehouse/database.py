"""Warehouse storage in a relational database, accessed over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import ClassVar, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField

from tallyworks.errors import IntegrityError, TallyError
from tallyworks.operators.frames import require_rows
from tallyworks.session import map_concurrently
from tallyworks.storage import materialize, resolve_output_folder
from tallyworks.warehouse.schema import (
    FOREIGN_KEYS,
    DEPENDENCY_LEVELS,
    MAX_TEXT_LENGTH,
    TABLE_LOAD_ORDER,
    SCHEMAS,
    UNIQUE_KEYS,
    Tables,
)
from tallyworks.warehouse.store import Store, Warehouse, build_initial_tables

# Column names are quoted to preserve their case in every database.
VOTE_QUERY = """
SELECT fact."id" AS "vote_id", person."nom", person."prenom",
       election."type" AS "election_type", election."annee" AS "election_year",
       election."tour" AS "election_round", district."code" AS "district_code",
       party."label" AS "party_label", fact."voix" AS "votes",
       turnout."inscrits", turnout."votants", turnout."exprimes"
FROM votes fact
JOIN scrutins_circonscriptions turnout ON fact."id_scrutin_circonscription" = turnout."id"
JOIN scrutins election ON turnout."id_scrutin" = election."id"
JOIN circonscriptions district ON turnout."id_circonscription" = district."id"
JOIN candidats person ON fact."id_candidat" = person."id"
JOIN bords_politiques party ON person."id_bord_politique" = party."id"
"""

MAX_LOAD_ATTEMPTS = 3

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class Database(Store):
    """A JDBC database that stores the warehouse or receives a copy of it.

    ``properties`` (user, password, etc.) are passed to JDBC unchanged. Rows rejected during a load
    are written under ``reports_dir``.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    reports_dir: str | None = None
    text_type: str = "TEXT"
    max_connections: int = 8
    batch_size: int = 10_000
    has_narrow_columns: ClassVar[bool] = True

    def exists(self, names: Sequence[str] = TABLE_LOAD_ORDER) -> bool:
        """Return whether all the named tables exist."""
        return set(names) <= self._present()

    def create(self, seeded: bool = True) -> Self:
        """Drop and recreate the six tables with primary key, unique and foreign key constraints."""
        existing_tables = self._present()
        for name in reversed(TABLE_LOAD_ORDER):
            if name in existing_tables:
                self._execute(f"DROP TABLE {name}")
        for name, df in build_initial_tables(self.spark, seeded).items():
            self._execute(
                f"CREATE TABLE {name} ({', '.join(self._constrained_columns(name))})"
            )
            self.append(name, df)
        return self

    def open_or_create(self) -> Self:
        """Reuse the six tables, or create them if none exist. Never drops a table."""
        existing_tables = self._present()
        if existing_tables and (missing := set(TABLE_LOAD_ORDER) - existing_tables):
            raise IntegrityError(
                f"The database lacks the tables {', '.join(sorted(missing))}"
            )
        return self if existing_tables else self.create()

    def open_or_copy(self, tables: Tables) -> Self:
        """Reuse the existing tables, or initialize them from ``tables`` on first use."""
        if not self.exists():
            self.copy_warehouse(tables)
        return self

    def clear(self) -> list[str]:
        """Delete all rows, child tables first, and return the table names in that order."""
        delete_order = list(reversed(TABLE_LOAD_ORDER))
        for name in delete_order:
            self._execute(f"DELETE FROM {name}")
        return delete_order

    def copy_warehouse(self, tables: Tables) -> None:
        """Create and load the six tables, parent tables first. They must not already exist.

        Only primary keys are declared, so any stored warehouse can be copied as is. The keys are
        added last because building an index is faster after a bulk load.
        """
        for name, schema in SCHEMAS.items():
            columns = (_column_ddl(column, self.text_type) for column in schema)
            self._execute(f"CREATE TABLE {name} ({', '.join(columns)})")
        for level in DEPENDENCY_LEVELS:
            map_concurrently(
                self.spark, lambda name: self._fill(name, tables[name]), level
            )
        for name in SCHEMAS:
            self._execute(f'ALTER TABLE {name} ADD PRIMARY KEY ("id")')

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows using parallel batched inserts."""
        writer = df.select(SCHEMAS[name].names).write.options(
            batchsize=self.batch_size, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, name, "append", dict(self.properties))

    def reports_folder(self) -> str:
        """Return the folder for reports, which are stored outside the database."""
        return resolve_output_folder(self.spark, self.reports_dir)

    def stored_columns(self, name: str) -> list[str]:
        """Return a table's column names as defined in the database."""
        return self._select(name).columns

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, partitioned into equal-width id ranges."""
        min_id, max_id = self._figures(
            f'MIN("id") AS low, MAX("id") AS high FROM {name}'
        )
        bounds = {"lowerBound": min_id or 0, "upperBound": max_id or 0}
        df = self._select(
            name, column="id", numPartitions=self.max_connections, **bounds
        )
        return df.to(SCHEMAS[name])

    def query(
        self, sql: str, partition_column: str = "", split_points: Sequence[int] = ()
    ) -> DataFrame:
        """Run a query in the database and materialize the result. Raises if it is empty.

        If ``split_points`` are given for the integer result column ``partition_column``, each range
        between them is fetched by a separate task.
        """
        bounds = [None, *sorted(set(split_points)), None]
        predicates = [
            self._in_dialect(_range_predicate(partition_column, *pair))
            for pair in pairwise(bounds)
        ]
        df = self._select(f"({sql}) answer", predicates=predicates)
        return require_rows(materialize(df), "The database query returned no rows")

    def split_points(self, df: DataFrame, column: str) -> list[int]:
        """Return quantile boundaries that give balanced partitions, even for a skewed column."""
        probabilities = [
            n / self.max_connections for n in range(1, self.max_connections)
        ]
        return [int(point) for point in df.approxQuantile(column, probabilities, 0.01)]

    def _fill(self, name: str, df: DataFrame) -> None:
        """Load a table that :meth:`copy_warehouse` has just created.

        A task that fails right after committing is retried and inserts duplicate rows. A row count
        check detects this, and the table is then truncated and reloaded.
        """
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self.append(name, df)
            if self._figures(f"COUNT(*) AS n FROM {name}")[0] == expected_count:
                return
            self._execute(f"TRUNCATE TABLE {name}")
        raise IntegrityError(
            f"The database table {name} never held exactly {expected_count} rows"
        )

    def _execute(self, statement: str) -> None:
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            connection.createStatement().execute(self._in_dialect(statement))

    def _select(self, source: str, **partitioning) -> DataFrame:
        properties = {"fetchsize": str(self.batch_size), **self.properties}
        source = self._in_dialect(source)
        return self.spark.read.jdbc(
            self.url, source, properties=properties, **partitioning
        )

    def _figures(self, aggregates: str) -> Row:
        return self._select(f"(SELECT {aggregates}) figures").first()

    def _present(self) -> set[str]:
        """Return the names of the warehouse tables that exist in the database."""
        table_names = set()
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            namespace = connection.getCatalog(), connection.getSchema()
            result_set = connection.getMetaData().getTables(*namespace, "%", None)
            while result_set.next():
                table_names.add(result_set.getString("TABLE_NAME").lower())
        return table_names.intersection(TABLE_LOAD_ORDER)

    def _constrained_columns(self, name: str) -> Iterator[str]:
        # Derby measures string length in UTF-16 code units and does not support ON UPDATE CASCADE.
        is_derby = self.url.startswith("jdbc:derby:")
        text_type = f"VARCHAR({MAX_TEXT_LENGTH * (2 if is_derby else 1)})"
        yield from (_column_ddl(column, text_type) for column in SCHEMAS[name])
        yield 'PRIMARY KEY ("id")'
        if name in UNIQUE_KEYS:
            yield 'UNIQUE ("{}")'.format('", "'.join(UNIQUE_KEYS[name]))
        for fk in FOREIGN_KEYS:
            if fk.child == name:
                yield (
                    f'FOREIGN KEY ("{fk.column}") REFERENCES {fk.parent} ("id")'
                    f" ON DELETE {'CASCADE' if fk.cascades else 'RESTRICT'}"
                    f" ON UPDATE {'RESTRICT' if is_derby else 'CASCADE'}"
                )

    def _in_dialect(self, sql: str) -> str:
        uses_backticks = self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
        return sql.replace('"', "`") if uses_backticks else sql


def open_store(spark: SparkSession, destination: str | Database | None) -> Store:
    """Return the warehouse store for a folder path, JDBC URL or ``Database`` instance."""
    if isinstance(destination, str) and destination.startswith("jdbc:"):
        destination = Database(spark, destination)
    if isinstance(destination, Database):
        return replace(destination, reports_dir=destination.reports_folder())
    return Warehouse(spark, resolve_output_folder(spark, destination))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database in the driver JVM and drop it on exit.

    Other processes cannot access it, so it only works in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise TallyError("Executors cannot reach an embedded database; give a JDBC URL")
    java_system = spark._jvm.java.lang.System
    java_system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tallyworks{uuid.uuid4().hex}"
    _connect(spark, url, {"create": "true"}).close()
    try:
        yield Database(spark, url, text_type="CLOB")
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _column_ddl(column: StructField, text_type: str) -> str:
    sql_type = column.dataType.simpleString().replace("string", text_type)
    return f'"{column.name}" {sql_type} NOT NULL'


def _range_predicate(column: str, low: int | None, high: int | None) -> str:
    if low is None:
        return (
            "1 = 1" if high is None else f'("{column}" < {high} OR "{column}" IS NULL)'
        )
    return f'"{column}" >= {low}' + (
        "" if high is None else f' AND "{column}" < {high}'
    )
