"""Versioned folders with atomic appends and overwrites that never delete data.

Each write goes to a new, numbered subfolder and is visible only once its commit marker exists::

    votes/000000-full-1f3a9c0e/    full snapshot, superseding all earlier versions
    votes/000001-part-77b04d21/    rows appended to the snapshot

A job that fails mid-write therefore leaves the previous data intact, and a table can be
overwritten from its own rows. Superseded versions remain until the storage retention policy
expires them. Assumes a single writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks import storage
from tallyworks.errors import NoDataError
from tallyworks.operators.frames import local_frame, quoted

COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    """A committed write."""

    number: int
    is_full: bool
    path: str


class VersionedFolder:
    """A folder of numbered versions in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        committed = []
        for marker in storage.glob(self.spark, f"{self.path}/*/{COMMIT_MARKER}"):
            path = marker.removesuffix(f"/{COMMIT_MARKER}")
            number, kind, _ = path.rpartition("/")[2].split("-")
            committed.append(Version(int(number), kind == "full", path))
        return sorted(committed)

    def current(self, before: int | None = None) -> list[Version]:
        """Return the active versions, optionally as of just before version ``before``."""
        active: list[Version] = []
        for version in self.versions():
            if before is None or version.number < before:
                active = [version] if version.is_full else [*active, version]
        return active

    def latest(self) -> str:
        """Return the path of the latest version."""
        versions = self.versions()
        if not versions:
            raise NoDataError(f"Nothing has been written to {self.path}")
        return versions[-1].path

    def next_number(self) -> int:
        """Return the highest committed version number plus one, or 0 if there is none."""
        return max((version.number + 1 for version in self.versions()), default=0)

    @contextmanager
    def new_version(
        self, full: bool = True, number: int | None = None
    ) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        number = self.next_number() if number is None else number
        path = f"{self.path}/{number:06d}-{'full' if full else 'part'}-{uuid.uuid4().hex[:8]}"
        yield path
        storage.touch(self.spark, f"{path}/{COMMIT_MARKER}")


class StoredTable(VersionedFolder):
    """A versioned Parquet table. If given a schema, it reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.read_versions(self.current(before))

    def read_versions(self, versions: list[Version]) -> DataFrame:
        """Read the rows of the given versions."""
        if versions:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(version.path for version in versions))
        if self.schema is None:
            raise NoDataError(f"Nothing has been written to {self.path}")
        return local_frame(self.spark, [], self.schema)

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append ``df`` to the table."""
        with self.new_version(full=False, number=number) as path:
            self.write(df, path)

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        with self.new_version(full=True, number=number) as path:
            self.write(df, path)

    def write(self, df: DataFrame, path: str) -> None:
        """Conform ``df`` to the schema, if any, and write it to a :meth:`new_version` path."""
        if self.schema is not None:
            df = df.selectExpr(*map(quoted, self.schema.names)).to(
                self.schema.toNullable()
            )
        df.write.parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
