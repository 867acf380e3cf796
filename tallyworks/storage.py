"""Shared storage for intermediate tables and default outputs, plus file system helpers."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import TallyError

log = logging.getLogger(__name__)

# File stream source options. The default maxFileAge skips files arriving with a week-old timestamp.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which MLlib is told to use as well.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise TallyError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the qualified ``output_dir``, defaulting to a new path under the shared folder."""
    folder = (
        output_dir or f"{shared_folder(spark)}/tallyworks-output/{uuid.uuid4().hex}"
    )
    log.info("Writing to %s", folder)
    return qualify_path(spark, folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder, to be deleted on application exit."""
    folder = f"{shared_folder(spark)}/tallyworks-scratch/{uuid.uuid4().hex}"
    filesystem, path = _get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(filesystem.delete, path, True)
    return filesystem.makeQualified(path).toString()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Results that must outlive the block have to be written to a folder created before it.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to an empty scratch folder (a new one by default) and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size stats.
    """
    folder = folder or create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Like :func:`materialize`, but preserves partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's immediate subfolders."""
    filesystem, path = _get_fs_and_path(spark, location)
    entries = filesystem.listStatus(path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create a new, empty file."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.create(path, False).close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    with closing(filesystem.create(path, True)) as stream:
        stream.write(text.encode())


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
