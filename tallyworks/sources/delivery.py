"""List, read and write the raw files in a delivery folder.

Presidential text files are stored in ``presidential/<year>/<round>/``, and municipal workbooks in
``data/<year>/<round>/``. A delivery is listed once into a DataFrame, and each task opens the files
in its partition. Spark's built-in file sources skip empty files and names that begin with a dot
or an underscore, and cannot open names that contain a colon.
"""

import codecs
import io
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tallyworks import storage
from tallyworks.operators.frames import local_frame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_ROUND_DEPTH = 3
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class Delivery:
    """A root folder and a listing (``file_path``, ``n_bytes``) of some or all files under it."""

    root: str
    files: DataFrame

    def matching(self, pattern: str) -> Self:
        """Return a delivery filtered to files whose path fully matches a regular expression."""
        return replace(self, files=self.files.filter(path_matches(pattern)))

    def decoded(
        self, decode: Callable[[Batches], Batches], schema: StructType
    ) -> DataFrame:
        """Apply ``decode`` to Arrow batches of each file's ``file_path`` and full ``content``."""
        read = partial(_read_contents, self.root)
        files = _repartition_for_parallelism(self.files.select("file_path"))
        return files.mapInArrow(lambda batches: decode(read(batches)), schema)

    def first_lines(self) -> DataFrame:
        """Return the ``file_path`` and first ``line`` of UTF-8 files without reading the rest."""
        files = _repartition_for_parallelism(self.files.select("file_path"))
        read = partial(_read_first_lines, self.root)
        return files.mapInArrow(read, "file_path string, line string")

    def later_lines(self) -> DataFrame:
        """Return each ``line`` after the first, LF stripped, with the other columns of ``files``.

        Large files are read in parallel, in splits of ``spark.sql.files.maxPartitionBytes``.
        """
        split_size = self.files.sparkSession._jconf.filesMaxPartitionBytes()
        offsets = expr(f"explode(sequence(0L, n_bytes, {split_size}L))")
        splits = _repartition_for_parallelism(
            self.files.withColumn("start", offsets).drop("n_bytes")
        )
        schema = splits.drop("start").withColumn("line", lit("")).schema
        return splits.mapInArrow(partial(_read_splits, self.root, split_size), schema)


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """List a folder once and materialize the listing for all subsequent reads."""
    root = storage.qualify_path(spark, folder)
    return Delivery(root, storage.materialize(list_delivery(spark, root)))


def unpack_delivery(files: DataFrame, folder: str) -> str:
    """Write each row's ``content``, unchanged, to its ``file_path`` under ``folder``.

    Executors write each file to a staging folder and move it into place once complete, so a
    retried task or a stream watching the folder never sees a partial file.
    """
    spark = files.sparkSession
    root = storage.qualify_path(spark, folder)
    for path in (root, _staging_folder(root)):
        storage.make_folder(spark, path)
    files.select("file_path", "content").mapInArrow(
        partial(_write_files, root), "n int"
    ).count()
    return root


def path_matches(pattern: str) -> Column:
    """Return a predicate that is true when ``file_path`` fully matches a regular expression."""
    return col("file_path").rlike(rf"^{pattern}\z")


def list_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_path`` and ``n_bytes`` for files under ``folder``, in parallel by subfolder."""
    root = storage.qualify_path(spark, folder)
    folders, level = [], [""] if storage.exists(spark, root) else []
    for _ in range(_ROUND_DEPTH):
        folders += [(path, False) for path in level]
        level = [
            f"{parent}/{name}"
            for parent in level
            for name in storage.list_subfolders(spark, root + parent)
        ]
    folders += [(path, True) for path in level]
    requests = local_frame(spark, folders, "folder string, recursive boolean")
    return requests.mapInArrow(
        partial(_list_files, root), "file_path string, n_bytes bigint"
    )


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise process in a single task."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *df.columns
    )


def _staging_folder(root: str) -> str:
    return f"{root}.incoming"


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    if root.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(_SCHEME_AND_HOST, "", root)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", root))


def _write_files(root: str, batches: Batches) -> Batches:
    filesystem, base = _resolve_filesystem(root)
    for batch in batches:
        for name, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"{name!r} is not a plain path inside the delivery")
            temp_path = f"{_staging_folder(base)}/{uuid.uuid4().hex}"
            target_path = f"{base}/{name}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.create_dir(target_path.rpartition("/")[0])
            filesystem.move(temp_path, target_path)
        yield pa.record_batch({"n": pa.array([batch.num_rows], pa.int32())})


def _read_first_lines(root: str, batches: Batches) -> Batches:
    filesystem, base = _resolve_filesystem(root)

    def read_first_line(name: str) -> bytes:
        with io.BufferedReader(filesystem.open_input_file(f"{base}/{name}")) as stream:
            line = stream.readline().removeprefix(codecs.BOM_UTF8)
        return line.removesuffix(b"\n").removesuffix(b"\r")

    for batch in batches:
        lines = pa.array(
            map(read_first_line, batch["file_path"].to_pylist()), pa.binary()
        )
        yield batch.append_column("line", lines.view(pa.string()))


def _list_files(root: str, batches: Batches) -> Batches:
    filesystem, base = _resolve_filesystem(root)
    for request in _iter_records(batches):
        selector = fs.FileSelector(
            base + request["folder"], recursive=request["recursive"]
        )
        if files := [
            entry for entry in filesystem.get_file_info(selector) if entry.is_file
        ]:
            names = [entry.path[len(base) + 1 :] for entry in files]
            yield pa.record_batch(
                {"file_path": names, "n_bytes": [entry.size for entry in files]}
            )


def _read_contents(root: str, batches: Batches) -> Batches:
    filesystem, base = _resolve_filesystem(root)
    for name in (file["file_path"] for file in _iter_records(batches)):
        with filesystem.open_input_file(f"{base}/{name}") as stream:
            yield pa.record_batch({"file_path": [name], "content": [stream.read()]})


def _read_splits(root: str, size: int, batches: Batches) -> Batches:
    """Read each split's lines: those whose preceding newline falls within its ``size`` bytes."""
    filesystem, base = _resolve_filesystem(root)
    for split in _iter_records(batches):
        start = split.pop("start")
        with io.BufferedReader(
            filesystem.open_input_file(f"{base}/{split['file_path']}")
        ) as stream:
            stream.seek(start)
            stream.readline()
            while (remaining_bytes := start + size - stream.tell()) >= 0:
                chunk = (
                    stream.read(min(remaining_bytes, _TEXT_BYTES_PER_BATCH))
                    + stream.readline()
                )
                if not chunk:
                    break
                lines = pa.array(chunk.removesuffix(b"\n").split(b"\n")).view(
                    pa.string()
                )
                file_columns = {
                    name: pa.repeat(value, len(lines)) for name, value in split.items()
                }
                yield pa.record_batch(file_columns | {"line": lines})


def _iter_records(batches: Batches) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())
