"""Executor-side parser that extracts cell text from XLSX workbooks."""

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROWS = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int32(),
        "headers": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

ROWS_PER_BATCH = 2_000

_BINARY_FORMAT_SIGNATURE = b"\xd0\xcf\x11\xe0"

# Exceptions the zip and XML readers raise on truncated or otherwise corrupt files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``file_path`` and ``content`` into :data:`SHEET_ROWS` batches.

    Each file is fully decoded before any of its rows are emitted, so a corrupt file yields a
    single row with the error in ``problem``. The XLSX format limits a sheet to 1,048,576 rows.
    """
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            try:
                chunks = batched(
                    _iter_sheet_rows(path, content.as_py()), ROWS_PER_BATCH
                )
                decoded = [
                    pa.RecordBatch.from_pylist(list(rows), SHEET_ROWS)
                    for rows in chunks
                ]
            except _CORRUPT_FILE_ERRORS as error:
                error_row = {
                    "file_path": path,
                    "problem": f"{type(error).__name__}: {error}",
                }
                decoded = [pa.RecordBatch.from_pylist([error_row], SHEET_ROWS)]
            yield from decoded


def _iter_sheet_rows(path: str, content: bytes) -> Iterator[dict]:
    """Yield each non-empty data row, then the header row (row 1), even if the sheet is empty."""
    if content.startswith(_BINARY_FORMAT_SIGNATURE):
        raise ValueError(
            "A binary or encrypted workbook; save it as a plain .xlsx file"
        )
    headers: list[str | None] = []
    for row_no, values in _read_first_sheet(zipfile.ZipFile(io.BytesIO(content))):
        cells = [values.get(col_no + 1) for col_no in range(max(values, default=0))]
        if row_no == 1:
            headers = cells
        elif cells:
            yield {
                "file_path": path,
                "row_no": row_no,
                "headers": headers,
                "cells": cells,
            }
    yield {"file_path": path, "row_no": 1, "headers": headers}


def _read_first_sheet(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its non-empty cell values, keyed by column number."""
    sheet_part, strings_part = _locate_parts(archive)
    string_items = _iter_elements(archive, strings_part, "si") if strings_part else []
    shared_strings = [_join_text_runs(item) for item in string_items]
    row_no = 0
    for row in _iter_elements(archive, sheet_part, "row"):
        # A row or cell may omit its reference when it directly follows the previous one.
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        values = {}
        for cell in row:
            col_no = _column_number(cell.get("r", "")) or col_no + 1
            if text := _cell_text(cell, shared_strings):
                values[col_no] = text
        yield row_no, values


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the workbook's first sheet and shared strings table."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(".//{*}sheet")[
        0
    ]
    attributes = {_local_name(name): value for name, value in sheet.items()}
    return relationships[attributes["id"]], relationships.get("sharedStrings")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.get("Type", ""))] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's elements by local name, in any namespace, clearing each after use."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(name) and _local_name(element.tag) == name:
                yield element
                element.clear()


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        name = _local_name(child.tag)
        if name == "is":
            return _join_text_runs(child)
        if name == "v" and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return _normalize_number(child.text) if cell_type == "n" else child.text
    return None


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    runs = (run for run in item if _local_name(run.tag) in ("t", "r"))
    return "".join(
        e.text or "" for run in runs for e in run.iter() if _local_name(e.tag) == "t"
    )


def _normalize_number(text: str) -> str:
    """Format a number without an exponent or trailing decimal zeros: ``1.20E1`` becomes ``12``."""
    fixed_point = format(Decimal(text) or Decimal(0), "f")
    return fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference such as ``AB7``, or 0 if empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
