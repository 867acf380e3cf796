"""Plain Python reference parsers for source files, implemented independently of the library's readers."""

import csv
import html
import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.sources.station_files import SLOT_HEADERS, STATION_HEADERS
from tallyworks.sources.workbooks import KNOWN_HEADERS, NUMERIC_HEADERS

SUFFIXES = ["", *map(str, range(2, 13))]

Sheet = dict[int, dict[int, str]]


class ReferenceSourceReader:
    """Sequential reader for the files in a data folder's ``source_files`` table."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        table = pq.read_table(f"{data_dir}/source_files.parquet")
        self.files = dict(
            zip(table["file_path"].to_pylist(), table["content"].to_pylist())
        )
        self.texts: dict[str, list[list[str]]] = {}
        self.sheets: dict[str, Sheet] = {}
        self.unreadable: set[str] = set()
        for path, content in self.files.items():
            if re.fullmatch(r"presidential/\d{4}/\d/[^/]*\.csv", path):
                lines = csv.reader(
                    io.StringIO(content.decode("utf-8-sig")), delimiter=";"
                )
                self.texts[path] = [fields for fields in lines if fields]
            elif re.fullmatch(r"data/(2014|2020)/[12]/[^/]*\.xlsx?", path):
                try:
                    self.sheets[path] = _read_first_sheet(content)
                except zipfile.BadZipFile:
                    self.unreadable.add(path)

    def presidential_rows(self) -> Iterator[dict]:
        """Yield well-formed CSV lines as rows of the presidential station table."""
        headers = STATION_HEADERS | {
            field + suffix: header + suffix
            for suffix in SUFFIXES
            for field, header in SLOT_HEADERS.items()
        }
        schema = self._schema("presidential_stations")
        for path, (header, *lines) in self.texts.items():
            _, year, election_round, _ = path.split("/")
            for fields in (
                dict(zip(header, line)) for line in lines if len(line) == len(header)
            ):
                row = {
                    "file_path": path,
                    "annee": int(year),
                    "tour": int(election_round),
                }
                for column, header_name in headers.items():
                    text = fields.get(header_name) or None
                    row[column] = (
                        text
                        if schema.field(column).type == pa.string()
                        else _parse_int(text)
                    )
                yield row

    def municipal_rows(self) -> Iterator[dict]:
        """Yield worksheet data rows as rows of the municipal station table."""
        for path, sheet in self.sheets.items():
            for row_no in sheet.keys() - {1}:
                cells = [
                    (header, sheet[row_no].get(col_no))
                    for col_no, header in sheet[1].items()
                ]
                yield {
                    "file_path": path,
                    "row_no": row_no,
                    **{
                        header.lower(): _parse_int(value)
                        for header, value in cells
                        if header in NUMERIC_HEADERS
                    },
                    "candidate_cells": [
                        cell for cell in cells if cell[0] not in KNOWN_HEADERS
                    ],
                }

    def as_input_tables(self) -> dict[str, pa.Table]:
        """Return both station tables built from the parsed files, plus the manually curated lookup tables."""
        rows_by_table = {
            "presidential_stations": list(self.presidential_rows()),
            "municipal_stations": list(self.municipal_rows()),
        }
        tables = {
            name: pa.Table.from_pylist(rows_by_table[name], self._schema(name))
            for name in rows_by_table
        }
        for name in ("party_lookup", "surname_rules"):
            tables[name] = pq.read_table(f"{self.data_dir}/{name}.parquet")
        return tables

    def _schema(self, name: str) -> pa.Schema:
        return pq.read_schema(f"{self.data_dir}/{name}.parquet")


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"-?[0-9]{1,18}", text or "") else None


def _read_first_sheet(content: bytes) -> Sheet:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[
        1
    ]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheet: Sheet = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    )
    for col_letters, row_no, attributes, inner_xml in cells:
        value = extract_text(
            shared_strings[int(extract_text(inner_xml))]
            if '"s"' in attributes
            else inner_xml
        )
        if value:
            col_no = sum(
                (ord(c) - 64) * 26**power
                for power, c in enumerate(reversed(col_letters))
            )
            sheet.setdefault(int(row_no), {})[col_no] = (
                value if attributes else value.removesuffix(".0")
            )
    return sheet
