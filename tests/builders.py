"""Builders for small test inputs. All people, places and figures in the tests are fictional."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.frames import local_frame
from tallyworks.operators.slots import slot_column
from tallyworks.warehouse.schema import SCHEMAS, Tables

POLLS_CLOSE = datetime(2022, 4, 10, 20, 0, tzinfo=UTC)

RULES_SCHEMA = "nom string, corrected_nom string, party string"
LOOKUP_SCHEMA = "full_name string, party string"

_SLOTS = (1, 2, 3)
_SLOT_TYPES = {
    "nom": "string",
    "prenom": "string",
    "voix": "bigint",
    "pct_voix_ins": "string",
}
STATIONS_SCHEMA = (
    "line_id bigint, annee int, tour int, code_departement string, libelle_departement string,"
    " code_circonscription bigint, libelle_circonscription string, code_commune string,"
    " code_bureau string, inscrits bigint, abstentions bigint, votants bigint, blancs bigint,"
    " nuls bigint, exprimes bigint, counted_at timestamp, received_at timestamp, "
    + ", ".join(
        f"{slot_column(f, n)} {t}" for n in _SLOTS for f, t in _SLOT_TYPES.items()
    )
)
SHEET_ROWS_SCHEMA = (
    "file_path string, row_no int, annee int, tour int, num_circ bigint, nb_inscr bigint,"
    " nb_votant bigint, nb_exprim bigint, nb_bl_nul bigint, nb_blanc bigint, nb_nul bigint,"
    " candidate_cells array<struct<header: string, cell: string>>, received_at timestamp"
)
PARTY_VOTES_SCHEMA = (
    "election_type string, election_year int, election_round int, district_code bigint,"
    " party_label string, votes bigint, inscrits bigint, votants bigint, exprimes bigint"
)


def election_night_time(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the polls close."""
    return POLLS_CLOSE + timedelta(minutes=minutes)


def make_station_row(line_id: int, *slots: Sequence | None, **overrides) -> tuple:
    """Build a valid presidential row from ``(nom, prenom, voix)`` slots, then apply overrides."""
    row = {
        "line_id": line_id,
        "annee": 2022,
        "tour": 1,
        "code_departement": "75",
        "libelle_departement": "Paris",
        "code_circonscription": 1,
        "libelle_circonscription": "1ere circonscription",
        "code_commune": "056",
        "code_bureau": f"{line_id:04d}",
        "inscrits": 200,
        "abstentions": 50,
        "votants": 150,
        "blancs": 3,
        "nuls": 2,
        "exprimes": 145,
        "counted_at": election_night_time(0),
        "received_at": election_night_time(line_id),
    }
    by_slot = dict(
        enumerate(slots or [("ORME", "Lise", 100), ("LE SAULE", "Noé", 45)], start=1)
    )
    for slot in _SLOTS:
        values = dict(zip(_SLOT_TYPES, by_slot.get(slot) or ()))
        row |= {slot_column(field, slot): values.get(field) for field in _SLOT_TYPES}
    assert overrides.keys() <= row.keys()
    return tuple((row | overrides).values())


def make_sheet_row(file_name: str, row_no: int, *cells: tuple, **overrides) -> tuple:
    """Build a municipal row from ``(header, cell)`` pairs, then apply overrides."""
    row = {
        "file_path": f"data/2020/1/{file_name}",
        "row_no": row_no,
        "annee": 2020,
        "tour": 1,
        "num_circ": 1,
        "nb_inscr": 100,
        "nb_votant": 60,
        "nb_exprim": 58,
        "nb_bl_nul": None,
        "nb_blanc": 1,
        "nb_nul": 1,
        "candidate_cells": list(cells),
        "received_at": election_night_time(0),
    }
    assert overrides.keys() <= row.keys()
    return tuple((row | overrides).values())


def make_warehouse_tables(spark: SparkSession, **rows: Sequence[tuple]) -> Tables:
    """Build all six tables from the given rows, leaving unspecified tables empty."""
    return {
        name: local_frame(spark, rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS
    }


def make_data_folder(folder: Path, **tables: DataFrame | pa.Table) -> str:
    """Write input tables to ``folder`` as Parquet files and return its path."""
    folder.mkdir(exist_ok=True)
    for name, data in tables.items():
        table = data if isinstance(data, pa.Table) else data.toArrow()
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_delivery_folder(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write raw files to ``folder`` and return its path."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_workbook(*rows: Sequence) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first sheet. ``None`` cells are omitted."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    xml_rows = []
    for row_no, row in enumerate(rows, start=1):
        cells = (
            render_cell(f"{chr(ord('A') + n)}{row_no}", value)
            for n, value in enumerate(row)
        )
        xml_rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return make_workbook_from_xml("".join(xml_rows))


def make_workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from raw XML. Its first sheet is archived after a notes sheet."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="urn:made-up/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="urn:made-up">{"".join(entries)}</Relationships>'

    template = '<worksheet xmlns="urn:made-up"><sheetData>{}</sheetData></worksheet>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            '<workbook xmlns="urn:made-up" xmlns:r="urn:made-up:links"><sheets>'
            '<sheet name="Results" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": template.format(
            '<row r="2"><c r="A2"><v>999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": template.format(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="urn:made-up">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
