"""Tests for raw file ingestion, using reference readers and synthetic edge-case files."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallyworks.plans import deliveries
from tallyworks.plans.catalog import expected_sql, get_jobs
from tallyworks.sources.delivery import list_delivery, open_delivery, unpack_delivery
from tallyworks.sources.station_files import STATION_HEADERS
from tallyworks.sources.versions import StoredTable
from tallyworks.sources.workbooks import KNOWN_HEADERS, read_workbooks
from tests.builders import (
    make_data_folder,
    make_delivery_folder,
    make_workbook,
    make_workbook_from_xml,
)
from tests.checks import assert_rows, configured, connect_duckdb, collect_sorted_rows
from tests.plain_readers import SUFFIXES, ReferenceSourceReader


@pytest.fixture(scope="module")
def plain(medium_data) -> ReferenceSourceReader:
    return ReferenceSourceReader(medium_data)


def test_station_files_match_reference_reader(spark, medium_data, plain):
    expected = []
    for row in plain.presidential_rows():
        for slot, suffix in enumerate(SUFFIXES, start=1):
            slot_values = [row[field + suffix] for field in ("nom", "prenom", "voix")]
            pct_text = (row["pct_voix_ins" + suffix] or "").strip().replace(",", ".")
            percentage = (
                float(pct_text)
                if re.fullmatch(r"[0-9]+(\.[0-9]+)?", pct_text)
                else None
            )
            if slot_values != [None] * 3:
                station_values = [
                    row[column]
                    for column in ("file_path", "annee", "tour", *STATION_HEADERS)
                ]
                expected.append((*station_values, slot, *slot_values, percentage))
    assert_rows(deliveries.scan_results_csv(spark, medium_data), expected)


def test_workbook_cells_match_reference_reader(spark, medium_data, plain, out):
    expected = [
        (path, row_no, col_no, sheet[1].get(col_no), value)
        for path, sheet in plain.sheets.items()
        for row_no in sheet.keys() - {1}
        for col_no, value in sheet[row_no].items()
    ]
    assert_rows(deliveries.scan_workbook_cells(spark, medium_data, out), expected)
    unreadable_df = StoredTable(spark, f"{out}/unreadable_workbooks").read()
    assert_rows(unreadable_df.select("file_path"), zip(plain.unreadable))


def test_manifest_matches_reference_reader(spark, medium_data, plain):
    expected = []
    for path, content in plain.files.items():
        status = "unreadable" if path in plain.unreadable else "ignored"
        counts = [None] * 3
        if path in plain.texts:
            header, *lines = plain.texts[path]
            n_rows = sum(len(line) == len(header) for line in lines)
            n_candidates = sum(name.rstrip("0123456789") == "Nom" for name in header)
            status = "results_csv"
            counts = [n_rows, len(lines) - n_rows, n_candidates]
        elif path in plain.sheets:
            n_candidates = sum(
                name not in KNOWN_HEADERS for name in plain.sheets[path][1].values()
            )
            status = "workbook"
            counts = [len(plain.sheets[path]) - 1, 0, n_candidates]
        expected.append((path, status, len(content), *counts))
    assert_rows(deliveries.source_file_manifest(spark, medium_data), expected)


@pytest.mark.parametrize(
    ("job", "counterpart"),
    [
        ("clean_presidential_files", "clean_presidential_results"),
        ("clean_municipal_workbooks", "clean_municipal_results"),
        ("stream_workbook_arrivals", "clean_municipal_results"),
        ("ingest_source_files", "ingest_all"),
    ],
)
def test_file_jobs_match_reference_sql_on_parsed_rows(
    spark, medium_data, plain, tmp_path, job, counterpart
):
    with connect_duckdb(make_data_folder(tmp_path, **plain.as_input_tables())) as conn:
        expected = conn.sql(expected_sql(counterpart)).fetchall()
    assert expected
    assert_rows(get_jobs()[job](spark, medium_data), expected)


def test_unpack_delivery_preserves_paths_and_bytes(spark, frame, tmp_path):
    files = {
        "a b/é+%20 (1).gz": b"\x00\xff\r\n",
        "_empty": b"",
        "1/2/3/4/5.txt": b"deep",
    }
    files_df = frame(files.items(), "file_path string, content binary")
    root = unpack_delivery(files_df, f"{tmp_path}/d")
    assert {name: Path(tmp_path, "d", name).read_bytes() for name in files} == files
    assert_rows(
        list_delivery(spark, root),
        [(name, len(content)) for name, content in files.items()],
    )


def test_unpack_delivery_rejects_path_traversal(frame, tmp_path):
    # Synthetic malicious entry that points outside the delivery directory.
    files_df = frame([("../escaped.csv", b"x")], "file_path string, content binary")
    with pytest.raises(PythonException, match="not a plain path"):
        unpack_delivery(files_df, f"{tmp_path}/delivery")
    assert not (tmp_path / "escaped.csv").exists()


def test_each_station_file_is_parsed_with_its_own_header(
    spark, small_data, tmp_path, out
):
    # Synthetic files with deliberately malformed lines.
    files = {
        "presidential/2022/1/a+b %41.csv": (
            "\N{BYTE ORDER MARK}Code du b.vote;Nom;Prenom;Voix;% Voix/Ins;Remarque\r\n"
            '0001;"ORME; dite ""Lise""";"";12; 7,25 ;x\r\n'
            "\r\n"
            '0002;"ORME";Lise\r\n'
            " \r\n"
            '0003;D"ERABLE ;Zoé;n/c;abc;'
        ).encode(),
        "presidential/2002/2/_b.csv": (
            "Voix16;Nom16;Code du b.vote\n-4;PIN;07\r\nVoix16;Nom16;Code du b.vote\n"
        ).encode("utf-8-sig"),
        "presidential/2022/1/header 20:15.csv": b"Nom;Nom2\n",
        "presidential/2022/1/empty.csv": b"",
        "presidential/2022/1/old/c.csv": b"Nom\nIGNORED\n",
        "presidential/2022/1/d.CSV": b"Nom\nIGNORED\n",
    }
    delivery_dir = make_delivery_folder(tmp_path / "the delivery", files)
    columns = (
        "annee",
        "tour",
        "code_bureau",
        "slot",
        "nom",
        "prenom",
        "voix",
        "pct_voix_ins",
    )
    assert_rows(
        deliveries.scan_results_csv(spark, small_data, out, delivery_dir).select(
            *columns
        ),
        [
            (2022, 1, "0001", 1, 'ORME; dite "Lise"', None, 12, 7.25),
            (2022, 1, "0003", 1, 'D"ERABLE ', "Zoé", None, None),
            (2002, 2, "07", 16, "PIN", None, -4, None),
            (2002, 2, "Code du b.vote", 16, "Nom16", None, None, None),
        ],
    )
    assert_rows(
        StoredTable(spark, f"{out}/malformed_lines").read(),
        [
            (
                "presidential/2022/1/a+b %41.csv",
                '0002;"ORME";Lise',
                "3 fields, but 6 headers",
            ),
            ("presidential/2022/1/a+b %41.csv", " ", "1 fields, but 6 headers"),
        ],
    )
    expected_counts = [
        (2, 2, 1),
        (2, 0, 1),
        (0, 0, 2),
        (0, 0, 0),
        (None,) * 3,
        (None,) * 3,
    ]
    assert_rows(
        deliveries.source_file_manifest(spark, small_data, delivery_dir).drop(
            "status", "n_bytes"
        ),
        [(path, *counts) for path, counts in zip(files, expected_counts)],
    )


def test_large_station_file_is_split_across_partitions(spark, small_data, tmp_path):
    content = "Voix;Nom\n" + "".join(f"{n};ORME\n" for n in range(3_000))
    delivery_dir = make_delivery_folder(
        tmp_path, {"presidential/2022/1/large.csv": content.encode()}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        scanned_df = deliveries.scan_results_csv(
            spark, small_data, delivery_dir=delivery_dir
        )
        assert scanned_df.rdd.getNumPartitions() > 5
        assert collect_sorted_rows(scanned_df, "voix") == list(zip(range(3_000)))


def test_parses_slot_numbers_of_any_length(spark, small_data, tmp_path):
    content = b"Nom;Voix;Nom100;Voix100;Voix12345\nORME;1;PIN;2;3"
    delivery_dir = make_delivery_folder(
        tmp_path, {"presidential/2022/1/a.csv": content}
    )
    scanned_df = deliveries.scan_results_csv(
        spark, small_data, delivery_dir=delivery_dir
    )
    expected = [(1, "ORME", 1), (100, "PIN", 2), (12345, None, 3)]
    assert collect_sorted_rows(scanned_df, "slot", "nom", "voix") == expected


@pytest.mark.parametrize("stretch", [1, 2, 3, 7, 100])
def test_each_line_is_read_exactly_once_across_file_splits(spark, tmp_path, stretch):
    lines = ["a", "", "éé\r", "a", "a line that spans stretches", "z"]
    delivery_dir = make_delivery_folder(
        tmp_path, {".odd:name": "\n".join(["header", *lines]).encode()}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(stretch)}):
        assert_rows(
            open_delivery(spark, delivery_dir).later_lines().select("line"), zip(lines)
        )


def test_workbooks_with_colons_in_names_are_spread_across_partitions(spark, tmp_path):
    files = {f"data/2020/1/20:{n}.xlsx": make_workbook(["ANNEE"]) for n in range(40)}
    sheet_rows_df = read_workbooks(
        open_delivery(spark, make_delivery_folder(tmp_path, files))
    )
    rows_per_partition = Counter(
        collect_sorted_rows(sheet_rows_df.selectExpr("spark_partition_id()"))
    )
    assert rows_per_partition.total() == 40 and max(rows_per_partition.values()) < 15


def test_parses_shared_inline_formula_and_numeric_cells(spark, small_data, tmp_path):
    shared_strings_xml = "<si><t> Mme A </t></si>"
    shared_strings_xml += (
        "<si><r><t>OR</t></r><r><rPr/><t>ME</t></r><rPh><t>x</t></rPh></si>"
    )
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1"><v>2020.0</v></c></row>
        <row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3"/><c r="AB3"><v>1.20E2</v></c></row>
        <row><c><v>0.50</v></c><c t="str"><f>A3</f><v>12.0</v></c><c><v>-0.0</v></c></row>
        <row><c t="inlineStr"><is><t/></is></c><c t="inlineStr"><is><t>a &amp; b</t></is></c></row>
    """
    delivery_dir = make_delivery_folder(
        tmp_path,
        {"data/2014/2/a.xls": make_workbook_from_xml(rows_xml, shared_strings_xml)},
    )
    assert_rows(
        deliveries.scan_workbook_cells(
            spark, small_data, delivery_dir=delivery_dir
        ).drop("file_path"),
        [
            (3, 1, " Mme A ", "ORME"),
            (3, 28, "2020", "120"),
            (4, 1, " Mme A ", "0.5"),
            (4, 2, None, "12.0"),
            (4, 3, None, "0"),
            (5, 2, None, "a & b"),
        ],
    )


def test_processes_only_readable_workbooks_in_selected_directories(
    spark, small_data, tmp_path, out
):
    key_columns = ["ANNEE", "TOUR", "NUM_CIRC"]
    combined_workbook = make_workbook(
        [*key_columns, "NB_BL_NUL", "PIN Luc", "IF Zoé"], [2014, 1, "3", 4, 12.0, None]
    )
    split_workbook = make_workbook(
        [*key_columns, "NB_BLANC", "NB_NUL", "PIN Luc"],
        [2020, 2, 3, 1, 2, 8],
        [2020, 2.5, 3],
    )
    # Synthetic files, four of them deliberately unreadable.
    files = {
        "data/2008/1/_kind=joint.xlsx": combined_workbook,
        "data/2008/1/.split.xls": split_workbook,
        "data/2008/1/cut-off.xlsx": combined_workbook[:200],
        "data/2008/1/empty.xlsx": b"",
        "data/2008/1/binary [20:15].xls": b"\xd0\xcf\x11\xe0",
        "data/2008/1/unclosed.xlsx": make_workbook_from_xml(
            '<row r="2"><c><v>1</v></c></row><row>'
        ),
        "data/2008/1/year=2001/nested.xlsx": combined_workbook,
        "data/2008/1/upper.XLSX": combined_workbook,
        "data/2020/1/other-year.xlsx": combined_workbook,
    }
    delivery_dir = make_delivery_folder(tmp_path / "delivery", files)
    years = [2001, 2008]
    results_df = deliveries.clean_municipal_workbooks(
        spark, small_data, out, delivery_dir, years
    )
    assert_rows(
        results_df.select("annee", "candidate", "nb_bl_nul", "nb_voix"),
        [(2014, "PIN Luc", 4, 12), (2014, "IF Zoé", 4, 0), (2020, "PIN Luc", 3, 8)],
    )
    unreadable_df = StoredTable(spark, f"{out}/unreadable_workbooks").read()
    assert_rows(unreadable_df.select("file_path"), zip(list(files)[2:6]))


@pytest.mark.parametrize(
    ("job", "n_columns"),
    [
        ("clean_presidential_files", 12),
        ("clean_municipal_workbooks", 13),
        ("source_file_manifest", 6),
    ],
)
def test_empty_delivery_returns_empty_dataframe(
    spark, small_data, tmp_path, job, n_columns
):
    result_df = get_jobs()[job](spark, small_data, delivery_dir=str(tmp_path))
    assert (result_df.count(), len(result_df.columns)) == (0, n_columns)
