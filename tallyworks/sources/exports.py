"""Text exports for users and downstream tools: CSV tables, district extracts and name lists.

Each export replaces the previous one as a new version of its folder (see
:mod:`tallyworks.sources.versions`), and each writer returns that version's path. Downstream tools
locate it through the folder's ``_CURRENT`` file, which holds the version name. Sorted exports are
globally sorted when their part files are read in name order.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import compress

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tallyworks import storage
from tallyworks.operators.frames import collect_bounded, quoted, require_columns
from tallyworks.operators.slots import (
    expand_slot_template,
    slot_column,
    get_slot_numbers,
)
from tallyworks.session import map_concurrently
from tallyworks.sources.station_files import STATION_HEADERS
from tallyworks.sources.versions import VersionedFolder

INDEX_FILE = "_CURRENT"

# Standard CSV: quotes are doubled, whitespace is preserved, and empty strings are empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Column headers of a saved extract. Unlike in station files, slot 1 headers also have a suffix.
EXTRACT_HEADERS = {
    "row_index": "",
    **STATION_HEADERS,
    "blancs_nuls": "Blancs/Nuls",
    "annee": "Annee",
    "tour": "Tour",
}

_EXTRACT_SLOT_HEADER = re.compile(r"(Nom|Prenom|Voix|Bord)([0-9]+)")
_EXTRACT_TYPES = {
    **dict.fromkeys(("annee", "tour"), "int"),
    **dict.fromkeys(("row_index", "code_circonscription", "voix"), "bigint"),
    **dict.fromkeys(
        ("inscrits", "abstentions", "votants", "exprimes", "blancs_nuls"), "bigint"
    ),
}


def write_csv(df: DataFrame, folder: str) -> str:
    """Export a DataFrame as CSV with a header row."""
    with _versioned_export(df.sparkSession, folder) as path:
        df.write.csv(path, **_CSV_OPTIONS)
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, such as a manually maintained party lookup, as string columns."""
    return spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)


def write_name_list(names: DataFrame, folder: str) -> str:
    r"""Export the ``name`` column as sorted UTF-8 text, one name per line.

    Line breaks within a name, e.g. from a wrapped column header, are escaped as ``\r`` or ``\n``.
    """
    escaped_name = r"replace(replace(name, '\r', '\\r'), '\n', '\\n')"
    with _versioned_export(names.sparkSession, folder) as path:
        names.orderBy("name").selectExpr(escaped_name).write.text(path)
    return path


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text unmodified into ``line_text``, one row per line."""
    return spark.read.text(path).toDF("line_text")


def write_extracts(extracts: DataFrame, folder: str) -> str:
    """Export one wide-format extract per round to ``<year>/<round>`` under the returned path.

    Each extract includes only the slots used in that election round.
    """
    spark = extracts.sparkSession
    slots = get_slot_numbers(extracts)
    usage_aggs = map(expr, expand_slot_template("any({used})", slots))
    layouts = collect_bounded(
        extracts.groupBy("annee", "tour").agg(*usage_aggs), "election rounds"
    )
    with _versioned_export(spark, folder) as path:

        def write_round(layout: Row) -> None:
            year, election_round, _, *used_flags = layout
            headers = _extract_layout([1, *compress(slots[1:], used_flags)])
            df = extracts.filter(f"annee = {year} AND tour = {election_round}").orderBy(
                "row_index"
            )
            renamed_df = df.selectExpr(*headers).toDF(*headers.values())
            renamed_df.write.csv(f"{path}/{year}/{election_round}", **_CSV_OPTIONS)

        map_concurrently(spark, write_round, layouts)
    return path


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved extract using its header. Slot columns are matched by suffix, not position."""
    raw_df = read_csv(spark, path)
    # Spark names the first column _c0 because its header is empty.
    column_by_header = {
        header or "_c0": name for name, header in EXTRACT_HEADERS.items()
    }
    cast_exprs = []
    for header in raw_df.columns:
        if match := _EXTRACT_SLOT_HEADER.fullmatch(header):
            field = match[1].lower()
            name = slot_column(field, int(match[2]))
        else:
            field = name = column_by_header.get(header, header)
        data_type = _EXTRACT_TYPES.get(field, "string")
        cast_exprs.append(f"cast({quoted(header)} AS {data_type}) AS {quoted(name)}")
    return require_columns(raw_df.selectExpr(*cast_exprs), _extract_layout([1]), path)


@contextmanager
def _versioned_export(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version's output path, then record the version in the folder's index file."""
    with VersionedFolder(spark, folder).new_version() as path:
        yield path
    storage.write_text_file(spark, f"{folder}/{INDEX_FILE}", path.rpartition("/")[2])


def _extract_layout(slots: Sequence[int]) -> dict[str, str]:
    """Map an extract's column names to their CSV headers, in file order."""

    def fixed_headers(*names: str) -> dict[str, str]:
        return {name: EXTRACT_HEADERS[name] for name in names}

    def slot_headers(*fields: str) -> dict[str, str]:
        return {
            slot_column(f, slot): f"{f.capitalize()}{slot}"
            for slot in slots
            for f in fields
        }

    return {
        **fixed_headers("row_index", "libelle_circonscription"),
        **fixed_headers(
            "code_departement", "libelle_departement", "code_circonscription"
        ),
        **slot_headers("nom", "prenom"),
        **fixed_headers("inscrits", "abstentions", "votants", "exprimes"),
        **slot_headers("voix"),
        **fixed_headers("blancs_nuls"),
        **slot_headers("bord"),
        **fixed_headers("annee", "tour"),
    }
