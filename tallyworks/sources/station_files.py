"""Reader for presidential station files: semicolon-delimited text with a per-file schema.

Spark's CSV reader aligns columns across files by position. These files differ in column order and
slot count, so they are read as splittable text, and each line is joined to its file's header
layout. A single query plan handles any number of layouts.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyworks import storage
from tallyworks.functions.numbers import decimal_comma, whole_number
from tallyworks.operators.frames import collect_distinct_values
from tallyworks.operators.slots import slot_column
from tallyworks.sources.delivery import Delivery

FILE_PATTERN = r"presidential/([0-9]{4})/([0-9])/[^/]*\.csv"

# Output column names mapped to source headers. In the files, slot headers end in the slot suffix.
STATION_HEADERS = {
    "code_departement": "Code du departement",
    "libelle_departement": "Libelle du departement",
    "code_circonscription": "Code de la circonscription",
    "libelle_circonscription": "Libelle de la circonscription",
    "code_commune": "Code de la commune",
    "libelle_commune": "Libelle de la commune",
    "code_bureau": "Code du b.vote",
    "inscrits": "Inscrits",
    "abstentions": "Abstentions",
    "votants": "Votants",
    "blancs": "Blancs",
    "nuls": "Nuls",
    "exprimes": "Exprimes",
}
SLOT_HEADERS = {
    "nom": "Nom",
    "prenom": "Prenom",
    "voix": "Voix",
    "pct_voix_ins": "% Voix/Ins",
}

STATION_COUNTS = ("inscrits", "abstentions", "votants", "blancs", "nuls", "exprimes")

# Parsers for numeric columns. All others remain strings to preserve leading zeros in codes.
_PARSERS = {
    **dict.fromkeys(("code_circonscription", *STATION_COUNTS, "voix"), whole_number),
    "pct_voix_ins": decimal_comma,
}

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class StationFiles:
    """The per-file ``header`` and parsed data lines of a delivery's station files."""

    headers: DataFrame
    lines: DataFrame

    def stations(self) -> DataFrame:
        """Return valid lines as typed, wide-format rows, with year and round from the path."""
        return self.lines.filter("reason IS NULL").drop("malformed_line", "reason")

    def malformed_lines(self) -> DataFrame:
        """Return ``file_path``, ``line`` and ``reason`` for lines with the wrong field count."""
        malformed_df = self.lines.filter("reason IS NOT NULL")
        return malformed_df.selectExpr("file_path", "malformed_line AS line", "reason")

    def sizes(self) -> DataFrame:
        """Return ``n_rows``, ``n_rejected`` and ``n_candidates`` for each file."""
        counts = self.lines.groupBy("file_path").agg(
            expr("count_if(reason IS NULL) AS n_rows"),
            count("reason").alias("n_rejected"),
        )
        surname_headers = F.filter(
            "header", lambda header: header.rlike(r"^Nom[0-9]*\z")
        )
        return (
            self.headers.select(
                "file_path", size(surname_headers).alias("n_candidates")
            )
            .join(counts, "file_path", "left")
            .fillna(0)
        )


def read_station_files(delivery: Delivery) -> StationFiles:
    """Parse a delivery's ``presidential/<year>/<round>/*.csv`` files in a single pass."""
    csv_delivery = delivery.matching(FILE_PATTERN)
    line = col("line")
    headers = storage.materialize(
        csv_delivery.first_lines().select(
            "file_path", md5(line).alias("layout"), _split_fields(line).alias("header")
        )
    )
    slots = _get_header_slots(headers)
    # Files share a few layouts, so tag lines with their header hash and join the distinct layouts.
    files = csv_delivery.files.join(headers.select("file_path", "layout"), "file_path")
    lines = (
        replace(csv_delivery, files=files)
        .later_lines()
        .withColumn(
            "line",
            expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"),
        )
        .filter(line != "")
        .join(_resolve_header_layouts(headers, slots), "layout")
    )
    return StationFiles(headers, storage.materialize(_parse_lines(lines, slots)))


def _get_header_slots(headers: DataFrame) -> list[int]:
    suffix = regexp_extract("name", r"^(?:Nom|Prenom|Voix)([1-9][0-9]*)\z", 1)
    names = headers.select(explode("header").alias("name")).filter(suffix != "")
    return sorted(
        {
            1,
            *collect_distinct_values(
                names.select(suffix.cast("int").alias("slot")), "slot"
            ),
        }
    )


def _resolve_header_layouts(headers: DataFrame, slots: Sequence[int]) -> DataFrame:
    """Return the index of each station and slot column per distinct header, or -1 if missing."""

    def build_positions_sql(columns: Mapping[str, str], slot: int = 1) -> str:
        position_exprs = (
            f"int(array_position(header, '{slot_column(header, slot)}')) - 1 AS {name}"
            for name, header in columns.items()
        )
        return f"struct({', '.join(position_exprs)})"

    slot_positions_sql = ", ".join(
        build_positions_sql(SLOT_HEADERS, slot) for slot in slots
    )
    return (
        headers.drop("file_path")
        .distinct()
        .selectExpr(
            "layout",
            "size(header) AS n_headers",
            f"{build_positions_sql(STATION_HEADERS)} AS station_positions",
            f"array({slot_positions_sql}) AS slot_positions",
        )
    )


def _parse_lines(lines: DataFrame, slots: Sequence[int]) -> DataFrame:
    """Parse lines joined to their layout into typed columns, adding a reason if malformed."""

    def parse_columns(positions: Column, names: Iterable[str]) -> Iterator[Column]:
        for name in names:
            parse = _PARSERS.get(name, lambda text: when(text != "", text))
            yield parse(get("fields", positions[name])).alias(name)

    if_malformed_template = "IF(size(fields) != n_headers, {}, NULL)"
    reason_sql = "format_string('%d fields, but %d headers', size(fields), n_headers)"
    # A single transform over the slots is several times faster than generating code per slot.
    nested_df = lines.withColumn("fields", _split_fields(col("line"))).select(
        "file_path",
        regexp_extract("file_path", FILE_PATTERN, 1).cast("int").alias("annee"),
        regexp_extract("file_path", FILE_PATTERN, 2).cast("int").alias("tour"),
        *parse_columns(col("station_positions"), STATION_HEADERS),
        transform(
            "slot_positions", lambda pos: struct(*parse_columns(pos, SLOT_HEADERS))
        ).alias("slots"),
        expr(if_malformed_template.format("line")).alias("malformed_line"),
        expr(if_malformed_template.format(reason_sql)).alias("reason"),
    )
    slot_exprs = (
        f"slots[{index}].{field} AS {slot_column(field, slot)}"
        for index, slot in enumerate(slots)
        for field in SLOT_HEADERS
    )
    return nested_df.selectExpr("*", *slot_exprs).drop("slots")


def _split_fields(line: Column) -> Column:
    """Split on unquoted semicolons, using the quote-aware regex only for lines with a quote."""

    def unquote(field: Column) -> Column:
        inner = F.replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"^{_QUOTED_FIELD}\z"), inner).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_QUOTED_FIELD}|[^;]*+);")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ";")
    )
