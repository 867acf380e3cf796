"""Clean presidential station rows, which store each candidate in a numbered slot.

Stations are aggregated in wide format by *lineup*: the raw candidate names across all slots.
A district has few lineups regardless of its station count, so partial aggregation reduces the data
before the shuffle, and unpivoting and surname rules run only on the aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallyworks.cleaning.surnames import apply_surname_rules
from tallyworks.functions.numbers import district_number, total
from tallyworks.operators.frames import require_columns
from tallyworks.operators.joins import last_per_key
from tallyworks.operators.numbering import number_rows_within_groups
from tallyworks.operators.slots import (
    SLOT_FIELDS,
    any_slot_matches,
    expand_slot_template,
    pivot_slots,
    slot_columns,
    get_slot_numbers,
    unpivot_slots,
)
from tallyworks.sources.station_files import STATION_COUNTS
from tallyworks.warehouse.schema import TURNOUT_COUNTS

ROUND_KEY = ("annee", "tour")
STATION_KEY = ("code_departement", "code_commune", "code_bureau")
# Department and district columns, in the sort order used for extracts.
LOCATION_COLUMNS = (
    "libelle_circonscription",
    "code_departement",
    "libelle_departement",
    "code_circonscription",
)
# Ordering used to deduplicate a station's reports: the report with the highest values is kept.
REPORT_ORDER = ("received_at", "line_id")

UNKNOWN_PARTY = "Unknown"


def filter_department(stations: DataFrame, pattern: str | None) -> DataFrame:
    """Filter stations by a case-insensitive regex on the department label; ``None`` keeps all."""
    if pattern is None:
        return stations
    require_columns(stations, ["libelle_departement"], "the station rows")
    return stations.filter(col("libelle_departement").rlike(f"(?iu){pattern}"))


def turnout_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the six station counts into five district counts."""
    sum_exprs = [
        total(column).alias(column)
        for column in TURNOUT_COUNTS
        if column in STATION_COUNTS
    ]
    return [*sum_exprs, (total("blancs") + total("nuls")).alias("blancs_nuls")]


def district_extracts(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Sum complete station rows by round, location and lineup, adding each slot's party as ``bord``.

    The output stays in wide format. ``row_index`` numbers the rows within each round, ordered by
    location and then by raw candidate names.
    """
    complete_stations = stations.filter(_incomplete_reason(stations).isNull())
    slots = get_slot_numbers(stations)
    order_cols = [*LOCATION_COLUMNS, *slot_columns(("nom", "prenom"), slots)]
    numbered = number_rows_within_groups(
        _aggregate_by_lineup(complete_stations, [*ROUND_KEY, *LOCATION_COLUMNS]),
        "row_index",
        ROUND_KEY,
        order_cols,
    )
    id_cols = [*ROUND_KEY, "row_index", *LOCATION_COLUMNS, *TURNOUT_COUNTS]
    slot_rows = apply_surname_rules(
        unpivot_slots(numbered, id_cols, always_first=True), rules, "bord"
    )
    return pivot_slots(slot_rows, [*SLOT_FIELDS, "bord"], slots)


def district_results(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the party, votes and district counts for each round, district and corrected name.

    The district code is the leading number of its label. Duplicate rows and recounts are not
    deduplicated. See :func:`rejected_stations` for the excluded rows.
    """
    district_key = [*ROUND_KEY, "district_code"]
    valid_stations = stations.filter(_rejection_reason(stations).isNull()).withColumn(
        "district_code", district_number("libelle_circonscription")
    )
    lineups = _aggregate_by_lineup(valid_stations, district_key)
    # Take each lineup's turnout counts from its first slot only, to avoid double counting.
    slot_rows = unpivot_slots(
        lineups, [*district_key, *TURNOUT_COUNTS], always_first=True
    )
    candidates = (
        apply_surname_rules(slot_rows, rules, "bord_pol")
        .groupBy(*district_key, "nom", "prenom", "bord_pol")
        .agg(
            F.sum("voix").alias("voix"),
            *(
                expr(f"sum(IF(slot = 1, {column}, 0)) AS {column}")
                for column in TURNOUT_COUNTS
            ),
        )
    )
    # Window partitions are small: each district now has one row per candidate name.
    district_window = Window.partitionBy(*district_key)
    district_totals = {
        column: F.sum(column).over(district_window) for column in TURNOUT_COUNTS
    }
    return candidates.withColumns(district_totals).filter("nom IS NOT NULL")


def rejected_stations(stations: DataFrame) -> DataFrame:
    """Return the rows excluded by :func:`district_results`, each with its rejection ``reason``."""
    return stations.withColumn("reason", _rejection_reason(stations)).filter(
        "reason IS NOT NULL"
    )


def find_unmatched_surnames(results: DataFrame) -> DataFrame:
    """Return the surnames in district results that have no party mapping, with their vote totals."""
    return (
        results.filter("bord_pol IS NULL")
        .groupBy("nom")
        .agg(count("*").alias("n_results"), F.sum("voix").alias("voix"))
    )


def get_latest_reports(stations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest report per round and station, dropping rows with incomplete station keys."""
    keys = [*ROUND_KEY, *STATION_KEY]
    reports = stations.dropna(subset=STATION_KEY).select(*keys, *REPORT_ORDER, *columns)
    return last_per_key(reports, keys, REPORT_ORDER)


def get_latest_district_reports(
    stations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`get_latest_reports` to rows with a non-null ``code_circonscription``."""
    stations_with_district = stations.filter("code_circonscription IS NOT NULL")
    return get_latest_reports(
        stations_with_district, ["code_circonscription", *columns]
    )


def with_party_label(votes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``party_label`` for each ``nom``, defaulting to :data:`UNKNOWN_PARTY`."""
    return apply_surname_rules(votes, rules, "party_label").fillna(
        {"party_label": UNKNOWN_PARTY}
    )


def _aggregate_by_lineup(stations: DataFrame, keys: Sequence[str]) -> DataFrame:
    slots = get_slot_numbers(stations)
    vote_exprs = expand_slot_template(
        "IF({nom} IS NULL, NULL, coalesce(sum({voix}), 0)) AS {voix}", slots
    )
    return stations.groupBy(*keys, *slot_columns(("nom", "prenom"), slots)).agg(
        *turnout_aggregates(), *map(expr, vote_exprs)
    )


def _incomplete_reason(stations: DataFrame) -> Column:
    """Return the reason a row cannot be aggregated, or null if it is complete."""
    require_columns(
        stations, [*ROUND_KEY, *LOCATION_COLUMNS, *STATION_COUNTS], "the station rows"
    )
    missing_location = expr(
        " OR ".join(f"{column} IS NULL" for column in LOCATION_COLUMNS)
    )
    missing_name = any_slot_matches(
        "{used} AND ({nom} IS NULL OR {prenom} IS NULL)", get_slot_numbers(stations)
    )
    return when(missing_location, "missing_place").when(missing_name, "missing_name")


def _rejection_reason(stations: DataFrame) -> Column:
    """Return the reason a row is excluded from district results, or null if it is valid."""
    invalid_district_label = district_number("libelle_circonscription").isNull()
    return _incomplete_reason(stations).when(
        invalid_district_label, "bad_district_label"
    )
