"""Helpers for wide-format tables with one numbered group of columns (a slot) per candidate.

Slot 1 has no suffix (``nom``, ``voix``); later slots end in their number (``nom2``, ``voix12``).
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyworks.operators.frames import require_columns

# A slot is in use when any of these fields is non-null.
SLOT_FIELDS = ("nom", "prenom", "voix")

_SLOT_COLUMN_PATTERN = re.compile(rf"(?:{'|'.join(SLOT_FIELDS)})([0-9]*)")


def slot_column(field: str, slot: int) -> str:
    """Return the column name for ``field`` in the given slot."""
    return field if slot == 1 else f"{field}{slot}"


def slot_columns(fields: Sequence[str], slots: Sequence[int]) -> list[str]:
    """Return the column names for ``fields``, grouped by slot."""
    return [slot_column(field, slot) for slot in slots for field in fields]


def get_slot_numbers(df: DataFrame, needed: Sequence[str] = SLOT_FIELDS) -> list[int]:
    """Parse the slot numbers from the column names, raising if a slot lacks a ``needed`` field."""
    matches = filter(None, map(_SLOT_COLUMN_PATTERN.fullmatch, df.columns))
    slots = sorted({1, *(int(match[1] or 1) for match in matches)})
    require_columns(df, slot_columns(needed, slots), "the candidate slots")
    return slots


def expand_slot_template(template: str, slots: Sequence[int]) -> list[str]:
    """Render a SQL expression template once per slot.

    ``{nom}``, ``{prenom}`` and ``{voix}`` expand to the slot's column names, and ``{used}`` to a
    predicate that is true if any of them is non-null.
    """
    expressions = []
    for slot in slots:
        columns = {field: slot_column(field, slot) for field in SLOT_FIELDS}
        used_sql = " OR ".join(f"{column} IS NOT NULL" for column in columns.values())
        expressions.append(template.format(used=f"({used_sql})", **columns))
    return expressions


def any_slot_matches(template: str, slots: Sequence[int]) -> Column:
    """Return a predicate for any slot matching ``template``; see :func:`expand_slot_template`."""
    return expr(" OR ".join(expand_slot_template(f"({template})", slots)))


def unpivot_slots(
    df: DataFrame,
    id_cols: Sequence[str],
    extra_fields: Sequence[str] = (),
    always_first: bool = False,
) -> DataFrame:
    """Unpivot to one row per used slot, with ``id_cols``, ``slot`` and the slot's fields.

    With ``always_first``, slot 1 is kept even if unused, so no input row is dropped.
    """
    fields = [*SLOT_FIELDS, *extra_fields]
    slot_structs = (
        f"struct({slot} AS slot, {', '.join(f'{slot_column(f, slot)} AS {f}' for f in fields)})"
        for slot in get_slot_numbers(df)
    )
    long_df = df.selectExpr(*id_cols, f"inline(array({', '.join(slot_structs)}))")
    return long_df.filter(
        any_slot_matches("slot = 1 OR {used}" if always_first else "{used}", [1])
    )


def pivot_slots(
    df: DataFrame, fields: Sequence[str], slots: Sequence[int]
) -> DataFrame:
    """Pivot to wide format, grouping by all non-slot columns. Inverse of :func:`unpivot_slots`."""
    id_cols = [column for column in df.columns if column not in ("slot", *fields)]
    return df.groupBy(*id_cols).agg(
        *(
            expr(
                f"max({field}) FILTER (WHERE slot = {slot}) AS {slot_column(field, slot)}"
            )
            for slot in slots
            for field in fields
        )
    )
