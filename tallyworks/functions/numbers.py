"""Numeric parsing and null-safe arithmetic on counts. Parsers return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    replace,
    sign,
    try_divide,
    when,
)

from tallyworks.functions.text import trim_whitespace


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer of up to 18 ASCII digits with an optional minus sign."""
    return when(text.rlike(r"^-?[0-9]{1,18}\z"), text.try_cast(data_type))


def vote_count(cell: Column) -> Column:
    """Parse a vote count from a sheet cell consisting solely of 1 to 9 ASCII digits."""
    return when(cell.rlike(r"^[0-9]{1,9}\z"), cell.try_cast("bigint"))


def decimal_comma(
    text: Column, data_type: str = "double", max_digits: int | None = None
) -> Column:
    """Parse an unsigned decimal such as ``12,35``, with at most ``max_digits`` digits on each side.

    Surrounding whitespace and a decimal point are also accepted.
    """
    digits_pattern = f"[0-9]{{1,{max_digits or ''}}}"
    trimmed = trim_whitespace(text)
    return when(
        trimmed.rlike(rf"^{digits_pattern}([,.]{digits_pattern})?\z"),
        replace(trimmed, lit(","), lit(".")).try_cast(data_type),
    )


def district_number(label: Column | str) -> Column:
    """Extract the leading number from a label such as ``12eme circonscription``."""
    digits = regexp_extract(label, r"^([0-9]{1,18})(?![0-9])", 1)
    return nullif(digits, lit("")).cast("bigint")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is null or not positive."""
    return when(sign(denominator) > 0, try_divide(numerator, denominator)).otherwise(
        0.0
    )


def total(column: Column | str) -> Column:
    """Sum a column, ignoring nulls and returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
