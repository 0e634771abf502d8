"""Strict parsers for string columns in source files.

Spark's casts are too lenient (``1e3`` as a price, a date without a time), so each parser validates
the format first and uses the cast only for range and calendar checks. Invalid input becomes null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schemas import INT, PRICE, TIMESTAMP

# Strings that spreadsheets and dataframe libraries write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} *\z"
)


def nullify_missing_markers(column: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"CASE WHEN `{column}` NOT IN ({markers}) THEN `{column}` END")


def parse_quantity(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(INT))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal of magnitude below a million, rounding half away from zero to 4 places."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE))


def parse_invoice_date(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def normalize_timestamp_text(column: str, formats: Sequence[str]) -> Column:
    """Convert timestamp strings in any of ``formats`` to the standard format; keep other values.

    Values are parsed as UTC to avoid daylight saving gaps in the session time zone.
    """
    utc_text = F.concat(F.trim(column), F.lit(" Z"))
    instants = (
        F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")) for pattern in formats
    )
    epoch = F.lit("1970-01-01").cast(TIMESTAMP)
    timestamps = (
        F.timestamp_add("second", F.unix_seconds(instant), epoch)
        for instant in instants
    )
    return F.coalesce(*(timestamp.cast("string") for timestamp in timestamps), column)


PARSERS = {
    "quantity": parse_quantity,
    "invoice_date": parse_invoice_date,
    "price": parse_price,
}
