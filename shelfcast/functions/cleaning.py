"""Cleaning rules for staging raw invoice lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schemas import REQUIRED_COLUMNS

# Non-product stock codes: postage, fees and manual adjustments.
FEE_CODES = (
    "AMAZONFEE",
    "B",
    "BANK CHARGES",
    "C2",
    "CRUK",
    "D",
    "DOT",
    "M",
    "PADS",
    "POST",
)

# Invoice number prefix that marks a cancellation.
RETURN_PREFIX = "C"


def is_complete() -> Column:
    """Check that all columns required for staging are non-null. Supports Parquet pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def is_return(invoice: Column) -> Column:
    """Check whether an invoice is a cancellation, regardless of the sign of its quantities."""
    return invoice.startswith(RETURN_PREFIX)


def normalize_code(stock_code: Column) -> Column:
    """Trim and uppercase a stock code."""
    return F.upper(F.trim(stock_code))


def is_stock_item(stock_code: Column, fee_codes: tuple[str, ...] = FEE_CODES) -> Column:
    """Check whether a stock code is a product rather than a fee, ignoring case and padding."""
    return ~normalize_code(stock_code).isin(*fee_codes)


def clean_description(description: Column) -> Column:
    """Trim spaces, then collapse each run of ASCII whitespace into a single space."""
    trimmed = F.trim(description)
    # Most descriptions are already clean, and substring checks are cheaper than the regex.
    needs_cleanup = reduce(or_, map(trimmed.contains, ["  ", *"\t\n\v\f\r"]))
    return F.when(needs_cleanup, F.regexp_replace(trimmed, r"\s+", " ")).otherwise(
        trimmed
    )


def clean_country(country: Column) -> Column:
    """Trim leading and trailing spaces, preserving case."""
    return F.trim(country)


def clean_customer_id(customer_id: Column) -> Column:
    """Parse a spreadsheet-style ID such as ``123.0``. Blank is null; invalid text fails the job."""
    trimmed = F.trim(customer_id)
    # Fast path: skip the regex when the parsed ID round-trips to the same string.
    integer_part = F.substring_index(trimmed, ".", 1).try_cast("int")
    fast_path_id = F.when(
        F.concat(integer_part.cast("string"), F.lit(".0")) == trimmed, integer_part
    )
    regex_id = F.regexp_extract(trimmed, r"\A([+-]?[0-9]+)(?:\.0)?\z", 1).try_cast(
        "int"
    )
    error = F.raise_error(
        F.concat(F.lit("customer_id is not a 32-bit whole number: "), trimmed)
    )
    return F.when(trimmed != "", F.coalesce(fast_path_id, regex_id, error))
