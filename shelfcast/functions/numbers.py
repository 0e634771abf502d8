"""Arithmetic that behaves the same whether or not the session runs in ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType


def strict_cast(value_sql: str, data_type: DataType, name: str) -> Column:
    """Cast ``value_sql`` to ``data_type`` as column ``name``. An invalid cast fails the job."""
    type_sql = data_type.simpleString()
    error_sql = f"if(({value_sql}) IS NULL, NULL, raise_error('{name} does not fit {type_sql}'))"
    return F.expr(
        f"coalesce(try_cast({value_sql} AS {type_sql}), {error_sql}) AS {name}"
    )


def to_cents_sql(column: str) -> str:
    """Return SQL that converts an amount with at most two decimal places to integer cents."""
    return f"bigint(`{column}` * 100L)"


def rounded_quotient(
    cents: str, divisor: str, data_type: DecimalType, name: str
) -> Column:
    """Divide an amount in ``cents`` by an integer ``divisor``, both SQL; null if the divisor is 0.

    Rounds once, half away from zero. Decimal division would round twice and is much slower.
    """
    scaled = f"{cents} * {10 ** (data_type.scale - 2)}L"
    divisor = f"bigint({divisor})"
    rounding_offset = f"if({scaled} < 0, -abs({divisor}), abs({divisor}))"
    rounded = f"(2 * {scaled} + {rounding_offset}) DIV nullif(2 * {divisor}, 0)"
    return strict_cast(
        f"({rounded}) * {Decimal(1).scaleb(-data_type.scale):f}", data_type, name
    )


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows in a group that meet ``condition``, defaulting to 0."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
