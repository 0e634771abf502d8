"""Builders for small synthetic rows and DataFrames of the raw and fact tables."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from shelfcast.schemas import DAILY_SALES
from shelfcast.session import create_small_df
from shelfcast.sources.dataset import SCHEMAS

MONDAY = date(2024, 1, 1)


def line(**overrides) -> dict:
    """Build a complete raw invoice line. Timestamps and the price may be passed as strings."""
    values = {
        "invoice": "1001",
        "stock_code": "A1",
        "description": "RED MUG",
        "quantity": 1,
        "invoice_date": "2024-03-01 09:00",
        "price": "2.50",
        "customer_id": "7.0",
        "country": "Norland",
        "source_file": "week.csv",
        "source_sheet": "csv",
        "loaded_at": "2024-03-04 02:00",
    } | overrides
    for name, parse in (
        ("invoice_date", datetime.fromisoformat),
        ("loaded_at", datetime.fromisoformat),
        ("price", Decimal),
    ):
        if isinstance(values[name], str):
            values[name] = parse(values[name])
    return values


def create_raw_df(spark, lines):
    return create_small_df(
        spark, (row.values() for row in lines), SCHEMAS["raw_invoice_lines"]
    )


def text_row(**overrides) -> dict:
    """Build a decoded source row with uncast string values and no row ID."""
    return {
        "source_file": "week.csv",
        "source_sheet": "csv",
        "invoice": "1001",
        "stock_code": "A1",
        "description": "RED MUG",
        "quantity": "1",
        "invoice_date": "2024-03-01 09:00:00",
        "price": "2.50",
        "customer_id": "7.0",
        "country": "Norland",
    } | overrides


def create_text_df(spark, rows):
    rows_with_ids = ((row_id, *row.values()) for row_id, row in enumerate(rows))
    return create_small_df(spark, rows_with_ids, SCHEMAS["source_rows"])


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def fact_row(
    day_offset: int, quantity: int, revenue=None, code="A1", country="Norland"
) -> tuple:
    """Build a fact row with no returns. The unit price is 2 unless ``revenue`` is given."""
    amount = Decimal(2 * quantity if revenue is None else revenue)
    return code, day(day_offset), country, quantity, amount, 1, 0, Decimal(0), 0


def create_fact_df(spark, rows):
    return create_small_df(spark, rows, DAILY_SALES.schema.simpleString())
