"""Tests for strict type casting of source strings. All invalid values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from shelfcast.functions.parsing import MISSING_MARKERS
from shelfcast.operators.loading import find_invalid_values, cast_business_columns
from shelfcast.schemas import BUSINESS_COLUMNS
from shelfcast.session import overridden
from tests.support.rows import create_text_df, text_row

INVALID = object()

PARSING_CASES = {
    "quantity": {
        " +007 ": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 50 + "1": 1,
        **dict.fromkeys(
            ["2147483648", "1.0", "1e3", "12 pcs", " ", "\t1", "1\n", "٣", "- 1"],
            INVALID,
        ),
        " NA": INVALID,
    },
    "price": {
        " 2.5 ": Decimal("2.5"),
        "+3.": Decimal(3),
        ".00005": Decimal("0.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.00004" + "9" * 50: Decimal(1),
        "0" * 50 + "1.5": Decimal("1.5"),
        "999999.99994": Decimal("999999.9999"),
        **dict.fromkeys(
            ["999999.99995", "9" * 50, "2,95", "1e2", ".", "1.2.3", "Infinity"], INVALID
        ),
    },
    "invoice_date": {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2023-02-29 00:00:00": INVALID,
        "2024-01-01 24:00:00": INVALID,
        "2024-01-01 23:59:60": INVALID,
        "0000-01-01 00:00:00": INVALID,
        "2024-01-01T00:00:00": INVALID,
        "2024-01-01 00:00:00.5": INVALID,
        "2024-1-1 00:00:00": INVALID,
        "2024-01-01": INVALID,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", PARSING_CASES)
def test_values_are_cast_or_flagged_invalid(spark, column, ansi):
    text_df = create_text_df(
        spark, [text_row(**{column: text}) for text in PARSING_CASES[column]]
    )
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        typed_rows = sorted(
            cast_business_columns(text_df).collect(), key=lambda row: row.row_id
        )
    actual = [INVALID if row.bad_value else row[column] for row in typed_rows]
    assert dict(zip(PARSING_CASES[column], actual)) == PARSING_CASES[column]


def test_missing_markers_become_null_in_every_business_column(spark):
    rows = [
        text_row(**dict.fromkeys(BUSINESS_COLUMNS, text))
        for text in (*MISSING_MARKERS, None)
    ]
    typed_df = cast_business_columns(create_text_df(spark, rows)).select(
        *BUSINESS_COLUMNS, "bad_value"
    )
    assert set(typed_df.collect()) == {(None,) * 9}


def test_strings_resembling_missing_markers_are_preserved(spark):
    texts = ["na", " NA", "Null", " ", "none"]
    typed_df = cast_business_columns(
        create_text_df(spark, [text_row(description=text) for text in texts])
    )
    assert sorted(row.description for row in typed_df.collect()) == sorted(texts)


def test_each_invalid_value_is_reported_with_its_raw_text(spark):
    rows = [text_row(), text_row(quantity=" x ", price="2,95", invoice_date="NA")]
    invalid_df = find_invalid_values(create_text_df(spark, rows)).select(
        "row_id", "column_name", "bad_text"
    )
    assert sorted(invalid_df.collect()) == [
        (1, "price", "2,95"),
        (1, "quantity", " x "),
    ]
