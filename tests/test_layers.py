"""Tests for the staging, mart and feature layers against hand-computed results."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException

from shelfcast.operators.features import leak_free_features, build_product_features
from shelfcast.quality.contracts import check_tables
from shelfcast.queries.inputs import Layers
from shelfcast.schemas import DAILY_SALES, PRODUCTS, REQUIRED_COLUMNS, STAGING
from shelfcast.session import overridden
from tests.support.compare import assert_same_rows
from tests.support.datasets import generate_dirty_lines
from tests.support.rows import day, line, create_raw_df

PADDED_LINE = line(
    description=" RED  MUG ", quantity=2, price="1.0025", country=" Norland "
)
EDGE_LINES = [
    PADDED_LINE,
    PADDED_LINE | {"source_file": "again.csv"},
    line(quantity=2, price="1.0025", customer_id="7"),
    line(
        invoice="1002", description=None, invoice_date="2024-03-01 23:59", price="0.995"
    ),
    line(
        invoice="C3",
        description="V2",
        quantity=-1,
        invoice_date="2024-03-01 10:00",
        price="1.005",
    ),
    line(
        invoice="C4",
        description=None,
        quantity=-3,
        invoice_date="2024-03-05",
        country="Sudland",
    ),
    line(invoice="c5", stock_code="a1", description=None, quantity=-4, price="1"),
    line(stock_code=" post ", price="-5", customer_id="0"),
    *(line(**{column: None}) for column in REQUIRED_COLUMNS),
]
MARCH_1 = date(2024, 3, 1)
MARCH_5 = date(2024, 3, 5)


@pytest.fixture
def build(spark):
    return lambda lines: Layers(create_raw_df(spark, lines))


def test_deduplication_runs_before_cleaning(build):
    staged = build(EDGE_LINES).staged.collect()
    assert len(staged) == 7
    assert len(set(staged)) == 6


def test_cleaning_normalises_only_ascii_whitespace(build):
    cases = {"\tA \r\n\x0b\x0cB\t": " A B ", "  ": "", "A  B": "A  B", None: None}
    staged = build(
        line(quantity=n, description=text) for n, text in enumerate(cases)
    ).staged
    assert [row.description for row in staged.orderBy("quantity").collect()] == list(
        cases.values()
    )


def test_customer_id_parsing(build):
    cases = {" 12.0 ": 12, "-1.0": -1, "+5": 5, "0": 0, " ": None, "": None, None: None}
    staged = build(
        line(quantity=n, customer_id=text) for n, text in enumerate(cases)
    ).staged
    assert [row.customer_id for row in staged.orderBy("quantity").collect()] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "text", ["7.00", "7.0.0", "7.5", "abc", ".0", "2147483648", "7.0\n"]
)
def test_invalid_customer_id_fails_even_without_ansi_mode(spark, build, text):
    with overridden(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match="customer_id"):
            build([line(customer_id=text)]).staged.collect()


def test_revenue_is_rounded_once_and_returns_are_aggregated_separately(build):
    assert sorted(build(EDGE_LINES).fact.collect()) == [
        ("A1", MARCH_1, "Norland", 5, D("5.01"), 2, 1, D("1.01"), 1),
        ("A1", MARCH_5, "Sudland", 0, 0, 0, 3, D("7.50"), 1),
        ("a1", MARCH_1, "Norland", -4, -4, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("lines", "column"),
    [
        ([line(quantity=2**31 - 1, price="0"), line(quantity=1)], "total_quantity"),
        ([line(quantity=10**9, price="10")], "total_revenue"),
        ([line(invoice="C1", quantity=-(2**31), price="0")], "return_quantity"),
    ],
)
def test_aggregate_overflow_fails_even_without_ansi_mode(spark, build, lines, column):
    with overridden(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match=f"{column} does not fit"):
            build(lines).fact.collect()


def test_products_keep_latest_non_null_description(build):
    assert sorted(build(EDGE_LINES).products.select(*PRODUCTS.columns).collect()) == [
        ("A1", "V2", MARCH_1, MARCH_5, 2),
        ("a1", None, MARCH_1, MARCH_1, 1),
    ]


def test_unit_price_and_product_age(build):
    rows = sorted(build(EDGE_LINES).features.collect())
    assert [(row.avg_unit_price, row.days_since_first_seen) for row in rows] == [
        (D("1.0020"), 0),
        (None, 4),
        (1, 0),
    ]


def test_product_features_match_with_and_without_dimension_table(build):
    layers = build(generate_dirty_lines(200))
    assert_same_rows(
        build_product_features(layers.fact),
        build_product_features(layers.fact, layers.products),
    )


def test_rolling_means_use_row_based_windows(build):
    day_offsets = enumerate([0, 1, 2, 9, 10, 19, 20, 30], start=1)
    lines = [
        line(invoice_date=str(day(d)), quantity=-n, price="0.01")
        for n, d in day_offsets
    ]
    rows = sorted(build(lines).features.collect())
    assert [-row.rolling_7d_quantity for row in rows] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert [-100 * row.rolling_7d_revenue for row in rows] == [1, 2, 2, 3, 3, 4, 4, 5]


def test_predictors_do_not_leak_same_day_or_future_data(build):
    def compute_predictors(quantity, price):
        lines = [line(invoice_date=str(day(n)), quantity=n + 1) for n in (0, 1, 3)]
        lines.append(line(invoice_date=str(day(2)), quantity=quantity, price=price))
        return sorted(
            leak_free_features(build(lines).features).drop("total_quantity").collect()
        )

    original = compute_predictors(3, "2.50")
    perturbed = compute_predictors(900, "0.10")
    assert original[:3] == perturbed[:3]
    assert original[3] != perturbed[3]


def test_edge_lines_violate_only_sign_contracts(build):
    layers = build(EDGE_LINES)
    results = check_tables(
        {
            STAGING.name: layers.staged,
            DAILY_SALES.name: layers.fact,
            PRODUCTS.name: layers.products,
        }
    )
    failed = {
        row.check_no: row.violations for row in results.collect() if not row.passed
    }
    assert failed == {3: 1, 4: 1, 8: 1, 9: 1}
