"""Tests for mart builds: a range-partitioned fact and a dimension built from a subset of lines."""

from collections import defaultdict
from itertools import chain

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import marts
from shelfcast.operators.staging import stage_lines
from shelfcast.plans import build
from shelfcast.schemas import SERIES_KEY
from shelfcast.session import overridden
from shelfcast.sources.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.rows import day, line, create_raw_df
from tests.support.settings import LARGE_DATA_SETTINGS


@pytest.fixture
def summarized(monkeypatch):
    """Record the input row count of each ``product_dimension`` call."""
    row_counts = []
    original_product_dimension = marts.product_dimension

    def product_dimension_spy(lines_df):
        row_counts.append(lines_df.count())
        return original_product_dimension(lines_df)

    monkeypatch.setattr(marts, "product_dimension", product_dimension_spy)
    return row_counts


def test_descriptions_use_latest_day_with_fallback_when_null(
    spark, warehouse, summarized
):
    lines = [
        *(line(invoice_date=str(day(n)), description=f"MUG {n}") for n in range(50)),
        line(invoice_date=str(day(-3)), country="Sudland"),
        line(stock_code="B2", invoice_date=str(day(1)), description="OLD JUG"),
        line(stock_code="B2", invoice_date=str(day(2)), description="NEW JUG"),
        line(stock_code="B2", invoice_date=str(day(3)), description=None),
        line(stock_code="C3", description=None),
        line(stock_code="POST"),
    ]
    raw_df = create_raw_df(spark, lines)
    warehouse.raw.append(raw_df)
    build.build_staging(warehouse)
    build.build_marts(warehouse)

    assert summarized == [3, 4]
    stored_df = warehouse.products.read(working_columns=True)
    assert_same_rows(stored_df, marts.product_dimension(stage_lines(raw_df)))


def test_build_range_partitions_fact_and_splits_skewed_product(spark, warehouse):
    skewed_lines = [line(invoice_date=str(day(n % 20)), quantity=n) for n in range(200)]
    warehouse.raw.append(
        create_raw_df(
            spark, [*skewed_lines, *(line(stock_code=f"Z{n}") for n in range(9))]
        )
    )
    with overridden(spark, LARGE_DATA_SETTINGS):
        build.build_all(warehouse)

    keys_by_file = defaultdict(list)
    keys_df = warehouse.daily_sales.read().select(
        F.input_file_name(), *SERIES_KEY, "sale_date"
    )
    for file, *key in keys_df.collect():
        keys_by_file[file].append(key)
    stored_keys = list(chain.from_iterable(sorted(keys_by_file.values())))
    assert len(stored_keys) == 29 and stored_keys == sorted(stored_keys)
    assert sum(first_key[0] == "A1" for first_key, *_ in keys_by_file.values()) > 1


def test_sorted_daily_sales_avoids_hash_aggregation(spark, capsys):
    lines = [
        *(
            line(invoice=invoice, quantity=n)
            for invoice in ("1", "D2", "C3")
            for n in (-1, 2, 5)
        ),
        line(invoice="1", country="Sudland"),
        line(invoice="C3", stock_code="B2"),
        line(invoice="1", invoice_date=str(day(40))),
        line(stock_code="POST"),
    ]
    staged_df = materialize(stage_lines(create_raw_df(spark, lines)))
    fact_df = marts.sorted_daily_sales(staged_df)
    fact_df.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" not in plan and plan.count("Exchange") == 1
    assert fact_df.dtypes == marts.daily_sales(staged_df).dtypes
    assert_same_rows(fact_df, marts.daily_sales(staged_df))


def test_full_country_lists_are_aggregated_only_in_final_dimension(spark, monkeypatch):
    lines = [line(invoice_date=str(day(n)), country=f"Land {n}") for n in range(5)]
    staged_df = stage_lines(create_raw_df(spark, lines))
    materialized_rows = []

    def materialize_spy(df):
        df = materialize(df)
        materialized_rows.extend(row.asDict() for row in df.collect())
        return df

    monkeypatch.setattr(marts, "materialize_bounded", materialize_spy)
    dimension_df = marts.build_dimension_with_fact(
        staged_df, marts.daily_sales(staged_df)
    )
    assert {
        country for row in materialized_rows for country in row.get("countries", ())
    } == {"Land 4"}
    assert_same_rows(dimension_df, marts.product_dimension(staged_df))
