"""Tests for boundary cases in the analytics reports."""

from shelfcast.analytics import demand, sales, series, sketches
from tests.support.rows import day, create_fact_df, fact_row


def test_daily_demand_zero_fills_quantity_and_forward_fills_price(spark):
    rows = [
        fact_row(0, -1),
        fact_row(1, 4, "10"),
        fact_row(3, 2, "0"),
        fact_row(4, 1, code="B2"),
    ]
    daily = series.daily_demand(create_fact_df(spark, rows)).filter("stock_code = 'A1'")
    assert sorted(
        daily.select("sale_date", "quantity", "unit_price", "is_filled").collect()
    ) == [
        (day(0), -1, None, False),
        (day(1), 4, 2.5, False),
        (day(2), 0, 2.5, True),
        (day(3), 2, 2.5, False),
        (day(4), 0, 2.5, True),
    ]


def test_demand_class_thresholds_are_inclusive(spark):
    intermittent = [fact_row(7 * week, 5, code="25 of 33 weeks") for week in range(25)]
    erratic = [fact_row(7 * week, n, code="cv 0.7") for week, n in ((31, 3), (32, 17))]
    others = [fact_row(7 * 32, 1, code="one week"), fact_row(0, -1, code="never")]
    weekly = series.weekly_demand(
        create_fact_df(spark, intermittent + erratic + others)
    )
    classes = demand.frequency_classes(weekly).select("stock_code", "demand_class")
    assert dict(classes.collect()) == {
        "25 of 33 weeks": "intermittent",
        "cv 0.7": "erratic",
        "one week": "smooth",
        "never": "none",
    }


def test_class_a_includes_cumulative_share_of_exactly_80_percent(spark):
    revenues = {"a": 40, "b": 40, "c": 15, "d": 5, "e": 0, "f": -9}
    fact_df = create_fact_df(
        spark, [fact_row(0, 1, revenue, code) for code, revenue in revenues.items()]
    )
    assert [row[2:] for row in sorted(sales.abc_classes(fact_df).collect())] == [
        (1, 0.4, "A"),
        (2, 0.8, "A"),
        (3, 0.95, "B"),
        (4, 1.0, "C"),
        (5, None, "C"),
        (6, None, "C"),
    ]


def test_reorder_point_allows_one_stockout_in_twenty_windows(spark):
    rows = [
        fact_row(0, 9),
        fact_row(15, -50),
        fact_row(32, 4),
        fact_row(20, 1, code="young"),
    ]
    points = demand.reorder_points(series.daily_demand(create_fact_df(spark, rows)))
    assert sorted(points.collect()) == [
        ("A1", 20, 0.65, 4, 1),
        ("young", 0, None, None, None),
    ]


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "if(id % 100 = 0, 'one percent', if(id % 250 = 1, 'rare', string(id)))"
    lines = spark.range(0, 200_000, 1, 8).selectExpr(
        f"{code_expr} AS stock_code", "'Norland' AS country", "true AS is_stock_item"
    )
    [product] = sketches.find_frequent_products(lines).collect()
    assert product.stock_code == "one percent"
    assert abs(product.estimated_lines - 2000) <= 500
