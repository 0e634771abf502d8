"""Gap-filled demand time series built from the sparse fact table.

Gaps are filled by exploding each row into one row per period up to the next observation. This needs
no calendar table or join, and the filled rows are generated after the last shuffle, so they are
not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_of
from shelfcast.functions.numbers import safe_ratio
from shelfcast.schemas import MONEY_TOTAL, SERIES_KEY
from shelfcast.session import shuffle_partitions

_MEASURES = ("quantity", "revenue", "return_quantity")


def last_sale_date(fact: DataFrame) -> Column:
    """Return the latest sale date in the fact table, which reports use as their as-of date."""
    return fact.select(F.max("sale_date")).scalar()


def append_next_day_rows(fact: DataFrame) -> DataFrame:
    """Append one row per series, with null measures, for the day after the fact's latest date."""
    next_day = F.date_add(last_sale_date(fact), 1)
    next_day_rows = (
        fact.select(*SERIES_KEY).distinct().withColumn("sale_date", next_day)
    )
    return fact.unionByName(next_day_rows, allowMissingColumns=True)


def aggregate_by_period(
    fact: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Sum ``quantity``, ``revenue`` and ``return_quantity`` per key and observed ``period``.

    The result is partitioned by ``keys``, so windows and aggregates per key need no more shuffles.
    The partition count is fixed because Spark would otherwise size partitions for the sparse input
    rather than the much larger gap-filled output.
    """
    return (
        fact.repartition(shuffle_partitions(fact.sparkSession), *keys)
        .groupBy(*keys, period.alias("period"))
        .agg(
            F.sum("total_quantity").alias("quantity"),
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("return_quantity").alias("return_quantity"),
        )
    )


def daily_demand(fact: DataFrame) -> DataFrame:
    """Build a daily series per product through the fact's last day, forward-filling unit price."""
    unit_price = F.when(
        F.col("revenue") > 0, safe_ratio(F.col("revenue"), F.col("quantity"))
    )
    period_window = Window.partitionBy("stock_code").orderBy("period")
    sparse_series = aggregate_by_period(
        fact, ["stock_code"], F.col("sale_date")
    ).withColumn("unit_price", F.last(unit_price, ignorenulls=True).over(period_window))
    return _fill_gaps(
        sparse_series, ["stock_code"], last_sale_date(fact), step_days=1
    ).select(
        "stock_code",
        F.col("period").alias("sale_date"),
        *_MEASURES,
        "unit_price",
        "is_filled",
    )


def weekly_demand(fact: DataFrame, keys: Sequence[str] = ("stock_code",)) -> DataFrame:
    """Build a weekly series per product (or other key), from its first week to the fact's last.

    Weeks run Monday to Sunday. ``demand`` is the weekly quantity, floored at 0 when write-offs
    exceed sales.
    """
    period_window = Window.partitionBy(*keys).orderBy("period")
    sparse_series = aggregate_by_period(fact, keys, week_of("sale_date")).withColumn(
        "first_week", F.first("period").over(period_window)
    )
    return _fill_gaps(
        sparse_series, keys, last_sale_date(fact), step_days=7
    ).selectExpr(
        *keys,
        "period AS week_start",
        "int(datediff(period, first_week) DIV 7) AS week_no",
        "greatest(quantity, 0) AS demand",
        "return_quantity",
        "revenue",
    )


def _fill_gaps(
    sparse_series: DataFrame, keys: Sequence[str], end_date: Column, step_days: int
) -> DataFrame:
    next_period = F.lead("period").over(Window.partitionBy(*keys).orderBy("period"))
    gap_end = F.coalesce(F.date_sub("following", 1), end_date)
    is_filled = F.col("days_on") > 0
    return (
        sparse_series.withColumn("following", next_period)
        .withColumn("gap_days", F.datediff(gap_end, "period"))
        .withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), "gap_days", F.lit(step_days)))
        )
        .withColumns(
            {
                "period": F.date_add("period", "days_on"),
                "is_filled": is_filled,
                **{
                    name: F.when(is_filled, 0).otherwise(F.col(name))
                    for name in _MEASURES
                },
            }
        )
    )
