"""Approximate aggregations using sketches whose size does not grow with the data.

Each task builds partial sketches and only those are shuffled, so data skew toward one country does
not slow down the final aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfcast.functions.calendar import month_of
from shelfcast.operators.staging import filter_stock_items
from shelfcast.schemas import BIGINT, DATE, TEXT, TableSpec, required

_DISTINCT_COUNT_COLUMNS = {
    "invoices": "invoice",
    "customers": "customer_id",
    "products": "stock_code",
}

# 2^14 registers take 16 KiB and give a standard error of 0.8%.
_REGISTER_BITS = 14

MONTHLY_SKETCHES = TableSpec(
    "marts.monthly_sketches",
    (
        required("sale_month", DATE),
        required("country", TEXT),
        required("line_count", BIGINT),
        *(required(name, BinaryType()) for name in _DISTINCT_COUNT_COLUMNS),
    ),
    key=("sale_month", "country"),
)


def monthly_sketches(staging_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of invoices, customers and products per month and country."""
    return (
        filter_stock_items(staging_df)
        .groupBy(month_of("invoice_date").alias("sale_month"), "country")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.hll_sketch_agg(_to_non_empty_string(column), _REGISTER_BITS).alias(
                    name
                )
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )


def _to_non_empty_string(column: str) -> Column:
    """Cast to string and add a prefix so that empty strings, which sketches skip, are counted."""
    return F.concat(F.lit("#"), F.col(column).cast("string"))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per month and country. Null keys mark totals."""
    return sketches.cube("sale_month", "country").agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def estimate_quantity_quantiles(
    fact: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 of daily quantity, per country and overall (null country)."""
    accuracy = math.ceil(4 / rank_error)
    quantiles = F.percentile_approx("total_quantity", [0.5, 0.9, 0.99], accuracy)
    return fact.rollup("country").agg(
        F.count("*").alias("row_count"),
        F.min("total_quantity").alias("min_quantity"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
        F.max("total_quantity").alias("max_quantity"),
    )


def find_frequent_products(staging_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all products that account for at least ``min_share`` of their country's lines.

    False positives are possible, but none has a share below half of ``min_share``. A frequent-items
    sketch tracking k products has a count error below 3.5 / k of the lines. It is sized to keep the
    error below a quarter of ``min_share``, and the filter threshold is three quarters of it.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        filter_stock_items(staging_df)
        .groupBy("country")
        .agg(
            F.expr(f"approx_top_k(stock_code, {top_k}, {max_items_tracked}) AS top"),
            F.count("*").alias("country_lines"),
        )
        .selectExpr(
            "country", "inline(top) AS (stock_code, estimated_lines)", "country_lines"
        )
        .filter(F.col("estimated_lines") >= 0.75 * min_share * F.col("country_lines"))
    )
