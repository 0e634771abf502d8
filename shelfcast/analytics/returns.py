"""Product return rates and time from sale to return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import days_between
from shelfcast.functions.numbers import safe_ratio
from shelfcast.operators.joins import join_as_of
from shelfcast.operators.staging import filter_stock_items
from shelfcast.schemas import MONEY_TOTAL
from shelfcast.sources.scratch import materialize


def return_rates(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute per-product return rates by quantity and revenue, plus the overall quantity rate."""
    product_totals = materialize(
        fact.groupBy("stock_code").agg(
            F.sum("total_quantity").alias("sold_quantity"),
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("sold_revenue"),
            F.sum("return_quantity").alias("returned_quantity"),
            F.sum("return_revenue").cast(MONEY_TOTAL).alias("returned_revenue"),
        )
    )
    overall_rate = product_totals.select(
        safe_ratio(F.sum("returned_quantity"), F.sum("sold_quantity"))
    ).scalar()
    return (
        products.select("stock_code", "description")
        .join(product_totals, "stock_code")
        .withColumns(
            {
                "quantity_rate": safe_ratio(
                    F.col("returned_quantity"), F.col("sold_quantity")
                ),
                "revenue_rate": safe_ratio(
                    F.col("returned_revenue"), F.col("sold_revenue")
                ),
                "overall_rate": overall_rate,
            }
        )
    )


def match_returns(staging_df: DataFrame) -> DataFrame:
    """As-of join each return line to the customer's latest prior purchase of the product.

    Timestamp ties are broken by highest invoice, then highest price. Returns with no customer or
    no matching purchase are kept, with nulls in the sale columns.
    """
    join_keys = ["stock_code", "customer_id"]
    lines = filter_stock_items(staging_df)
    returns = lines.filter("is_return").select(
        "invoice", *join_keys, "invoice_date", "quantity"
    )
    sales = lines.filter("NOT is_return AND quantity > 0").select(
        *join_keys, "invoice_date", "invoice", "price"
    )
    return join_as_of(returns, sales, join_keys, "invoice_date").select(
        *returns.columns,
        F.col("match.invoice").alias("sale_invoice"),
        F.col("match.invoice_date").alias("sold_at"),
        F.col("match.price").alias("sale_price"),
        days_between("match.invoice_date", "invoice_date").alias("days_to_return"),
    )
