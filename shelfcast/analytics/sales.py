"""Sales reports: monthly trends, best sellers, ABC classification and product cohorts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_of
from shelfcast.functions.numbers import safe_ratio
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ranking import running_totals
from shelfcast.schemas import MONEY_TOTAL
from shelfcast.sources.scratch import materialize


def compute_monthly_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly net revenue and growth rates, per country and overall (null country)."""
    revenue = F.sum("total_revenue")
    return_revenue = F.sum("return_revenue")
    sold_stock_code = F.when(F.col("total_quantity") > 0, F.col("stock_code"))
    monthly_totals = (
        fact.withColumn("sale_month", month_of("sale_date"))
        .groupingSets(
            [["sale_month", "country"], ["sale_month"]], "sale_month", "country"
        )
        .agg(
            revenue.cast(MONEY_TOTAL).alias("revenue"),
            return_revenue.cast(MONEY_TOTAL).alias("return_revenue"),
            (revenue - return_revenue).cast(MONEY_TOTAL).alias("net_revenue"),
            F.count_distinct(sold_stock_code).alias("active_products"),
        )
    )
    return monthly_totals.withColumns(
        {"month_growth": _growth_rate(1), "year_growth": _growth_rate(12)}
    )


def _growth_rate(lag_months: int) -> Column:
    """Return growth versus ``lag_months`` calendar months earlier; null if that month is absent."""
    month_window = Window.partitionBy("country").orderBy(
        F.year("sale_month") * 12 + F.month("sale_month")
    )
    prior_revenue = F.max("net_revenue").over(
        month_window.rangeBetween(-lag_months, -lag_months)
    )
    return safe_ratio(F.col("net_revenue") - prior_revenue, prior_revenue)


def best_sellers(fact: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by quantity per month and country, with prior-month rank.

    No month and country partition is ranked in full. Spark applies the rank limit within each task
    before the shuffle, and a top product's previous rank is computed by counting the products that
    ranked at or above it in the prior month.
    """
    partition_cols = ["sale_month", "country"]
    monthly_sales = materialize(
        fact.groupBy(month_of("sale_date").alias("sale_month"), "country", "stock_code")
        .agg(F.sum("total_quantity").alias("quantity"))
        .filter("quantity > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("quantity"), "stock_code")
    )
    top_products = materialize(
        monthly_sales.withColumn("sales_rank", rank).filter(
            F.col("sales_rank") <= top_n
        )
    )

    previous_month_keys = top_products.withColumn(
        "sale_month", F.add_months("sale_month", -1)
    )
    previous_sales = monthly_sales.join(
        previous_month_keys, [*partition_cols, "stock_code"], "left_semi"
    ).selectExpr(*partition_cols, "stock_code AS leader", "quantity AS leader_quantity")
    previous_ranks = (
        join_lookup(monthly_sales, previous_sales, partition_cols, "inner")
        .filter(
            "quantity > leader_quantity OR quantity = leader_quantity AND stock_code <= leader"
        )
        .groupBy(*partition_cols, "leader")
        .count()
        .selectExpr(
            "add_months(sale_month, 1) AS sale_month",
            "country",
            "leader AS stock_code",
            "int(count) AS previous_rank",
        )
    )
    return (
        top_products.join(previous_ranks, [*partition_cols, "stock_code"], "left")
        .join(products.select("stock_code", "description"), "stock_code", "left")
        .select(
            *partition_cols,
            "sales_rank",
            "stock_code",
            "description",
            "quantity",
            "previous_rank",
        )
    )


def abc_classes(fact: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank products by net revenue and assign ABC classes by the preceding cumulative share.

    The product that crosses a threshold stays in the higher class. Products without positive net
    revenue are class C and have a null cumulative share.
    """
    net_revenue = (F.sum("total_revenue") - F.sum("return_revenue")).cast(MONEY_TOTAL)
    clipped_revenue = F.greatest("net_revenue", F.lit(0))
    ranked, totals = running_totals(
        fact.groupBy("stock_code").agg(net_revenue.alias("net_revenue")),
        order=[F.desc("net_revenue"), "stock_code"],
        amounts={"revenue_rank": F.lit(1), "earned_so_far": clipped_revenue},
    )
    total_revenue = Decimal(totals["earned_so_far"])
    preceding_revenue = F.col("earned_so_far") - clipped_revenue
    return ranked.select(
        "stock_code",
        "net_revenue",
        "revenue_rank",
        F.when(
            clipped_revenue > 0,
            safe_ratio(F.col("earned_so_far"), F.lit(total_revenue)),
        ).alias("cumulative_share"),
        F.when(clipped_revenue == 0, "C")
        .when(preceding_revenue < total_revenue * a_percent / 100, "A")
        .when(preceding_revenue < total_revenue * b_percent / 100, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def maturity_curve(fact: DataFrame, period_days: int = 28) -> DataFrame:
    """Aggregate demand by product age and cohort (the calendar quarter of first appearance)."""
    first_seen = F.min("sale_date").over(Window.partitionBy("stock_code"))
    product_periods = (
        fact.withColumn("first_seen", first_seen)
        .groupBy(
            "stock_code",
            F.trunc("first_seen", "quarter").alias("cohort"),
            F.expr(
                f"int(datediff(sale_date, first_seen) DIV {period_days:d}) AS age_period"
            ),
        )
        .agg(
            F.bool_or(F.col("total_quantity") > 0).alias("is_active"),
            F.sum("total_quantity").alias("quantity"),
            F.sum("total_revenue").alias("revenue"),
        )
    )
    # Every product has a row in its first period, so the largest period count is the cohort size.
    cohort_size = F.max("products").over(Window.partitionBy("cohort"))
    return (
        product_periods.groupBy("cohort", "age_period")
        .agg(
            F.count("*").alias("products"),
            F.count_if("is_active").alias("active_products"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .select(
            "cohort",
            "age_period",
            cohort_size.alias("cohort_products"),
            "active_products",
            "quantity",
            "revenue",
            (F.col("quantity") / cohort_size).alias("quantity_per_product"),
        )
    )
