"""Demand series and reports for planners."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analytics import (
    baskets,
    demand,
    products,
    returns,
    sales,
    series,
    sketches,
)
from shelfcast.models.split import get_holdout_cutoff
from shelfcast.operators import features
from shelfcast.plans.publish import publish_description_history, publish_sketches
from shelfcast.queries.inputs import layers
from shelfcast.sources.scratch import materialize
from shelfcast.sources.warehouse import Warehouse


def dense_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series per product, zero-filling demand and forward-filling price."""
    return series.daily_demand(layers(spark, data_dir).totals)


def weekly_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense weekly demand series per product as input to the per-product forecasts."""
    return series.weekly_demand(layers(spark, data_dir).totals)


def calendar_7d_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means over seven calendar days rather than seven rows."""
    return features.calendar_means(layers(spark, data_dir).totals)


def point_in_time_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's country reach as of each date, without look-ahead."""
    return features.country_reach(layers(spark, data_dir).totals)


def demand_frequency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy."""
    return demand.frequency_classes(weekly_product_demand(spark, data_dir))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's day-of-week indexes for disaggregating weekly forecasts to days."""
    return demand.weekday_indexes(dense_daily_demand(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reorder point for a 14-day lead time at a 95% service level."""
    return demand.reorder_points(dense_daily_demand(spark, data_dir))


def reorder_point_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder points on the training period and measure their holdout service level."""
    fact = materialize(layers(spark, data_dir).totals)
    return demand.backtest_reorder_points(
        series.daily_demand(fact), get_holdout_cutoff(fact)
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily outliers in each demand series, such as bulk orders and write-offs."""
    return demand.demand_spikes(layers(spark, data_dir).totals)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from daily quantity and unit price."""
    return demand.price_elasticity(layers(spark, data_dir).totals)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly net revenue month over month and year over year, per country and overall."""
    return sales.compute_monthly_trend(layers(spark, data_dir).totals)


def monthly_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and month, with their previous rank."""
    source = layers(spark, data_dir)
    return sales.best_sellers(source.totals, source.products)


def abc_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net revenue and classify them as A, B or C by cumulative share."""
    return sales.abc_classes(layers(spark, data_dir).totals)


def product_maturity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand by product age for each quarterly cohort of new products."""
    return sales.maturity_curve(layers(spark, data_dir).totals)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and compare it with the overall rate."""
    source = layers(spark, data_dir)
    return returns.return_rates(source.totals, source.products)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the preceding purchase to measure time to return."""
    return returns.match_returns(layers(spark, data_dir).staged)


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's versioned description history with validity dates (SCD Type 2)."""
    return publish_description_history(
        Warehouse.temporary(spark), layers(spark, data_dir).cleaned
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs frequently bought on the same invoice, with confidence and lift."""
    return baskets.get_frequent_product_pairs(layers(spark, data_dir).cleaned)


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no sales for 90 days as candidates for clearance."""
    source = layers(spark, data_dir)
    return products.dormant_products(source.totals, source.products)


def link_relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product so their histories can be merged."""
    return products.relisted_groups(layers(spark, data_dir).cleaned)


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices, customers and products per month, per country and in total."""
    stored_sketches = publish_sketches(
        Warehouse.temporary(spark), layers(spark, data_dir).staged
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily quantity, per country and overall."""
    return sketches.estimate_quantity_quantiles(layers(spark, data_dir).totals)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 1% of a country's lines."""
    return sketches.find_frequent_products(layers(spark, data_dir).staged)
