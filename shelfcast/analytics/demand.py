"""Demand analytics: intermittency, seasonality, reorder points, outliers and price elasticity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import safe_ratio, sum_where
from shelfcast.operators.features import avg_unit_price
from shelfcast.schemas import GRAIN, SERIES_KEY

# Thresholds from Syntetos, Boylan and Croston (2005), in hundredths for exact comparisons.
ADI_THRESHOLD_HUNDREDTHS = 132
CV_SQUARED_THRESHOLD_HUNDREDTHS = 49


def frequency_classes(weekly: DataFrame) -> DataFrame:
    """Classify each product in ``weekly_demand`` as smooth, erratic, intermittent or lumpy."""
    demand = F.col("demand").cast("decimal(18,0)")
    product_stats = weekly.groupBy("stock_code").agg(
        F.count("*").cast("int").alias("weeks"),
        F.count_if(demand > 0).cast("int").alias("demand_weeks"),
        F.sum(demand).alias("total"),
        F.sum(demand * demand).alias("squares"),
    )
    weeks = F.col("weeks")
    demand_weeks = F.col("demand_weeks")
    total_squared = F.col("total") * F.col("total")
    scaled_variance = demand_weeks * F.col("squares") - total_squared
    has_high_adi = 100 * weeks >= ADI_THRESHOLD_HUNDREDTHS * demand_weeks
    has_high_cv = (
        100 * scaled_variance >= CV_SQUARED_THRESHOLD_HUNDREDTHS * total_squared
    )
    return product_stats.select(
        "stock_code",
        "weeks",
        "demand_weeks",
        safe_ratio(weeks, demand_weeks).alias("mean_interval"),
        safe_ratio(scaled_variance, total_squared).alias("cv_squared"),
        F.when(demand_weeks == 0, "none")
        .when(has_high_adi & has_high_cv, "lumpy")
        .when(has_high_adi, "intermittent")
        .when(has_high_cv, "erratic")
        .otherwise("smooth")
        .alias("demand_class"),
    )


def weekday_indexes(daily: DataFrame) -> DataFrame:
    """Compute seasonal indexes (weekday mean / product mean) from ``daily_demand``. Monday is 1."""
    product_window = Window.partitionBy("stock_code")
    weekday_mean = F.col("units") / F.col("day_count")
    product_mean = F.sum("units").over(product_window) / F.sum("day_count").over(
        product_window
    )
    return (
        daily.groupBy("stock_code", (F.weekday("sale_date") + 1).alias("weekday"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.sum("quantity").alias("units"),
        )
        .select(
            "stock_code",
            "weekday",
            "day_count",
            weekday_mean.alias("mean_quantity"),
            safe_ratio(weekday_mean, product_mean).alias("seasonal_index"),
        )
    )


def reorder_points(
    daily: DataFrame, lead_days: int = 14, service_percent: int = 95
) -> DataFrame:
    """Compute each product's reorder point for a target service level of ``service_percent``.

    Lead-time demand is summed over each rolling ``lead_days``-day window in ``daily_demand``. The
    reorder point is its exact empirical quantile, so no distribution is assumed. It is null for
    products with less history than the lead time.
    """
    window_count = F.sum("windows")
    stockout_count = sum_where(F.col("stockout"), F.col("windows"))
    return (
        _build_demand_histogram(daily, lead_days, service_percent, windows=F.lit(True))
        .groupBy("stock_code")
        .agg(
            window_count.cast("int").alias("window_count"),
            safe_ratio(F.sum(F.col("demand") * F.col("windows")), window_count).alias(
                "mean_demand"
            ),
            F.max("reorder_point").alias("reorder_point"),
            F.when(window_count > 0, stockout_count.cast("int")).alias(
                "stockout_windows"
            ),
        )
    )


def backtest_reorder_points(
    daily: DataFrame, cutoff: date, lead_days: int = 14, service_percent: int = 95
) -> DataFrame:
    """Fit reorder points on data before ``cutoff`` and evaluate them on later lead-time windows.

    ``service_level`` is the fraction of test windows without a stockout. ``mean_shortfall`` and
    ``mean_surplus`` are the average unmet demand and remaining stock at the end of a window. Only
    products with a complete window on both sides of the cutoff are returned.
    """
    is_train_window = F.col("sale_date") < cutoff
    is_test_window = F.date_sub("sale_date", lead_days - 1) >= cutoff
    metric_exprs = {
        "service_level": "int(NOT stockout)",
        "mean_shortfall": "greatest(demand - reorder_point, 0)",
        "mean_surplus": "greatest(reorder_point - demand, 0)",
    }
    return (
        _build_demand_histogram(
            daily,
            lead_days,
            service_percent,
            windows=is_train_window,
            tests=is_test_window,
        )
        .filter("tests > 0 AND reorder_point IS NOT NULL")
        .groupBy("stock_code", "reorder_point")
        .agg(
            F.sum("tests").cast("int").alias("test_windows"),
            *(
                F.expr(f"sum(tests * {expr}) / sum(tests) AS {name}")
                for name, expr in metric_exprs.items()
            ),
        )
    )


def _build_demand_histogram(
    daily: DataFrame, lead_days: int, service_percent: int, **count_conditions: Column
) -> DataFrame:
    """Build a histogram of lead-time ``demand`` for each product.

    Each entry in ``count_conditions`` adds a column counting the windows whose last day meets the
    condition. The count named ``windows`` determines ``reorder_point``, and ``stockout`` flags
    demand above it.
    """
    product_window = Window.partitionBy("stock_code")
    date_window = product_window.orderBy("sale_date")
    cumulative_demand = F.sum(F.greatest("quantity", F.lit(0))).over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lead_time_demand = F.when(
        F.row_number().over(date_window) >= lead_days,
        F.col("sold") - F.lag("sold", lead_days, 0).over(date_window),
    )
    demand = F.col("demand")
    histogram = (
        daily.withColumn("sold", cumulative_demand)
        .withColumn("demand", lead_time_demand)
        .groupBy("stock_code", "demand")
        .agg(
            *(
                F.count(F.when(condition, demand)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    count_below = F.sum("windows").over(product_window.orderBy("demand")) - F.col(
        "windows"
    )
    is_within_quantile = 100 * count_below < service_percent * F.sum("windows").over(
        product_window
    )
    return (
        histogram.withColumn("to_meet", F.when(is_within_quantile, demand))
        .withColumn("reorder_point", F.max("to_meet").over(product_window))
        .withColumn("stockout", demand > F.col("reorder_point"))
    )


def demand_spikes(
    fact: DataFrame, min_rows: int = 14, threshold: float = 6.0
) -> DataFrame:
    """Return rows over ``threshold`` median absolute deviations (MAD) from their series median.

    Medians are exact, which is affordable because a series has at most one row per day. The MAD
    is floored at 1 when scoring, so that not every change in a flat series is flagged.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    deviation = F.col("total_quantity") - F.col("median_quantity")
    return (
        fact.select(
            *GRAIN, "total_quantity", F.count("*").over(series_window).alias("rows")
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
        .withColumn("median_quantity", F.median("total_quantity").over(series_window))
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(series_window))
        .withColumn("score", deviation / F.greatest("median_deviation", F.lit(1.0)))
        .filter(F.abs("score") > threshold)
    )


def price_elasticity(fact: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress log quantity on log unit price per product, pooling daily rows across countries."""
    regression_cols = F.log("total_quantity"), F.log("avg_unit_price")
    quantity_varies = F.min("total_quantity") < F.max("total_quantity")
    return (
        fact.select("stock_code", "total_quantity", avg_unit_price())
        .filter("total_quantity > 0 AND avg_unit_price > 0")
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("observations"),
            F.min("avg_unit_price").alias("min_price"),
            F.max("avg_unit_price").alias("max_price"),
            F.when(quantity_varies, F.regr_slope(*regression_cols))
            .otherwise(0.0)
            .alias("elasticity"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            F.when(quantity_varies, F.regr_r2(*regression_cols)).alias("r2"),
        )
        .filter(F.col("observations") >= min_observations)
        .filter("min_price < max_price")
    )
