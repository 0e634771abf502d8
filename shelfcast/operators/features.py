"""Feature tables for demand models, derived from the marts.

Window functions run over fact rows, never over invoice lines. A series has at most one row per
calendar day, so high-volume products do not skew the window partitions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numbers import to_cents_sql, rounded_quotient
from shelfcast.schemas import (
    BIGINT,
    DOUBLE,
    FEATURES,
    GRAIN,
    INT,
    MONEY,
    SERIES_KEY,
    UNIT_PRICE,
    TableSpec,
    optional,
    required,
)

ROLLING_ROWS = 7
WEEK_DAYS = 7
RECENT_DAYS = 28

LEAK_FREE_FEATURES = TableSpec(
    "features.leak_free_features",
    (
        *(
            field
            for field in FEATURES.fields
            if field.name in (*GRAIN, "total_quantity")
        ),
        optional("last_quantity", INT),
        optional("days_since_last", INT),
        optional("mean_prev_7", DOUBLE),
        required("quantity_prev_28d", BIGINT),
        optional("last_unit_price", UNIT_PRICE),
        required("countries_before", INT),
        required("days_since_first_seen", INT),
    ),
    key=GRAIN,
)


def avg_unit_price() -> Column:
    """Return a fact row's revenue per unit to 4 decimal places, or null if its quantity is 0."""
    return rounded_quotient(
        to_cents_sql("total_revenue"), "total_quantity", UNIT_PRICE, "avg_unit_price"
    )


def build_product_features(
    fact: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Build features for each fact row: unit price, rolling means, product age and country count.

    Age and country count come from the ``products`` dimension. If it is omitted, they are derived
    from ``fact``, which must then contain each product's full history.
    """
    # Shuffle by product once for the series window, the join and any later window by product.
    features = with_series_features(fact.repartition("stock_code"))
    if products is None:
        window = Window.partitionBy("stock_code")
        features = features.withColumns(
            {
                "first_seen": F.min("sale_date").over(window),
                "distinct_countries": F.expr("count_if(frame_rows = 1)")
                .over(window)
                .cast("int"),
            }
        )
    else:
        attributes = products.select("stock_code", "first_seen", "distinct_countries")
        features = features.join(attributes, "stock_code")
    return with_product_age(features).selectExpr(*FEATURES.columns)


def with_series_features(fact: DataFrame) -> DataFrame:
    """Add the unit price and rolling means, which depend only on the row's own series.

    The means cover a series' last seven rows, regardless of gaps between dates. For seven
    calendar days, see ``calendar_means``.
    """
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("sale_date")
        .rowsBetween(1 - ROLLING_ROWS, 0)
    )
    return _with_window_sums(fact, window).select(
        "*",
        avg_unit_price(),
        rounded_quotient("frame_quantity", "frame_rows", MONEY, "rolling_7d_quantity"),
        rounded_quotient("frame_revenue", "frame_rows", MONEY, "rolling_7d_revenue"),
    )


def with_product_age(df: DataFrame) -> DataFrame:
    """Add ``days_since_first_seen``. Requires the product's ``first_seen`` column."""
    return df.withColumn("days_since_first_seen", F.datediff("sale_date", "first_seen"))


def calendar_means(fact: DataFrame) -> DataFrame:
    """Compute trailing 7-day mean quantity and revenue per fact row; missing days count as 0."""
    window = (
        Window.partitionBy(*SERIES_KEY).orderBy("day_no").rangeBetween(1 - WEEK_DAYS, 0)
    )
    return _with_window_sums(
        fact.withColumn("day_no", F.unix_date("sale_date")), window
    ).select(
        *GRAIN,
        F.col("frame_rows").cast("int").alias("active_days"),
        rounded_quotient("frame_quantity", str(WEEK_DAYS), MONEY, "mean_7d_quantity"),
        rounded_quotient("frame_revenue", str(WEEK_DAYS), MONEY, "mean_7d_revenue"),
    )


def _with_window_sums(fact: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the window frame's row count, and its quantity and revenue sums in hundredths."""
    return fact.withColumns(
        {
            "frame_rows": F.count("*").over(window),
            "frame_quantity": F.expr(f"sum({to_cents_sql('total_quantity')})").over(
                window
            ),
            "frame_revenue": F.expr(f"sum({to_cents_sql('total_revenue')})").over(
                window
            ),
        }
    )


def country_reach(fact: DataFrame) -> DataFrame:
    """Count cumulative, new and future countries per product and sale date."""
    is_first_sale = F.col("sale_date") == F.min("sale_date").over(
        Window.partitionBy(*SERIES_KEY)
    )
    product_window = Window.partitionBy("stock_code").orderBy("sale_date")
    countries_to_date = F.sum("new_countries").over(product_window)
    total_countries = F.sum("new_countries").over(
        product_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        fact.repartition("stock_code")
        .withColumn("entered", is_first_sale)
        .groupBy("stock_code", "sale_date")
        .agg(F.count_if("entered").alias("new_countries"))
        .select(
            "stock_code",
            "sale_date",
            countries_to_date.cast("int").alias("countries_to_date"),
            F.col("new_countries").cast("int"),
            (total_countries - countries_to_date).cast("int").alias("future_countries"),
        )
    )


def with_leak_free_predictors(features: DataFrame) -> DataFrame:
    """Add predictors that use only data available before each row's date.

    Several standard features include the same day's quantity. That is target leakage, so a model
    fitted on them is explanatory rather than predictive.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    prior_days_window = (
        Window.partitionBy("stock_code")
        .orderBy("day_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    recent_quantity = F.sum("total_quantity").over(
        series_window.rangeBetween(-RECENT_DAYS, -1)
    )
    last_known_price = F.last("avg_unit_price", ignorenulls=True)
    country_count = F.count_if(F.col("days_since_last").isNull())
    return (
        features.withColumn("day_no", F.unix_date("sale_date"))
        .withColumns(
            {
                "last_quantity": F.lag("total_quantity").over(series_window),
                "days_since_last": F.col("day_no")
                - F.lag("day_no").over(series_window),
                "mean_prev_7": F.avg("total_quantity").over(
                    series_window.rowsBetween(-ROLLING_ROWS, -1)
                ),
                "quantity_prev_28d": F.coalesce(recent_quantity, F.lit(0)),
                "last_unit_price": last_known_price.over(
                    series_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .withColumn(
            "countries_before", country_count.over(prior_days_window).cast("int")
        )
        .drop("day_no")
    )


def leak_free_features(features: DataFrame) -> DataFrame:
    """Return the target and its leak-free predictors for each feature row."""
    return with_leak_free_predictors(features).select(*LEAK_FREE_FEATURES.columns)
