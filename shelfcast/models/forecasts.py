"""Classical univariate forecasting methods, implemented as Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import safe_ratio
from shelfcast.schemas import SERIES_KEY

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Relative tolerance for treating a sum of squared errors (SSE) as tied with the minimum.
_TIE_TOLERANCE = 1e-9


def exponential_smoothing(
    weekly: DataFrame,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
    keys: Sequence[str] = ("stock_code",),
) -> DataFrame:
    """Forecast next week's demand per ``weekly_demand`` series with simple exponential smoothing.

    Each series uses the alpha with the lowest one-step-ahead SSE, with ties going to the smallest
    alpha. The history is collected and aggregated as an array with one value per calendar week.
    """
    history = F.sort_array(F.collect_list(F.struct("week_no", "demand")))["demand"]
    sse_threshold = F.array_min("runs.squared_error") * (1 + _TIE_TOLERANCE)
    return (
        weekly.groupBy(*keys)
        .agg(history.alias("history"))
        .select(
            *keys,
            F.size("history").alias("weeks"),
            F.transform(F.lit(sorted(alphas)), _smooth).alias("runs"),
        )
        .withColumn(
            "best", F.filter("runs", lambda run: run.squared_error <= sse_threshold)[0]
        )
        .select(
            *keys,
            "weeks",
            "best.alpha",
            F.col("best.level").alias("forecast"),
            F.sqrt(safe_ratio(F.col("best.squared_error"), F.col("weeks") - 1)).alias(
                "rmse"
            ),
        )
    )


def _smooth(alpha: Column) -> Column:
    """Smooth ``history`` and return a struct of the final level, SSE and ``alpha``.

    The level is initialised to the first week's demand, so the first error is 0.
    """

    def make_state(level: Column, squared_error: Column) -> Column:
        return F.struct(level.alias("level"), squared_error.alias("squared_error"))

    def update_state(acc: Column, demand: Column) -> Column:
        error = demand - acc.level
        return make_state(acc.level + alpha * error, acc.squared_error + error * error)

    initial = make_state(F.col("history")[0].cast("double"), F.lit(0.0))
    return F.aggregate(
        "history", initial, update_state, lambda acc: acc.withField("alpha", alpha)
    )


def forecast_croston(fact_df: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast daily demand per product and country with Croston's method for intermittent demand.

    Demand sizes and inter-demand intervals are smoothed separately. With a fixed ``alpha``,
    smoothing reduces to a weighted sum, which avoids iterating over each series.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("sale_date")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    events_df = fact_df.filter("total_quantity > 0").withColumns(
        {
            "event_no": F.row_number().over(series_window),
            "events": F.count("*").over(full_window),
            "gap": F.datediff("sale_date", F.lag("sale_date").over(series_window)),
        }
    )

    def compute_ewma(column: str, first_event: int) -> Column:
        initial_weight = F.when(F.col("event_no") == first_event, 1.0).otherwise(alpha)
        decay = F.pow(1 - alpha, F.col("events") - F.col("event_no"))
        return F.sum(F.col(column) * initial_weight * decay)

    return (
        events_df.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("event_count"),
            F.max("sale_date").alias("last_event"),
            compute_ewma("total_quantity", first_event=1).alias("demand_size"),
            compute_ewma("gap", first_event=2).alias("demand_interval"),
        )
        .withColumn("daily_forecast", F.col("demand_size") / F.col("demand_interval"))
    )


def linear_trends(weekly: DataFrame, horizon_weeks: int = 4) -> DataFrame:
    """Extrapolate each product's least-squares trend in ``weekly_demand``, clipped at 0."""
    trends_df = weekly.groupBy("stock_code").agg(
        F.max("week_start").alias("last_week"),
        F.avg("demand").alias("mean_demand"),
        (F.max("week_no") - F.avg("week_no")).alias("weeks_past_middle"),
        F.coalesce(F.regr_slope("demand", "week_no"), F.lit(0.0)).alias("slope"),
    )
    horizons = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks)))
    return trends_df.withColumn("horizon", horizons).selectExpr(
        "stock_code",
        "horizon",
        "date_add(last_week, 7 * horizon) AS week_start",
        "slope",
        "greatest(mean_demand + slope * (weeks_past_middle + horizon), 0D) AS forecast",
    )
