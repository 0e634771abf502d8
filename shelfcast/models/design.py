"""Target and predictor column definitions shared by the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET = "total_quantity"

# Same-day features leak the target, so the baseline is a pipeline sanity check, not a forecast.
BASELINE_PREDICTORS = (
    "total_revenue",
    "return_quantity",
    "transaction_count",
    "avg_unit_price",
    "rolling_7d_quantity",
    "rolling_7d_revenue",
    "days_since_first_seen",
    "distinct_countries",
)

# Leakage-free features, available by the end of the previous day.
PAST_PREDICTORS = (
    "last_quantity",
    "days_since_last",
    "mean_prev_7",
    "quantity_prev_28d",
    "last_unit_price",
    "countries_before",
    "days_since_first_seen",
)


def as_double_sql(column: str) -> str:
    """Return a SQL expression that casts ``column`` to double and replaces nulls with 0."""
    return f"coalesce(double(`{column}`), 0D)"


def cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and replace nulls with 0."""
    return df.withColumns({name: F.expr(as_double_sql(name)) for name in columns})
