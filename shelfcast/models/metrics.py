"""Regression metrics as expressions for global or grouped aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.models.design import TARGET


def error(prediction: Column) -> Column:
    """Signed error per row: prediction minus target."""
    return prediction - F.col(TARGET)


def mae(prediction: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(error(prediction)))


def mse(prediction: Column) -> Column:
    """Mean squared error."""
    return F.avg(F.pow(error(prediction), 2))


def rmse(prediction: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(prediction))


def r_squared(prediction: Column) -> Column:
    """Coefficient of determination (1 - MSE / target variance); null for a constant target."""
    return F.when(
        F.min(TARGET) < F.max(TARGET), 1 - mse(prediction) / F.var_pop(TARGET)
    )


def r2(prediction: Column) -> Column:
    """R-squared with fallbacks for degenerate inputs.

    A constant target gives 1 for perfect predictions and 0 otherwise. A single row gives NaN.
    """
    is_exact = (mse(prediction) == 0).cast("double")
    fallback = F.when(F.count(prediction) == 1, float("nan")).otherwise(is_exact)
    return F.coalesce(r_squared(prediction), fallback)


def regression_metrics(prediction: Column) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` aggregate columns."""
    return [metric(prediction).alias(metric.__name__) for metric in (mae, rmse, r2)]
