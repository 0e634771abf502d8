"""Seasonal forecasts with prediction intervals for every product and country.

Each weekly series is fitted with a harmonic regression with ARIMA errors: up to three annual
harmonics, plus white noise, AR(1) or ARIMA(0,1,1) errors. Fourier terms suit weekly data, where a
seasonal lag of 52 would need many years of history. The candidate with the lowest AICc is
selected, so short or patternless series fall back to their mean. Models are fitted on the square
root of demand to stabilize the variance.

Spark collects each series into one row with at most one value per calendar week. Series of equal
length share design matrices, so a task fits a whole batch with a few matrix multiplications.
"""

from collections.abc import Iterator
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.analytics.series import last_sale_date, aggregate_by_period
from shelfcast.functions.calendar import week_of
from shelfcast.models import metrics
from shelfcast.models.design import TARGET
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.scratch import materialize

WEEKS_PER_YEAR = 365.25 / 7
MAX_HARMONICS = 3


class MinimumWeeks(NamedTuple):
    """Minimum weeks of history required to fit annual seasonality and autocorrelated errors.

    With fewer than ``dynamics`` weeks, the interval is also at least as wide as a Poisson count's.
    """

    season: int = 52
    dynamics: int = 10


class _ErrorModel(NamedTuple):
    """ARIMA error process defined by ``u[t] = ar * u[t-1] + e[t] - ma * e[t-1]``."""

    name: str
    ar: float
    ma: float

    def shocks(self, values: np.ndarray) -> np.ndarray:
        """Return the one-step innovations ``e``, treating each column of ``values`` as ``u``."""
        innovations = values.copy()
        innovations[1:] -= self.ar * values[:-1]
        if self.ma:
            for week in range(1, len(innovations)):
                innovations[week] += self.ma * innovations[week - 1]
        return innovations


class _Fit(NamedTuple):
    """One model fitted to many series: AICc, residuals, forecasts and interval scale factors."""

    model: str
    harmonics: int
    aicc: np.ndarray
    shocks: np.ndarray
    centre: np.ndarray
    widening: np.ndarray


_ERROR_MODELS = (
    _ErrorModel("ARIMA(0,0,0)", 0.0, 0.0),
    *(_ErrorModel("ARIMA(1,0,0)", ar, 0.0) for ar in (0.3, 0.6)),
    *(_ErrorModel("ARIMA(0,1,1)", 1.0, ma) for ma in (0.9, 0.75, 0.5)),
)


def forecast_seasonal_demand(
    fact: DataFrame,
    horizon_weeks: int = 8,
    level: float = 0.95,
    needed: MinimumWeeks = MinimumWeeks(),
) -> DataFrame:
    """Forecast demand per product and country for the weeks after the fact table's last week.

    Returns one row per series and ``horizon``, with the selected ``model``, its number of
    ``harmonics``, the expected demand as ``forecast``, and the ``lower`` and ``upper`` bounds of a
    prediction interval with nominal coverage ``level``.
    """
    last_week = F.trunc(last_sale_date(fact), "week")
    return _forecast(
        _aggregate_weekly_demand(fact), last_week, horizon_weeks, level, needed
    )


def backtest_seasonal_forecasts(
    fact: DataFrame,
    horizon_weeks: int = 8,
    level: float = 0.95,
    needed: MinimumWeeks = MinimumWeeks(),
) -> DataFrame:
    """Forecast the fact table's last weeks from the earlier ones and compute metrics per horizon.

    ``mean_mae`` and ``mean_rmse`` are the baseline errors from predicting each series' mean.
    ``coverage`` is the fraction of series whose demand fell within the interval, for comparison
    with ``level``. Series that start in the holdout period cannot be forecast and are not scored.
    """
    weekly = materialize(_aggregate_weekly_demand(fact))
    origin = F.date_sub(
        F.lit(weekly.agg(F.max("week_start")).first()[0]), 7 * horizon_weeks
    )
    train = weekly.filter(F.col("week_start") <= origin)
    holdout = weekly.filter(F.col("week_start") > origin)
    train_totals = train.groupBy(*SERIES_KEY).agg(F.sum("demand").alias("sold"))

    forecast = F.col("forecast")
    mean = F.col("sold") / F.col("history_weeks")
    return (
        _forecast(train, origin, horizon_weeks, level, needed)
        .join(train_totals, list(SERIES_KEY))
        .join(holdout, [*SERIES_KEY, "week_start"], "left")
        .withColumn(TARGET, F.coalesce("demand", F.lit(0)))
        .groupBy("horizon", "week_start")
        .agg(
            F.count("*").alias("series"),
            F.avg(metrics.error(forecast)).alias("bias"),
            metrics.mae(forecast).alias("mae"),
            metrics.rmse(forecast).alias("rmse"),
            metrics.mae(mean).alias("mean_mae"),
            metrics.rmse(mean).alias("mean_rmse"),
            F.expr(f"avg(double({TARGET} BETWEEN lower AND upper)) AS coverage"),
        )
    )


def _aggregate_weekly_demand(fact: DataFrame) -> DataFrame:
    return aggregate_by_period(fact, SERIES_KEY, week_of("sale_date")).selectExpr(
        *SERIES_KEY, "period AS week_start", "greatest(quantity, 0) AS demand"
    )


def _forecast(
    weekly: DataFrame,
    last_week: Column,
    horizon_weeks: int,
    level: float,
    needed: MinimumWeeks,
) -> DataFrame:
    weeks_ago = F.datediff(last_week, "week_start") / 7
    series = (
        weekly.withColumn("ago", weeks_ago.cast("int"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.date_add("week_start", 7 * F.col("ago"))).alias("last_week"),
            (F.max("ago") + 1).alias("history_weeks"),
            F.collect_list(F.struct("ago", "demand")).alias("sales"),
        )
    )
    fitted = series.sortWithinPartitions("history_weeks").mapInArrow(
        partial(_forecast_batches, horizon=horizon_weeks, level=level, needed=needed),
        "stock_code string, country string, last_week date, history_weeks int, model string, "
        "harmonics int, forecast array<double>, lower array<double>, upper array<double>",
    )
    return fitted.selectExpr(
        "*", "posexplode(forecast) AS (ahead, expected)"
    ).selectExpr(
        *SERIES_KEY,
        "ahead + 1 AS horizon",
        "date_add(last_week, 7 * (ahead + 1)) AS week_start",
        "history_weeks",
        "model",
        "harmonics",
        "expected AS forecast",
        "lower[ahead] AS lower",
        "upper[ahead] AS upper",
    )


def _forecast_batches(
    batches: Iterator[pa.RecordBatch], horizon: int, level: float, needed: MinimumWeeks
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["history_weeks"].to_numpy()
        for n_weeks in np.unique(lengths):
            rows = batch.filter(lengths == n_weeks)
            sales = rows["sales"].flatten()
            series_idx = rows["sales"].value_parent_indices()
            demand = np.zeros((n_weeks, len(rows)))
            demand[n_weeks - 1 - sales.field("ago").to_numpy(), series_idx] = (
                sales.field("demand")
            )

            names, harmonics, bands = _select_best_models(
                np.sqrt(demand), horizon, level, needed
            )
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * horizon
            rows = rows.drop_columns("sales").append_column("model", pa.array(names))
            rows = rows.append_column("harmonics", pa.array(harmonics, pa.int32()))
            for name, band in zip(("forecast", "lower", "upper"), bands, strict=True):
                rows = rows.append_column(
                    name, pa.ListArray.from_arrays(offsets, band.T.ravel())
                )
            yield rows


def _select_best_models(
    sqrt_demand: np.ndarray, horizon: int, level: float, needed: MinimumWeeks
) -> tuple[list, list, tuple]:
    """Fit all candidates to equal-length series (columns) and select the lowest AICc for each."""
    n_weeks, n_series = sqrt_demand.shape
    names = np.empty(n_series, dtype=object)
    harmonics = np.zeros(n_series, dtype=int)
    min_aicc = np.full(n_series, np.inf)
    residuals = np.zeros((n_weeks, n_series))
    centre = np.zeros((horizon, n_series))
    scale = np.zeros((horizon, n_series))
    for fit in _fit_candidates(sqrt_demand, horizon, needed):
        is_better = fit.aicc < min_aicc
        for best, new in zip(
            (names, harmonics, min_aicc, residuals, centre, scale), fit, strict=True
        ):
            np.copyto(best, new, where=is_better)
    # Short series give unreliable variance estimates, so floor the standard deviation at that of
    # the square root of a Poisson count, about 1/2.
    min_std = 0.5 if n_weeks < needed.dynamics else 0.0
    bands = _compute_prediction_intervals(
        sqrt_demand.mean(axis=0), residuals, centre.clip(0), scale, level, min_std
    )
    return names.tolist(), harmonics.tolist(), bands


def _fit_candidates(
    sqrt_demand: np.ndarray, horizon: int, needed: MinimumWeeks
) -> Iterator[_Fit]:
    """Fit each model the series have enough history for, using conditional least squares."""
    n_weeks = len(sqrt_demand)
    max_harmonics = MAX_HARMONICS if n_weeks >= needed.season else 0
    angle = np.arange(n_weeks + horizon) * (2 * np.pi / WEEKS_PER_YEAR)
    fourier_terms = (
        fn(k * angle) for k in range(1, max_harmonics + 1) for fn in (np.sin, np.cos)
    )
    design = np.column_stack([np.ones_like(angle), *fourier_terms])

    for arima in _ERROR_MODELS if n_weeks >= needed.dynamics else _ERROR_MODELS[:1]:
        whitened_target = arima.shocks(sqrt_demand)
        whitened_design = arima.shocks(design[:n_weeks])
        ar_decay = arima.ar ** np.arange(horizon)
        impulse_response = np.append(1.0, (arima.ar - arima.ma) * ar_decay[:-1])
        for harmonics in range(max_harmonics + 1):
            n_terms = 1 + 2 * harmonics
            weights = np.linalg.pinv(whitened_design[:, :n_terms]) @ whitened_target
            residuals = whitened_target - whitened_design[:, :n_terms] @ weights
            seasonal = design[n_weeks - 1 :, :n_terms] @ weights
            next_error = (
                arima.ar * (sqrt_demand[-1] - seasonal[0]) - arima.ma * residuals[-1]
            )

            n_params = n_terms + (arima.ar != 0)
            variance = np.maximum(np.mean(residuals**2, axis=0), 1e-12)
            penalty = 2 * (n_params + 1) * n_weeks / max(n_weeks - n_params - 2, 1)
            variance_correction = (n_weeks + n_params) / max(n_weeks - n_params, 1)
            yield _Fit(
                arima.name,
                harmonics,
                aicc=n_weeks * np.log(variance) + penalty,
                shocks=residuals,
                centre=seasonal[1:] + np.outer(ar_decay, next_error),
                widening=np.sqrt(
                    variance_correction * np.cumsum(impulse_response**2)
                )[:, None],
            )


def _compute_prediction_intervals(
    history_mean: np.ndarray,
    residuals: np.ndarray,
    centre: np.ndarray,
    scale: np.ndarray,
    level: float,
    min_std: float,
) -> tuple:
    """Back-transform square-root forecasts to expected demand and its prediction interval.

    The mean of a square is the squared mean plus the variance. The variance term shrinks as the
    forecast falls below ``history_mean``, so an inactive series is forecast at 0. Sparse demand is
    right-skewed, so the upper bound uses the larger of the normal and empirical quantiles.
    """
    upper_prob = (1 + level) / 2
    residual_std = np.sqrt(np.mean(residuals**2, axis=0))
    normal_quantile = NormalDist().inv_cdf(upper_prob) * np.maximum(
        residual_std, min_std
    )
    empirical_quantile = np.quantile(residuals, upper_prob, axis=0, method="higher")
    lower = (centre - scale * normal_quantile).clip(0) ** 2
    expected = centre**2 + residual_std**2 * np.minimum(
        centre / np.maximum(history_mean, 1e-12), 1
    )
    upper = (centre + scale * np.maximum(normal_quantile, empirical_quantile)) ** 2
    return expected, lower, np.maximum(upper, expected)
