"""Reference implementations in pandas and NumPy for validating the Spark models."""

import numpy as np
import pandas as pd

from shelfcast.models.design import TARGET


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    dates = sorted(set(df.sale_date))
    is_train = df.sale_date < dates[max(1, 4 * len(dates) // 5)]
    return df[is_train], df[~is_train]


def build_design_matrix(df: pd.DataFrame, predictors) -> np.ndarray:
    """Return an intercept column followed by the predictors, with nulls filled with 0."""
    return np.column_stack(
        [np.ones(len(df)), df[list(predictors)].astype(float).fillna(0)]
    )


def least_squares(df: pd.DataFrame, predictors) -> np.ndarray:
    """Return the intercept and the minimum-norm least squares coefficients."""
    x = build_design_matrix(df, predictors)[:, 1:]
    y = df[TARGET].to_numpy(float)
    coefficients = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0]
    return np.append(y.mean() - x.mean(0) @ coefficients, coefficients)


def predict(train: pd.DataFrame, test: pd.DataFrame, predictors) -> np.ndarray:
    return build_design_matrix(test, predictors) @ least_squares(train, predictors)


def compute_error_metrics(
    test: pd.DataFrame, predictions: np.ndarray
) -> tuple[float, float, float]:
    actual = test[TARGET].to_numpy(float)
    mse = np.mean((actual - predictions) ** 2)
    return np.mean(abs(actual - predictions)), np.sqrt(mse), 1 - mse / actual.var()


def mean_pinball_loss(residuals, quantile: float = 0.9) -> float:
    return np.mean(np.maximum(quantile * residuals, (quantile - 1) * residuals))


def min_pinball_loss(df: pd.DataFrame, predictors, quantile: float = 0.9) -> float:
    """Return the lowest pinball loss over 300 steps of iteratively reweighted least squares."""
    x = build_design_matrix(df, predictors)
    y = df[TARGET].to_numpy(float)
    weights, best_loss = np.ones(len(y)), np.inf
    for _ in range(300):
        weighted_xt = x.T * weights
        residuals = (
            y - x @ np.linalg.lstsq(weighted_xt @ x, weighted_xt @ y, rcond=None)[0]
        )
        weights = np.where(residuals > 0, quantile, 1 - quantile) / abs(residuals).clip(
            1e-6
        )
        best_loss = min(best_loss, mean_pinball_loss(residuals, quantile))
    return best_loss


def fit_exponential_smoothing(demand: list[int]) -> tuple[float, float]:
    """Grid-search simple exponential smoothing; return its final level and variance (min 1)."""
    alphas = np.arange(1, 10) / 10
    levels = np.full(9, float(demand[0]))
    sse = np.zeros(9)
    for units in demand:
        sse += (units - levels) ** 2
        levels += alphas * (units - levels)
    best_index = np.argmax(sse <= sse.min() * (1 + 1e-9))
    return levels[best_index], max(sse[best_index] / max(len(demand) - 1, 1), 1)
