"""Full-batch linear quantile regression with one aggregation per iteration.

The pinball loss is not differentiable at zero, so it is approximated by hyperbolic smoothing with
a decreasing bandwidth. Each smoothed loss is minimised by Newton's method. At its minimum, the
per-row derivatives form a feasible dual solution, which gives a lower bound on the optimal pinball
loss. The fit stops when the relative duality gap is within ``tolerance``.
"""

import dataclasses
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NotConvergedError
from shelfcast.models.design import TARGET, as_double_sql
from shelfcast.models.linear import LinearModel, compute_moments, build_symmetric_matrix

_MAX_PASSES = 200
_SMOOTHING_SHRINK_FACTOR = 4


def pinball_loss(prediction: Column, quantile: float) -> Column:
    """Return the mean pinball loss as an aggregate expression.

    Under-predictions are weighted by ``quantile`` and over-predictions by ``1 - quantile``.
    """
    residual = F.col(TARGET) - prediction
    return F.avg(F.greatest(quantile * residual, (quantile - 1) * residual))


@dataclasses.dataclass(frozen=True)
class _LossEvaluation:
    """Loss values at the given weights, with the gradient and Hessian of the smoothed loss."""

    weights: np.ndarray
    loss: float
    smooth_loss: float
    lower_bound: float
    gradient: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        return np.linalg.lstsq(self.curvature, -self.gradient, rcond=1e-12)[0]


def fit_quantile(
    df: DataFrame,
    predictors: Sequence[str],
    quantile: float = 0.9,
    tolerance: float = 0.005,
) -> LinearModel:
    """Fit a quantile regression to within a relative ``tolerance`` of the optimal pinball loss.

    ``df`` is scanned once per iteration, so it should be materialised.
    """
    columns = [*predictors, TARGET]
    moments = compute_moments(df, columns)
    ols_model = LinearModel.from_moments(moments, predictors)
    means = moments.means
    stddevs = np.sqrt(np.diag(moments.covariance))
    if stddevs[-1] == 0:
        return ols_model
    scales = np.where(stddevs > 0, stddevs, 1.0)
    scaled_df = df.selectExpr(
        "1D AS constant",
        *(
            f"({as_double_sql(name)} - ({means[i]:.17e}D)) * {1 / scales[i]:.17e}D AS x{i}"
            for i, name in enumerate(columns)
        ),
    )
    coef_scale = scales[-1] / scales[:-1]
    weights = _minimize(
        scaled_df,
        np.append(0, ols_model.coefficients / coef_scale),
        quantile,
        tolerance,
    )
    coefficients = weights[1:] * coef_scale
    intercept = means[-1] + weights[0] * scales[-1] - coefficients @ means[:-1]
    return LinearModel(
        list(predictors), float(intercept), coefficients.tolist(), moments.count
    )


def _minimize(
    scaled_df: DataFrame, weights: np.ndarray, quantile: float, tolerance: float
) -> np.ndarray:
    bandwidth, step_size = 0.5, 1.0
    current = _evaluate_loss(scaled_df, weights, quantile, bandwidth)
    for _ in range(_MAX_PASSES):
        step = current.newton_step()
        expected_decrease = -current.gradient @ step
        gap_tolerance = tolerance * current.loss + 1e-12
        duality_gap = current.loss - current.lower_bound
        if expected_decrease <= gap_tolerance / 10 and duality_gap <= gap_tolerance:
            return current.weights
        if duality_gap > gap_tolerance and expected_decrease <= duality_gap / 2:
            bandwidth /= _SMOOTHING_SHRINK_FACTOR
            current = _evaluate_loss(scaled_df, current.weights, quantile, bandwidth)
            continue
        trial = _evaluate_loss(
            scaled_df, current.weights + step_size * step, quantile, bandwidth
        )
        if (
            trial.smooth_loss
            <= current.smooth_loss - 0.1 * step_size * expected_decrease
        ):
            current = trial
            step_size = min(1.0, 2 * step_size)
        else:
            step_size /= 4
    raise NotConvergedError(f"the quantile fit did not settle in {_MAX_PASSES} passes")


def _evaluate_loss(
    scaled_df: DataFrame, weights: np.ndarray, quantile: float, bandwidth: float
) -> _LossEvaluation:
    """Compute the losses, dual bound, gradient and Hessian in a single pass.

    The columns of ``scaled_df`` must be a constant, the predictors and the target, in that order.
    """
    *inputs, target = scaled_df.columns
    prediction_sql = " + ".join(
        f"({weight:.17e}D) * {x}" for weight, x in zip(weights, inputs)
    )
    asymmetry = f"({quantile - 0.5!r}D)"
    bandwidth_sq = f"{bandwidth**2:.17e}D"
    sums = (
        scaled_df.selectExpr("*", f"{target} - ({prediction_sql}) AS r")
        .selectExpr("*", f"sqrt(r * r + {bandwidth_sq}) AS h")
        .selectExpr(
            "*",
            f"{asymmetry} + r / (2 * h) AS slope",
            f"{bandwidth_sq} / (2 * h * h * h) AS bend",
        )
        .selectExpr(
            "count(*)",
            f"sum({asymmetry} * r + abs(r) / 2)",
            f"sum({asymmetry} * r + h / 2)",
            "sum(slope * r)",
            *(f"sum(-slope * {x})" for x in inputs),
            *(
                f"sum(bend * {x} * {y})"
                for x, y in combinations_with_replacement(inputs, 2)
            ),
        )
        .first()
    )
    losses, gradient, hessian_upper = np.split(
        np.array(sums[1:]) / sums[0], [3, 3 + len(inputs)]
    )
    return _LossEvaluation(
        weights, *losses, gradient, build_symmetric_matrix(hessian_upper, len(inputs))
    )
