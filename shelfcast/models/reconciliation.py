"""Hierarchical forecast reconciliation across series, products, countries and the grand total.

The reconciled forecasts are the non-negative coherent forecasts closest to the base forecasts under
inverse-variance weighting (Wickramasuriya, Turlach and Hyndman, 2020). Products are coupled only by
the country totals and the grand total. Given a Lagrange multiplier for each of these constraints,
every product's subproblem can be solved exactly and independently within a task. Newton's method
finds the multipliers that satisfy the constraints, and each iteration collects only O(countries^2)
aggregates to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analytics.series import weekly_demand
from shelfcast.errors import NotConvergedError
from shelfcast.functions.calendar import week_of
from shelfcast.models.forecasts import exponential_smoothing
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.scratch import materialize

MAX_SCANS = 200

_HIERARCHY_LEVELS = (SERIES_KEY, SERIES_KEY[:1], SERIES_KEY[1:], ())


def compute_base_forecasts(fact_df: DataFrame) -> DataFrame:
    """Compute next week's ``base_forecast`` and ``variance`` per node; null keys denote totals."""
    measures = ("total_quantity", "total_revenue", "return_quantity")
    weekly_df = materialize(
        fact_df.withColumn("sale_date", week_of("sale_date"))
        .groupingSets(
            [[*level, "sale_date"] for level in _HIERARCHY_LEVELS],
            *SERIES_KEY,
            "sale_date",
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return exponential_smoothing(
        weekly_demand(weekly_df, SERIES_KEY), keys=SERIES_KEY
    ).select(
        *SERIES_KEY,
        weekly_df.select(F.date_add(F.max("sale_date"), 7))
        .scalar()
        .alias("week_start"),
        F.col("forecast").alias("base_forecast"),
        F.pow(F.greatest("rmse", F.lit(1.0)), 2).alias("variance"),
    )


def reconcile(nodes_df: DataFrame) -> DataFrame:
    """Add a coherent ``forecast`` to the ``compute_base_forecasts`` rows and drop ``variance``."""
    nodes_df = materialize(nodes_df)
    node = F.struct("country", "base_forecast", "variance")
    is_leaf = F.col("country").isNotNull()
    products_df = materialize(
        nodes_df.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            F.max(F.when(~is_leaf, node)).alias("total"),
            F.collect_list(F.when(is_leaf, node)).alias("leaves"),
        )
    )
    totals = nodes_df.filter("stock_code IS NULL").toArrow().sort_by("country")
    countries = totals["country"].drop_null().combine_chunks()
    multipliers = (
        _solve_country_multipliers(products_df, countries, totals)
        if len(countries)
        else np.zeros(0)
    )

    def forecast_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solution = _solve_products(batch, countries, multipliers)
            keys = batch["stock_code"].take(solution.product), countries.take(
                solution.country
            )
            yield pa.record_batch([*keys, solution.forecast], [*SERIES_KEY, "forecast"])

    leaves_df = products_df.mapInArrow(
        forecast_leaves, "stock_code string, country string, forecast double"
    )
    reconciled_df = leaves_df.cube(*SERIES_KEY).agg(F.sum("forecast").alias("forecast"))
    return (
        nodes_df.withColumn("key", F.struct(*SERIES_KEY))
        .join(
            reconciled_df.select(F.struct(*SERIES_KEY).alias("key"), "forecast"), "key"
        )
        .drop("key", "variance")
    )


class _LeafSolution(NamedTuple):
    """Leaf forecasts for a batch, with their ``product`` and ``country`` indices.

    ``free_variance`` is the leaf's variance, or 0 if its forecast is clamped to 0.
    """

    product: np.ndarray
    country: np.ndarray
    forecast: np.ndarray
    free_variance: np.ndarray
    product_variance: np.ndarray
    cost: float


def _solve_products(
    batch: pa.RecordBatch, countries: pa.Array, multipliers: np.ndarray
) -> _LeafSolution:
    """Solve each product's subproblem with an active-set method.

    Distribute the discrepancy from the product total across its leaves, clamp negative forecasts
    to 0, and repeat until all are non-negative.
    """
    leaves = batch["leaves"].flatten()
    product_idx = batch["leaves"].value_parent_indices().to_numpy()
    country_idx = pc.index_in(leaves.field("country"), countries).to_numpy()
    base, variance = (
        leaves.field(name).to_numpy() for name in ("base_forecast", "variance")
    )
    total, total_var = (
        batch["total"].field(name).to_numpy() for name in ("base_forecast", "variance")
    )

    adjusted = base - variance * multipliers[country_idx]
    is_free = np.ones(len(base), bool)
    while True:
        pooled_var = total_var + np.bincount(
            product_idx, variance * is_free, len(batch)
        )
        product_multipliers = (
            np.bincount(product_idx, adjusted * is_free, len(batch)) - total
        ) / pooled_var
        forecast = np.where(
            is_free, adjusted - variance * product_multipliers[product_idx], 0.0
        )
        if (forecast >= 0).all():
            break
        is_free &= forecast >= 0
    weighted_sse = ((forecast - base) ** 2 / variance).sum() + (
        total_var * product_multipliers**2
    ).sum()
    cost = weighted_sse / 2 + multipliers[country_idx] @ forecast
    return _LeafSolution(
        product_idx, country_idx, forecast, variance * is_free, pooled_var, cost
    )


def _solve_country_multipliers(
    products_df: DataFrame, countries: pa.Array, totals: pa.Table
) -> np.ndarray:
    """Maximise the dual and return each country's multiplier plus the grand-total multiplier."""
    base = totals["base_forecast"].to_numpy()
    variance = totals["variance"].to_numpy()
    incidence = np.column_stack([np.eye(len(countries)), np.ones(len(countries))])
    multipliers = step = np.zeros(len(base))
    best_objective = -np.inf
    for _ in range(MAX_SCANS):
        trial = multipliers + step
        cost, demand, sensitivity = _evaluate_dual(
            products_df, countries, incidence @ trial
        )
        objective = cost - trial @ (base + variance * trial / 2)
        if objective < best_objective - 1e-12 * (1 + abs(best_objective)):
            step = step / 2
            continue
        multipliers, best_objective = trial, objective
        gradient = incidence.T @ demand - base - variance * multipliers
        step = np.linalg.solve(
            incidence.T @ sensitivity @ incidence + np.diag(variance), gradient
        )
        if gradient @ step <= 1e-18 * (1 + abs(objective)):
            return incidence @ (multipliers + step)
    raise NotConvergedError(f"the forecasts did not add up after {MAX_SCANS} scans")


def _evaluate_dual(
    products_df: DataFrame, countries: pa.Array, multipliers: np.ndarray
) -> tuple:
    """Return the cost, demand per country and sensitivity matrix, summed over all products.

    The sensitivity matrix is the negative Jacobian of demand with respect to ``multipliers``.
    """
    n_countries = len(countries)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solution = _solve_products(batch, countries, multipliers)
            free_var = np.zeros((len(batch), n_countries))
            free_var[solution.product, solution.country] = solution.free_variance
            sensitivity = (
                np.diag(free_var.sum(axis=0))
                - (free_var.T / solution.product_variance) @ free_var
            )
            demand = np.bincount(solution.country, solution.forecast, n_countries)
            sums = np.concatenate([[solution.cost], demand, sensitivity.ravel()])
            yield pa.record_batch({"cell": np.arange(len(sums)), "amount": sums})

    sums_df = (
        products_df.mapInArrow(compute_partial_sums, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    sums = sums_df.toArrow().sort_by("cell").column(1).to_numpy()
    return (
        sums[0],
        sums[1 : n_countries + 1],
        sums[n_countries + 1 :].reshape(n_countries, n_countries),
    )
