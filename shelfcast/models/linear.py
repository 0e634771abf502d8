"""Least-squares regression from sufficient statistics.

A linear fit only needs the means and covariances of the data. Spark computes these as ordinary
aggregates, so the same scans support a fit per country, period or penalty, regardless of group
size. Only a p-by-p linear system remains to be solved, where p is the number of predictors.
"""

import dataclasses
import json
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import EmptyInputError
from shelfcast.models.design import TARGET, as_double_sql
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.filesystem import Location

# Eigenvalues of the predictor correlation matrix at or below this indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclasses.dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix for a set of columns."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping) -> Self:
        """Build an instance from a row returned by ``aggregate_moments``."""
        n_cols = len(row["means"])
        if not row["rows"]:
            return cls(0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))
        covariance = build_symmetric_matrix(row["products"], n_cols) / row["rows"]
        return cls(row["rows"], np.array(row["means"]), covariance)

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two datasets."""
        count = self.count + other.count
        weight = other.count / max(count, 1)
        delta = other.means - self.means
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return type(self)(count, self.means + weight * delta, within_cov + between_cov)

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of columns ``i`` and ``j``; None if either is constant."""
        scale = np.sqrt(self.covariance[i, i] * self.covariance[j, j])
        return float(np.clip(self.covariance[i, j] / scale, -1, 1)) if scale else None

    def solve(self, penalty: float = 0.0) -> tuple[float, list[float]]:
        """Regress the last column on the others and return the intercept and coefficients.

        ``penalty`` is the L2 (ridge) penalty on the standardised coefficients, relative to the mean
        squared error. If the solution is not unique, the minimum-norm solution is returned.
        """
        stddevs = np.sqrt(np.diag(self.covariance)[:-1])
        nonconstant = np.flatnonzero(stddevs)
        scale = stddevs[nonconstant]
        correlations = self.covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
            scale, scale
        )
        eigvals, eigvecs = np.linalg.eigh(
            correlations + penalty * np.eye(len(nonconstant))
        )
        is_nonzero = eigvals > _COLLINEARITY_TOLERANCE
        basis = eigvecs[:, is_nonzero] / scale[:, None]
        solution = basis @ (
            basis.T @ self.covariance[nonconstant, -1] / eigvals[is_nonzero]
        )
        null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero] / scale[:, None])

        coefficients = np.zeros(len(stddevs))
        coefficients[nonconstant] = solution - null_basis @ (null_basis.T @ solution)
        return (
            float(self.means[-1] - coefficients @ self.means[:-1]),
            coefficients.tolist(),
        )


@dataclasses.dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one unstandardised coefficient per predictor."""

    predictors: Sequence[str]
    intercept: float
    coefficients: Sequence[float]
    n_train: int

    @classmethod
    def from_moments(
        cls, moments: Moments, predictors: Sequence[str], penalty: float = 0
    ) -> Self:
        """Fit from the moments of the predictors followed by the target."""
        if moments.count == 0:
            raise EmptyInputError("there are no rows to train on")
        return cls(list(predictors), *moments.solve(penalty), moments.count)

    @classmethod
    def fit(
        cls, df: DataFrame, predictors: Sequence[str], target: str = TARGET
    ) -> Self:
        """Fit ordinary least squares on all rows of ``df``, treating null predictors as 0."""
        return cls.from_moments(compute_moments(df, [*predictors, target]), predictors)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**json.loads(Location(spark, f"{model_dir}/model.json").read_text()))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to ``model.json`` in ``model_dir``, overwriting any existing file."""
        text = json.dumps(dataclasses.asdict(self), indent=2)
        Location(spark, f"{model_dir}/model.json").write_text(text)

    def prediction(self) -> Column:
        """Return the prediction as a column expression, without clipping or rounding."""
        terms = (
            f"({weight!r}D) * {as_double_sql(name)}"
            for name, weight in zip(self.predictors, self.coefficients, strict=True)
        )
        return F.expr(" + ".join([f"({self.intercept!r}D)", *terms]))


def aggregate_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the moments of ``columns`` per ``by`` group into rows for ``Moments.from_row``.

    The first pass computes means and the second sums centred cross-products, so ``df`` should be
    materialised. Plain sums stay within whole-stage codegen, unlike dozens of ``covar_pop`` calls,
    and centring first avoids precision loss. Constant columns are centred to exactly 0.
    """
    aliases = [f"_x{index}" for index in range(len(columns))]
    numeric_df = df.selectExpr(
        *by, *(f"{as_double_sql(c)} AS {x}" for c, x in zip(columns, aliases))
    )
    means_sql = ", ".join(
        f"if(min({x}) = max({x}), min({x}), avg({x}))" for x in aliases
    )
    means_df = numeric_df.groupBy(*by).agg(F.expr(f"array({means_sql}) AS centre"))
    if by:
        numeric_df = join_lookup(numeric_df, means_df, by, "inner")
    else:
        numeric_df = numeric_df.withColumn(
            "centre", F.lit(means_df.first().centre).cast("array<double>")
        )

    deviations_df = numeric_df.selectExpr(
        *by,
        *(f"centre[{index}] AS {x}_mean" for index, x in enumerate(aliases)),
        *(f"{x} - centre[{index}] AS {x}" for index, x in enumerate(aliases)),
    )
    cross_products = (
        f"sum({x} * {y})" for x, y in combinations_with_replacement(aliases, 2)
    )
    return deviations_df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.expr(f"array({', '.join(f'max({x}_mean)' for x in aliases)}) AS means"),
        F.expr(f"array({', '.join(cross_products)}) AS products"),
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over all rows."""
    return Moments.from_row(aggregate_moments(df, columns).first())


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = upper_triangle
    return upper + np.triu(upper, 1).T
