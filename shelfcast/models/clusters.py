"""K-means clustering of products by seasonal demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NotConvergedError
from shelfcast.models.split import SEED
from shelfcast.sources.scratch import materialize

MONTHS = range(1, 13)

_MAX_STEPS = 500
_MAX_STARTS = 10


def build_seasonal_profiles(
    weekly: DataFrame, min_weeks: int = 52, min_demand_weeks: int = 26
) -> DataFrame:
    """Compute each product's mean weekly demand by calendar month, normalised to sum to 1.

    Only products in ``weekly_demand`` with enough history to show seasonality get a ``profile``.
    """
    avg_sql = ", ".join(
        f"coalesce(avg(if(month = {month}, demand, NULL)), 0)" for month in MONTHS
    )
    return (
        weekly.withColumn("month", F.month("week_start"))
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("weeks"),
            F.count_if(F.col("demand") > 0).alias("demand_weeks"),
            F.expr(f"array({avg_sql}) AS means"),
        )
        .filter(
            (F.col("weeks") >= min_weeks)
            & (F.col("demand_weeks") >= max(min_demand_weeks, 1))
        )
        .selectExpr("*", "aggregate(means, 0D, (sum, mean) -> sum + mean) AS total")
        .selectExpr("stock_code", "transform(means, mean -> mean / total) AS profile")
    )


def cluster_profiles(profiles_df: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Add each profile's k-means ``cluster_id`` and its Euclidean ``distance`` to the centroid.

    All clusters are non-empty unless there are fewer distinct profiles than ``n_clusters``.
    """
    profiles_df = materialize(profiles_df)
    # Round so that profiles differing only by floating-point error compare equal.
    rounded = F.transform("profile", lambda value: F.round(value, 12))
    k = profiles_df.select(rounded).distinct().limit(n_clusters).count()
    if k < 2:
        assigned_df = profiles_df.withColumn("cluster_id", F.lit(0))
    else:
        assigned_df = _assign_clusters(
            profiles_df.withColumn("features", array_to_vector(rounded)), k
        )

    centroids_df = assigned_df.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("profile")[month - 1]) for month in MONTHS)).alias(
            "centre"
        )
    )
    squared_diffs_sql = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assigned_df.join(F.broadcast(centroids_df), "cluster_id").selectExpr(
        "stock_code",
        "profile",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square)) AS distance",
    )


def _assign_clusters(features_df: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=k,
            predictionCol="cluster_id",
            maxIter=_MAX_STEPS,
            tol=1e-9,
            seed=SEED + attempt,
        ).fit(features_df)
        if model.summary.numIter >= _MAX_STEPS:
            raise NotConvergedError(
                f"the centres were still moving after {_MAX_STEPS} steps"
            )
        if all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise NotConvergedError(f"no start out of {_MAX_STARTS} filled all {k} clusters")
