"""Gradient-boosted trees trained on leakage-free historical features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.design import PAST_PREDICTORS, TARGET, as_double_sql
from shelfcast.models.split import SEED
from shelfcast.session import bounded_tasks, overridden

_RECENT_LEVEL_SQL = "log1p(greatest(mean_prev_7, 0))"
_OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"


def fit_boosted_trees(
    train_df: DataFrame, n_trees: int = 8, max_depth: int = 4, step_size: float = 0.3
) -> PipelineModel:
    """Fit a pipeline that adds a non-negative ``prediction`` to the leakage-free features.

    The label is the log ratio of daily demand to the series' recent mean, so the limited splits
    are not spent on differences in sales volume between series. The log scale keeps rare bulk
    orders from dominating and targets typical daily demand, which lowers the absolute error.
    Preprocessing and the inverse transform are pipeline stages, so they are saved with the model.
    """
    feature_exprs = {f"_{name}": as_double_sql(name) for name in PAST_PREDICTORS}
    feature_exprs |= {"_weekday": "weekday(sale_date)", "_month": "month(sale_date)"}
    features_sql = ", ".join(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    prediction_sql = (
        f"greatest(expm1({_RECENT_LEVEL_SQL} + _expected_lift), 0D) AS prediction"
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="_features"),
        GBTRegressor(
            featuresCol="_features",
            labelCol="_lift",
            predictionCol="_expected_lift",
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=step_size,
            minInstancesPerNode=50,
            seed=SEED,
        ),
        SQLTransformer(statement=f"SELECT *, {prediction_sql} FROM __THIS__"),
    ]
    log_lift = F.expr(f"log1p(greatest({TARGET}, 0)) - {_RECENT_LEVEL_SQL}")
    # MLlib samples split candidates per partition, so keep the session's small-file partitioning.
    spark = train_df.sparkSession
    partition_conf = {_OPEN_COST_CONF_KEY: spark.conf.get(_OPEN_COST_CONF_KEY)}
    with bounded_tasks(spark), overridden(spark, partition_conf):
        return Pipeline(stages=stages).fit(train_df.withColumn("_lift", log_lift))
