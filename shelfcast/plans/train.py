"""Model training jobs. Each run saves its model and results to a new warehouse folder."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analytics.series import append_next_day_rows
from shelfcast.models.baseline import Baseline, fit_and_evaluate
from shelfcast.models.boosting import fit_boosted_trees
from shelfcast.models.design import BASELINE_PREDICTORS, PAST_PREDICTORS, TARGET
from shelfcast.models.linear import LinearModel
from shelfcast.models.metrics import regression_metrics
from shelfcast.models.split import Split, split_by_time
from shelfcast.models.trading import estimate_trade_probabilities
from shelfcast.operators.features import (
    LEAK_FREE_FEATURES,
    leak_free_features,
    build_product_features,
)
from shelfcast.plans.build import require_non_empty
from shelfcast.schemas import (
    DOUBLE,
    FEATURES,
    GRAIN,
    INT,
    SERIES_KEY,
    TableSpec,
    required,
)
from shelfcast.sources.filesystem import Location
from shelfcast.sources.scratch import materialize_bounded
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EVALUATION_FILE = "model_evaluation.json"
REPORT_FILE = "model_report.md"

_PREDICTION_FIELDS = (
    *(field for field in FEATURES.fields if field.name in GRAIN),
    required("actual", INT),
    required("prediction", DOUBLE),
)
LINEAR_PREDICTIONS = TableSpec(
    "forecasts.leak_free_linear", _PREDICTION_FIELDS, key=GRAIN
)
BOOSTED_PREDICTIONS = TableSpec(
    "forecasts.boosted_trees", _PREDICTION_FIELDS, key=GRAIN
)
NEXT_DAY_PREDICTIONS = TableSpec(
    "forecasts.next_day",
    (
        *(field for field in LEAK_FREE_FEATURES.fields if field.name != TARGET),
        required("trade_chance", DOUBLE),
        required("quantity_if_traded", DOUBLE),
        required("prediction", DOUBLE),
    ),
    key=GRAIN,
)


def train_baseline(
    warehouse: Warehouse,
    output: str | None = None,
    predictors: Sequence[str] = BASELINE_PREDICTORS,
) -> Baseline:
    """Train and evaluate the baseline on the stored features.

    Writes ``model.json``, ``model_evaluation.json`` and ``model_report.md`` to a new run folder,
    then overwrites the copies in ``output`` (default: ``models/baseline/latest``). Nothing is
    written if the feature table is empty.
    """
    spark = warehouse.spark
    features = warehouse.features
    baseline = fit_and_evaluate(
        require_non_empty(features.read(), features.name), predictors
    )
    result = baseline.evaluation
    output = output or warehouse.latest_model_folder("baseline")
    for folder in (warehouse.new_model_folder("baseline"), output):
        baseline.model.save(spark, folder)
        Location(spark, f"{folder}/{EVALUATION_FILE}").write_text(result.to_json())
        Location(spark, f"{folder}/{REPORT_FILE}").write_text(
            baseline.report_markdown()
        )

    for warning in result.warning or ():
        log.warning("%s", warning)
    log.info(
        "baseline: MAE %s, RMSE %s, R2 %s, in %s",
        result.mae,
        result.rmse,
        result.r2,
        output,
    )
    return baseline


def publish_leak_free_features(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Rebuild the leak-free feature table from ``features`` and return its contents."""
    table = warehouse.table(LEAK_FREE_FEATURES)
    row_count = table.replace(leak_free_features(features))
    log.info("%s: %d rows", table.name, row_count)
    return table.read()


def train_leak_free(warehouse: Warehouse, output: str | None = None) -> DataFrame:
    """Train the linear model on the stored leak-free features and publish its test predictions.

    The model is reloaded before scoring, so the predictions match the saved artifact.
    """
    split = _split_stored_features(warehouse)
    folder = output or warehouse.new_model_folder("leak_free_linear")
    LinearModel.fit(split.train, PAST_PREDICTORS).save(warehouse.spark, folder)
    model = LinearModel.load(warehouse.spark, folder)
    scored = split.test.withColumn("prediction", model.prediction())
    return _publish_predictions(warehouse, LINEAR_PREDICTIONS, scored, folder)


def train_boosted_trees(warehouse: Warehouse, output: str | None = None) -> DataFrame:
    """Train boosted trees on the stored leak-free features and publish their test predictions."""
    split = _split_stored_features(warehouse)
    folder = output or warehouse.new_model_folder("boosted_trees")
    model = fit_boosted_trees(require_non_empty(split.train, "the training set"))
    model.save(f"{folder}/model")
    return _publish_predictions(
        warehouse, BOOSTED_PREDICTIONS, model.transform(split.test), folder
    )


def forecast_next_day(warehouse: Warehouse, output: str | None = None) -> DataFrame:
    """Publish a demand forecast per series for the day after the fact table's latest date.

    The ``prediction`` is ``trade_chance`` times ``quantity_if_traded``, which comes from the
    leak-free linear model refit on the full fact table. The forecast date goes through the same
    feature code as the history, which prevents training-serving skew.
    """
    fact = require_non_empty(warehouse.daily_sales.read(), warehouse.daily_sales.name)
    features = materialize_bounded(
        leak_free_features(build_product_features(append_next_day_rows(fact)))
    )
    is_forecast_row = F.col(TARGET).isNull()
    model = LinearModel.fit(features.filter(~is_forecast_row), PAST_PREDICTORS)
    folder = output or warehouse.new_model_folder("next_day")
    model.save(warehouse.spark, folder)

    table = warehouse.table(NEXT_DAY_PREDICTIONS)
    series_count = table.replace(
        features.filter(is_forecast_row)
        .join(estimate_trade_probabilities(fact), list(SERIES_KEY))
        .withColumn("quantity_if_traded", F.greatest(model.prediction(), F.lit(0.0)))
        .withColumn("prediction", F.col("trade_chance") * F.col("quantity_if_traded"))
    )
    log.info("%s: %d series, model in %s", table.name, series_count, folder)
    return table.read()


def _split_stored_features(warehouse: Warehouse) -> Split:
    table = warehouse.table(LEAK_FREE_FEATURES)
    return split_by_time(require_non_empty(table.read(), table.name))


def _publish_predictions(
    warehouse: Warehouse, spec: TableSpec, scored: DataFrame, folder: str
) -> DataFrame:
    table = warehouse.table(spec)
    table.replace(scored.withColumnRenamed(TARGET, "actual"))
    predictions = table.read()
    metrics = (
        predictions.withColumnRenamed("actual", TARGET)
        .agg(*regression_metrics(F.col("prediction")))
        .first()
    )
    Location(warehouse.spark, f"{folder}/metrics.json").write_text(
        json.dumps(metrics.asDict())
    )
    log.info(
        "%s: MAE %.4f, RMSE %.4f, R2 %.4f, model in %s", spec.name, *metrics, folder
    )
    return predictions
