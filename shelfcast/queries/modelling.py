"""Jobs for train/test splits, model training, evaluation and forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.analytics.series import weekly_demand
from shelfcast.models import (
    clusters,
    diagnostics,
    forecasts,
    reconciliation,
    validation,
)
from shelfcast.models.design import (
    BASELINE_PREDICTORS,
    PAST_PREDICTORS,
    TARGET,
    cast_to_doubles,
)
from shelfcast.models.linear import LinearModel
from shelfcast.models.quantile import fit_quantile, pinball_loss
from shelfcast.models.seasonal import (
    backtest_seasonal_forecasts,
    forecast_seasonal_demand,
)
from shelfcast.models.split import (
    Split,
    collect_sale_dates,
    split_at_random,
    split_by_time,
)
from shelfcast.operators import features
from shelfcast.plans import train
from shelfcast.queries.inputs import layers
from shelfcast.schemas import GRAIN
from shelfcast.session import run_concurrently, create_small_df
from shelfcast.sources.scratch import materialize, materialize_bounded
from shelfcast.sources.warehouse import Warehouse


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the baseline design matrix into training and test sets at a cutoff date."""
    source = layers(spark, data_dir)
    split = split_by_time(source.features, dates=collect_sale_dates(source.totals))
    return cast_to_doubles(split.rows, [TARGET, *BASELINE_PREDICTORS]).select(
        *GRAIN,
        "split",
        F.lit(split.cutoff).cast("date").alias("cutoff_date"),
        F.col(TARGET).alias("label"),
        *BASELINE_PREDICTORS,
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the feature rows with exact set sizes."""
    return split_at_random(
        materialize(layers(spark, data_dir).totals.select(*GRAIN))
    ).rows


def history_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature rows overall and per country, and flag insufficient history."""
    return diagnostics.history_profile(layers(spark, data_dir).totals, per_country=True)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate target and predictors on the training set to detect leakage and collinearity."""
    split = _baseline_split(spark, data_dir)
    return diagnostics.compute_correlations(split.train, [TARGET, *BASELINE_PREDICTORS])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the target and each predictor between the training and test periods."""
    return diagnostics.compute_drift(
        _baseline_split(spark, data_dir), [TARGET, *BASELINE_PREDICTORS]
    )


def fit_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline linear model and return its coefficients."""
    model = LinearModel.fit(_baseline_split(spark, data_dir).train, BASELINE_PREDICTORS)
    terms = zip(
        ["intercept", *model.predictors], [model.intercept, *model.coefficients]
    )
    rows = ((term_no, *term, model.n_train) for term_no, term in enumerate(terms))
    return create_small_df(
        spark, rows, "term_no int, term string, coefficient double, n_train bigint"
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with the baseline model."""
    split = _baseline_split(spark, data_dir)
    prediction = LinearModel.fit(split.train, BASELINE_PREDICTORS).prediction()
    return split.test.select(
        *GRAIN,
        F.col(TARGET).alias("actual"),
        prediction.alias("prediction"),
        (F.col(TARGET) - prediction).alias("residual"),
    )


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline on the stored features and save its holdout evaluation."""
    return train.train_baseline(
        _prepare_baseline_warehouse(spark, data_dir)
    ).evaluation.to_frame(spark)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-section report on the baseline model and its data, split and limitations."""
    return train.train_baseline(
        _prepare_baseline_warehouse(spark, data_dir)
    ).report_frame(spark)


def country_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model per country and compare each with the global model."""
    return validation.evaluate_country_models(_baseline_split(spark, data_dir))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a feature table whose predictors use only data available before each row's date."""
    return (
        _prepare_leak_free_warehouse(spark, data_dir)
        .table(features.LEAK_FREE_FEATURES)
        .read()
    )


def leak_free_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model on leak-free predictors, save it, and score the holdout set."""
    return train.train_leak_free(_prepare_leak_free_warehouse(spark, data_dir))


def boosted_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on leak-free predictors, save the model, and score the holdout set."""
    return train.train_boosted_trees(_prepare_leak_free_warehouse(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a next-day demand forecast for each series, accounting for zero-sales days."""
    warehouse = Warehouse.temporary(spark)
    warehouse.daily_sales.replace(layers(spark, data_dir, screened=True).fact)
    return train.forecast_next_day(warehouse)


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three naive forecasts on the holdout set as benchmarks for the models."""
    return validation.naive_errors(_leak_free_split(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline and the leak-free model over five successive periods."""
    features_df = features.with_leak_free_predictors(layers(spark, data_dir).features)
    return validation.backtest(materialize(features_df.drop("stock_code", "country")))


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the leak-free model's ridge penalty on a validation period, excluding the test set."""
    return validation.search_ridge_penalties(_leak_free_split(spark, data_dir).train)


def quantile_demand_fit(
    spark: SparkSession, data_dir: str, quantile: float = 0.9
) -> DataFrame:
    """Fit a linear quantile regression of daily quantity to plan inventory for peak demand."""
    split = _leak_free_split(spark, data_dir)
    model = fit_quantile(split.train, PAST_PREDICTORS, quantile)
    loss = pinball_loss(model.prediction(), quantile)
    coverage = F.avg((F.col(TARGET) <= model.prediction()).cast("double"))
    (train_loss,), (n_test, *test_metrics) = run_concurrently(
        spark,
        split.train.agg(loss).first,
        split.test.agg(F.count("*"), loss, coverage).first,
    )
    return create_small_df(
        spark,
        [
            (
                model.n_train,
                n_test,
                model.intercept,
                model.coefficients,
                train_loss,
                *test_metrics,
            )
        ],
        "n_train bigint, n_test bigint, intercept double, coefficients array<double>, "
        "train_loss double, test_loss double, test_coverage double",
    )


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week by exponential smoothing, tuning the smoothing factor per product."""
    return forecasts.exponential_smoothing(
        weekly_demand(layers(spark, data_dir).totals)
    )


def coherent_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's demand, reconciled across series, product, country and total levels."""
    return reconciliation.reconcile(
        reconciliation.compute_base_forecasts(layers(spark, data_dir).totals)
    )


def intermittent_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily demand rate of each product and country by Croston's method."""
    return forecasts.forecast_croston(layers(spark, data_dir).totals)


def demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's weekly demand and extrapolate four weeks ahead."""
    return forecasts.linear_trends(weekly_demand(layers(spark, data_dir).totals))


def seasonal_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by their annual seasonal demand profile."""
    weekly = weekly_demand(layers(spark, data_dir).totals)
    return clusters.cluster_profiles(clusters.build_seasonal_profiles(weekly))


def seasonal_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a seasonal model per product and country, and forecast eight weeks with intervals."""
    return forecast_seasonal_demand(layers(spark, data_dir).totals)


def seasonal_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate seasonal forecasts and prediction intervals on a holdout of the last eight weeks."""
    return backtest_seasonal_forecasts(layers(spark, data_dir).totals)


def _baseline_split(spark: SparkSession, data_dir: str) -> Split:
    return split_by_time(
        materialize_bounded(layers(spark, data_dir, screened=True).features)
    )


def _leak_free_split(spark: SparkSession, data_dir: str) -> Split:
    return split_by_time(leak_free_features(spark, data_dir))


def _prepare_baseline_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.features.replace(layers(spark, data_dir).features)
    return warehouse


def _prepare_leak_free_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    train.publish_leak_free_features(
        warehouse, layers(spark, data_dir, screened=True).features
    )
    return warehouse
