"""Holdout evaluation: naive baselines, backtests, per-country models and ridge penalty search.

Folds, countries and penalties are fitted and scored together, so adding more needs no extra scans.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models import metrics
from shelfcast.models.design import (
    BASELINE_PREDICTORS,
    PAST_PREDICTORS,
    TARGET,
    as_double_sql,
)
from shelfcast.models.linear import (
    LinearModel,
    Moments,
    aggregate_moments,
    compute_moments,
)
from shelfcast.models.split import TRAIN, Split, collect_sale_dates, split_by_time
from shelfcast.session import run_concurrently, create_small_df
from shelfcast.sources.scratch import materialize

BACKTEST_MODELS = {"baseline": BASELINE_PREDICTORS, "leak_free": PAST_PREDICTORS}
PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)


def naive_errors(split: Split) -> DataFrame:
    """Evaluate three naive forecasts on leak-free rows, per country and overall (null country)."""
    methods = {
        "last_quantity": F.expr(as_double_sql("last_quantity")),
        "mean_prev_7": F.expr(as_double_sql("mean_prev_7")),
        "train_mean": split.train.select(F.avg(TARGET)).scalar(),
    }
    prediction = F.col("prediction")
    return (
        split.test.withColumns(methods)
        .unpivot(["country", TARGET], list(methods), "method", "prediction")
        .groupingSets([["method", "country"], ["method"]], "method", "country")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(metrics.error(prediction)).alias("bias"),
            metrics.mae(prediction).alias("mae"),
            metrics.rmse(prediction).alias("rmse"),
            metrics.r_squared(prediction).alias("r2"),
        )
    )


def backtest(
    rows: DataFrame,
    models: Mapping[str, Sequence[str]] = BACKTEST_MODELS,
    folds: int = 5,
) -> DataFrame:
    """Run an expanding-window backtest, refitting each model on all dates before each fold.

    The test folds evenly divide the second half of the dates. ``models`` maps names to predictors.
    """
    dates = collect_sale_dates(rows)
    boundaries = [
        (folds + fold) * len(dates) // (2 * folds) for fold in range(folds + 1)
    ]
    starts = {
        fold: dates[start]
        for fold, (start, end) in enumerate(pairwise(boundaries), start=1)
        if 0 < start < end
    }
    jobs = (partial(_backtest_model, rows, starts, *model) for model in models.items())
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, *jobs))


def _backtest_model(
    rows: DataFrame, starts: dict[int, date], name: str, predictors: Sequence[str]
) -> DataFrame:
    """Score each fold with a fit on the summed moments of earlier folds. Fold 0 is train-only."""
    fold_cases = (
        F.when(F.col("sale_date") >= starts[fold], fold) for fold in reversed(starts)
    )
    with_fold = rows.withColumn("fold", F.coalesce(*fold_cases, F.lit(0)))
    fold_moments = sorted(
        aggregate_moments(with_fold, [*predictors, TARGET], ["fold"]).collect()
    )

    prediction = F.lit(None).cast("double")
    n_train = F.lit(None).cast("bigint")
    for fold, train_moments in zip(
        starts, accumulate(map(Moments.from_row, fold_moments))
    ):
        model = LinearModel.from_moments(train_moments, predictors)
        in_fold = F.col("fold") == fold
        prediction = F.when(in_fold, model.prediction()).otherwise(prediction)
        n_train = F.when(in_fold, model.n_train).otherwise(n_train)
    return (
        with_fold.filter("fold > 0")
        .withColumn("prediction", prediction)
        .groupBy(F.lit(name).alias("model"), "fold")
        .agg(
            F.min("sale_date").alias("test_start"),
            F.max("sale_date").alias("test_end"),
            n_train.alias("n_train"),
            F.count("*").alias("n_test"),
            *metrics.regression_metrics(F.col("prediction")),
        )
    )


def evaluate_country_models(
    split: Split,
    predictors: Sequence[str] = BASELINE_PREDICTORS,
    min_train: int = 100,
    min_test: int = 2,
) -> DataFrame:
    """Evaluate one model per country, with the pooled model's ``global_mae`` for comparison.

    Countries with too few training or test rows are included with null metrics.
    """
    moments = aggregate_moments(split.train, [*predictors, TARGET], ["country"])
    coefficients = moments.filter(F.col("rows") >= min_train).mapInArrow(
        _solve_countries, "country string, intercept double, weights array<double>"
    )
    global_model, country_models = run_concurrently(
        split.rows.sparkSession,
        lambda: LinearModel.fit(split.train, predictors),
        lambda: materialize(coefficients),
    )
    terms = (
        f"weights[{index}] * {as_double_sql(name)}"
        for index, name in enumerate(predictors)
    )
    country_metrics = (
        split.test.join(country_models, "country")
        .withColumn("prediction", F.expr(" + ".join(["intercept", *terms])))
        .groupBy("country")
        .agg(
            F.count("*").alias("scored"),
            *metrics.regression_metrics(F.col("prediction")),
            metrics.mae(global_model.prediction()).alias("global_mae"),
        )
        .filter(F.col("scored") >= min_test)
        .drop("scored")
    )
    is_train = F.col("split") == TRAIN
    row_counts = split.rows.groupBy("country").agg(
        F.count_if(is_train).alias("n_train"), F.count_if(~is_train).alias("n_test")
    )
    return row_counts.join(country_metrics, "country", "left")


def _solve_countries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        intercepts, weights = zip(
            *(Moments.from_row(row).solve() for row in batch.to_pylist())
        )
        yield pa.record_batch(
            {"country": batch["country"], "intercept": intercepts, "weights": weights}
        )


def search_ridge_penalties(
    train: DataFrame,
    predictors: Sequence[str] = PAST_PREDICTORS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Compare ridge penalties on the latest training dates, leaving the test set untouched.

    The best penalty has the lowest validation RMSE; ties go to the smaller penalty.
    """
    inner_split = split_by_time(train)
    moments = compute_moments(inner_split.train, [*predictors, TARGET])
    models = [
        LinearModel.from_moments(moments, predictors, penalty) for penalty in penalties
    ]
    aggs = [F.count("*"), *(metrics.rmse(model.prediction()) for model in models)]
    (n_fit, *fit_rmse), (n_validation, *validation_rmse) = run_concurrently(
        train.sparkSession,
        inner_split.train.agg(*aggs).first,
        inner_split.test.agg(*aggs).first,
    )
    best_idx = min(range(len(models)), key=lambda i: (validation_rmse[i], penalties[i]))
    return create_small_df(
        train.sparkSession,
        (
            (
                i + 1,
                penalty,
                n_fit,
                n_validation,
                fit_rmse[i],
                validation_rmse[i],
                i == best_idx,
            )
            for i, penalty in enumerate(penalties)
        ),
        "penalty_no int, penalty double, n_fit bigint, n_validation bigint, fit_rmse double, "
        "validation_rmse double, is_best boolean",
    )
