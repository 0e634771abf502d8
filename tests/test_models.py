"""Tests for splits, model fitting and forecasts on small synthetic data, focusing on edge cases."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from shelfcast.errors import EmptyInputError
from shelfcast.models import split as splitting
from shelfcast.models.clusters import cluster_profiles
from shelfcast.models.design import TARGET
from shelfcast.models.diagnostics import compute_correlations, compute_drift
from shelfcast.models.linear import LinearModel
from shelfcast.models.metrics import regression_metrics
from shelfcast.models.quantile import fit_quantile
from shelfcast.models.seasonal import (
    backtest_seasonal_forecasts,
    forecast_seasonal_demand,
)
from shelfcast.models.validation import backtest
from shelfcast.plans import train
from shelfcast.queries.inputs import Layers
from shelfcast.schemas import GRAIN
from shelfcast.session import create_small_df
from tests.support.compare import assert_same_rows
from tests.support.fits import (
    min_pinball_loss,
    least_squares,
    build_design_matrix,
    mean_pinball_loss,
)
from tests.support.rows import day, create_fact_df, fact_row, line, create_raw_df


def to_spark_df(spark, pdf: pd.DataFrame):
    return create_small_df(
        spark, pdf.values.tolist(), ", ".join(f"{c} double" for c in pdf.columns)
    )


@pytest.mark.parametrize(
    ("dates", "first_test"), [(2, 1), (3, 2), (5, 4), (8, 6), (15, 12)]
)
def test_cutoff_is_based_on_date_count(dates, first_test):
    assert splitting.cutoff_date([day(n * n) for n in range(dates)]) == day(
        first_test**2
    )


@pytest.mark.parametrize("count", [0, 1, 2, 89])
def test_single_date_falls_back_to_exact_random_split(spark, count):
    fact_df = create_fact_df(spark, [fact_row(0, 1, code=str(n)) for n in range(count)])
    split = splitting.split_by_time(fact_df)
    assert (split.cutoff, split.train.count()) == (None, 4 * count // 5)
    assert split.test.count() == count - 4 * count // 5


def test_random_split_depends_only_on_keys_and_seed(spark, monkeypatch):
    fact_df = create_fact_df(
        spark, [fact_row(n % 50, 1, code=str(n // 50)) for n in range(1000)]
    )
    baseline = set(splitting.split_at_random(fact_df).train.collect())
    assert set(splitting.split_at_random(fact_df, seed=1).train.collect()) != baseline

    monkeypatch.setattr(splitting, "_BITS_PER_PASS", 2)
    monkeypatch.setattr(splitting, "_MAX_SORTED_ROWS", 3)
    assert (
        set(splitting.split_at_random(fact_df.repartition(7)).train.collect())
        == baseline
    )


def test_least_squares_matches_mllib(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": rng.normal(50, 3, 300), "b": rng.exponential(900, 300)})
    pdf[TARGET] = 2 * pdf.a - 0.01 * pdf.b + rng.normal(size=300)
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    mllib_model = LinearRegression(labelCol=TARGET).fit(
        assembler.transform(to_spark_df(spark, pdf))
    )

    model = LinearModel.fit(to_spark_df(spark, pdf), ["a", "b"])
    assert model.intercept == pytest.approx(mllib_model.intercept)
    assert model.coefficients == pytest.approx(list(mllib_model.coefficients))


def test_collinear_and_constant_predictors_get_minimum_norm_coefficients(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.integers(0, 9, 200), "b": rng.integers(0, 900, 200)})
    pdf = pdf.assign(
        twice=2 * pdf.a, both=pdf.a + pdf.b, flat=0.1, far=1e6 + rng.random(200)
    )
    predictors = list(pdf.columns)
    pdf[TARGET] = 3 * pdf.a + pdf.far + rng.normal(size=200)

    model = LinearModel.fit(to_spark_df(spark, pdf), predictors)
    assert model.coefficients == pytest.approx(
        least_squares(pdf, predictors)[1:], abs=1e-7
    )
    assert model.coefficients[predictors.index("flat")] == 0


def test_fit_raises_on_empty_training_data(spark):
    with pytest.raises(EmptyInputError):
        LinearModel.fit(create_fact_df(spark, []), ["total_revenue"])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 3), (3, 2), (4, 6)], (1.0, math.sqrt(1.5), -0.2)),
        ([(3, 3), (3, 3)], (0.0, 0.0, 1.0)),
        ([(3, 2), (3, 4)], (1.0, 1.0, 0.0)),
        ([(3, 3)], (0.0, 0.0, math.nan)),
    ],
)
def test_metrics(spark, pairs, expected):
    scored_df = create_small_df(spark, pairs, f"{TARGET} int, prediction double")
    assert_same_rows(
        scored_df.agg(*regression_metrics(F.col("prediction"))), [expected]
    )


def test_single_day_training_warns_and_saves_all_artifacts(spark, warehouse, tmp_path):
    lines = [
        line(stock_code=str(n), quantity=n % 9 + 1, price=f"{n}.25") for n in range(89)
    ]
    warehouse.features.replace(Layers(create_raw_df(spark, lines)).features)
    baseline = train.train_baseline(warehouse, str(tmp_path / "out"))

    evaluation = json.loads((tmp_path / "out/model_evaluation.json").read_text())
    assert len(evaluation) == 12
    assert [evaluation[key] for key in ("mae", "rmse", "r2", "n_train", "n_test")] == [
        0,
        0,
        1,
        71,
        18,
    ]
    assert (evaluation["split_method"], evaluation["date_range_end"]) == (
        "random",
        "2024-03-01",
    )
    assert len(evaluation["warning"]) == 2
    assert LinearModel.load(spark, str(tmp_path / "out")) == baseline.model

    report = (tmp_path / "out/model_report.md").read_text()
    sections = [text[3:] for text in report.splitlines() if text.startswith("## ")]
    assert sections == [
        "Model",
        "Features",
        "Data",
        "Train/test split",
        "Metrics",
        "Limitations",
    ]
    assert "- Train rows: 71" in report
    assert report.index("Single-day data") < report.index("Limited temporal data")


def test_saved_tree_model_reproduces_published_predictions(spark, warehouse, tmp_path):
    lines = [line(invoice_date=str(day(n)), quantity=n % 7 * 5 - 1) for n in range(200)]
    features_df = train.publish_leak_free_features(
        warehouse, Layers(create_raw_df(spark, lines)).features
    )
    published_df = train.train_boosted_trees(warehouse, str(tmp_path / "out"))

    model = PipelineModel.load(str(tmp_path / "out/model"))
    rescored_df = model.transform(
        features_df.where(F.col("sale_date") >= day(160)).drop(TARGET)
    )
    assert_same_rows(
        rescored_df.select(*GRAIN, "prediction"), published_df.drop("actual")
    )
    assert set(json.loads((tmp_path / "out/metrics.json").read_text())) == {
        "mae",
        "rmse",
        "r2",
    }


@pytest.mark.parametrize(
    ("dates", "folds"), [(1, []), (2, [(5, 1, 1)]), (3, [(2, 1, 1), (5, 2, 1)])]
)
def test_backtest_skips_empty_folds(spark, dates, folds):
    fact_df = create_fact_df(spark, [fact_row(n, n) for n in range(dates)])
    result = backtest(fact_df, {"only": ["total_revenue"]})
    assert sorted(result.select("fold", "n_train", "n_test").collect()) == folds


def test_undefined_diagnostics_are_null(spark):
    fact_df = create_fact_df(spark, [fact_row(0, 1), fact_row(1, 5)])
    assert compute_correlations(fact_df, [TARGET, "transaction_count"]).first()[2:] == (
        2,
        None,
        None,
    )
    single_row_split = splitting.split_by_time(create_fact_df(spark, [fact_row(0, 4)]))
    assert compute_drift(single_row_split, [TARGET]).collect() == [
        (TARGET, None, 4.0, None)
    ]


@pytest.mark.parametrize("shape", ["outliers", "mostly_equal", "exact", "flat"])
def test_quantile_fit_is_near_optimal_on_edge_case_targets(spark, shape):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.exponential(5, 500), "flat": 1.0})
    pdf["twin"] = 3 * pdf.a
    pdf[TARGET] = {
        "outliers": rng.poisson(pdf.a) + np.append([1e6, -1e5], np.zeros(498)),
        "mostly_equal": np.where(rng.random(500) < 0.97, 1, 40),
        "exact": 2 * pdf.a + 1,
        "flat": 6,
    }[shape]
    predictors = ["a", "flat", "twin"]

    model = fit_quantile(to_spark_df(spark, pdf), predictors)
    fitted = build_design_matrix(pdf, predictors) @ [
        model.intercept,
        *model.coefficients,
    ]
    assert (
        mean_pinball_loss(pdf[TARGET] - fitted)
        <= 1.01 * min_pinball_loss(pdf, predictors) + 1e-9
    )


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, shapes):
    rows = [
        (f"{n}-{copy}", np.eye(12)[n].tolist())
        for n in range(shapes)
        for copy in range(4)
    ]
    result = cluster_profiles(
        create_small_df(spark, rows, "stock_code string, profile array<double>")
    )
    assignments = {
        (row.stock_code[0], row.cluster_id, row.distance) for row in result.collect()
    }
    assert sorted(row[1:] for row in assignments) == [
        (cluster, 0.0) for cluster in range(shapes)
    ]


def test_seasonal_forecasts_capture_seasonality_with_calibrated_intervals(spark):
    rng = np.random.default_rng(3)
    train_weeks = 130
    weeks = np.arange(138)
    rates = {
        **{
            f"wave {n}": 30 + 25 * np.sin(2 * np.pi * weeks / 52.18 + n)
            for n in range(40)
        },
        **{f"steady {n}": np.full(138, 8.0) for n in range(40)},
    }
    demand = {code: rng.poisson(rate) for code, rate in rates.items()}
    rows = [
        fact_row(7 * week, int(units[week]), code=code)
        for code, units in demand.items()
        for week in range(train_weeks)
    ]
    result = forecast_seasonal_demand(create_fact_df(spark, rows)).toArrow().to_pandas()
    targets = list(zip(result.stock_code, train_weeks - 1 + result.horizon))
    actual = np.array([demand[code][week] for code, week in targets])
    seasonal_naive = np.array([demand[code][week - 52] for code, week in targets])
    is_seasonal = result.stock_code.str.startswith("wave")

    assert (result.harmonics[is_seasonal] >= 1).all()
    assert (result.harmonics[~is_seasonal] == 0).mean() > 0.6
    assert (
        abs(result.forecast - actual).mean()
        < 0.85 * abs(seasonal_naive - actual).mean()
    )
    assert 0.91 <= ((result.lower <= actual) & (actual <= result.upper)).mean() <= 0.99


def test_dormant_series_is_forecast_near_zero(spark):
    rows = [fact_row(7 * week, 40 + week % 3) for week in range(20)]
    rows.append(fact_row(7 * 45, 1, code="B"))
    forecasts_df = forecast_seasonal_demand(create_fact_df(spark, rows)).where(
        "stock_code = 'A1'"
    )
    assert forecasts_df.agg(F.max("forecast")).first()[0] < 0.01


def test_seasonal_backtest_does_not_leak_holdout_weeks(spark):
    rows = [fact_row(7 * week, 4) for week in range(12)]
    rows += [fact_row(7 * 12, 100), fact_row(7 * 13, 9, code="too new")]
    assert_same_rows(
        backtest_seasonal_forecasts(create_fact_df(spark, rows), horizon_weeks=2),
        [
            (1, day(7 * 12), 1, -96.0, 96.0, 96.0, 96.0, 96.0, 0.0),
            (2, day(7 * 13), 1, 4.0, 4.0, 4.0, 4.0, 4.0, 0.0),
        ],
    )
