"""Tests for modelling jobs and approximate queries against brute-force NumPy and pandas results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.design import BASELINE_PREDICTORS, PAST_PREDICTORS, TARGET
from shelfcast.queries import modelling, reporting
from shelfcast.queries.statements import statement
from shelfcast.schemas import GRAIN, SERIES_KEY
from tests.support.compare import assert_same_rows
from tests.support.fits import (
    compute_error_metrics,
    min_pinball_loss,
    least_squares,
    build_design_matrix,
    mean_pinball_loss,
    predict,
    fit_exponential_smoothing,
    split_train_test,
)


def get_grain_keys(df: pd.DataFrame) -> list[tuple]:
    return list(df[list(GRAIN)].itertuples(index=False, name=None))


def test_baseline_coefficients(spark, data):
    train, _ = split_train_test(data.frame("features"))
    terms = zip(
        ["intercept", *BASELINE_PREDICTORS], least_squares(train, BASELINE_PREDICTORS)
    )
    expected = [(term_no, *term, len(train)) for term_no, term in enumerate(terms)]
    assert_same_rows(modelling.fit_baseline(spark, data.path), expected)


def test_holdout_predictions(spark, data):
    train, test = split_train_test(data.frame("features"))
    scored = zip(
        get_grain_keys(test), test[TARGET], predict(train, test, BASELINE_PREDICTORS)
    )
    expected = [
        (*key, actual, predicted, actual - predicted)
        for key, actual, predicted in scored
    ]
    assert_same_rows(modelling.predict_holdout(spark, data.path), expected)


def test_leak_free_predictions(spark, data):
    train, test = split_train_test(data.frame("leak_free_features"))
    scored = zip(
        get_grain_keys(test), test[TARGET], predict(train, test, PAST_PREDICTORS)
    )
    expected = [(*key, actual, predicted) for key, actual, predicted in scored]
    assert_same_rows(modelling.leak_free_forecast(spark, data.path), expected)


def test_next_day_forecast(spark, data):
    history = data.frame("features").sort_values("sale_date")
    forecast_date = history.sale_date.max() + timedelta(1)
    rows = []
    for (code, country), series in history.groupby(["stock_code", "country"]):
        latest = series.iloc[-1]
        prices = [None, *series.avg_unit_price.dropna()]
        gap_days = (forecast_date - latest.sale_date).days
        quantity_28d = series[TARGET][
            series.sale_date >= forecast_date - timedelta(28)
        ].sum()
        lag_features = (
            latest[TARGET],
            gap_days,
            series[TARGET].tail(7).mean(),
            quantity_28d,
            prices[-1],
        )
        product_features = (
            latest.distinct_countries,
            latest.days_since_first_seen + gap_days,
        )
        rows.append((code, forecast_date, country, *lag_features, *product_features))
    expected = pd.DataFrame(rows, columns=[*GRAIN, *PAST_PREDICTORS])
    predictions = predict(data.frame("leak_free_features"), expected, PAST_PREDICTORS)
    expected["quantity_if_traded"] = predictions.clip(0)
    forecast = modelling.next_day_forecast(spark, data.path)
    assert_same_rows(
        forecast.drop("trade_chance", "prediction"), expected.itertuples(index=False)
    )


def test_reconciled_forecasts_are_coherent_and_optimal(spark, data):
    fact = data.frame("daily_sales")
    fact["week"] = [day.toordinal() - day.weekday() for day in fact.sale_date]
    sales_by_node = defaultdict(Counter)
    for code, country, week, units in fact[[*SERIES_KEY, "week", TARGET]].itertuples(
        index=False
    ):
        for node in product((code, None), (country, None)):
            sales_by_node[node][week] += units
    rows = {
        row[:2]: row
        for row in modelling.coherent_weekly_forecast(spark, data.path).collect()
    }
    assert rows.keys() == sales_by_node.keys()

    gradients = {}
    leaf_sums = Counter()
    forecast_week = fact.week.max() + 7
    for node, sales in sales_by_node.items():
        base, variance = fit_exponential_smoothing(
            [max(sales[week], 0) for week in range(min(sales), forecast_week, 7)]
        )
        assert rows[node].base_forecast == pytest.approx(base, abs=1e-9)
        assert (
            rows[node].week_start.toordinal() == forecast_week
            and rows[node].forecast >= 0
        )
        gradients[node] = (rows[node].forecast - base) / variance
    for leaf in (node for node in sales_by_node if None not in node):
        nodes = list(product((leaf[0], None), (leaf[1], None)))
        gradient = sum(map(gradients.get, nodes))
        assert gradient > -1e-9 and (rows[leaf].forecast == 0 or gradient < 1e-9)
        leaf_sums.update(dict.fromkeys(nodes, rows[leaf].forecast))
    assert {node: row.forecast for node, row in rows.items()} == pytest.approx(
        dict(leaf_sums)
    )


def test_evaluation_and_report(spark, data):
    features = data.frame("features")
    train, test = split_train_test(features)
    metrics = [
        round(m, 4)
        for m in compute_error_metrics(test, predict(train, test, BASELINE_PREDICTORS))
    ]
    min_date = features.sale_date.min()
    max_date = features.sale_date.max()
    date_count = features.sale_date.nunique()
    split_sizes = len(train), len(test)

    assert_same_rows(
        modelling.train_baseline(spark, data.path),
        [
            (
                *metrics,
                *split_sizes,
                8,
                list(BASELINE_PREDICTORS),
                "time-based",
                min_date,
                max_date,
                date_count,
                None,
            )
        ],
    )
    report = [
        ("Model", "Type", "linear regression", None),
        ("Model", "Target variable", TARGET, None),
        *(("Features", name, None, None) for name in BASELINE_PREDICTORS),
        ("Data", "Total rows", None, len(features)),
        ("Data", "Date range", f"{min_date} to {max_date}", None),
        ("Data", "Distinct dates", None, date_count),
        ("Data", "Distinct products", None, features.stock_code.nunique()),
        ("Data", "Distinct countries", None, features.country.nunique()),
        ("Train/test split", "Method", "time-based", None),
        ("Train/test split", "Train rows", None, len(train)),
        ("Train/test split", "Test rows", None, len(test)),
        *(
            ("Metrics", name, None, m)
            for name, m in zip(("MAE", "RMSE", "R-squared"), metrics)
        ),
        ("Limitations", "No tuning", None, None),
        ("Limitations", "Minimal feature set", None, None),
        ("Limitations", "Not for production", None, None),
    ]
    expected = [(line_no, *item) for line_no, item in enumerate(report, start=1)]
    assert sorted(modelling.model_report(spark, data.path).collect()) == expected


def test_backtest(spark, data):
    expected = []
    for model, table, predictors in (
        ("baseline", "features", BASELINE_PREDICTORS),
        ("leak_free", "leak_free_features", PAST_PREDICTORS),
    ):
        features = data.frame(table)
        dates = sorted(set(features.sale_date))
        for fold in range(1, 6):
            test_dates = dates[
                (fold + 4) * len(dates) // 10 : (fold + 5) * len(dates) // 10
            ]
            train = features[features.sale_date < test_dates[0]]
            test = features[features.sale_date.isin(test_dates)]
            metrics = compute_error_metrics(test, predict(train, test, predictors))
            expected.append(
                (
                    model,
                    fold,
                    test_dates[0],
                    test_dates[-1],
                    len(train),
                    len(test),
                    *metrics,
                )
            )
    assert_same_rows(modelling.rolling_origin_backtest(spark, data.path), expected)


def test_country_baselines(spark, data):
    features = data.frame("features")
    all_train, all_test = split_train_test(features)
    expected = []
    for country in set(features.country):
        train, test = (
            split[split.country == country] for split in (all_train, all_test)
        )
        metrics = [None] * 4
        if len(train) >= 100 and len(test) >= 2:
            global_mae = compute_error_metrics(
                test, predict(all_train, test, BASELINE_PREDICTORS)
            )[0]
            metrics = [
                *compute_error_metrics(test, predict(train, test, BASELINE_PREDICTORS)),
                global_mae,
            ]
        expected.append((country, len(train), len(test), *metrics))
    assert_same_rows(modelling.country_baselines(spark, data.path), expected)


def test_ridge_penalty_search(spark, data):
    train, validation = split_train_test(
        split_train_test(data.frame("leak_free_features"))[0]
    )
    x = build_design_matrix(train, PAST_PREDICTORS)[:, 1:]
    y = train[TARGET].to_numpy(float)
    x_scaled = (x - x.mean(0)) / x.std(0)
    results = []
    for candidate_no, penalty in enumerate([0.0, 0.01, 0.1, 1.0, 10.0], start=1):
        gram = x_scaled.T @ x_scaled / len(y) + penalty * np.eye(7)
        weights = np.linalg.solve(gram, x_scaled.T @ y / len(y)) / x.std(0)
        weights = np.append(y.mean() - x.mean(0) @ weights, weights)
        rmses = [
            compute_error_metrics(
                split, build_design_matrix(split, PAST_PREDICTORS) @ weights
            )[1]
            for split in (train, validation)
        ]
        results.append((candidate_no, penalty, len(train), len(validation), *rmses))
    best = min(results, key=lambda result: result[-1])
    expected = [(*result, result is best) for result in results]
    assert_same_rows(modelling.ridge_penalty_search(spark, data.path), expected)


def test_quantile_fit_loss_is_within_one_percent_of_optimum(spark, data):
    train, test = split_train_test(data.frame("leak_free_features"))
    result = modelling.quantile_demand_fit(spark, data.path).first()
    weights = np.array([result.intercept, *result.coefficients])
    train_residuals, test_residuals = (
        split[TARGET] - build_design_matrix(split, PAST_PREDICTORS) @ weights
        for split in (train, test)
    )

    assert (result.n_train, result.n_test) == (len(train), len(test))
    assert result.train_loss == pytest.approx(mean_pinball_loss(train_residuals))
    assert result.test_loss == pytest.approx(mean_pinball_loss(test_residuals))
    assert result.test_coverage == pytest.approx((test_residuals <= 0).mean())
    assert result.train_loss <= 1.01 * min_pinball_loss(train, PAST_PREDICTORS)


def test_boosted_trees_score_every_test_row_and_beat_rolling_mean(spark, given_data):
    _, test = split_train_test(given_data.frame("leak_free_features"))
    scored = (
        modelling.boosted_tree_forecast(spark, given_data.path).toArrow().to_pandas()
    )

    assert sorted(zip(get_grain_keys(scored), scored.actual)) == sorted(
        zip(get_grain_keys(test), test[TARGET])
    )
    assert np.isfinite(scored.prediction).all() and (scored.prediction >= 0).all()
    naive_mae = (test.mean_prev_7.fillna(0) - test[TARGET]).abs().mean()
    assert (scored.prediction - scored.actual).abs().mean() < naive_mae


def test_random_split_has_exact_size_and_is_balanced(spark, data):
    rows = modelling.random_split(spark, data.path).toArrow().to_pandas()
    is_train = rows.split == "train"

    assert sorted(get_grain_keys(rows)) == sorted(
        get_grain_keys(data.frame("features"))
    )
    assert is_train.sum() == 4 * len(rows) // 5
    for group_keys in (
        rows.stock_code,
        rows.country,
        rows.sale_date.astype(str).str[:7],
    ):
        group_stats = is_train.groupby(group_keys).agg(["mean", "size"])
        assert (
            group_stats[group_stats["size"] >= 1000]["mean"].between(0.73, 0.87).all()
        )


def test_seasonal_clusters_are_a_k_means_fixed_point(spark, data):
    weekly_demand = data.frame("weekly_demand")
    weekly_demand = weekly_demand.groupby("stock_code").filter(
        lambda w: len(w) >= 52 and sum(w.demand > 0) >= 26
    )
    monthly_means = weekly_demand.pivot_table(
        "demand", "stock_code", weekly_demand.week_start.map(lambda day: day.month)
    )
    expected = monthly_means.div(monthly_means.sum(axis=1), axis=0)

    result = modelling.seasonal_product_clusters(spark, data.path).toArrow().to_pandas()
    profiles = np.stack(result.profile)
    labels = result.cluster_id.to_numpy()
    assert sorted(result.stock_code) == list(expected.index)
    np.testing.assert_allclose(profiles, expected.loc[result.stock_code], atol=1e-12)
    assert set(labels) == set(range(5))
    centroids = np.stack([profiles[labels == cluster].mean(0) for cluster in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(labels)), labels], atol=1e-12
    )
    np.testing.assert_allclose(result.distance, distances.min(1), atol=1e-9)


def test_seasonal_forecasts_cover_every_series(spark, data):
    fact = data.frame("daily_sales")
    result = modelling.seasonal_series_forecast(spark, data.path).toArrow().to_pandas()
    series_keys = set(zip(fact.stock_code, fact.country))

    assert sorted(zip(result.stock_code, result.country, result.horizon)) == sorted(
        (*key, horizon) for key in series_keys for horizon in range(1, 9)
    )
    assert (result.week_start.min() - fact.sale_date.max()).days in range(1, 8)
    assert {day.weekday() for day in result.week_start} == {0}
    assert np.isfinite(result.upper).all()
    assert result.eval("0 <= lower <= forecast <= upper").all()


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    expected = data.database.sql(
        f"""SELECT date_trunc('month', invoice_date)::DATE AS sale_month, country, count(*),
            count(DISTINCT invoice), count(DISTINCT customer_id), count(DISTINCT stock_code)
        FROM ({statement("staged_lines")})
        WHERE is_stock_item GROUP BY CUBE (sale_month, country)"""
    ).fetchall()
    result = reporting.approx_monthly_profile(spark, data.path).collect()
    estimates = {row[:2]: row[2:] for row in result}

    assert len(result) == len(expected)
    for month, country, line_count, *distinct_counts in expected:
        assert estimates[month, country][0] == line_count
        assert list(estimates[month, country][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data):
    fact = data.frame("daily_sales")
    result = reporting.approx_demand_quantiles(spark, data.path).collect()

    assert sorted(map(repr, (row.country for row in result))) == sorted(
        map(repr, {None, *fact.country})
    )
    for row in result:
        values = (fact if row.country is None else fact[fact.country == row.country])[
            TARGET
        ]
        n = len(values)
        assert (row.row_count, row.min_quantity, row.max_quantity) == (
            n,
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values == estimate).any()
            assert (values <= estimate).sum() >= math.floor((quantile - 0.001) * n)
            assert (values < estimate).sum() <= math.ceil((quantile + 0.001) * n)


def test_frequent_products_include_all_heavy_hitters_and_exclude_rare_items(
    spark, data
):
    lines = data.frame("staged_lines").query("is_stock_item")
    counts = lines.groupby(["country", "stock_code"]).size()
    totals = lines.country.value_counts()
    result = reporting.approx_frequent_products(spark, data.path).collect()
    result_keys = {(row.country, row.stock_code) for row in result}

    assert len(result_keys) == len(result)
    assert result_keys >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for country, code, estimate, total in result:
        assert total == totals[country]
        assert counts[country, code] >= 0.005 * total
        assert abs(estimate - counts[country, code]) <= 0.005 * total
