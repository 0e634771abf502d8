"""Tests for look-ahead feature leakage and completeness estimates for late-arriving data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.models.design import PAST_PREDICTORS
from shelfcast.quality.hindsight import (
    measure_feature_leakage,
    estimate_weekly_completeness,
)
from shelfcast.queries import checking
from shelfcast.schemas import FEATURES, GRAIN
from tests.support.compare import assert_same_rows
from tests.support.fits import split_train_test
from tests.support.rows import day, create_fact_df, fact_row, line, create_raw_df


def test_detects_look_ahead_leakage(spark):
    window = Window.partitionBy("stock_code")

    def build_features(fact_df):
        return fact_df.select(
            *GRAIN,
            F.lag("total_quantity")
            .over(window.orderBy("sale_date"))
            .alias("yesterday"),
            F.lead("total_quantity")
            .over(window.orderBy("sale_date"))
            .alias("tomorrow"),
            F.max("total_quantity").over(window).alias("record"),
        )

    fact_df = create_fact_df(spark, [fact_row(n, n) for n in range(6)])
    leakage = measure_feature_leakage(fact_df, build_features, day(4)).select(
        "feature", "row_count", "changed_rows"
    )
    assert sorted(leakage.collect()) == [
        ("record", 4, 4),
        ("tomorrow", 4, 1),
        ("yesterday", 4, 0),
    ]


def test_only_full_history_country_count_leaks(spark, data):
    features = data.frame("features")
    train, _ = split_train_test(features)
    train_country_counts = train.groupby("stock_code").country.transform("nunique")
    n_changed = dict.fromkeys({*FEATURES.columns, *PAST_PREDICTORS} - set(GRAIN), 0)
    n_changed["distinct_countries"] = int(
        (train_country_counts != train.distinct_countries).sum()
    )
    risks = {
        name: risk for _, name, _, _, risk, *_ in sorted(data.rows("feature_catalogue"))
    }

    expected = []
    for name, count in n_changed.items():
        risk = risks.get(name)
        expected.append(
            (name, len(train), count, risk, count > 0 and risk in (None, "none"))
        )
    assert_same_rows(checking.feature_leakage_audit(spark, data.path), expected)


def test_completeness_estimate_is_exact_for_constant_volume_and_delays(spark):
    delays, n_weeks = [0] * 5 + [1] * 3 + [3] * 2, 8
    lines = [
        line(
            quantity=n,
            invoice_date=str(day(7 * week)),
            loaded_at=str(day(7 * (week + delay))),
        )
        for week in range(n_weeks)
        for n, delay in enumerate(delays)
        if week + delay < n_weeks
    ]
    duplicate = lines[0] | {"loaded_at": lines[-1]["loaded_at"]}
    result = sorted(
        estimate_weekly_completeness(
            create_raw_df(spark, [*lines, duplicate])
        ).collect()
    )

    assert [row.completeness for row in result] == pytest.approx(
        [1] * 5 + [0.8, 0.8, 0.5]
    )
    assert [row.expected_lines for row in result] == pytest.approx([10] * n_weeks)
