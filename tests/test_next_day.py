"""Tests for next-day expected demand, accounting for zero-sales days and dormant series."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.models.trading import estimate_trade_probabilities
from shelfcast.plans.train import forecast_next_day
from shelfcast.queries.inputs import layers
from shelfcast.schemas import GRAIN
from shelfcast.sources.scratch import materialize
from tests.support.rows import create_fact_df, fact_row


def test_holdout_forecasts_track_actual_volume_and_beat_trailing_mean(spark, warehouse):
    fact_df = materialize(layers(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").fact)
    max_date = fact_df.agg(F.max("sale_date")).first()[0]
    scored_df = None
    for days_back in (25, 61, 97, 137):
        warehouse.daily_sales.replace(
            fact_df.filter(F.col("sale_date") < max_date - timedelta(days_back))
        )
        day_df = forecast_next_day(warehouse).join(fact_df, list(GRAIN), "left")
        scored_df = day_df if scored_df is None else scored_df.unionByName(day_df)

    actual = F.greatest("total_quantity", F.lit(0))
    metrics = scored_df.agg(
        (F.sum("prediction") / F.sum(actual)).alias("size"),
        F.avg((F.col("prediction") - actual) ** 2).alias("error"),
        F.avg((F.col("quantity_prev_28d") / 28 - actual) ** 2).alias("trailing_error"),
        F.avg(F.when(F.col("days_since_last") > 365, F.col("prediction"))).alias(
            "dead"
        ),
    ).first()
    assert 0.7 < metrics.size < 1.4, metrics
    assert metrics.error < metrics.trailing_error and metrics.dead < 0.02, metrics


def test_trade_probability_matches_observed_rate_on_similar_days(spark):
    daily = [fact_row(n, 1, code="DAILY") for n in range(140)]
    dormant = [fact_row(n, 1, code="DEAD") for n in range(7)]
    every_third = [fact_row(n, 1, code=f"THIRD {n % 3}") for n in range(140)]
    rows = estimate_trade_probabilities(
        create_fact_df(spark, daily + dormant + every_third)
    ).collect()
    probabilities = {row.stock_code: row.trade_chance for row in rows}
    # The second and third days after a trade share a recency bucket; one of the two has a trade.
    expected = {"DAILY": 1, "DEAD": 0, "THIRD 1": 0, "THIRD 0": 0.5, "THIRD 2": 0.5}
    assert probabilities == pytest.approx(expected, abs=0.12)
