"""Tests for the structure of physical plans, which determines their cost at scale."""

import re

import pytest

from shelfcast.analytics import demand, series
from shelfcast.models import forecasts
from shelfcast.operators.features import leak_free_features, build_product_features
from shelfcast.operators.marts import filter_affected_lines
from shelfcast.operators.ranking import partition_by_range
from shelfcast.operators.staging import stage_lines
from shelfcast.quality.checks import run_checks
from shelfcast.quality.contracts import CONTRACTS
from shelfcast.queries.inputs import layers
from shelfcast.schemas import DAILY_SALES, REQUIRED_COLUMNS
from shelfcast.session import overridden
from shelfcast.sources.scratch import materialize
from tests.support.settings import LARGE_DATA_SETTINGS


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        with overridden(
            spark, LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "9999"}
        ):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def source(spark, odd_data):
    return layers(spark, odd_data.path)


@pytest.fixture(scope="module")
def fact(source):
    return materialize(source.fact)


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    ("layer", "expected"),
    [("staged", 1), ("totals", 2), ("products", 2), ("fact", 3), ("features", 4)],
)
def test_layer_scans_raw_lines_once(plan_of, source, layer, expected):
    plan = plan_of(getattr(source, layer))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, expected)
    assert not re.search("Expand|Join|Python|Arrow", plan)


@pytest.mark.parametrize("layer", ["staged", "fact", "products"])
def test_partial_aggregation_precedes_every_shuffle(plan_of, source, layer):
    plan = plan_of(getattr(source, layer))
    assert len(re.findall(r"Exchange .*\n.*HashAggregate", plan)) == count_shuffles(
        plan
    )


def test_scan_pushes_down_null_filters_and_prunes_provenance_columns(plan_of, source):
    plan = plan_of(source.fact, "formatted")
    assert all(f"IsNotNull({name})" in plan for name in REQUIRED_COLUMNS)
    assert "source_file" not in plan


def test_all_features_share_one_fact_shuffle(plan_of, source, fact):
    features_df = build_product_features(fact, materialize(source.products))
    assert count_shuffles(plan_of(leak_free_features(features_df))) == 2


@pytest.mark.parametrize(
    ("resample", "report"),
    [
        (series.daily_demand, demand.reorder_points),
        (series.daily_demand, demand.weekday_indexes),
        (series.weekly_demand, demand.frequency_classes),
        (series.weekly_demand, forecasts.exponential_smoothing),
        (series.weekly_demand, forecasts.linear_trends),
    ],
)
def test_gap_filled_rows_are_not_shuffled(plan_of, fact, resample, report):
    plan = plan_of(report(resample(fact)))
    assert count_shuffles(plan) == 1
    assert plan.rindex("Generate") < plan.index("Exchange hashpartitioning")


def test_incremental_build_filters_unaffected_dates_before_shuffling(plan_of, source):
    changed_df = materialize(source.cleaned.filter("is_stock_item").limit(1))
    plan = plan_of(stage_lines(filter_affected_lines(source.raw, changed_df)))
    changed_date = changed_df.first().invoice_date.date()
    assert re.search(
        rf"Filter .*{changed_date}.*\n.*FileScan .*raw_invoice_lines", plan
    )
    assert plan.rindex("HashAggregate") < plan.index("LeftSemi")


def test_table_contracts_share_one_scan(plan_of, fact):
    assert plan_of(run_checks(fact, CONTRACTS[DAILY_SALES.name])).count("FileScan") == 1


def test_skewed_key_spans_multiple_range_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("if(id % 10 = 0, id, 7) AS key", "id")
    with overridden(spark, LARGE_DATA_SETTINGS):
        partition_sizes = (
            partition_by_range(skewed_df, ["key", "id"])
            .groupBy("_range")
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 1500
