"""Tests for shuffle volume and task size with automatic broadcast joins disabled."""

import re
from threading import Lock

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import DataFrameWriter

from shelfcast.functions import bloom
from shelfcast.models.boosting import fit_boosted_trees
from shelfcast.models.diagnostics import compute_correlations
from shelfcast.operators.joins import keep_keys
from shelfcast.operators.staging import (
    filter_complete_lines,
    split_duplicate_candidates,
)
from shelfcast.plans import build, verify
from shelfcast.plans.withdraw import withdraw_files
from shelfcast.quality.audits import file_overlaps
from shelfcast.queries import building, checking, modelling
from shelfcast.queries.inputs import PrescreenedLayers
from shelfcast.session import bounded_tasks, overridden
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.lines import compute_changed_fact_rows
from tests.support.rows import create_fact_df, fact_row, line, create_raw_df
from tests.support.settings import LARGE_DATA_SETTINGS

SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
BOUND = str(12 << 20)
INVOICE_SHUFFLE_PATTERN = (
    r"Exchange hashpartitioning\(stock_code#\d+, sale_date#\d+, country#\d+, invoice"
)
PREFILTER_JOIN_PATTERN = r"BroadcastHashJoin \[_word"


@pytest.fixture
def writes(spark, monkeypatch, capsys):
    """Record the physical plan of each Parquet write and its maximum scan size per task."""
    scan_bytes_by_plan = {}
    original_parquet = DataFrameWriter.parquet
    lock = Lock()

    def parquet_spy(writer, path):
        with lock:
            writer._df.explain()
            scan_bytes_by_plan[capsys.readouterr().out] = spark.conf.get(SCAN_BYTES)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield scan_bytes_by_plan


def assert_bounded_shuffles(writes):
    """Assert that the fact needs no extra invoice-level shuffle and all shuffle tasks are bounded."""
    assert not re.search(INVOICE_SHUFFLE_PATTERN, "".join(writes))
    assert {size for plan, size in writes.items() if "Exchange" in plan} == {BOUND}


def test_only_repeated_keys_are_duplicate_candidates(spark):
    df = spark.range(20_000).selectExpr("nullif(if(id < 100, id DIV 2, id), 0) AS key")
    candidates_df, unique_df = split_duplicate_candidates(df, ["key"])
    assert (candidates_df.count(), unique_df.filter("key >= 100").count()) == (
        100,
        19_900,
    )


def test_false_positive_rate_stays_low_with_many_duplicates(spark, monkeypatch):
    # 3,000 duplicate keys load a 256-word Bloom filter as much as 12 million load a full-size one.
    monkeypatch.setattr(bloom, "_WORD_BITS", 8)
    df = spark.range(26_000).selectExpr("if(id < 6000, id DIV 2, id) AS key")
    candidates_df, _ = split_duplicate_candidates(df, ["key"])
    assert candidates_df.filter("key < 3000").count() == 6000
    assert candidates_df.filter("key >= 3000").count() < 100


@pytest.mark.parametrize(
    ("own", "used"), [("1g", BOUND), ("64KB", "65536"), ("500b", "500")]
)
def test_bounded_tasks_respects_smaller_session_limit(spark, own, used):
    with overridden(spark, {SCAN_BYTES: own}):
        with bounded_tasks(spark):
            assert spark.conf.get(SCAN_BYTES) == used
        assert spark.conf.get(SCAN_BYTES) == own


def test_build_skips_deduplication_shuffle_for_unique_lines(spark, warehouse, writes):
    warehouse.raw.append(
        create_raw_df(spark, [line(), line(), line(quantity=2), line(invoice="2")])
    )
    assert build.build_all(warehouse) == build.LayerRowCounts(4, 3, 1, 1, 1, 1)
    [staging_plan] = (plan for plan in writes if "staged_at" in plan)
    assert (
        re.search(PREFILTER_JOIN_PATTERN, staging_plan)
        and "REBALANCE" not in staging_plan
    )
    assert warehouse.daily_sales.read().first().transaction_count == 2
    assert_bounded_shuffles(writes)


def test_unmatched_keys_are_filtered_before_semi_join(spark, writes):
    df, keys_df = spark.range(100), spark.range(3)
    assert materialize(keep_keys(df, keys_df)).count() == 3
    assert re.search(f"LeftSemi.*{PREFILTER_JOIN_PATTERN}", list(writes)[-1], re.DOTALL)
    assert keep_keys(df, keys_df.selectExpr("int(id) AS id")).count() == 3


def test_rows_unaffected_by_upsert_are_read_without_shuffle(spark, warehouse, writes):
    fact_table = warehouse.daily_sales
    fact_table.replace(create_fact_df(spark, [fact_row(0, 1), fact_row(1, 2)]))
    fact_table.upsert(create_fact_df(spark, [fact_row(1, 3), fact_row(2, 4)]))
    assert sorted(
        row.total_quantity for row in materialize(fact_table.read()).collect()
    ) == [1, 3, 4]
    assert re.search(
        PREFILTER_JOIN_PATTERN, list(writes)[-1].split("Exchange hashpartitioning")[0]
    )


def test_withdrawal_filters_affected_products_without_shuffle(spark, warehouse, writes):
    warehouse.raw.append(
        create_raw_df(spark, [line(), line(stock_code="B2", source_file="bad.csv")])
    )
    build.build_all(warehouse)
    assert withdraw_files(warehouse, ["bad.csv"]) == 1
    assert [row.stock_code for row in warehouse.features.read().collect()] == ["A1"]
    assert not re.search(r"Join \[stock_code.*Left(Semi|Anti)", "".join(writes))


def test_leak_free_features_use_bounded_shuffles(spark, odd_data, writes):
    modelling.leak_free_features(spark, odd_data.path)
    assert_bounded_shuffles(writes)


def test_contracts_run_in_bounded_tasks(spark, monkeypatch):
    results_df, scan_sizes = spark.range(0), []
    monkeypatch.setattr(
        results_df,
        "collect",
        lambda: scan_sizes.append(spark.conf.get(SCAN_BYTES)) or [],
    )
    verify.report_results(results_df)
    assert scan_sizes == [BOUND]


def test_micro_batch_aggregation_avoids_invoice_shuffle(spark, writes):
    new_df, existing_df = (
        filter_complete_lines(create_raw_df(spark, [line(quantity=n)])) for n in (1, 2)
    )
    [row] = materialize(compute_changed_fact_rows(new_df, existing_df)).collect()
    assert (row.total_quantity, row.transaction_count) == (3, 1)
    assert not re.search(INVOICE_SHUFFLE_PATTERN, "".join(writes))


def test_file_overlaps_counts_unique_lines_without_shuffling_them(spark, writes):
    lines = [line(), line(), line(quantity=2), line(source_file="year.csv")]
    assert file_overlaps(create_raw_df(spark, lines)).collect() == [
        ("week.csv", "year.csv", 1, 2, 1)
    ]
    assert re.search(PREFILTER_JOIN_PATTERN, "".join(writes))
    assert_bounded_shuffles(writes)


def test_next_day_forecast_uses_bounded_shuffles(spark, odd_data, writes):
    modelling.next_day_forecast(spark, odd_data.path)
    assert_bounded_shuffles(writes)


def test_feature_refresh_uses_bounded_shuffles(spark, odd_data, writes):
    building.refresh_changed_features(spark, odd_data.path)
    assert_bounded_shuffles(writes)


def test_trees_are_fitted_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        Pipeline, "fit", lambda pipeline, df: spark.conf.get(SCAN_BYTES)
    )
    assert (
        fit_boosted_trees(spark.sql("SELECT 1 AS total_quantity, 1D AS mean_prev_7"))
        == BOUND
    )


def test_feature_table_is_built_from_prefiltered_lines(spark, odd_data, writes):
    building.build_features(spark, odd_data.path)
    assert re.search(PREFILTER_JOIN_PATTERN, "".join(writes))
    assert_bounded_shuffles(writes)


def test_invariant_checks_use_bounded_shuffles(spark, odd_data, writes):
    checking.extended_invariants(spark, odd_data.path)
    assert "check_name" in list(writes)[-1]
    assert_bounded_shuffles(writes)


def test_fact_upsert_comparison_uses_bounded_shuffles(spark, odd_data, writes):
    building.upsert_daily_sales(spark, odd_data.path)
    assert "AS action" in list(writes)[-1]
    assert_bounded_shuffles(writes)


def test_low_cardinality_columns_are_ranked_with_broadcast_joins(spark, writes):
    df = spark.range(90).selectExpr("id % 3 AS a", "-pow(id % 3, 3) AS b")
    assert compute_correlations(df, ["a", "b"]).first().spearman == pytest.approx(-1)
    assert list(writes)[-1].count("BroadcastHashJoin") == 2
    assert_bounded_shuffles(writes)


def test_unmaterialized_features_sort_fact_before_shuffle(spark, writes):
    materialize(
        PrescreenedLayers(
            create_raw_df(spark, [line(), line(stock_code="B2")])
        ).features
    )
    sorted_shuffle_pattern = (
        r"Exchange hashpartitioning\(stock_code#\d+, \d+\).*\n.*Sort \[stock_code"
    )
    assert re.search(sorted_shuffle_pattern, list(writes)[-1])


def test_catalog_is_built_from_prefiltered_descriptions(spark, odd_data, writes):
    building.layer_catalog(spark, odd_data.path)
    description_shuffle_pattern = (
        r"Exchange hashpartitioning\(stock_code#\d+, country#\d+, description"
    )
    plans = [plan for plan in writes if re.search(description_shuffle_pattern, plan)]
    assert plans and all(re.search(PREFILTER_JOIN_PATTERN, plan) for plan in plans)
    assert_bounded_shuffles(writes)
