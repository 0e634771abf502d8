"""Tests for full builds, restarts, quality gates and incremental refresh of a stored warehouse."""

import pytest
from pyspark.errors import PySparkException

from shelfcast.errors import ContractViolationError, EmptyInputError
from shelfcast.operators.marts import filter_affected_lines
from shelfcast.plans import build, refresh
from shelfcast.plans.train import train_baseline
from shelfcast.plans.withdraw import withdraw_files
from shelfcast.queries import building, reporting
from shelfcast.queries.inputs import Layers
from tests.support.compare import assert_same_rows
from tests.support.datasets import generate_dirty_lines, write_dataset
from tests.support.rows import line, create_raw_df


def get_layer_versions(warehouse) -> list[int]:
    return [table.version().number for table in warehouse.layers]


def assert_built_from(warehouse, lines, folder):
    folder.mkdir()
    expected = write_dataset(folder, raw_invoice_lines=[row.values() for row in lines])
    assert_same_rows(
        warehouse.staging.read().drop("staged_at"), expected.rows("staged_lines")
    )
    assert_same_rows(warehouse.daily_sales.read(), expected.rows("daily_sales"))
    assert_same_rows(warehouse.products.read(), expected.rows("products"))
    assert_same_rows(warehouse.features.read(), expected.rows("features"))
    return expected


@pytest.mark.parametrize(
    "stage", [build.build_marts, build.build_features, train_baseline]
)
def test_stage_fails_on_empty_input_before_writing(warehouse, tmp_path, stage):
    with pytest.raises(EmptyInputError):
        stage(warehouse)
    assert not (tmp_path / "warehouse").exists()


def test_failed_stage_preserves_its_tables_and_skips_downstream_stages(
    spark, warehouse
):
    warehouse.raw.append(create_raw_df(spark, [line(), line(), line(price=None)]))
    assert build.build_all(warehouse) == build.LayerRowCounts(3, 1, 2, 1, 1, 1)

    warehouse.raw.append(
        create_raw_df(spark, [line(stock_code="B2", quantity=10**9, price="99")])
    )
    with pytest.raises(PySparkException, match="total_revenue"):
        build.build_all(warehouse)
    assert build.layer_sizes(warehouse) == build.LayerRowCounts(4, 2, 2, 1, 1, 1)
    assert warehouse.staging.read().select("staged_at").distinct().count() == 1


def test_catalog_lists_every_column_with_null_counts(spark, odd_data):
    catalog = sorted(building.layer_catalog(spark, odd_data.path).collect())
    products = odd_data.frame("products")
    row_count = len(products)
    null_description_count = products.description.isna().sum()

    assert len(catalog) == 11 + 11 + 9 + 5 + 12
    assert [row[1:] for row in catalog if row.table_name == "marts.dim_product"] == [
        (1, "stock_code", "string", True, True, row_count, 0),
        (2, "description", "string", False, False, row_count, null_description_count),
        (3, "first_seen", "date", True, False, row_count, 0),
        (4, "last_seen", "date", True, False, row_count, 0),
        (5, "distinct_countries", "int", True, False, row_count, 0),
    ]


def test_resume_runs_only_stale_stages(spark, warehouse):
    warehouse.raw.append(create_raw_df(spark, [line()]))
    build.build_staging(warehouse)
    staging_version = warehouse.staging.version()

    assert build.build_all(warehouse, resume=True).feature_rows == 1
    assert warehouse.staging.version() == staging_version
    versions_before = get_layer_versions(warehouse)
    build.build_all(warehouse, resume=True)
    assert get_layer_versions(warehouse) == versions_before


def test_quality_gate_blocks_or_warns_by_policy(spark, warehouse):
    warehouse.raw.append(create_raw_df(spark, [line(quantity=-1)]))
    with pytest.raises(ContractViolationError) as exc_info:
        build.build_all(warehouse, gate="strict")
    assert exc_info.value.blocking_failures == [8, 9]
    assert warehouse.features.is_empty()
    assert build.build_features(warehouse, gate="structural") == 1


def test_refresh_matches_full_build(spark, warehouse, tmp_path):
    lines = generate_dirty_lines(300)
    for increment in (lines[:250], lines[250:400] + lines[:20], lines[400:]):
        warehouse.raw.append(create_raw_df(spark, increment))
        refresh.refresh(warehouse)
    assert all(len(table.version().upserts) == 2 for table in warehouse.layers[2:])
    expected = assert_built_from(warehouse, lines, tmp_path / "all")
    report_df = reporting.product_return_rates(spark, warehouse.root)
    assert_same_rows(report_df, expected.rows("return_rates"))

    versions_before = get_layer_versions(warehouse)
    refresh.refresh(warehouse)
    assert get_layer_versions(warehouse) == versions_before

    warehouse.raw.replace(create_raw_df(spark, lines[:30]))
    refresh.refresh(warehouse)
    assert_built_from(warehouse, lines[:30], tmp_path / "replaced")


def test_refresh_recovers_from_interruption_between_stages(spark, warehouse, tmp_path):
    first_batch = [line(), line(stock_code="B2"), line(stock_code="UNTOUCHED")]
    second_batch = [
        line(invoice_date="2020-01-01", description="OLD NAME", country="Sudland")
    ]
    third_batch = [line(stock_code="B2", quantity=5), line(), line(price=None)]

    warehouse.raw.append(create_raw_df(spark, first_batch))
    build.build_all(warehouse)
    warehouse.raw.append(create_raw_df(spark, second_batch))
    refresh.merge_staging(warehouse)
    refresh.refresh_marts(warehouse)
    warehouse.daily_sales.compact()
    warehouse.raw.append(create_raw_df(spark, third_batch))
    refresh.refresh(warehouse)
    assert_built_from(
        warehouse, first_batch + second_batch + third_batch, tmp_path / "all"
    )


def test_duplicate_only_increment_leaves_rows_unchanged(spark, warehouse):
    warehouse.raw.append(create_raw_df(spark, [line(), line(stock_code="B2")]))
    row_counts = build.build_all(warehouse)
    duplicate_layers = Layers(create_raw_df(spark, [line()]))
    fact_df = warehouse.daily_sales.read()
    products_df = warehouse.products.read()

    staged_df = warehouse.staging.read()
    affected_df = filter_affected_lines(staged_df, duplicate_layers.staged)
    assert refresh.upsert_daily_sales(warehouse.daily_sales, affected_df) == 1
    assert refresh.upsert_products(warehouse.products, duplicate_layers.staged) == 1
    assert refresh.upsert_features(warehouse, duplicate_layers.staged).isEmpty()
    warehouse.raw.append(duplicate_layers.raw)
    assert refresh.refresh(warehouse).staging_rows == row_counts.staging_rows
    assert_same_rows(warehouse.daily_sales.read(), fact_df)
    assert_same_rows(warehouse.products.read(), products_df)


def test_refresh_stays_incremental_after_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    lines = [line(quantity=n) for n in range(3)]
    for row in lines[:2]:
        warehouse.raw.append(create_raw_df(spark, [row]))
    build.build_all(warehouse)
    warehouse.raw.compact()
    warehouse.raw.append(create_raw_df(spark, lines))
    for stage in ("build_staging", "build_marts", "build_features"):
        monkeypatch.delattr(build, stage)
    refresh.refresh(warehouse)
    assert_built_from(warehouse, lines, tmp_path / "expected")


def test_withdraw_files_matches_full_build_of_remaining_rows(
    spark, warehouse, tmp_path
):
    remaining_lines = [
        line(),
        line(invoice_date="2024-06-01"),
        line(stock_code="B2", source_file="WRONG.csv"),
    ]
    withdrawn_lines = [
        line(source_file="wrong.csv", **overrides)
        for overrides in (
            {},
            {"invoice_date": "2024-01-05", "country": "Sudland"},
            {"stock_code": "C3"},
            {"invoice_date": None},
        )
    ]
    warehouse.raw.append(create_raw_df(spark, remaining_lines + withdrawn_lines))
    build.build_all(warehouse)
    [june_partition] = [
        folder for folder in warehouse.staging.version().folders if "2024-06" in folder
    ]

    assert withdraw_files(warehouse, ["wrong.csv", "unknown.csv"]) == len(
        withdrawn_lines
    )
    assert_same_rows(warehouse.raw.read(), create_raw_df(spark, remaining_lines))
    assert_built_from(warehouse, remaining_lines, tmp_path / "expected")
    assert june_partition in warehouse.staging.version().folders

    versions_before = get_layer_versions(warehouse)
    assert (
        withdraw_files(warehouse, ["wrong.csv"]) == 0
        and get_layer_versions(warehouse) == versions_before
    )


def test_failed_withdrawal_completes_on_retry(spark, warehouse, monkeypatch):
    warehouse.raw.append(create_raw_df(spark, [line()]))
    build.build_all(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.products, "replace", lambda *_: 1 / 0)
        withdraw_files(warehouse, ["week.csv"])
    withdraw_files(warehouse, ["week.csv"])
    assert all(table.is_empty() for table in warehouse.layers)


def test_withdrawal_job_reports_change_type_of_every_feature_row(spark, data):
    remaining_lines = data.database.sql(
        "SELECT * EXCLUDE (loaded_at) FROM raw_invoice_lines QUALIFY "
        "date_trunc('quarter', min(loaded_at) OVER (PARTITION BY source_file)) <> '2024-07-01'"
    )
    rebuilt_dataset = data.with_raw_lines(remaining_lines.to_arrow_table())
    new_rows_by_key = {row[:3]: row for row in rebuilt_dataset.rows("features")}
    expected = [
        (
            (*new_row, "unchanged" if new_row == old_row else "updated")
            if (new_row := new_rows_by_key.get(old_row[:3]))
            else (*old_row[:3], *[None] * 9, "deleted")
        )
        for old_row in data.rows("features")
    ]
    assert_same_rows(building.withdraw_source_files(spark, data.path), expected)
