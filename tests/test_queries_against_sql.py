"""Tests that each job expressible in plain SQL matches its reference query's rows and types."""

import pyarrow as pa
import pytest

from shelfcast.queries import building, checking, loading, modelling, reporting, streams
from tests.support.compare import assert_same_rows

SQL_STATEMENT_NAMES = {
    loading.typed_raw_load: "accepted_source_rows",
    loading.load_replace: "replace_attempts",
    loading.load_append: "appended_raw_lines",
    loading.quarantine_bad_values: "bad_values",
    building.build_staging: "staged_lines",
    building.daily_product_sales: "daily_sales",
    building.product_dimension: "products",
    building.build_marts: "mart_sizes",
    building.build_features: "features",
    building.build_all: "layer_sizes",
    building.merge_staging_increment: "staged_lines_by_batch",
    building.upsert_daily_sales: "upserted_daily_sales",
    building.upsert_product_dimension: "upserted_products",
    building.refresh_changed_features: "changed_features",
    checking.contract_suite: "contract_results",
    checking.audit_archived_layers: "archive_contract_results",
    checking.gated_feature_build: "gate_outcomes",
    checking.extended_invariants: "invariant_results",
    checking.custom_raw_contracts: "monthly_raw_checks",
    checking.enforce_constraints: "constraint_violations",
    checking.dedup_lines: "earliest_copies",
    checking.duplicate_keys: "repeated_keys",
    checking.staging_drop_audit: "staging_drops",
    checking.freshness_check: "country_freshness",
    checking.weekly_completeness: "arrived_shares",
    checking.allowed_country_check: "country_usage",
    checking.reconcile_layers: "layer_reconciliation",
    checking.trace_contract_failures: "offending_lines",
    checking.overlapping_files: "file_overlaps",
    checking.product_join_audit: "product_join_faults",
    checking.registry_validation: "registry_revisions",
    checking.registry_lint: "registry_faults",
    checking.registered_feature_profile: "feature_catalogue",
    reporting.dense_daily_demand: "daily_demand",
    reporting.weekly_product_demand: "weekly_demand",
    reporting.calendar_7d_means: "calendar_means",
    reporting.point_in_time_country_reach: "country_reach",
    reporting.demand_frequency_classes: "frequency_classes",
    reporting.weekday_seasonality: "weekday_indexes",
    reporting.reorder_points: "reorder_points",
    reporting.reorder_point_backtest: "reorder_service_levels",
    reporting.demand_spikes: "demand_spikes",
    reporting.price_elasticity: "price_elasticity",
    reporting.monthly_revenue_trend: "monthly_revenue",
    reporting.monthly_best_sellers: "best_sellers",
    reporting.abc_revenue_classes: "abc_classes",
    reporting.product_maturity_curve: "maturity_curve",
    reporting.product_return_rates: "return_rates",
    reporting.match_returns_to_sales: "matched_returns",
    reporting.description_history: "description_versions",
    reporting.products_bought_together: "product_pairs",
    reporting.dormant_products: "dormant_products",
    reporting.link_relisted_products: "relisted_groups",
    modelling.time_split: "design_matrix",
    modelling.history_warnings: "history_profile",
    modelling.feature_correlations: "feature_correlations",
    modelling.feature_drift: "feature_drift",
    modelling.leak_free_features: "leak_free_features",
    modelling.naive_forecast_errors: "naive_errors",
    modelling.exponential_smoothing_forecast: "smoothed_forecasts",
    modelling.intermittent_series_forecast: "croston_forecasts",
    modelling.demand_trends: "trend_forecasts",
    streams.stream_staging: "staged_lines",
    streams.stream_daily_sales: "daily_sales",
    streams.stream_product_dimension: "products",
    streams.stream_latest_features: "latest_features",
    streams.stream_load_checks: "load_quality",
    streams.stream_sliding_demand: "sliding_demand",
}


def get_column_definitions(table: pa.Table) -> list[str]:
    """Return each column's name and SQL type, ignoring array element nullability."""
    return [
        (
            f"{f.name} {f.type.value_type}[]"
            if pa.types.is_list(f.type)
            else f"{f.name} {f.type}"
        )
        for f in table.schema
    ]


@pytest.mark.parametrize("job", SQL_STATEMENT_NAMES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data, job):
    actual = job(spark, data.path).toArrow()
    expected = data.table(SQL_STATEMENT_NAMES[job])

    assert get_column_definitions(actual) == get_column_definitions(expected)
    assert_same_rows(
        [row.values() for row in actual.to_pylist()],
        [row.values() for row in expected.to_pylist()],
    )
