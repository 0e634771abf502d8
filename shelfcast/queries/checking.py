"""Data quality jobs: contracts, constraints, audits and feature registry validation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ContractViolationError, ConstraintError
from shelfcast.functions.calendar import audit_timestamp, month_of
from shelfcast.models.split import get_holdout_cutoff
from shelfcast.operators.features import (
    build_product_features,
    with_leak_free_predictors,
)
from shelfcast.operators.marts import daily_totals
from shelfcast.operators.staging import earliest_copies
from shelfcast.plans import build, verify
from shelfcast.quality import audits, hindsight, registry, tracing
from shelfcast.quality.checks import Check, run_checks
from shelfcast.quality.contracts import (
    BLOCKING_POLICIES,
    INVARIANTS,
    RAW_CHECKS,
    check_tables,
)
from shelfcast.queries.inputs import layers, warehouse_with_features
from shelfcast.schemas import DAILY_SALES, FEATURES, GRAIN, PRODUCTS, STAGING
from shelfcast.session import run_concurrently, create_small_df
from shelfcast.sources.dataset import read_table, create_dataset_warehouse
from shelfcast.sources.scratch import materialize, materialize_bounded
from shelfcast.sources.table import Table
from shelfcast.sources.warehouse import Warehouse

_ARCHIVE_TABLES = {
    STAGING.name: "archive_staged_lines",
    DAILY_SALES.name: "archive_daily_sales",
    PRODUCTS.name: "archive_products",
}
_RESULT_SCHEMA = (
    "check_no int, table_name string, check_name string, passed boolean, violations bigint, "
    "message string"
)


def contract_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven quality contracts on the stored staging table and marts."""
    results = verify.run_contracts(_warehouse_with_marts(spark, data_dir))
    return create_small_df(spark, results, _RESULT_SCHEMA)


def audit_archived_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven contracts on archived layers that were written without constraints."""
    results = verify.report_results(check_tables(_archive(spark, data_dir)))
    return create_small_df(spark, results, _RESULT_SCHEMA)


def gated_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each blocking policy, publish the features only if no blocking contract fails."""
    warehouse = _warehouse_with_marts(spark, data_dir)
    results = verify.run_contracts(warehouse)
    outcomes = []
    for policy in BLOCKING_POLICIES:
        target = Table(spark, f"{warehouse.root}/{policy}", FEATURES)
        try:
            blocking_failures, warnings = [], verify.apply_policy(results, policy)
            build.build_features(warehouse, target=target)
        except ContractViolationError as error:
            blocking_failures, warnings = error.blocking_failures, error.warnings
        outcomes.append(
            (
                policy,
                blocking_failures,
                warnings,
                target.exists(),
                target.read().count(),
            )
        )
    return create_small_df(
        spark,
        outcomes,
        "policy string, blocking_failures array<int>, warnings array<int>, published boolean, "
        "feature_rows bigint",
    )


def extended_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current and archived layers against invariants the contracts do not cover."""
    source = layers(spark, data_dir, screened=True)
    fact, products = run_concurrently(
        spark,
        lambda: materialize_bounded(source.fact),
        lambda: materialize_bounded(source.products),
    )
    current = {
        DAILY_SALES.name: fact,
        PRODUCTS.name: products,
        FEATURES.name: build_product_features(fact, products),
    }
    current_results, archive_results = (
        check_tables(tables, INVARIANTS).select(
            F.lit(name).alias("dataset"), "check_name", "violations", "passed"
        )
        for name, tables in (
            ("current", current),
            ("archive", _archive(spark, data_dir)),
        )
    )
    return materialize_bounded(current_results.unionByName(archive_results))


def custom_raw_contracts(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = RAW_CHECKS
) -> DataFrame:
    """Run user-defined checks on the raw table, grouped by load month."""
    raw = layers(spark, data_dir).raw.withColumn("load_month", month_of("loaded_at"))
    return run_checks(raw, checks, by=["load_month"]).drop("check_no", "message")


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to write each archived table to its warehouse table and report constraint violations."""
    warehouse = Warehouse.temporary(spark)
    archive = _archive(spark, data_dir)

    def try_write(label: str, table: Table) -> list[tuple]:
        table.create()
        try:
            table.replace(
                archive[table.name].withColumn("staged_at", audit_timestamp())
            )
        except ConstraintError as error:
            return [(label, *violation) for violation in error.violations]
        return []

    targets = {
        "staging": warehouse.staging,
        "fact": warehouse.daily_sales,
        "dimension": warehouse.products,
    }
    violations = run_concurrently(
        spark, *(partial(try_write, *target) for target in targets.items())
    )
    schema = "table_name string, column_name string, rule string, violations bigint"
    return create_small_df(spark, (row for rows in violations for row in rows), schema)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw lines, keeping the earliest-loaded row with its provenance and copy count."""
    return earliest_copies(layers(spark, data_dir).raw)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the archived marts, distinguishing exact duplicates from conflicts."""
    archive = _archive(spark, data_dir)
    fact_duplicates = audits.find_duplicate_keys(archive[DAILY_SALES.name], GRAIN)
    dimension_duplicates = audits.find_duplicate_keys(
        archive[PRODUCTS.name], PRODUCTS.key
    )
    return fact_duplicates.selectExpr("'fact' AS table_name", "*").unionByName(
        dimension_duplicates.selectExpr("'dimension' AS table_name", "*"),
        allowMissingColumns=True,
    )


def staging_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged lines and dropped lines by drop reason for each load."""
    return audits.staging_drops(layers(spark, data_dir).raw)


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the age of the latest sale and the volume of late-arriving lines per country."""
    return audits.measure_freshness(layers(spark, data_dir).raw)


def weekly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate data completeness per country and week from historical arrival delays."""
    return hindsight.estimate_weekly_completeness(layers(spark, data_dir).raw)


def allowed_country_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged countries with the allowlist to find unlisted and unused values."""
    allowed_countries = read_table(spark, data_dir, "allowed_countries")
    return audits.country_usage(layers(spark, data_dir).staged, allowed_countries)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quantity and revenue between staging and the fact table, per month and country."""
    staged = materialize(
        layers(spark, data_dir).staged.drop("description", "customer_id")
    )
    return audits.reconcile(staged, daily_totals(staged))


def trace_contract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract violation to the raw lines, files and sheets that caused it."""
    return tracing.trace_failures(layers(spark, data_dir).raw)


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of source files that have lines in common."""
    return audits.file_overlaps(layers(spark, data_dir).raw)


def product_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived fact rows that a join to the product dimension would drop or fan out."""
    archive = _archive(spark, data_dir)
    return audits.product_join_faults(archive[DAILY_SALES.name], archive[PRODUCTS.name])


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each registry revision references only columns of the stored feature table."""
    entries = read_table(spark, data_dir, "registry_entries")
    return verify.check_registry(warehouse_with_features(spark, data_dir), entries)


def registry_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every registry entry for missing fields, duplicate names and unknown risk values."""
    return registry.lint_entries(read_table(spark, data_dir, "registry_entries"))


def registered_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current registry and return each feature's documentation and statistics."""
    warehouse = warehouse_with_features(spark, data_dir)
    verify.publish_registry(warehouse, read_table(spark, data_dir, "registry_entries"))
    entries = warehouse.table(registry.REGISTRY).read()
    return registry.profile_entries(entries, warehouse.features.read())


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's look-ahead leakage and compare it with its registered risk."""
    fact = materialize(layers(spark, data_dir).fact)
    leakage = hindsight.measure_feature_leakage(
        fact,
        lambda df: with_leak_free_predictors(build_product_features(df)),
        get_holdout_cutoff(fact),
    )
    entries = registry.current_revision(read_table(spark, data_dir, "registry_entries"))
    return registry.compare_risks(entries, leakage)


def _archive(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        layer: read_table(spark, data_dir, table)
        for layer, table in _ARCHIVE_TABLES.items()
    }


def _warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_dataset_warehouse(spark, data_dir)
    build.build_staging(warehouse)
    build.build_marts(warehouse)
    return warehouse
