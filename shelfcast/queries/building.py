"""Full and incremental builds of the warehouse layers."""

from dataclasses import astuple
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.changes import (
    compare_states,
    classify_existing_keys,
    materialize_comparison,
)
from shelfcast.operators.features import build_product_features
from shelfcast.operators.marts import filter_affected_lines
from shelfcast.operators.staging import stage_lines
from shelfcast.plans import build, refresh
from shelfcast.plans.ingest import LoadMode, load, validate_text_rows
from shelfcast.plans.run import run_pipeline
from shelfcast.plans.withdraw import withdraw_files
from shelfcast.queries.inputs import (
    Layers,
    PrescreenedLayers,
    landing_folder,
    layers,
    warehouse_with_features,
)
from shelfcast.session import run_concurrently, create_small_df
from shelfcast.sources.dataset import (
    read_raw_lines,
    read_table,
    create_dataset_warehouse,
)
from shelfcast.sources.scratch import materialize_bounded, create_scratch_folder
from shelfcast.sources.table import Table
from shelfcast.sources.warehouse import Warehouse

# Default load-date cutoffs that separate historical data from incremental batches.
FIRST_INCREMENT_START = date(2024, 10, 1)
SECOND_INCREMENT_START = date(2024, 12, 1)
WITHDRAWAL_START = date(2024, 7, 1)


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid and duplicate lines, clean text, flag returns and fees, and publish staging."""
    warehouse = create_dataset_warehouse(spark, data_dir)
    build.build_staging(warehouse)
    return warehouse.staging.read().drop("staged_at")


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table of sales and returns per product, day and country."""
    source = layers(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build.require_non_empty(source.cleaned, warehouse.staging.name)
    warehouse.daily_sales.replace(source.fact)
    return warehouse.daily_sales.read()


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's latest description, first and last seen dates, and country reach."""
    source = layers(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build.require_non_empty(source.cleaned, warehouse.staging.name)
    warehouse.products.replace(source.products)
    return warehouse.products.read()


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts from the staging table and report their row counts and date ranges."""
    warehouse = create_dataset_warehouse(spark, data_dir)
    build.build_staging(warehouse)
    build.build_marts(warehouse)
    fact = _summarize(warehouse.daily_sales, first="sale_date", last="sale_date")
    return fact.unionByName(
        _summarize(warehouse.products, first="first_seen", last="last_seen")
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table from the stored marts."""
    return warehouse_with_features(spark, data_dir).features.read()


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging, both marts and the features, and report each layer's row count."""
    counts = build.build_all(create_dataset_warehouse(spark, data_dir))
    return create_small_df(
        spark, [astuple(counts)], ", ".join(f"{name} bigint" for name in vars(counts))
    )


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and list each column's type, constraints, row count and null count."""
    warehouse = create_dataset_warehouse(spark, data_dir)
    build.build_all(warehouse)
    return warehouse.catalog()


def late_data_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, append the late batch to raw, rebuild, and return the new features."""
    warehouse = _warehouse_with_late_batch(spark, data_dir)
    build.build_all(warehouse)
    return warehouse.features.read()


def late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same features as ``late_data_rebuild``, recomputing only the affected rows."""
    warehouse = _warehouse_with_late_batch(spark, data_dir)
    refresh.refresh(warehouse)
    return warehouse.features.read()


def files_to_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from file ingestion to model evaluation, and summarize it."""
    folder, options = landing_folder(spark, data_dir)
    summary = run_pipeline(
        spark,
        folder,
        create_scratch_folder(spark, "warehouse"),
        options=options,
        registry=read_table(spark, data_dir, "registry_entries"),
    )
    return create_small_df(
        spark,
        [astuple(summary)],
        "files_loaded bigint, files_skipped bigint, raw_rows bigint, staging_rows bigint, "
        "fact_rows bigint, product_rows bigint, feature_rows bigint, contracts_passed int, "
        "registry_passed boolean, n_train bigint, n_test bigint, "
        "mae double, rmse double, r2 double",
    )


def merge_staging_increment(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[date, ...] = (FIRST_INCREMENT_START, SECOND_INCREMENT_START),
) -> DataFrame:
    """Stage the initial loads, merge each later batch, and tag rows with their batch number."""
    raw = read_raw_lines(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    staging, batches = warehouse.staging, []
    for batch_no, (start, end) in enumerate(pairwise([None, *cuts, None])):
        previous_version = staging.version()
        warehouse.raw.append(_loaded_between(raw, start, end))
        refresh.merge_staging(warehouse)
        appended = staging.appended_between(previous_version, staging.version())
        batches.append(appended.withColumn("batch_no", F.lit(batch_no)))
    return reduce(DataFrame.unionByName, batches).drop("staged_at")


def upsert_daily_sales(
    spark: SparkSession, data_dir: str, cut: date = FIRST_INCREMENT_START
) -> DataFrame:
    """Upsert loads on or after ``cut`` into the fact table and report each row's change type."""
    history, increment = _split_by_load_time(spark, data_dir, cut)
    fact = Warehouse.temporary(spark).daily_sales
    fact.replace(history.fact)
    before = fact.read()
    refresh.upsert_daily_sales(
        fact, _stage_affected_lines(increment, read_raw_lines(spark, data_dir))
    )
    diff = compare_states(before, fact.read(), fact.spec)
    return materialize_bounded(diff.drop("changed_columns"))


def upsert_product_dimension(
    spark: SparkSession, data_dir: str, cut: date = FIRST_INCREMENT_START
) -> DataFrame:
    """Upsert loads on or after ``cut`` into the dimension and report each row's change type."""
    history, increment = _split_by_load_time(spark, data_dir, cut)
    products = Warehouse.temporary(spark).products
    products.replace(history.products)
    before = products.read()
    refresh.upsert_products(products, increment.cleaned)
    return compare_states(before, products.read(), products.spec).drop(
        "changed_columns"
    )


def refresh_changed_features(
    spark: SparkSession, data_dir: str, cut: date = FIRST_INCREMENT_START
) -> DataFrame:
    """Refresh the features with loads on or after ``cut`` and return the changed rows."""
    history, increment = _split_by_load_time(spark, data_dir, cut)
    warehouse = Warehouse.temporary(spark)
    fact = warehouse.daily_sales
    products = warehouse.products
    run_concurrently(
        spark,
        lambda: fact.replace(history.fact),
        lambda: products.replace(history.products),
    )
    warehouse.features.replace(build_product_features(fact.read(), products.read()))
    affected_lines = _stage_affected_lines(increment, read_raw_lines(spark, data_dir))
    refresh.upsert_marts(warehouse, affected_lines, increment.cleaned)
    return refresh.upsert_features(warehouse, increment.cleaned)


def withdraw_source_files(
    spark: SparkSession,
    data_dir: str,
    start: date = WITHDRAWAL_START,
    end: date = FIRST_INCREMENT_START,
) -> DataFrame:
    """Withdraw files first loaded in ``[start, end)`` and report each feature row's change type."""
    warehouse = create_dataset_warehouse(spark, data_dir)
    build.build_all(warehouse)
    features = warehouse.features
    before = warehouse.features.read()
    first_loaded_at = F.min("loaded_at").alias("loaded_at")
    first_loads = warehouse.raw.read().groupBy("source_file").agg(first_loaded_at)
    withdraw_files(
        warehouse, _loaded_between(first_loads, start, end).select("source_file")
    )
    snapshots = (df.repartition("stock_code") for df in (before, features.read()))
    return materialize_comparison(classify_existing_keys(*snapshots, features.spec))


def _stage_affected_lines(increment: Layers, raw: DataFrame) -> DataFrame:
    """Stage and deduplicate only the lines of the fact rows affected by an increment."""
    return stage_lines(filter_affected_lines(raw, increment.cleaned))


def _warehouse_with_late_batch(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse, then append the late-arriving batch to its raw table."""
    warehouse = create_dataset_warehouse(spark, data_dir)
    _, batch = run_concurrently(
        spark,
        lambda: build.build_all(warehouse),
        lambda: validate_text_rows(read_table(spark, data_dir, "source_rows")),
    )
    load(warehouse, batch, LoadMode.APPEND)
    return warehouse


def _summarize(table: Table, first: str, last: str) -> DataFrame:
    return table.read().agg(
        F.lit(table.name.split(".")[-1]).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("stock_code").alias("product_count"),
        F.min(first).alias("first_date"),
        F.max(last).alias("last_date"),
    )


def _split_by_load_time(
    spark: SparkSession, data_dir: str, cut: date
) -> tuple[Layers, Layers]:
    raw = read_raw_lines(spark, data_dir)
    return PrescreenedLayers(_loaded_between(raw, None, cut)), Layers(
        _loaded_between(raw, cut, None)
    )


def _loaded_between(raw: DataFrame, start: date | None, end: date | None) -> DataFrame:
    if start:
        raw = raw.filter(f"loaded_at >= timestamp_ntz '{start}'")
    return raw.filter(f"loaded_at < timestamp_ntz '{end}'") if end else raw
