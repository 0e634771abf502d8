"""Backfills that replay a dataset's history through each stream, restarting between periods."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import (
    BUSINESS_COLUMNS,
    DAILY_SALES,
    PRODUCTS,
    PROVENANCE_COLUMNS,
    STAGING,
    TableSpec,
)
from shelfcast.sources.dataset import read_raw_lines, read_table
from shelfcast.sources.scratch import materialize_bounded, create_scratch_folder
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import lines, serving
from shelfcast.streaming.replay import LineStream, replay_deliveries, replay_lines


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a landing folder and append each arriving file to the raw table exactly once."""
    warehouse = Warehouse.temporary(spark)
    deliveries = read_table(spark, data_dir, "landing_files")
    replay_deliveries(deliveries, warehouse, create_scratch_folder(spark, "landing"))
    raw_df = warehouse.raw.read(working_columns=True)
    return raw_df.select("delivery_id", *BUSINESS_COLUMNS, *PROVENANCE_COLUMNS)


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate a stream of raw lines into the staging table."""
    return _replay(spark, data_dir, lines.stream_staging, STAGING).drop("staged_at")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sales fact table from a stream of raw lines."""
    return materialize_bounded(
        _replay(spark, data_dir, lines.stream_daily_sales, DAILY_SALES)
    )


def stream_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the product dimension from a stream of raw lines."""
    return _replay(spark, data_dir, lines.stream_products, PRODUCTS)


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the latest feature row per product and country from a stream of raw lines."""
    return _replay(
        spark, data_dir, serving.stream_latest_features, serving.LATEST_FEATURES
    )


def stream_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each load as its lines stream in."""
    return _replay(spark, data_dir, lines.stream_load_checks, lines.LOAD_CHECKS)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's sales and returns over sliding four-week windows of invoice time."""
    return _replay(spark, data_dir, lines.stream_sliding_demand, lines.SLIDING_DEMAND)


def _replay(
    spark: SparkSession, data_dir: str, stream: LineStream, target: TableSpec
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    replay_lines(
        read_raw_lines(spark, data_dir),
        stream,
        warehouse,
        create_scratch_folder(spark, "lines"),
    )
    return warehouse.table(target).read()
