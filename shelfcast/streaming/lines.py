"""Streaming queries that incrementally update tables from raw invoice lines.

They reuse the batch operators and write only the rows that a micro-batch changed. None uses a
watermark: late data is always attributed to its invoice date, so each table always matches a full
build over the same lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.functions.calendar import audit_timestamp, week_of
from shelfcast.functions.numbers import sum_where
from shelfcast.operators.marts import (
    compute_line_measures,
    filter_affected_lines,
    sorted_daily_sales,
    summarize_products,
)
from shelfcast.operators.staging import (
    clean_lines,
    filter_complete_lines,
    filter_matching_dates,
    filter_stock_items,
)
from shelfcast.quality.audits import load_quality
from shelfcast.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    LOAD_KEY,
    RAW,
    TEXT,
    TIMESTAMP,
    TableSpec,
    required,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Progress
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.dedup import start_line_stream
from shelfcast.streaming.sink import start_stream

LOAD_CHECKS = TableSpec(
    "raw.load_checks",
    (
        required("source_file", TEXT),
        required("loaded_at", TIMESTAMP),
        required("line_count", BIGINT),
        required("incomplete_lines", BIGINT),
        required("negative_prices", BIGINT),
        required("negative_sales", BIGINT),
        required("late_lines", BIGINT),
        required("passed", BOOLEAN),
    ),
    key=LOAD_KEY,
)

SLIDING_DEMAND = TableSpec(
    "marts.fct_sliding_demand",
    (
        required("stock_code", TEXT),
        required("window_start", DATE),
        required("sold_quantity", BIGINT),
        required("returned_quantity", BIGINT),
        required("line_count", BIGINT),
    ),
    key=("stock_code", "window_start"),
)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw lines from the Parquet files arriving in ``folder``, in bounded micro-batches."""
    reader = spark.readStream.schema(StructType(list(RAW.fields)))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def stream_staging(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and clean complete lines, then append them to the staging table."""

    def append_batch(new_df: DataFrame, seen_df: DataFrame, progress: Progress) -> None:
        warehouse.staging.append(
            clean_lines(new_df).withColumn("staged_at", audit_timestamp()), progress
        )

    return start_line_stream(lines, warehouse.staging, append_batch, interval)


def stream_daily_sales(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the daily sales fact rows affected by each micro-batch."""

    def upsert_batch(new_df: DataFrame, seen_df: DataFrame, progress: Progress) -> None:
        warehouse.daily_sales.upsert(
            compute_changed_fact_rows(new_df, seen_df), progress
        )

    return start_line_stream(lines, warehouse.daily_sales, upsert_batch, interval)


def stream_products(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the products in each micro-batch. The state store holds one row per product."""
    stock_lines_df = filter_stock_items(clean_lines(filter_complete_lines(lines)))
    time_column = "invoice_date"
    products_df = summarize_products(
        stock_lines_df, first=time_column, last=time_column, described=time_column
    )
    return start_stream(
        products_df, warehouse.products, warehouse.products.upsert, interval
    )


def stream_load_checks(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the data quality metrics of each load as its lines arrive."""
    table = warehouse.table(LOAD_CHECKS)
    return start_stream(load_quality(lines), table, table.upsert, interval)


def stream_sliding_demand(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the four-week sliding windows affected by each micro-batch."""
    table = warehouse.table(SLIDING_DEMAND)

    def upsert_batch(new_df: DataFrame, seen_df: DataFrame, progress: Progress) -> None:
        increment_df = materialize(sliding_demand(clean_lines(new_df)))
        key = list(SLIDING_DEMAND.key)
        combined_df = (
            table.read().join(increment_df, key, "left_semi").unionByName(increment_df)
        )
        sums = (
            F.sum(name).alias(name) for name in increment_df.columns if name not in key
        )
        table.upsert(combined_df.groupBy(*key).agg(*sums), progress)

    return start_line_stream(lines, table, upsert_batch, interval)


def compute_changed_fact_rows(new_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Recompute the fact rows affected by ``new_df`` from the new and previously seen lines.

    Most lines belong to a new date, so they need no lookup in ``seen_df``.
    """
    cleaned_df = clean_lines(new_df)
    affected_df = filter_affected_lines(
        seen_df, filter_matching_dates(cleaned_df, seen_df)
    )
    return sorted_daily_sales(cleaned_df.unionByName(clean_lines(affected_df)))


def sliding_demand(staged_df: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Aggregate sales and returns per product over invoice-time windows starting every Monday."""
    days_back = F.explode(F.lit([7 * week for week in range(window_weeks)]))
    is_return = F.col("is_return")
    units = F.col("units")
    return (
        compute_line_measures(staged_df)
        .withColumn("days_back", days_back)
        .groupBy(
            "stock_code",
            F.date_sub(week_of("sale_date"), "days_back").alias("window_start"),
        )
        .agg(
            sum_where(~is_return, units).alias("sold_quantity"),
            sum_where(is_return, units).alias("returned_quantity"),
            F.count("*").alias("line_count"),
        )
    )
