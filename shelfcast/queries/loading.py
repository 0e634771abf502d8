"""Ingestion jobs that load source files and decoded rows into the raw table."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import LoadRejectedError, TableNotEmptyError
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.loading import find_invalid_values
from shelfcast.plans.ingest import (
    Batch,
    LoadMode,
    ingest,
    load,
    load_with_quarantine,
    validate_text_rows,
)
from shelfcast.queries.inputs import landing_folder
from shelfcast.schemas import PROVENANCE_COLUMNS
from shelfcast.session import run_concurrently, create_small_df
from shelfcast.sources.dataset import (
    read_raw_lines,
    read_table,
    create_dataset_warehouse,
)
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def typed_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast decoded text rows to the raw schema and load each source file atomically."""
    warehouse = Warehouse.temporary(spark)
    load(warehouse, _read_late_batch(spark, data_dir))
    return warehouse.raw.read().drop("loaded_at")


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files, regardless of header style and column order."""
    return _ingest_by_suffix(spark, data_dir, ".csv")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every sheet of the source XLSX workbooks."""
    return _ingest_by_suffix(spark, data_dir, ".xlsx")


def ingest_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing folder and report each file's load status."""
    folder, options = landing_folder(spark, data_dir)
    return ingest(Warehouse.temporary(spark), folder, options=options).report.drop(
        "path"
    )


def load_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try a safe-mode load of the late batch into a missing, an empty and a populated raw table."""
    batch = _read_late_batch(spark, data_dir)
    empty_warehouse = Warehouse.temporary(spark)
    empty_warehouse.raw.create()
    outcomes = run_concurrently(
        spark,
        lambda: ("absent", *_try_safe_load(Warehouse.temporary(spark), batch)),
        lambda: ("empty", *_try_safe_load(empty_warehouse, batch)),
        lambda: (
            "filled",
            *_try_safe_load(create_dataset_warehouse(spark, data_dir), batch),
        ),
    )
    return create_small_df(
        spark,
        outcomes,
        "target string, accepted boolean, rows_before bigint, rows_loaded bigint, "
        "rows_after bigint, files_after bigint, message string",
    )


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to overwrite the raw table with the full late batch, then with only its accepted files.

    Each attempt is all-or-nothing. Returns the table's totals per file and sheet after each one.
    """
    warehouse, batch = _populated_warehouse_and_batch(spark, data_dir)
    first_attempt = _try_replace(warehouse, batch, attempt=1)
    return first_attempt.unionByName(
        _try_replace(warehouse, batch.accepted_only(), attempt=2)
    )


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late batch to the raw table without deduplication."""
    warehouse, batch = _populated_warehouse_and_batch(spark, data_dir)
    load(warehouse, batch, LoadMode.APPEND)
    return warehouse.raw.read().drop("loaded_at")


def quarantine_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows, quarantine the rest, and list each invalid value.

    ``file_rows`` is the source file's row count: the rows a strict load would have rejected.
    """
    warehouse = Warehouse.temporary(spark)
    text_rows = read_table(spark, data_dir, "source_rows")
    load_with_quarantine(warehouse, text_rows)
    file_row_counts = text_rows.groupBy("source_file").agg(
        F.count("*").alias("file_rows")
    )
    invalid_values = find_invalid_values(warehouse.quarantine.read())
    return join_lookup(
        invalid_values, file_row_counts, ["source_file"], "inner"
    ).select("row_id", "column_name", *PROVENANCE_COLUMNS, "bad_text", "file_rows")


def _read_late_batch(spark: SparkSession, data_dir: str) -> Batch:
    return validate_text_rows(read_table(spark, data_dir, "source_rows"))


def _ingest_by_suffix(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    folder, options = landing_folder(spark, data_dir)
    ingest(warehouse, folder, options=replace(options, suffixes=(suffix,)))
    return warehouse.raw.read().drop("loaded_at")


def _populated_warehouse_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Batch]:
    warehouse = Warehouse.temporary(spark)
    _, batch = run_concurrently(
        spark,
        lambda: warehouse.raw.replace(read_raw_lines(spark, data_dir)),
        lambda: _read_late_batch(spark, data_dir),
    )
    return warehouse, batch


def _try_safe_load(warehouse: Warehouse, batch: Batch) -> tuple:
    rows_before = warehouse.raw.read().count()
    try:
        rows_loaded, error_message = (
            load(warehouse, batch, LoadMode.SAFE).rows_loaded,
            None,
        )
    except TableNotEmptyError as error:
        rows_loaded, error_message = 0, str(error)
    counts_after = (
        warehouse.raw.read().agg(F.count("*"), F.count_distinct("source_file")).first()
    )
    return error_message is None, rows_before, rows_loaded, *counts_after, error_message


def _try_replace(warehouse: Warehouse, batch: Batch, attempt: int) -> DataFrame:
    succeeded = True
    try:
        load(warehouse, batch, LoadMode.REPLACE, all_or_nothing=True)
    except LoadRejectedError as error:
        log.warning("the old rows stay: %s", error)
        succeeded = False
    return (
        warehouse.raw.read()
        .groupBy(F.lit(attempt).alias("attempt"), *PROVENANCE_COLUMNS)
        .agg(
            F.lit(succeeded).alias("succeeded"),
            F.count("*").alias("line_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity_sum"),
        )
    )
