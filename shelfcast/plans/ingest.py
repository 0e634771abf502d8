"""Raw table ingestion. Files are accepted or rejected whole, and each load commits atomically."""

import logging
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import LoadRejectedError, TableNotEmptyError
from shelfcast.functions.calendar import audit_timestamp
from shelfcast.operators.loading import (
    LOADED,
    REFUSED,
    UNSUPPORTED,
    summarize_file_status,
    has_invalid_value,
    cast_business_columns,
)
from shelfcast.session import run_concurrently
from shelfcast.sources import landing
from shelfcast.sources.deliveries import with_file_provenance
from shelfcast.sources.landing import ReadOptions
from shelfcast.sources.scratch import materialize
from shelfcast.sources.task_files import list_files
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadMode(StrEnum):
    """How a load handles existing rows in the raw table."""

    SAFE = "safe"
    REPLACE = "replace"
    APPEND = "append"


@dataclass(frozen=True)
class Batch:
    """Validated input: ``rows`` from accepted files and a status ``report`` for all files."""

    rows: DataFrame
    report: DataFrame

    def accepted_only(self) -> Self:
        """Return a copy of the batch whose report excludes rejected and unsupported files."""
        return replace(self, report=self.report.filter(F.col("status") == LOADED))


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. ``report`` has one row per file and is also written to the load log."""

    rows_loaded: int
    rows_removed: int
    files_loaded: int
    files_skipped: int
    report: DataFrame


def ingest(
    warehouse: Warehouse,
    source: str,
    mode: str = LoadMode.SAFE,
    *,
    options: ReadOptions | None = None,
    all_or_nothing: bool = False,
) -> LoadResult:
    """Load a CSV or XLSX file, or all files under a directory, into the raw table.

    Every file appears in the report, regardless of its name. See ``load`` for the modes.

    Raises:
        FileNotFoundError: if ``source`` does not exist.
    """
    _check_target(warehouse, LoadMode(mode))
    batch = validate_files(
        list_files(warehouse.spark, source), options or ReadOptions()
    )
    return load(warehouse, batch, mode, all_or_nothing=all_or_nothing)


def validate_files(files: DataFrame, options: ReadOptions) -> Batch:
    """Decode ``files`` (``path``, ``length``) once, cast their rows and report per-file status."""
    files = with_file_provenance(files, options.deliveries)
    typed = materialize(cast_business_columns(landing.decode_files(files, options)))
    file_statuses = summarize_file_status(
        typed, "path", F.coalesce("fault", "bad_value")
    )
    is_supported = landing.has_suffix(*options.suffixes)
    fallback_status = F.when(is_supported, REFUSED).otherwise(UNSUPPORTED)
    fallback_reason = F.when(is_supported, "the file is empty").otherwise(
        f"only {' and '.join(options.suffixes)} files are loaded"
    )
    report = materialize(
        files.join(file_statuses, "path", "left").select(
            "path",
            "delivery_id",
            "file_name",
            F.coalesce("status", fallback_status).alias("status"),
            F.coalesce("sheets_loaded", F.lit(0)).alias("sheets_loaded"),
            F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
            F.nvl2("status", "reason", fallback_reason).alias("reason"),
        )
    )
    records = typed.filter("source_sheet IS NOT NULL")
    return Batch(
        records.join(
            _materialize_rejected_files(report).select("path"), "path", "left_anti"
        ),
        report,
    )


def validate_text_rows(text_rows: DataFrame) -> Batch:
    """Cast already decoded text rows and report the status of each ``source_file``."""
    typed = cast_business_columns(text_rows)
    report = materialize(
        summarize_file_status(typed, "source_file", F.col("bad_value"))
        .withColumnRenamed("source_file", "file_name")
        .selectExpr(
            "cast(NULL AS string) AS path", "cast(NULL AS bigint) AS delivery_id", "*"
        )
    )
    rejected_files = _materialize_rejected_files(report).selectExpr(
        "file_name AS source_file"
    )
    return Batch(typed.join(rejected_files, "source_file", "left_anti"), report)


def load(
    warehouse: Warehouse,
    batch: Batch,
    mode: str = LoadMode.SAFE,
    *,
    all_or_nothing: bool = False,
) -> LoadResult:
    """Publish a validated batch to the raw table with a single ``loaded_at`` timestamp.

    Args:
        mode: ``safe`` requires an empty table, ``replace`` overwrites existing rows, and
            ``append`` adds rows without checking for duplicates, which staging removes.
        all_or_nothing: fail the whole load if any file is rejected or unsupported.

    Raises:
        TableNotEmptyError: in safe mode, if the raw table is not empty.
        LoadRejectedError: if a file is skipped with ``all_or_nothing`` set, or if no file can be
            loaded in replace mode.
    """
    mode = LoadMode(mode)
    _check_target(warehouse, mode)
    is_loaded = F.col("status") == LOADED
    files_loaded, files_skipped, sample_error = batch.report.agg(
        F.count_if(is_loaded),
        F.count_if(~is_loaded),
        F.min(F.concat("file_name", F.lit(": "), "reason")),
    ).first()
    if files_skipped and all_or_nothing:
        raise LoadRejectedError(
            f"{files_skipped} file(s) cannot be loaded, such as {sample_error}"
        )
    if mode is LoadMode.REPLACE and not files_loaded:
        raise LoadRejectedError(
            f"no file can replace the old rows: {sample_error or 'none was found'}"
        )

    raw = warehouse.raw
    load_log = warehouse.load_log
    loaded_at = audit_timestamp()
    raw.create()
    rows_removed = raw.read().count() if mode is LoadMode.REPLACE else 0
    raw_draft, log_draft = run_concurrently(
        warehouse.spark,
        lambda: raw.draft(batch.rows.withColumn("loaded_at", loaded_at)),
        lambda: load_log.draft(batch.report.withColumn("loaded_at", loaded_at)),
    )
    rows_loaded = (
        raw.replace(raw_draft) if mode is LoadMode.REPLACE else raw.append(raw_draft)
    )
    load_log.append(log_draft)

    log.info("%s: %d rows loaded, %d removed", raw.name, rows_loaded, rows_removed)
    if files_skipped:
        log.warning(
            "%d file(s) skipped, see %s; %s", files_skipped, load_log.name, sample_error
        )
    return LoadResult(
        rows_loaded, rows_removed, files_loaded, files_skipped, batch.report
    )


def load_with_quarantine(warehouse: Warehouse, text_rows: DataFrame) -> tuple[int, int]:
    """Append valid rows to the raw table and invalid rows, as text, to the quarantine table.

    This is the lenient alternative to rejecting whole files. Both tables are written before either
    is published. Returns the loaded and quarantined row counts.
    """
    timestamped = text_rows.withColumn("loaded_at", audit_timestamp())
    if "row_id" not in text_rows.columns:
        timestamped = timestamped.withColumn("row_id", F.lit(None).cast("bigint"))
    is_invalid = has_invalid_value()
    valid_draft, invalid_draft = run_concurrently(
        warehouse.spark,
        lambda: warehouse.raw.draft(
            cast_business_columns(timestamped.filter(~is_invalid))
        ),
        lambda: warehouse.quarantine.draft(timestamped.filter(is_invalid)),
    )
    rows_quarantined = warehouse.quarantine.append(invalid_draft)
    rows_loaded = warehouse.raw.append(valid_draft)
    log.info(
        "%s: %d rows loaded, %d quarantined",
        warehouse.raw.name,
        rows_loaded,
        rows_quarantined,
    )
    return rows_loaded, rows_quarantined


def _materialize_rejected_files(report: DataFrame) -> DataFrame:
    """Materialize the rejected file list, which on its own is usually small enough to broadcast."""
    return materialize(
        report.filter(F.col("status") == REFUSED).select("path", "file_name")
    )


def _check_target(warehouse: Warehouse, mode: LoadMode) -> None:
    raw = warehouse.raw
    if mode is LoadMode.SAFE and not raw.is_empty():
        raise TableNotEmptyError(
            f"{raw.name} already has {raw.read().count():,} rows; load in replace or append mode"
        )
