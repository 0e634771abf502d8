"""Exactly-once streaming ingestion of files from a landing folder."""

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.calendar import audit_timestamp
from shelfcast.plans.ingest import validate_files
from shelfcast.sources.deliveries import with_file_provenance
from shelfcast.sources.filesystem import Location
from shelfcast.sources.landing import ReadOptions
from shelfcast.sources.scratch import materialize, short_lived_results
from shelfcast.sources.table import Progress
from shelfcast.sources.task_files import list_files
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.sink import is_batch_committed, start_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_files(
    folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    *,
    options: ReadOptions | None = None,
    files_per_batch: int = 10_000,
    sweep_after: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append every new CSV or XLSX file under ``folder`` to the raw table.

    Files are validated as in a batch load. Rejected files are recorded in the load log and do not
    fail the stream. A file must get its extension only once fully written, and must never change.

    Spark's file source skips empty files and names such as ``_export.csv``. A separate sweep
    ingests those at startup, and again with the first micro-batch after each ``sweep_after``.
    """
    spark, options = warehouse.spark, options or ReadOptions()
    root = Location(spark, folder).qualified
    _ingest_skipped_files(warehouse, root, options)
    last_sweep_time = time.monotonic()

    def load_batch(files_df: DataFrame, progress: Progress) -> None:
        nonlocal last_sweep_time
        if time.monotonic() - last_sweep_time >= sweep_after.total_seconds():
            _ingest_skipped_files(warehouse, root, options)
            last_sweep_time = time.monotonic()
        batch, loaded_at = (
            validate_files(materialize(files_df), options),
            audit_timestamp(),
        )
        if not is_batch_committed(warehouse.load_log, progress):
            warehouse.load_log.append(
                batch.report.withColumn("loaded_at", loaded_at), progress
            )
        warehouse.raw.append(batch.rows.withColumn("loaded_at", loaded_at), progress)

    file_stream_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        # By default, Spark ignores files last modified over a week before the newest one.
        .option("maxFileAge", "36500d")
        .load(folder)
        .select("path", "length")
    )
    return start_stream(
        file_stream_df.filter(~_is_skipped_by_stream(root)),
        warehouse.raw,
        load_batch,
        interval,
    )


def _is_skipped_by_stream(root: str) -> Column:
    relative_path = F.substr("path", F.lit(len(root.rstrip("/")) + 1))
    return (F.col("length") == 0) | relative_path.rlike(r"/[._]|\._COPYING_(/|\z)")


def _ingest_skipped_files(
    warehouse: Warehouse, root: str, options: ReadOptions
) -> None:
    """Load or report each file that Spark's file source skips, exactly once.

    The raw table commits their rows together with the load log version that lists them. A sweep
    that fails before that commit is therefore retried, without duplicating load log entries.
    """
    raw = warehouse.raw
    load_log = warehouse.load_log
    progress_key = f"sweep {root}"
    with short_lived_results(warehouse.spark):
        processed_df = load_log.read(
            load_log.version(raw.version().progress.get(progress_key, 0))
        )
        files_df = list_files(warehouse.spark, root).filter(_is_skipped_by_stream(root))
        files_df = files_df.join(processed_df, "path", "left_anti")
        if with_file_provenance(files_df, None).isEmpty():
            return
        batch = validate_files(files_df, options)
        loaded_at = audit_timestamp()
        new_entries_df = batch.report.join(load_log.read(), "path", "left_anti")
        load_log.append(new_entries_df.withColumn("loaded_at", loaded_at))
        progress = {progress_key: load_log.version().number}
        raw.append(batch.rows.withColumn("loaded_at", loaded_at), progress)
