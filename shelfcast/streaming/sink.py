"""Exactly-once streaming writes to a warehouse table.

Spark replays the last micro-batch after a crash. To make writes idempotent, each table commits the
last batch ID from each stream together with its rows, and replayed batches are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import overridden
from shelfcast.sources.scratch import short_lived_results
from shelfcast.sources.table import Progress, Table

# Duplicate or corrected lines may arrive years later, so state never expires. RocksDB keeps it on
# disk instead of the executors' heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing speeds up commits for long-running streams, which snapshot in the background.
# An availableNow stream stops before taking a snapshot, so each restart would replay the full changelog.
_CHANGELOG_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

BatchWriter = Callable[[DataFrame, Progress], object]


def is_batch_committed(table: Table, progress: Progress) -> bool:
    """Return whether the batch identified by ``progress`` is already committed to ``table``."""
    committed_progress = table.version().progress
    return all(
        committed_progress.get(stream, -1) >= batch_id
        for stream, batch_id in progress.items()
    )


def start_stream(
    stream_df: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes the new and updated rows of each micro-batch exactly once.

    ``write_batch`` must commit the progress it receives to ``table`` as its last step. The
    checkpoint is stored in the table's directory, so restarting the same stream resumes it. With an
    ``interval`` such as ``"1 minute"`` the stream keeps running; without one it processes all
    available data and stops.
    """
    spark = stream_df.sparkSession

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress = {f"stream {stream_id}": batch_id}
        if is_batch_committed(table, progress):
            # Spark commits state only for batches that are fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_results(spark):
                write_batch(batch_df, progress)

    table.create()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = STATE_DEFAULTS | _CHANGELOG_SETTINGS if interval else STATE_DEFAULTS
    missing_settings = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with overridden(spark, missing_settings):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch_idempotently)
            .option("checkpointLocation", f"{table.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )
