"""Streaming deduplication of invoice lines, with no limit on lateness or duplicate count.

Previously seen lines are stored in a month-partitioned table instead of the state store. Each
micro-batch therefore reads only the dates it affects, and its duplicates are removed map-side
before the shuffle, as in a batch job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.joins import keep_keys
from shelfcast.operators.staging import (
    filter_complete_lines,
    collect_invoice_dates,
    filter_matching_dates,
    find_new_lines,
)
from shelfcast.schemas import BUSINESS_COLUMNS, RAW, TableSpec
from shelfcast.session import bounded_tasks
from shelfcast.sources.table import Progress, Table, Version
from shelfcast.streaming.sink import is_batch_committed, start_stream

LineWriter = Callable[[DataFrame, DataFrame, Progress], object]


def seen_lines(target: TableSpec) -> TableSpec:
    """Return the table spec for the distinct raw lines processed by the stream into ``target``."""
    fields = tuple(field for field in RAW.fields if field.name in BUSINESS_COLUMNS)
    return TableSpec(f"{target.name}_seen_lines", fields, dated_by=RAW.dated_by)


def start_line_stream(
    lines: DataFrame, table: Table, write_batch: LineWriter, interval: str | None = None
) -> StreamingQuery:
    """Call ``write_batch(new_df, seen_df, progress)`` once per micro-batch of raw ``lines``.

    ``new_df`` holds the batch's complete, previously unseen lines, deduplicated. ``seen_df``
    includes all other lines for the same dates. Neither is cleaned. New lines are marked as seen
    only after ``write_batch`` commits them to ``table``, so a retried batch finds the same ones.
    """
    seen_table = Table(table.spark, table.root, seen_lines(table.spec))

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        seen_df = seen_table.read_around(collect_invoice_dates(batch_df))
        late_invoices_df = filter_matching_dates(batch_df, seen_df).select("invoice")
        pending = seen_table.draft(
            find_new_lines(batch_df, keep_keys(seen_df, late_invoices_df))
        )
        if not is_batch_committed(table, progress):
            write_batch(
                seen_table.read(Version(folders=pending.folders)), seen_df, progress
            )
        seen_table.append(pending, progress)

    table.create()
    with bounded_tasks(lines.sparkSession):
        return start_stream(
            filter_complete_lines(lines), seen_table, process_batch, interval
        )
