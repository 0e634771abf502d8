"""Stream backfills that replay historical data one period at a time, in arrival order."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import bounded_tasks, overridden
from shelfcast.sources.deliveries import land_deliveries
from shelfcast.sources.landing import ReadOptions
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.files import stream_files
from shelfcast.streaming.lines import read_line_stream

PERIODS = 3

# To isolate session artifacts, Spark gives each run of a stream its own Python workers and
# compiled code. These streams use no artifacts, so both can be reused across restarts.
_SHARED_WORKER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

LineStream = Callable[[DataFrame, Warehouse], StreamingQuery]


def replay_lines(
    raw_df: DataFrame,
    stream: LineStream,
    warehouse: Warehouse,
    folder: str,
    periods: int = PERIODS,
) -> None:
    """Replay ``raw_df`` into a line stream through its source ``folder``, in load time order.

    The stream processes one period and stops, then restarts from its checkpoint for the next.
    Afterwards it can be started on the same folder to continue with live data.
    """
    spark = warehouse.spark
    for period_df in _split_by_period(raw_df, "loaded_at", raw_df.columns, periods):
        with bounded_tasks(spark):
            period_df.write.mode("append").parquet(folder)
        with overridden(spark, _SHARED_WORKER_SETTINGS):
            query = stream(read_line_stream(spark, folder), warehouse)
        query.awaitTermination()


def replay_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, folder: str, periods: int = PERIODS
) -> None:
    """Write ``deliveries`` to ``folder`` by arrival period, running the file stream after each."""
    options = ReadOptions(deliveries=deliveries)
    for period_df in _split_by_period(
        deliveries, "arrived_at", ["delivery_id"], periods
    ):
        land_deliveries(period_df, folder)
        with overridden(warehouse.spark, _SHARED_WORKER_SETTINGS):
            query = stream_files(folder, warehouse, options=options)
        query.awaitTermination()


def _split_by_period(
    df: DataFrame, time_column: str, hash_columns: Sequence[str], periods: int
) -> Iterator[DataFrame]:
    """Split ``df`` into equal-length intervals of ``time_column``, which must not contain nulls.

    If all rows have the same timestamp, as in a single load, bucket them by ``hash_columns``.
    """
    timestamp = F.col(time_column)
    min_time, max_time = df.agg(F.min(timestamp), F.max(timestamp)).first()
    for period in range(1, periods):
        if min_time == max_time:
            in_period = F.pmod(F.xxhash64(*hash_columns), F.lit(periods)) < period
        else:
            period_end = min_time + (max_time - min_time) * period / periods
            in_period = timestamp < F.lit(period_end.isoformat()).cast("timestamp_ntz")
        yield df.filter(in_period)
        df = df.filter(~in_period)
    yield df
