"""Spark session defaults and helpers shared by all jobs."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These only improve performance or reduce noise; they do not affect results.
SESSION_DEFAULTS = {
    "spark.app.name": "shelfcast",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}

# Upper bounds in bytes. An invoice line is 20x larger in memory than in Parquet, so with Spark's
# defaults of 128 and 64 MB a task's sorts and hash tables grow to gigabytes and spill.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 12 << 20,
    "spark.sql.files.openCostInBytes": 128 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_INITIAL_PARTITIONS = 512
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

# Per session and config key: the original value, then each active override, oldest first.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence is ``settings``, then spark-submit, then the defaults."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Overrides are visible to other threads sharing the session, so only override settings that do
    not affect results. Contexts may overlap and exit in any order; the latest active one applies.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_overridden_setting(spark, key, value))
        yield


@contextmanager
def _overridden_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _overrides_lock:
        values = _overrides.get((spark, key)) or {None: spark.conf.get(key, None)}
        spark.conf.set(key, value)
        values[token] = value
        _overrides[spark, key] = values
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            *earlier_values, latest_value = values.values()
            if not earlier_values:
                del _overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so larger inputs produce more tasks, not larger ones.

    Shuffles start with many partitions, which AQE coalesces by size. Smaller sizes or higher
    partition counts set on the session are preserved. Parquet compression defaults to Zstandard.
    """
    conf = spark.conf
    sizes = {
        key: min(limit, _bytes(conf.get(key, str(limit))))
        for key, limit in _PARTITION_SIZE_SETTINGS.items()
    }
    num_partitions = int(
        conf.get(_INITIAL_PARTITIONS_KEY, None) or shuffle_partitions(spark)
    )
    settings = sizes | {
        _INITIAL_PARTITIONS_KEY: max(num_partitions, _MIN_INITIAL_PARTITIONS),
        _PARQUET_CODEC_KEY: conf.get(_PARQUET_CODEC_KEY, "zstd"),
    }
    with overridden(spark, {key: str(value) for key, value in settings.items()}):
        yield


def _bytes(size: str) -> int:
    """Convert a size string, such as ``64MB``, to a number of bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a summary, without running a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
