"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there instead of cached on executors, so losing an executor does
not trigger recomputation. The files also give Spark accurate size statistics, which it uses to
decide whether to broadcast one side of a join.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.session import bounded_tasks
from shelfcast.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, create a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ShelfcastError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return Location(spark, get_checkpoint_folder(spark)).make_temporary_child(prefix)


@contextmanager
def short_lived_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope results materialized by this thread to the context, deleting them on exit.

    Yields a ``materialize`` bound to the enclosing scope, for results that must outlive this one.
    """
    outer_context = copy_context()
    with Location(spark, get_checkpoint_folder(spark)).short_lived_child(
        "block"
    ) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield partial(outer_context.run, materialize)
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared Parquet files and read them back, truncating the lineage."""
    spark = rows.sparkSession
    path = f"{_scoped_folder.get() or create_scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bounded(rows: DataFrame) -> DataFrame:
    """Run ``materialize`` within ``bounded_tasks``, for results computed from many small rows."""
    with bounded_tasks(rows.sparkSession):
        return materialize(rows)
