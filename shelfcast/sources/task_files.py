"""Source file access through PyArrow, since Python tasks cannot use the Hadoop FileSystem API.

All files are listed and read this way, regardless of name or size. Spark's own listing skips
empty files and names such as ``_export.csv``, and treats ``sales[1].csv`` as a glob pattern.
"""

import io
import posixpath
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.session import shuffle_partitions, create_small_df
from shelfcast.sources.filesystem import Location
from shelfcast.sources.scratch import materialize

_BUFFER_BYTES = 1 << 20
_LISTING_SCHEMA = "path string, length bigint, is_folder boolean"


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and the path within it."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{base_path.rstrip('/')}/{relative_path}"


def open_file(path: str) -> BinaryIO:
    """Open a file for buffered random-access reading."""
    filesystem, fs_path = resolve(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return a snapshot of the ``path`` and ``length`` of every file at or under ``source``.

    The listing runs on the executors, with subfolders listed in parallel.

    Raises:
        FileNotFoundError: if ``source`` does not exist.
        ShelfcastError: if PyArrow cannot access the storage.
    """
    root = Location(spark, source).qualified
    try:
        filesystem, fs_path = resolve(root)
        root_info = filesystem.get_file_info(fs_path)
    except (OSError, ValueError) as error:
        raise ShelfcastError(f"PyArrow cannot reach {root}: {error}") from error
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"nothing to load at {source}")

    top_level_df = _expand_folders(
        create_small_df(
            spark, [(root, root_info.size, not root_info.is_file)], _LISTING_SCHEMA
        ),
        False,
    )
    entries_df = _expand_folders(
        top_level_df.repartition(shuffle_partitions(spark)), True
    )
    return materialize(entries_df.filter("NOT is_folder").select("path", "length"))


def _expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
    """Replace each folder in ``entries_df`` with its contents."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder)
            for folder in batch["path"].filter(is_folder).to_pylist():
                filesystem, fs_path = resolve(folder)
                rows = [
                    {
                        "path": posixpath.join(
                            folder, entry.path.removeprefix(fs_path).lstrip("/")
                        ),
                        "length": entry.size or 0,
                        "is_folder": entry.type == fs.FileType.Directory,
                    }
                    for entry in filesystem.get_file_info(
                        fs.FileSelector(fs_path, recursive=recursive)
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return entries_df.mapInArrow(expand_batches, _LISTING_SCHEMA)
