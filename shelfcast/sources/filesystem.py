"""Small-file and folder operations on any file system in the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self._make_child(prefix)
        self._files.deleteOnExit(child._path)
        return child.qualified

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the context exits."""
        child = self._make_child(prefix)
        try:
            yield child.qualified
        finally:
            self._files.delete(child._path, True)

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small file without overwriting an existing one.

        Raises:
            FileExistsError: if the path already exists.
        """
        temp_path = self._draft(text)
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.qualified} already exists")

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file with a single rename."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._draft(text), self._path, options)

    def _draft(self, text: str):
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def _make_child(self, prefix: str) -> Self:
        child = type(self)(self._spark, f"{self.qualified}/{prefix}-{uuid.uuid4().hex}")
        child.make_folder()
        return child
