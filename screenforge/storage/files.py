"""File system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Return a file name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def uri_of(self, path: str) -> str:
        """Return the fully qualified URI for a path that may be relative or lack a scheme."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def bytes_in(self, folder: str) -> int:
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def parquet_schema(self, path: str) -> str:
        """Read the schema directly from a Parquet footer to avoid launching a Spark job."""
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader
        footer = reader.readFooter(self._hadoop.getConf(), self._path(path))
        return footer.getFileMetaData().getSchema().toString()

    def make_folder(self, folder: str) -> None:
        if not self._hadoop.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def write_text(self, path: str, text: str = "") -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename into an existing directory. Fail if ``target`` exists, as Hadoop would move ``source`` *into* it."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a directory under ``parent`` and delete it when the context exits."""
        folder, cleanup = self.removable_folder(parent, prefix)
        try:
            yield folder
        finally:
            cleanup()

    def removable_folder(
        self, parent: str, prefix: str
    ) -> tuple[str, Callable[[], object]]:
        """Create a directory under ``parent`` and return its path and a cleanup callback."""
        folder = self._new_folder(parent, prefix)
        return folder, lambda: self._hadoop.delete(self._path(folder), True)

    @contextmanager
    def mark_until_done(self, path: str) -> Iterator[None]:
        """Create an empty marker file and delete it only if the block succeeds."""
        self.write_text(path)
        yield
        self._hadoop.delete(self._path(path), False)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        folder = self._new_folder(parent, prefix)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = posixpath.join(parent, unique_name(prefix))
        self.make_folder(folder)
        return folder
