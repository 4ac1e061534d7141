"""List and read files on the executors.

Spark's readers keep a scan's entire file listing on the driver, which runs out of memory with
hundreds of thousands of small files. This module represents each file as a row instead. File I/O
goes through Arrow, so it only works for directories that pass ``can_reach``.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenforge.session import get_shuffle_partitions

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 2**20


def can_reach(root_uri: str) -> bool:
    """Return whether Arrow can open this directory. Some file systems are supported only by Hadoop."""
    try:
        filesystem, root = fs.FileSystem.from_uri(root_uri)
        return filesystem.get_file_info(root).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files(entries_df: DataFrame, root_uri: str) -> DataFrame:
    """Expand each row into one per file at or under its ``entry``, adding ``path``, ``size`` and ``modified_at``.

    Entries and paths are relative to the root. Files that Spark's readers treat as hidden are skipped.
    """
    schema = StructType(
        [
            *entries_df.schema,
            *StructType.fromDDL("path string, size bigint, modified_at bigint"),
        ]
    )

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(root_uri)
        prefix = f"{root.rstrip('/')}/"
        for batch in batches:
            for row_index, entry in enumerate(batch["entry"].to_pylist()):
                for files in batched(
                    _list_visible_files(filesystem, prefix + entry), _NAMES_PER_BATCH
                ):
                    metadata = [
                        (
                            f.path.removeprefix(prefix),
                            f.size,
                            (f.mtime_ns or 0) // 10**6,
                        )
                        for f in files
                    ]
                    columns = [
                        *batch.take([row_index] * len(files)).columns,
                        *map(pa.array, zip(*metadata)),
                    ]
                    yield pa.record_batch(columns, schema.names)

    files_df = entries_df.repartition(
        get_shuffle_partitions(entries_df.sparkSession), "entry"
    ).mapInArrow(list_partition_files, schema)
    return files_df.withColumn("modified_at", F.timestamp_millis("modified_at"))


def with_file_text(files_df: DataFrame, root_uri: str) -> DataFrame:
    """Read each ``path`` under the root into ``file_text``, decompressing based on the file extension."""
    schema = StructType([*files_df.schema, *StructType.fromDDL("file_text binary")])

    def read_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                with filesystem.open_input_stream(
                    f"{root.rstrip('/')}/{path}"
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "file_text", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    contents_df = files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "path"
    ).mapInArrow(read_partition_files, schema)
    return contents_df.withColumn(
        "file_text", F.expr("make_valid_utf8(string(file_text))")
    )


def _list_visible_files(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    entry = filesystem.get_file_info(path)
    for file_info in (
        [entry]
        if entry.is_file
        else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    ):
        if file_info.is_file and not any(
            map(_is_hidden, file_info.path.removeprefix(path).split("/"))
        ):
            yield file_info


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
