"""Read a WARC archive's manifest and the pages in the files it lists."""

import gzip
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from screenforge.errors import MalformedFileError
from screenforge.llm.kernels import SLICE_BYTES, arrow_type
from screenforge.llm.warc.records import Page, read_pages
from screenforge.session import get_shuffle_partitions
from screenforge.storage.files import FileSystem

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file string, shard int, n_pages bigint, first_page_id bigint, last_page_id bigint, "
    "n_bytes bigint, sha256 string"
)

_PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, refers_to_record string, payload binary, file string"
)
_ROW_BYTES = 500


def executor_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an Arrow file system URI. Arrow supports HDFS, S3, GCS, Azure and shared mounts."""
    scheme, _, rest = FileSystem(spark, path).uri_of(path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's manifest, which has one row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{path}/{MANIFEST}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Return one row per page with the ``Page`` fields and source ``file``. Revisits have a null payload.

    Files are streamed, so they need not fit in memory. All digests are verified even if ``with_payloads``
    is false. The job fails if a file is missing, corrupt or inconsistent with its manifest entry.
    """
    manifest_df = read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    read_partition = partial(
        _read_files, executor_uri(spark, path), with_payloads, arrow_type(_PAGE_SCHEMA)
    )
    return manifest_df.mapInArrow(read_partition, _PAGE_SCHEMA)


def _read_files(
    directory_uri: str,
    with_payloads: bool,
    row_type: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = fs.FileSystem.from_uri(directory_uri)
    rows, batch_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for page in _read_file(filesystem, f"{directory}/{entry['file']}", entry):
            rows.append(
                (
                    *(page if with_payloads else page._replace(payload=None)),
                    entry["file"],
                )
            )
            batch_bytes += page.payload_bytes + _ROW_BYTES
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _read_file(filesystem: fs.FileSystem, path: str, entry: dict) -> Iterator[Page]:
    n_pages = 0
    with filesystem.open_input_file(path) as source, gzip.open(source) as stream:
        if source.size() != entry["n_bytes"]:
            raise MalformedFileError(
                f"{path} has {source.size()} bytes instead of {entry['n_bytes']}"
            )
        for n_pages, page in enumerate(read_pages(stream), start=1):
            yield page
    if n_pages != entry["n_pages"]:
        raise MalformedFileError(
            f"{path} has {n_pages} pages instead of {entry['n_pages']}"
        )
