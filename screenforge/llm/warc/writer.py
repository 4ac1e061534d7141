"""Sharded WARC writer. The same pages and settings produce byte-identical files.

Pages are shuffled once, range-partitioned by ``page_id``. Duplicates are detected from digests alone, and
a narrow reference row identifying the original goes through the same shuffle and sorts just before its
page. Payloads are therefore never joined, and a payload with millions of duplicates causes no skew.

Each task writes its files under temporary names and renames them on completion. Retries produce identical
bytes, so it does not matter which attempt commits. The manifest lists the files from the attempts that
Spark accepted. Once it is written, the archive is published with a single rename.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import arrow_type, bytes_of, slices
from screenforge.llm.warc.archive import (
    MANIFEST,
    MANIFEST_SCHEMA,
    executor_uri,
    read_manifest,
)
from screenforge.llm.warc.records import (
    Capture,
    gzip_member,
    build_info_record,
    build_page_record,
)
from screenforge.llm.warc.shards import ShardRanges
from screenforge.operators.joins import lookup_join
from screenforge.storage.publish import publishing
from screenforge.storage.scratch import materialize

_HEADER_BYTES = 500


@dataclass(frozen=True)
class WarcSettings:
    """Writer settings. ``file_bytes`` caps compressed file size; ``shard_bytes`` is uncompressed size per task."""

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 4_000_000_000
    min_shards: int = 24
    min_revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"
    prefix: str = "pages"

    def file_name(self, shard: int, file_index: int) -> str:
        return f"{self.prefix}-{shard:05d}-{file_index:05d}.warc.gz"


def write_warc(
    pages_df: DataFrame,
    path: str,
    settings: WarcSettings = WarcSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Write one record per row of ``pages_df`` to the new directory ``path`` and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is
    written as a response and the others as revisits. Null ids sort last, ties are broken by URL, and a
    duplicate row is a revisit of its first occurrence. Null html becomes an empty payload, and a null or
    empty URL is written as ``about:blank``. A file exceeds ``file_bytes`` only if a single page does.
    Empty input produces only an empty manifest.
    """
    spark = pages_df.sparkSession
    records_df = _with_sort_key(pages_df)
    metadata_df = records_df.select(
        "key", "page_id", "url", "digest", F.length("payload").alias("size")
    )
    metadata_df = materialize(metadata_df, "page-outlines")
    sizes_df = metadata_df.withColumn("size", F.col("size") + _HEADER_BYTES)
    ranges = ShardRanges.of(sizes_df, settings.shard_bytes, settings.min_shards)
    sorted_df = (
        records_df.unionByName(
            _find_revisit_originals(metadata_df, settings.min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("shard", ranges.shard_of(F.col("key")))
        .repartitionById(len(ranges), F.col("shard"))
        .sortWithinPartitions("key", F.isnull("original"), "url")
    )
    schema = pa.schema(arrow_type(MANIFEST_SCHEMA))
    with publishing(spark, path, overwrite) as staging_path:
        write_partition = partial(
            _write_shard, executor_uri(spark, staging_path), settings, schema
        )
        sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(
            f"{staging_path}/{MANIFEST}"
        )
    return read_manifest(spark, path)


def _with_sort_key(pages_df: DataFrame) -> DataFrame:
    """Add a ``key`` column that sorts pages by id (nulls last) and then by payload digest."""
    records_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        bytes_of("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    unsigned_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(1 << 63))), 16, "0")
    return records_df.withColumn(
        "key", F.concat(F.coalesce(unsigned_id, F.lit("null")), "digest")
    )


def _find_revisit_originals(metadata_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each key with a duplicated payload to the ``original`` page for that payload."""
    eligible_df = metadata_df.filter(F.col("size") >= min_bytes)
    originals_df = (
        eligible_df.groupBy("digest")
        .agg(
            F.expr("min(struct(isnull(page_id) AS no_id, page_id, url)) AS original"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    return lookup_join(eligible_df, originals_df, ["digest"]).select("key", "original")


def _write_shard(
    directory_uri: str,
    settings: WarcSettings,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = fs.FileSystem.from_uri(directory_uri)
    rows = (
        row
        for batch in batches
        for batch_slice in slices(batch)
        for row in batch_slice.to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        for name, members in groupby(
            _assign_output_files(
                shard, _iter_gzip_members(shard_rows, settings), settings
            ),
            itemgetter(0),
        ):
            entry = _write_file(
                filesystem,
                directory,
                name,
                (member[1:] for member in members),
                settings,
            )
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "shard": shard, **entry}], schema
            )


def _iter_gzip_members(
    rows: Iterable[dict], settings: WarcSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the id and compressed record of each page."""
    for _, key_rows in groupby(rows, itemgetter("key")):
        original_ref = capture = None
        for row in key_rows:
            if row["original"]:
                original_ref = row["original"]
                continue
            repeat = capture.repeat + 1 if capture and capture.url == row["url"] else 0
            capture = Capture(row["page_id"], row["url"], row["digest"], repeat)
            original = original_ref and Capture(
                original_ref["page_id"], original_ref["url"], row["digest"]
            )
            record = build_page_record(
                capture,
                row["payload"],
                settings.date,
                None if original == capture else original,
            )
            yield capture.page_id, gzip_member(record, settings.compression_level)


def _build_warcinfo_member(name: str, settings: WarcSettings) -> bytes:
    return gzip_member(
        build_info_record(name, settings.date), settings.compression_level
    )


def _assign_output_files(
    shard: int, members: Iterable[tuple], settings: WarcSettings
) -> Iterator[tuple]:
    """Yield each member with its file name, rolling over to a new file when the member would not fit."""
    name, n_files, remaining_bytes = None, 0, 0
    for page_id, member in members:
        if len(member) > remaining_bytes:
            name = settings.file_name(shard, n_files)
            n_files = n_files + 1
            remaining_bytes = settings.file_bytes - len(
                _build_warcinfo_member(name, settings)
            )
        remaining_bytes -= len(member)
        yield name, page_id, member


def _write_file(
    filesystem: fs.FileSystem,
    directory: str,
    name: str,
    members: Iterator[tuple],
    settings: WarcSettings,
) -> dict:
    # The staging directory's parent is deleted after publishing, which cleans up files from failed attempts.
    temp_path = f"{directory}-{name}.{uuid.uuid4().hex}.tmp"
    first_page = next(members)
    warcinfo = _build_warcinfo_member(name, settings)
    digest, n_bytes = sha256(warcinfo), len(warcinfo)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        sink.write(warcinfo)
        for n_pages, (page_id, member) in enumerate(
            chain([first_page], members), start=1
        ):
            n_bytes += sink.write(member)
            digest.update(member)
    filesystem.move(temp_path, f"{directory}/{name}")
    return {
        "n_pages": n_pages,
        "first_page_id": first_page[0],
        "last_page_id": page_id,
        "n_bytes": n_bytes,
        "sha256": digest.hexdigest(),
    }
