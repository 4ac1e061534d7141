import gzip
import io
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from screenforge.errors import MalformedFileError, OutputExistsError
from screenforge.llm.queries import warc_round_trip
from screenforge.llm.warc.archive import read_manifest, read_warc
from screenforge.llm.warc.records import Capture, build_page_record, read_pages
from screenforge.llm.warc.shards import ShardRanges
from screenforge.llm.warc.writer import WarcSettings, write_warc
from tests.llm.support import LONG_TEXT, sort_rows, make_pages_df, random_text

SETTINGS = WarcSettings(file_bytes=6000, min_shards=4)
COPIED = "é" * 50
TWICE = random_text(1, 40)
NAMELESS = random_text(2, 40)
# Each case is (page ID, URL, HTML, expected record type, expected ID of the referenced page).
CASES = [
    (7, "http://example.com/7", COPIED, "revisit", -3),
    (-3, "http://example.com/first", COPIED, "response", None),
    (None, "http://example.com/none", COPIED, "revisit", -3),
    (8, None, "x" * 99, "response", None),
    (9, "", "x" * 99, "response", None),
    (
        10,
        "http://example.com/a b\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\n\x00",
        "response",
        None,
    ),
    (11, "http://example.com/null", None, "response", None),
    (0, "http://example.com/empty", "", "response", None),
    (13, "http://example.com/twice", TWICE, "response", None),
    (13, "http://example.com/twice", TWICE, "revisit", 13),
    (13, "http://example.com/same-id", "other", "response", None),
    (None, None, NAMELESS, "response", None),
    (None, None, NAMELESS, "revisit", None),
    (14, "http://example.com/long", LONG_TEXT, "response", None),
    *(
        (n, f"http://example.com/{n}", random_text(n, 100), "response", None)
        for n in range(100, 200)
    ),
    *((n, f"http://example.com/{n}", COPIED, "revisit", -3) for n in range(200, 260)),
]
PAGES = [case[:3] for case in CASES]


def read_archive_files(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("pages") / "an archive"
    write_warc(make_pages_df(spark, PAGES), str(archive_dir), SETTINGS)
    return archive_dir


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, archive):
    rows = read_warc(spark, str(archive)).collect()
    payloads = {row.record_id: row.payload for row in rows}
    assert len(payloads) == len(rows)
    actual = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        + (payloads[r.refers_to_record or r.record_id],)
        for r in rows
    ]
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            sha256(payload).hexdigest(),
            record_type,
            refers_to,
            payload,
        )
        for page_id, _, html, record_type, refers_to in CASES
    ]
    assert sort_rows(actual) == sort_rows(expected)
    edge_case_urls = {row.url for row in rows if row.page_id in (8, 9, 10)}
    assert edge_case_urls == {None, "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9"}


def test_files_are_sorted_size_limited_and_listed_in_the_manifest(spark, archive):
    files = read_archive_files(archive)
    manifest = read_manifest(spark, str(archive)).collect()
    assert {e.file: e.sha256 for e in manifest} == {
        name: sha256(data).hexdigest() for name, data in files.items()
    }
    assert all(
        entry.n_bytes <= SETTINGS.file_bytes or entry.n_pages == 1 for entry in manifest
    )
    assert 1 < len({entry.shard for entry in manifest}) < len(manifest)
    page_ids = [
        page.page_id
        for data in files.values()
        for page in read_pages(io.BytesIO(gzip.decompress(data)))
    ]
    assert page_ids == sorted(page_ids, key=lambda page_id: (page_id is None, page_id))
    assert [path.name for path in archive.parent.iterdir()] == [archive.name]
    assert not list(archive.rglob("*.tmp"))


def test_output_bytes_are_independent_of_input_order_and_partitioning(
    spark, archive, tmp_path
):
    write_warc(
        make_pages_df(spark, PAGES[::-1]).repartition(7),
        str(tmp_path / "again"),
        SETTINGS,
    )
    assert read_archive_files(tmp_path / "again") == read_archive_files(archive)


def test_shard_sizes_are_balanced(spark):
    df = spark.range(20_000).selectExpr(
        "lpad(id, 5, '0') AS key", "IF(id < 2000, 5000, 500) AS size"
    )
    ranges = ShardRanges.of(df, shard_bytes=2_000_000, min_shards=2)
    sizes = [
        row[1]
        for row in df.groupBy(ranges.shard_of(F.col("key"))).sum("size").collect()
    ]
    assert len(sizes) == 10
    assert max(sizes) < 2.5 * min(sizes)


def test_failed_write_leaves_no_output_and_existing_archive_is_not_overwritten(
    spark, archive, tmp_path
):
    with pytest.raises(PythonException):
        write_warc(
            make_pages_df(spark, PAGES[:3]),
            str(tmp_path / "out"),
            replace(SETTINGS, compression_level=99),
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(OutputExistsError):
        write_warc(make_pages_df(spark, PAGES[:3]), str(archive))


# Simulate corruption by replacing bytes in a valid record.
@pytest.mark.parametrize(
    "damage", [(b"hello", b"jello"), (b"hello", b"hell"), (b"WARC/1.1", b"WARC/9.9")]
)
def test_rejects_corrupt_records(damage):
    record = build_page_record(
        Capture(1, None, sha256(b"hello").hexdigest()), b"hello", SETTINGS.date
    )
    with pytest.raises(MalformedFileError):
        list(read_pages(io.BytesIO(record.replace(*damage))))


def test_empty_input_writes_an_empty_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "out")).collect() == []
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_warc_round_trip_preserves_payload_sizes_and_digests(spark, corpus_dir):
    pages_df = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    expected = pages_df.selectExpr(
        "page_id", "octet_length(html)", "sha2(html, 256)"
    ).collect()
    assert sort_rows(
        row[:3] for row in warc_round_trip(spark, corpus_dir).collect()
    ) == sort_rows(expected)
