"""Tests for writing WARC files and reading them through their index."""

import gzip
from pathlib import Path

import pytest

from brandloom.llm.kernels import warc_records
from brandloom.llm.web_archive import WebArchive, coalesce_reads
from tests.helpers import create_df
from tests.llm.corpora import index_by_id, generate_text

# Synthetic pages, including one whose content mimics a WARC record.
PAGES = {
    -1: (None, None),
    2: ("", ""),
    3: (
        "http://a.example/x y\r\nWARC-Type: revisit",
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n",
    ),
    4: ("http://a.example/é", generate_text(60_000, "long page")),
    **{10 + n: (f"http://b.example/{n}", "<p>naïve</p>") for n in range(30)},
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(page_id, *page, "x") for page_id, page in PAGES.items()]
    schema = "page_id long, url string, html string, digest string"
    return create_df(
        spark, schema, [*rows, rows[-1], (None, "http://c.example", "lost", None)]
    )


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    web_archive = WebArchive(spark, str(tmp_path_factory.mktemp("web") / "a crawl"))
    web_archive.write(pages, file_bytes=2000)
    return web_archive


def test_pages_round_trip_and_duplicates_refer_to_last_copy(archive):
    records = index_by_id(archive.read(archive.index()), "page_id")
    revisits = {
        page_id: record.refers_to
        for page_id, record in records.items()
        if record.payload is None
    }
    assert revisits == {-1: 2} | dict.fromkeys(range(10, 39), 39)
    assert records[-1][2:6] == ("revisit", 2, 0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")
    assert records[10].payload_bytes == records[39].payload_bytes == 13
    assert records[3][1:3] == (
        "http://a.example/x%20y%0D%0AWARC-Type:%20revisit",
        "response",
    )
    actual = index_by_id(
        archive.pages(archive.index().filter("page_id != 39")), "page_id"
    )
    assert {page_id: row.html for page_id, row in actual.items()} == {
        page_id: html or "" for page_id, (_, html) in PAGES.items() if page_id != 39
    }


def test_index_covers_valid_gzip_files_without_gaps_or_overlaps(archive):
    entries = archive.index().collect()
    files = list(Path(archive.folder, "records").iterdir())
    assert {file.name for file in files} == {entry.file for entry in entries}
    for file in files:
        ranges = sorted(
            (entry.offset, entry.length) for entry in entries if entry.file == file.name
        )
        assert [0, *map(sum, ranges)] == [
            *(offset for offset, _ in ranges),
            file.stat().st_size,
        ]
        assert gzip.decompress(file.read_bytes()).count(b"WARC-Record-ID") == len(
            ranges
        )


def test_small_payloads_are_always_response_records(spark, pages, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages, min_revisit_bytes=13)
    assert index_by_id(
        archive.index().dropna(subset="refers_to"), "page_id"
    ).keys() == {*range(10, 39)}


def test_read_partition_count_scales_with_total_record_size(archive):
    index = archive.index()
    num_tasks = 2 * archive.spark.sparkContext.defaultParallelism
    total_bytes = sum(entry.length for entry in index.collect())
    records = archive.read(index, task_bytes=total_bytes // num_tasks)
    assert records.rdd.getNumPartitions() >= num_tasks
    assert index_by_id(records, "page_id") == index_by_id(
        archive.read(index), "page_id"
    )


def test_coalesces_reads_of_nearby_records():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_reads(entries, max_gap=5, max_read=40)
    assert [len(group) for group in groups] == [3, 4, 1]


def test_rejects_corrupt_records():
    # Deliberately corrupt inputs: an incorrect digest, then a truncated gzip member.
    page = {
        "page_id": 1,
        "url": None,
        "payload": b"x",
        "payload_bytes": 1,
        "refers_to": None,
    }
    member = warc_records.encode(page | {"digest": bytes(20)}, "2024-01-01T00:00:00Z")
    for corrupt_member in (member, member[:-9]):
        with pytest.raises(warc_records.CorruptRecordError):
            warc_records.decode(corrupt_member)
