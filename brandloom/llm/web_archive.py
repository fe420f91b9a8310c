"""Indexed storage of web pages in WARC files.

Writing produces an index with the file, offset, length, URL and digest of every record. Reading
takes any subset of index rows, sorts them by file and offset, and coalesces nearby records into
a single byte-range read. Archives are never scanned in full.

Tasks access the archive folder through pyarrow, so it must be on a file system that pyarrow
supports: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.llm.corpus import ddl_to_arrow_schema, prepare_corpus, encode_utf8
from brandloom.llm.kernels import warc_records
from brandloom.operators.joins import look_up_with_counts
from brandloom.sources.files import Location
from brandloom.sources.scratch import materialize, staging

INDEX_SCHEMA = (
    "page_id long, url string, payload_digest string, refers_to long,"
    " file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary"
)
FILE_BYTES = 1 << 30
FILE_RECORDS = 100_000
# Reading through a gap of this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20
TASK_BYTES = 128 << 20
# File byte ranges are hash-partitioned across tasks; several ranges per task reduce skew.
_RANGES_PER_TASK = 16


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_file(
    pages: Iterator[dict], folder: str, warc_date: str, file_bytes: int
) -> list[dict]:
    """Write pages to one file, up to its size or record limit, and return their index entries.

    The file is written to a temporary path and renamed to its content hash once complete, so
    task retries are idempotent.
    """
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    hasher = hashlib.sha1()
    entries = []
    offset = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in pages:
            member = warc_records.encode(page, warc_date)
            stream.write(member)
            hasher.update(member)
            entry = {
                "page_id": page["page_id"],
                "url": warc_records.encode_target_uri(page["url"]),
                "payload_digest": warc_records.base32(page["digest"]),
                "refers_to": page["refers_to"],
            }
            entries.append(entry | {"offset": offset, "length": len(member)})
            offset += len(member)
            if offset >= file_bytes or len(entries) == FILE_RECORDS:
                break
    filename = f"{hasher.hexdigest()}.warc.gz"
    fs.move(temp_path, f"{path}/{filename}")
    return [entry | {"file": filename} for entry in entries]


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def coalesce_reads(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, into byte-range reads."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _partition_record_locations(index_df: DataFrame, task_bytes: int) -> DataFrame:
    """Split record locations into sorted partitions that each cover about `task_bytes` of data.

    By default, Spark would size partitions by the index rows, which are far smaller.
    """
    locations = materialize(index_df.select("file", "offset", "length"))
    total_bytes = locations.select(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / task_bytes),
        locations.sparkSession.sparkContext.defaultParallelism,
    )
    range_id = F.expr(f"offset DIV {math.ceil(task_bytes / _RANGES_PER_TASK)}")
    return locations.repartition(num_partitions, "file", range_id).sortWithinPartitions(
        "file", "offset"
    )


@dataclass(frozen=True)
class WebArchive:
    """A folder with the WARC files in `records` and their Parquet index in `index`."""

    spark: SparkSession
    folder: str

    @property
    def _records(self) -> Location:
        return Location(self.spark, self.folder) / "records"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write a record for each page (page_id, url, html). The index must not already exist.

        The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
        `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response
        record and the others become revisit records. Pages without a URL have no target URI
        header. Rows with a null id are dropped, duplicate ids keep the row with the greatest
        html, and other columns are ignored.

        The archive is complete once its index is written. Empty input produces an empty index.
        """
        captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
        schema = ddl_to_arrow_schema(INDEX_SCHEMA)
        self._records.make_folder()
        folder = self._records.qualified()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            for first_row in rows:
                entries = _write_file(
                    chain([first_row], rows), folder, warc_date, file_bytes
                )
                yield pa.RecordBatch.from_pylist(entries, schema)

        pages = prepare_corpus(
            pages.select("page_id", "url", "html"), "page_id", "html"
        ).select(
            F.col("page_id").cast("long"),
            "url",
            encode_utf8("html").alias("payload"),
            F.length(encode_utf8("html")).alias("payload_bytes"),
            F.unhex(F.sha1(encode_utf8("html"))).alias("digest"),
        )
        with staging() as stage:
            dedup_candidates = pages.filter(F.col("payload_bytes") >= min_revisit_bytes)
            digests = stage(dedup_candidates.select("page_id", "digest"))
            canonical_id = F.max("page_id").alias("refers_to")
            digest_groups = digests.groupBy("digest").agg(
                canonical_id, F.count("*").alias("count")
            )
            duplicates = look_up_with_counts(
                digests, stage(digest_groups.filter("count > 1")), "digest", "page_id"
            )
            revisits = stage(
                duplicates.filter("page_id < refers_to").select("page_id", "refers_to")
            )
            records = pages.join(revisits, "page_id", "left").sortWithinPartitions(
                "page_id"
            )
            records.mapInArrow(write_files, INDEX_SCHEMA).write.parquet(
                f"{self.folder}/index"
            )

    def index(self) -> DataFrame:
        """Return one INDEX_SCHEMA row per record. Filter or join it to select records to read."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(
        self,
        index_df: DataFrame,
        max_gap: int = MAX_GAP_BYTES,
        max_read: int = MAX_READ_BYTES,
        task_bytes: int = TASK_BYTES,
    ) -> DataFrame:
        """Read the records in `index_df` as RECORD_SCHEMA rows; revisits have no payload.

        Uses one task per `task_bytes` of selected records, and at least one per core.
        A checksum or digest mismatch fails the job with `CorruptRecordError`.
        """
        folder = self._records.qualified()
        schema = ddl_to_arrow_schema(RECORD_SCHEMA)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, path = _resolve_filesystem(folder)
            for filename, entries in groupby(_iter_rows(batches), itemgetter("file")):
                with fs.open_input_file(f"{path}/{filename}") as file:
                    for group in coalesce_reads(entries, max_gap, max_read):
                        start = group[0]["offset"]
                        data = file.read_at(_end_offset(group[-1]) - start, start)
                        members = (
                            data[entry["offset"] - start : _end_offset(entry) - start]
                            for entry in group
                        )
                        records = [warc_records.decode(member) for member in members]
                        yield pa.RecordBatch.from_pylist(records, schema)

        return _partition_record_locations(index_df, task_bytes).mapInArrow(
            read_ranges, RECORD_SCHEMA
        )

    def pages(self, index_df: DataFrame) -> DataFrame:
        """Return page_id, url and html for the rows in `index_df`, with revisits resolved.

        Each response is read once, regardless of how many selected records refer to it.
        """
        requested = index_df.selectExpr(
            "page_id", "url", "coalesce(refers_to, page_id) AS response"
        )
        ref_counts = requested.groupBy("response").count()
        locations = self.index().join(
            ref_counts, F.col("page_id") == F.col("response"), "left_semi"
        )
        payloads = self.read(locations).selectExpr(
            "page_id AS response", "string(payload) AS html"
        )
        resolved = look_up_with_counts(
            requested,
            materialize(payloads.join(ref_counts, "response")),
            "response",
            "page_id",
        )
        return resolved.select("page_id", "url", "html")
