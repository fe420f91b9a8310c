"""Append-only, merge-on-read tables in which each update writes only its delta.

Each change writes a new part (a directory of ORC files) and is committed by a small JSON record.
Reads sum or select the latest rows per key. When parts accumulate, the recent small ones are
compacted. Files are immutable, so a failed update leaves the table unchanged, and earlier
versions stay readable until a retention policy removes their parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandloom.operators.joins import filter_by_keys
from brandloom.sources.files import Location

MAX_PARTS = 8
# An older part is compacted unless it exceeds this multiple of the total size of all newer parts.
_SIZE_RATIO = 2


class MergeStrategy(Enum):
    """How rows from multiple changes are merged."""

    # Keep every row.
    ALL = "all"
    # Sum the non-key columns per key. A sum is null only if all its inputs are null.
    SUM = "sum"
    # Upsert: keep each key's rows from its latest change. A `deleted` tombstone removes the key.
    LATEST = "latest"


@dataclass(frozen=True)
class LedgerSpec:
    """Ledger definition. Files are sorted by `keys` to enable data skipping on the first key."""

    name: str
    columns: str
    keys: tuple[str, ...]
    resolve: MergeStrategy


class Ledger:
    """A versioned, single-writer table. Its `version` is the number of committed changes."""

    def __init__(self, spec: LedgerSpec, folder: Location):
        self.spec = spec
        self.folder = folder
        self.spark = folder.spark
        self._names = StructType.fromDDL(spec.columns).names
        self._stored = StructType.fromDDL(
            f"{spec.columns}, version int, deleted boolean"
        )

    def change_ids(self) -> list[str]:
        """Return all change IDs in commit order."""
        return [
            unquote(name.partition("-")[2].removesuffix(".json"))
            for name in self._records()
        ]

    @property
    def version(self) -> int:
        return len(self._records())

    def exists(self) -> bool:
        return self.version > 0

    def has(self, change_id: str) -> bool:
        return change_id in self.change_ids()

    def notes(self, version: int | None = None) -> dict:
        """Return the commit metadata for `version`, defaulting to the latest."""
        return self._record(version)["notes"]

    def read(
        self, keys_df: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). Empty before the first commit.

        `keys_df` holds a subset of the key columns and should be materialized. If given, rows
        with other keys are filtered out during the scan, before any shuffle.
        """
        parts = [part["name"] for part in self._record(version)["parts"]]
        df = self._read_parts(parts)
        if keys_df is not None:
            df = filter_by_keys(df, keys_df)
        df = self._resolved(df) if len(parts) > 1 else df
        return df.filter("NOT deleted").select(*self._names)

    def change(self, change_id: str) -> DataFrame:
        """Return the rows written by a single change."""
        version = self.change_ids().index(change_id) + 1
        return self._read_parts([self._record(version)["own"]]).select(*self._names)

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows written by all changes after `version`."""
        delta_parts = [
            self._record(v)["own"] for v in range(version + 1, self.version + 1)
        ]
        return self._read_parts(delta_parts).select(*self._names)

    def append(self, df: DataFrame, change_id: str, **notes) -> None:
        """Commit a change, idempotently by `change_id`. SUM ledgers expect one row per key."""
        if self.has(change_id):
            return
        version = self.version + 1
        deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        delta = self._write_part(
            df.withColumns({"version": F.lit(version), "deleted": deleted})
        )
        parts = self._compacted([*self._record(version - 1)["parts"], delta])
        commit_file = (
            self.folder / "_changes" / f"{version:010}-{quote(change_id, safe='')}.json"
        )
        commit_file.write_record({"own": delta["name"], "parts": parts, "notes": notes})

    def _records(self) -> list[str]:
        return [
            name
            for name in (self.folder / "_changes").names()
            if name.endswith(".json")
        ]

    def _record(self, version: int | None) -> dict:
        commit_files = self._records()[:version]
        if not commit_files:
            return {"parts": [], "notes": {}}
        return (self.folder / "_changes" / commit_files[-1]).read_record()

    def _read_parts(self, names: Sequence[str]) -> DataFrame:
        if not names:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._stored
            )
            return self.spark.range(0).select(*nulls).filter("false")
        paths = [(self.folder / name).path for name in names]
        return self.spark.read.schema(self._stored).orc(paths)

    def _write_part(self, df: DataFrame) -> dict:
        name = f"part-{uuid.uuid4().hex}"
        cols = (
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in self._stored
        )
        df.select(*cols).sortWithinPartitions(*self.spec.keys).write.orc(
            f"{self.folder}/{name}"
        )
        return {"name": name, "bytes": (self.folder / name).size()}

    def _resolved(self, df: DataFrame) -> DataFrame:
        keys = self.spec.keys
        if self.spec.resolve is MergeStrategy.SUM:
            sums = (F.sum(name).alias(name) for name in self._names if name not in keys)
            return df.groupBy(*keys, "deleted").agg(
                F.max("version").alias("version"), *sums
            )
        if self.spec.resolve is MergeStrategy.LATEST:
            latest_version = F.max("version").over(Window.partitionBy(*keys))
            return df.withColumn("latest", latest_version).filter("version = latest")
        return df

    def _compacted(self, parts: list[dict]) -> list[dict]:
        """Compact the newest parts. A large part is skipped until newer ones approach its size."""
        if len(parts) <= MAX_PARTS:
            return parts
        sizes, start = [part["bytes"] for part in parts], len(parts) - 2
        while start > 0 and sizes[start - 1] <= _SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        merged = self._resolved(
            self._read_parts([part["name"] for part in parts[start:]])
        )
        # Tombstones must be retained while an older part may still contain the key.
        return [
            *parts[:start],
            self._write_part(merged if start else merged.filter("NOT deleted")),
        ]
