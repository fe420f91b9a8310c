"""Output tables: plain folders of ORC or Parquet files that any consumer can read.

A table supports one writer at a time. Every write operation can be retried after a
failure without losing or duplicating rows. A table is overwritten by staging the new version
and swapping the two folders; the previous version is archived in `_versions`.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandloom.functions.days import parse_date
from brandloom.sources.files import Location
from brandloom.sources.ledgers import Ledger, LedgerSpec
from brandloom.sources.scratch import create_temp_folder

log = logging.getLogger(__name__)

# Takes the existing rows of the affected partitions and the changes; returns the merged rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class MissingTableError(RuntimeError):
    """Raised when a table was never written or its last write is incomplete."""


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of an output table.

    The table is partitioned by the `divided_by` column, if set. It is stored in the warehouse
    under its name, unless `folder` overrides the path.
    """

    name: str
    columns: str
    divided_by: str | None = None
    file_format: str = "orc"
    folder: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, file_format: str = "orc") -> TableSpec:
        """Build an unpartitioned spec from `df`, for schemas that are only known at runtime."""
        columns = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        return cls(name, columns, file_format=file_format)


class Warehouse:
    """A folder of output tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._used: set[TableSpec] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, create_temp_folder(spark).path)

    def subfolder(self, name: str) -> Warehouse:
        return Warehouse(self.spark, (self.root / name).path)

    def for_date(self, target_date: str | date) -> Run:
        """Return the run subfolder that holds the tables for a target date."""
        return Run(self, f"runs/{parse_date(target_date).isoformat()}")

    def __getitem__(self, spec: TableSpec | LedgerSpec) -> Table | Ledger:
        if isinstance(spec, LedgerSpec):
            return Ledger(spec, self.root / spec.name)
        self._used.add(spec)
        return self._table(spec)

    def _table(self, spec: TableSpec) -> Table:
        return Table(spec, self.root / (spec.folder or spec.name))

    def register_tables(self, database: str) -> None:
        """Register the non-ledger tables accessed through this instance in a metastore database."""
        for table in [self[spec] for spec in self._used]:
            if table.exists():
                table.register(database)


class Run(Warehouse):
    """The tables for one target date. A published table is moved, not copied, to the warehouse
    root and read from there. It is moved back to its run folder when it is superseded.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse.spark, (warehouse.root / name).path)
        self.warehouse = warehouse
        self.name = name

    def publish(self, spec: TableSpec) -> None:
        run_table = self[spec]
        published_table = self.warehouse[spec]
        if run_table.folder.path != published_table.folder.path:
            published_table.switch_to(run_table.folder)

    def _table(self, spec: TableSpec) -> Table:
        run_table = super()._table(spec)
        published_table = self.warehouse._table(spec)
        is_published = not run_table.exists() and published_table.made_by() == self.name
        return Table(
            spec, (published_table if is_published else run_table).folder, self.name
        )


class Table:
    """A stored table. It is committed once its folder contains the `_table.json` marker."""

    def __init__(self, spec: TableSpec, folder: Location, run: str | None = None):
        self.spec = spec
        self.folder = folder
        self.spark = folder.spark
        self._run = run
        self._marker = folder / "_table.json"
        self._pending = folder / "_merges" / "pending"
        self._receipts = folder / "_merges" / "done"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.columns)

    def exists(self) -> bool:
        return self._marker.exists()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others."""
        if not self.exists() or self._unfinished_merge():
            raise MissingTableError(f"{self.folder} holds no complete table")
        folders = [self.folder] if partitions is None else self._folders(partitions)
        if not folders:
            return self._no_rows()
        reader = self.spark.read.schema(self.spec.columns).format(self.spec.file_format)
        return self.own_columns(
            reader.load(list(map(str, folders)), basePath=self.folder.path)
        )

    def own_columns(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` to match the table schema."""
        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
            for f in self.schema
        )
        return df.selectExpr(*casts)

    def create_if_missing(self, change_id: str | None = None) -> None:
        """Write the commit marker if it is missing, whether or not the table has data."""
        if not self.exists():
            self._marker.write_record({"run": self._run, "first_change": change_id})

    def made_by(self) -> str | None:
        """Return the name of the run that wrote the table, if any."""
        return self._marker.read_record().get("run") if self.exists() else None

    def write(self, df: DataFrame, change_id: str | None = None, **report) -> None:
        """Overwrite the table and its report. On failure, the previous version stays in place."""
        target = (
            Table(self.spec, self.new_version(), self._run) if self.exists() else self
        )
        target._save(df, "static")
        if report:
            target.write_report(**report)
        target.create_if_missing(change_id)
        if target is not self:
            self.switch_to(target.folder)

    def overwrite(self, df: DataFrame, **report) -> DataFrame:
        """Overwrite the table with `write` and read it back."""
        self.write(df, **report)
        return self.read()

    def switch_to(self, source_folder: Location) -> None:
        """Swap in the folder of a committed table, using two renames."""
        if not self.folder.exists():
            source_folder.rename(self.folder)
            return
        run = self.made_by()
        archive_folder = self.new_version()
        if run not in (None, self._run) and self.folder.sibling(run).exists():
            original_folder = self.folder.sibling(run) / self.spec.name
            archive_folder = (
                archive_folder if original_folder.exists() else original_folder
            )
        self.folder.rename(archive_folder)
        try:
            source_folder.rename(self.folder)
        except BaseException:
            archive_folder.rename(self.folder)
            raise

    def new_version(self) -> Location:
        """Return a unique path under `_versions` for a staged or archived version."""
        versions_folder = self.folder.sibling("_versions") / self.spec.name
        versions_folder.make_folder()
        return versions_folder / uuid.uuid4().hex

    def partitions(self) -> list[str]:
        """List the table's partition values."""
        prefix = f"{self.spec.divided_by}="
        names = map(unquote, self.folder.names())
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    @contextmanager
    def replacing(self, partitions: Iterable[str]) -> Iterator[None]:
        """Wrap a write to the given partitions, then truncate those that received no rows.

        Spark's dynamic partition overwrite only replaces partitions present in the written data.
        """
        previous_listings = [
            (folder, folder.names()) for folder in self._folders(partitions)
        ]
        yield
        for folder, files in previous_listings:
            if folder.names() == files:
                empty_df = self._no_rows().drop(self.spec.divided_by)
                empty_df.write.save(folder.path, self.spec.file_format, "overwrite")
        self.create_if_missing()

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str], rebalance: bool = True
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all others unchanged.

        If `rebalance` is false, the rows are written without an extra shuffle.
        """
        partitions = list(partitions)
        with self.replacing(partitions):
            self._save(df, "dynamic", rebalance=rebalance and len(partitions) > 1)

    def replace_partition(self, df: DataFrame, value: str) -> DataFrame:
        """Overwrite one partition with `df`, which has no partition column, and read it back."""
        self.replace_partitions(
            df.withColumn(self.spec.divided_by, F.lit(value)), [value]
        )
        return self.read([value]).drop(self.spec.divided_by)

    def merge(
        self, changes: DataFrame, merge_fn: Combine, change_id: str | None = None
    ) -> None:
        """Upsert `changes` by overwriting the affected partitions with the result of `merge_fn`.

        Idempotent per `change_id`. The merged rows are fully staged before the table is modified,
        so an interrupted merge is completed by the next one and never applied on top of its own
        output. `changes` is read more than once, so it should be materialized or `staged`.
        """
        change_id = change_id or uuid.uuid4().hex
        if not self.exists():
            self.write(merge_fn(self._no_rows(), changes), change_id)
            return
        self.finish_merge()
        if self.has_merged(change_id):
            return
        partitions = self._partitions_of(changes)
        merged_df = self.own_columns(merge_fn(self.read(partitions), changes))
        merged_df.write.parquet(self._pending.path, "overwrite")
        (self._pending / "_change.json").write_record(
            {"id": change_id, "partitions": partitions}
        )
        self.finish_merge()

    def finish_merge(self) -> None:
        """Apply and commit the staged merge, if one is pending."""
        change = self._unfinished_merge()
        if change is not None:
            pending_df = self.spark.read.schema(self.schema).parquet(self._pending.path)
            self.replace_partitions(pending_df, change["partitions"])
            self._receipt(change["id"]).write_record(change)

    def has_merged(self, change_id: str) -> bool:
        """Return whether the change has been fully committed to the table."""
        if self._receipt(change_id).exists():
            return True
        return self.exists() and self._marker.read_record()["first_change"] == change_id

    def write_report(self, **metrics) -> None:
        """Log metrics for a newly written table and save them next to its data files."""
        log.info("%s: %s", self.spec.name, metrics)
        (self.folder / "_report.json").write_record(metrics)

    def has_report(self) -> bool:
        return (self.folder / "_report.json").exists()

    def read_report(self) -> dict:
        return (self.folder / "_report.json").read_record()

    def register(self, database: str) -> None:
        """Register the folder in the metastore as the external table `<database>.<name>`."""
        name = f"{database}.{self.spec.name}"
        partition_by = (
            f"PARTITIONED BY ({self.spec.divided_by})" if self.spec.divided_by else ""
        )
        location = self.folder.qualified()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.spec.columns}) "
            f"USING {self.spec.file_format} {partition_by} LOCATION :location",
            args={"name": name, "location": location},
        )
        details_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": name}
        )
        registered_path = details_df.filter("col_name = 'Location'").first().data_type
        if Location(self.spark, registered_path).qualified() != location:
            raise ValueError(
                f"the metastore already has a table {name}, stored at {registered_path}"
            )
        if self.spec.divided_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def _receipt(self, change_id: str) -> Location:
        return self._receipts / f"{quote(change_id, safe='')}.json"

    def _unfinished_merge(self) -> dict | None:
        change_file = self._pending / "_change.json"
        if not change_file.exists():
            return None
        change = change_file.read_record()
        return None if self.has_merged(change["id"]) else change

    def _partitions_of(self, df: DataFrame) -> list[str]:
        values_df = df.selectExpr(f"string({self.spec.divided_by})").distinct()
        return sorted(value for (value,) in values_df.collect())

    def _no_rows(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

    def _folders(self, partitions: Iterable[str]) -> list[Location]:
        requested = {f"{self.spec.divided_by}={value}" for value in partitions}
        return [
            self.folder / name
            for name in self.folder.names()
            if unquote(name) in requested
        ]

    def _save(self, df: DataFrame, overwrite_mode: str, rebalance: bool = True) -> None:
        df = self.own_columns(df)
        partition_col = self.spec.divided_by
        if partition_col and rebalance:
            # Coalesce small partitions into few files and split skewed ones across many tasks.
            df = df.hint("rebalance", partition_col)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.save(self.folder.path, self.spec.file_format, "overwrite", partition_col)
