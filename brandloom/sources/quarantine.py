"""Route validated rows to accepted and quarantined tables in a single write."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.sources.tables import TableSpec, Warehouse


@dataclass(frozen=True)
class QuarantineTables:
    """Two tables derived from `spec`, stored under verdict=accepted and verdict=quarantined."""

    spec: TableSpec

    @property
    def accepted(self) -> TableSpec:
        return self._with_verdict("accepted")

    @property
    def quarantined(self) -> TableSpec:
        return self._with_verdict("quarantined")

    def store(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Accept rows with `status` 'ok', quarantine the rest, and return the union of both tables.

        Overwrites the given partitions (all by default) only after every row has been written.
        """
        accepted = warehouse[self.accepted]
        quarantined = warehouse[self.quarantined]
        if partitions is None:
            partitions = accepted.partitions() + quarantined.partitions()
        verdict = F.expr("if(status = 'ok', 'accepted', 'quarantined')")
        writer = (
            accepted.own_columns(df)
            .withColumn("verdict", verdict)
            .write.partitionBy("verdict", self.spec.divided_by)
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
        )
        with accepted.replacing(partitions), quarantined.replacing(partitions):
            writer.save(
                (warehouse.root / self.spec.name).path,
                self.spec.file_format,
                "overwrite",
            )
        return accepted.read().unionByName(quarantined.read())

    def _with_verdict(self, verdict: str) -> TableSpec:
        name = self.spec.name
        return replace(
            self.spec, name=f"{verdict}_{name}", folder=f"{name}/verdict={verdict}"
        )
