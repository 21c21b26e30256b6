"""Table definitions for one corpus, derived from a mode and a storage root."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from corpuslake.sources import (
    LogTable,
    ParquetFolder,
    Table,
    VersionedTable,
    warehouse_table,
)
from corpuslake.sources.filesystem import join

DEV = "DEV"


@dataclass(frozen=True)
class Lakehouse:
    """The tables that jobs read and write. Override a single table with ``dataclasses.replace``."""

    spark: SparkSession
    root: str
    mode: str
    bronze: ParquetFolder
    silver: VersionedTable
    dead_letters: ParquetFolder
    quarantine: ParquetFolder
    held_shards: ParquetFolder
    audit_log: LogTable
    hold_log: LogTable
    gold: Table
    name_depth: int = 1

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        mode: str = DEV,
        *,
        bronze: str | None = None,
        warehouse: str | None = None,
        name_depth: int = 1,
    ) -> "Lakehouse":
        """Configure a lakehouse under ``root``, which may be on any Hadoop file system.

        ``bronze`` overrides the landing zone path. ``warehouse``, a catalog database or JDBC URL,
        stores gold and the logs; it is ignored in ``DEV`` mode. ``name_depth`` is the number of
        trailing segments of a source file's path used as its shard name.
        """
        mode = mode.upper()

        def resolve_table(
            layer: str, name: str, table_cls: type = ParquetFolder
        ) -> Table:
            if warehouse is None or mode == DEV:
                return table_cls(spark, join(root, layer, name))
            return warehouse_table(
                spark, warehouse, name, join(root, "warehouse", name)
            )

        return cls(
            spark,
            root,
            mode,
            bronze=ParquetFolder(spark, bronze or join(root, "bronze")),
            silver=VersionedTable(spark, join(root, "silver")),
            dead_letters=ParquetFolder(spark, join(root, "dlq")),
            quarantine=ParquetFolder(spark, join(root, "quarantine")),
            held_shards=ParquetFolder(spark, join(root, "held")),
            audit_log=resolve_table("audit", "audit_log"),
            hold_log=resolve_table("audit", "hold_log"),
            gold=resolve_table("gold", "domain_quality_profile", VersionedTable),
            name_depth=name_depth,
        )

    @property
    def accumulates_rejects(self) -> bool:
        """Whether dead letters accumulate across refine runs. ``DEV`` keeps only the latest run."""
        return self.mode != DEV

    def refined(self, *columns: str | Column) -> DataFrame:
        """Return the union of silver and the dead letters, tagged with a ``destination`` column."""
        silver = self.silver.read().select(*columns, lit("silver").alias("destination"))
        return silver.union(self.dead_letters.read().select(*columns, lit("dlq")))

    def path(self, *parts: str) -> str:
        """Return a path under the storage root."""
        return join(self.root, *parts)

    def state(self, name: str) -> VersionedTable:
        """Return a table that stores a job's report or its state between runs."""
        return VersionedTable(self.spark, self.path("state", name))
