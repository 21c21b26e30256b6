"""Temporary storage for the intermediate tables of one operator call."""

from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from corpuslake.session import overriding
from corpuslake.sources.filesystem import ManagedFolder, join, escape_glob
from corpuslake.sources.scratch import materialize, ensure_checkpoint_dir

# Once a result is in shared storage, its upstream shuffle files only waste disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows can be megabytes wide, so the writer checks sizes often and keeps row groups small.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """A context manager that writes temporary tables to shared storage and deletes them on exit.

    Storing a table truncates its lineage, so losing an executor recomputes at most one step.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedFolder(spark, ensure_checkpoint_dir(spark), "work")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary Parquet table for reuse within this workspace."""
        self._tables += 1
        path = join(self._folder.path, f"table-{self._tables}")
        with overriding(self.spark, SHUFFLE_CLEANUP_CONF):
            df.write.options(**WIDE_ROW_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def store_with_totals(
        self, df: DataFrame, **aggs: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return global aggregates computed in the same pass."""
        observation = Observation()
        stored_df = self.store(
            df.observe(observation, *(agg.alias(name) for name, agg in aggs.items()))
        )
        return stored_df, observation.get

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a reliable checkpoint that outlives the workspace."""
        with overriding(self.spark, SHUFFLE_CLEANUP_CONF):
            return materialize(df)
