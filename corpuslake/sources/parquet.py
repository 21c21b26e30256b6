"""Plain folders of Parquet files, which any engine can read."""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, regexp_extract
from pyspark.sql.types import StructType

from corpuslake.session import get_unset_settings, overriding
from corpuslake.sources import filesystem
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.shard_folders import (
    SCHEMA_ONLY_FOLDER,
    SHARD_FOLDER,
    get_shard_folder_name,
    with_shard_folder,
)

DATA_FILES = "*.parquet"

_RUN_FOLDER = "run_folder"
_RUN_ID_PATH_PATTERN = rf"/(?:run-|{_RUN_FOLDER}=)(-?\d+)/[^/]+\z"

_WRITE_DEFAULTS = {
    # With zstd level 1, text is about 30% smaller than with Snappy at a similar speed.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let a task write several partitions concurrently instead of sorting the text rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def read_shards(
    spark: SparkSession,
    path: str | list[str],
    pattern: str = DATA_FILES,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Recursively read the Parquet files matching ``pattern`` at ``path``, which may be a glob.

    Without an explicit schema, all file schemas are merged so that no column is silently dropped.
    Partition discovery is disabled. Missing or corrupt input raises an error regardless of the
    session's settings.
    """
    reader = spark.read.format("parquet").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    reader = (
        reader.option("mergeSchema", True) if schema is None else reader.schema(schema)
    )
    return strict_load(spark, reader, path)


def strict_load(
    spark: SparkSession, reader: DataFrameReader, paths: str | list[str]
) -> DataFrame:
    """Call ``reader.load``, failing on missing or corrupt files instead of skipping them."""
    with limit_listing_parallelism(spark):
        return reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False).load(
            paths
        )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """In local mode, default to one file listing task per core instead of one per folder."""
    sc = spark.sparkContext
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": sc.defaultParallelism
    }
    return overriding(
        spark,
        get_unset_settings(spark, settings) if sc.master.startswith("local") else {},
    )


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a table by path, in any format that the cluster has a data source for."""
    return spark.read.format(format).load(path)


def write_table(
    rows: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options: str,
) -> int:
    """Write a table by path and return the row count observed during the write."""
    rows, observation = observe_row_count(rows)
    save(rows, path, format, mode, partition_by, **options)
    return observation.get["rows"]


def save(
    rows: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Call ``rows.write.save`` with defaults tuned for text. Session settings take precedence."""
    spark = rows.sparkSession
    with overriding(spark, get_unset_settings(spark, _WRITE_DEFAULTS)):
        rows.write.save(path, format, mode, list(partition_by) or None, **options)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric named ``rows``, available after an action on the DataFrame."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


@dataclass(frozen=True)
class ParquetFolder:
    """A table made of all Parquet files under a folder.

    Each run and shard has its own subfolder, so rewriting one replaces only its rows.
    """

    spark: SparkSession
    path: str

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows, raising an error if the folder is missing."""
        return read_shards(self.spark, self.path, schema=schema)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read all rows with ``schema``, or return an empty DataFrame if the folder is missing."""
        if filesystem.exists(self.spark, self.path):
            return self.read(schema)
        return create_literal_df(self.spark, [], schema)

    def read_without_runs(self, schema: StructType | str, up_to: int) -> DataFrame:
        """Like :meth:`read_or_empty`, but prune the files of runs with an id <= ``up_to``."""
        if not filesystem.exists(self.spark, self.path):
            return create_literal_df(self.spark, [], schema)
        run_id = regexp_extract(
            "_metadata.file_path", _RUN_ID_PATH_PATTERN, 1
        ).try_cast("bigint")
        return self.read(schema).filter(run_id.isNull() | (run_id > up_to))

    def replace(self, rows: DataFrame, by_shard: bool = False) -> int:
        """Overwrite the table in place. Use a versioned table if the overwrite must be atomic."""
        if by_shard:
            sharded_df = with_shard_folder(rows)
            if row_count := write_table(
                sharded_df, self.path, "parquet", "overwrite", [SHARD_FOLDER]
            ):
                return row_count
        return write_table(rows, self.path, mode="overwrite")

    def append_run(self, rows: DataFrame, run_id: int) -> int:
        """Append a run's rows idempotently: reusing a run id overwrites its earlier output."""
        return write_table(
            rows, filesystem.join(self.path, f"run-{run_id}"), mode="overwrite"
        )

    def append_run_by_shard(self, rows: DataFrame, run_id: int) -> int:
        """Like :meth:`append_run`, but sharded so :meth:`replace_shards` also replaces the rows."""
        run_folder = f"{_RUN_FOLDER}={run_id}"
        existing_folders = filesystem.list_matching_paths(
            self.spark, self.path, f"{SHARD_FOLDER}=*/{run_folder}"
        )
        run_df, observation = observe_row_count(
            rows.withColumn(_RUN_FOLDER, lit(run_id))
        )
        written_shards = self._overwrite_folders(run_df, _RUN_FOLDER)
        self._leave_empty(
            rows,
            set(existing_folders)
            - {
                f"{get_shard_folder_name(shard)}/{run_folder}"
                for shard in written_shards
            },
        )
        return observation.get["rows"]

    def replace_shards(
        self, rows: DataFrame, delivered: Collection[str] = ()
    ) -> set[str]:
        """Overwrite the shards present in ``rows`` and return their names.

        Shards listed in ``delivered`` are overwritten even if they now have no rows. No other
        shard is read or written. There is no shuffle, so a large shard stays spread across tasks.
        """
        written_shards = self._overwrite_folders(rows)
        stale_folders = {
            get_shard_folder_name(shard) for shard in set(delivered) - written_shards
        }
        self._leave_empty(rows, stale_folders and stale_folders & self._shard_folders())
        return written_shards

    def extend_shards(self, rows: DataFrame) -> None:
        """Append rows to their shards, keeping the existing data."""
        save(
            with_shard_folder(rows),
            self.path,
            mode="append",
            partition_by=[SHARD_FOLDER],
        )

    def is_sharded(self) -> bool:
        """Return whether the table is partitioned by shard."""
        return bool(self._shard_folders())

    def shard_folders(self) -> DataFrame:
        """List the shard partition values in a ``folder`` column, without opening any file."""
        names = ([name.partition("=")[2]] for name in self._shard_folders())
        return create_literal_df(self.spark, names, "folder string")

    def _overwrite_folders(self, rows: DataFrame, *subpartition_cols: str) -> set[str]:
        observation = Observation()
        shard_names = collect_set(col("shard").cast("string")).alias("shards")
        observed_df = with_shard_folder(rows).observe(observation, shard_names)
        partition_cols = [SHARD_FOLDER, *subpartition_cols]
        save(
            observed_df,
            self.path,
            "parquet",
            "overwrite",
            partition_cols,
            partitionOverwriteMode="dynamic",
        )
        return set(observation.get["shards"])

    def _leave_empty(self, rows: DataFrame, folders: set[str]) -> None:
        for folder in folders if self.is_sharded() else [SCHEMA_ONLY_FOLDER]:
            empty_df = create_literal_df(self.spark, [], rows.schema)
            save(empty_df, filesystem.join(self.path, folder), mode="overwrite")

    def _shard_folders(self) -> set[str]:
        names = filesystem.list_child_names(self.spark, self.path)
        return {name for name in names if name.startswith(f"{SHARD_FOLDER}=")}
