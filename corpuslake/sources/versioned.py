"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory exposes a missing or partial table, and the job cannot read from
the path it overwrites. Instead, each write goes to a new directory, and a small numbered manifest
lists the writes that make up the table. Readers use the latest manifest and never see an
incomplete write.

The directories are ordinary partitions, ``table_write=ID/table_part=NAME``. Each partition holds
a shard, an ID bucket or the output of a few tasks, and is always replaced in full. Superseded
partitions are excluded by a partition filter, so updates do not make a table slower to open.

A table supports one writer at a time. This module never deletes data; see ``unused_folders``.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    floor,
    lit,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from corpuslake.errors import ConcurrentWriteError
from corpuslake.schemas import merge_schemas
from corpuslake.sources import filesystem
from corpuslake.sources.filesystem import ManagedFolder
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.parquet import strict_load, write_table
from corpuslake.sources.warehouse import define_view

WRITE, PART = "table_write", "table_part"
# Marks partitions that may contain rows from any shard. No shard directory uses this prefix.
MIXED_PARTITION_PREFIX = "~~"

_PARTITION_ID_EXPR = f"concat({WRITE}, '/', {PART})"
_TASKS_PER_PARTITION = 8


def mixed_partition(name: str = "tasks", index: Column | None = None) -> Column:
    """Build a ``PART`` value. The default keeps partitions near 1 GB without a shuffle."""
    index = (
        floor(spark_partition_id() / _TASKS_PER_PARTITION) if index is None else index
    )
    return concat(lit(f"{MIXED_PARTITION_PREFIX}{name}-"), index.cast("string"))


def collect_partition_ids(df: DataFrame) -> list[str]:
    """Return the distinct partition IDs of rows read with :meth:`VersionedTable.located`."""
    return [part for (part,) in df.selectExpr(_PARTITION_ID_EXPR).distinct().collect()]


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table's writes, superseded partitions, last runs and catalog names."""

    number: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    writes: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)
    last_runs: dict[str, int] = field(default_factory=dict)
    names: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class VersionedTable:
    """A table whose readers always see a consistent snapshot.

    Writes are partitioned by the ``PART`` column if present; otherwise they form one partition.
    """

    spark: SparkSession
    path: str

    def version(self) -> TableVersion:
        """Return the current manifest, or version 0 before the first commit."""
        names = filesystem.list_child_names(
            self.spark, filesystem.join(self.path, "_versions")
        )
        numbers = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if not numbers:
            return TableVersion()
        return TableVersion(
            **filesystem.read_json(self.spark, self._version_file(max(numbers)))
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.located().drop(WRITE, PART)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame before the first commit."""
        if self.exists():
            return self.read().select(*schema.names)
        return create_literal_df(self.spark, [], schema)

    def located(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot or the given partitions, including ``WRITE`` and ``PART``."""
        version = self._committed()
        schema = (
            StructType.fromJson(version.schema).add(WRITE, "string").add(PART, "string")
        )
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", self.path)
        )
        if parts is None:
            return self._load(reader, version.writes).filter(
                _current_version_predicate(version)
            )
        write_ids = {_get_write_id(part) for part in parts}
        return self._load(reader, write_ids).filter(
            _in_predicate(_PARTITION_ID_EXPR, parts)
        )

    def part_sizes(self) -> DataFrame:
        """Return ``files`` and ``bytes`` totals per current ``part`` without opening data files."""
        version = self._committed()
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        regex = rf"/{WRITE}=([^/]+)/{PART}=([^/]+)/[^/]+\z"
        files_df = self._load(reader, version.writes).withColumns(
            {
                WRITE: regexp_extract("path", regex, 1),
                PART: regexp_extract("path", regex, 2),
            }
        )
        files_by_part = files_df.filter(_current_version_predicate(version)).groupBy(
            expr(_PARTITION_ID_EXPR).alias("part")
        )
        return files_by_part.agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def replace(self, rows: DataFrame, last_run: dict[str, int] | None = None) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self.replace_parts(None, rows, last_run)

    def append(self, rows: DataFrame, last_run: dict[str, int] | None = None) -> int:
        """Append rows without rewriting existing data."""
        return self.replace_parts((), rows, last_run)

    def replace_parts(
        self,
        parts: Collection[str] | None,
        rows: DataFrame,
        last_run: dict[str, int] | None = None,
    ) -> int:
        """Replace the given partitions (all if ``None``) and return the number of rows written."""
        staging_dir = self.draft()
        row_count = write_partitions(rows, staging_dir)
        self.commit([staging_dir], rows.drop(WRITE, PART).schema, parts, last_run)
        return row_count

    def holds_run(self, writer: str, run_id: int) -> bool:
        """Return whether ``writer`` has committed this run or a later one as its ``last_run``."""
        last_run_id = self.version().last_runs.get(writer)
        return last_run_id is not None and last_run_id >= run_id

    def draft(self) -> ManagedFolder:
        """Return a new staging directory in the table, invisible to readers until committed."""
        return ManagedFolder(self.spark, self.path, f"{WRITE}=data")

    def commit(
        self,
        staging_dirs: Collection[ManagedFolder],
        schema: StructType,
        replacing: Collection[str] | None = None,
        last_run: dict[str, int] | None = None,
    ) -> None:
        """Commit staged writes, superseding the partitions in ``replacing`` (all if ``None``).

        Writers that need idempotency record their name and run ID in ``last_run``.
        """
        current = self.version()
        write_ids, superseded = [
            folder.path.rpartition("=")[2] for folder in staging_dirs
        ], set()
        changed_ids = {*write_ids, *map(_get_write_id, replacing or ())}
        if replacing is not None:
            if not changed_ids <= {*write_ids, *current.writes} or {*replacing} & {
                *current.superseded
            }:
                raise ConcurrentWriteError(
                    f"parts of {self.path} were replaced meanwhile"
                )
            write_ids, superseded = current.writes + write_ids, {
                *current.superseded,
                *replacing,
            }
            schema = merge_schemas(StructType.fromJson(current.schema), schema)
        empty_ids = {
            write_id
            for write_id in changed_ids
            if self._parts_in(write_id) <= superseded
        }
        self._switch(
            current,
            schema=schema.jsonValue(),
            writes=[write_id for write_id in write_ids if write_id not in empty_ids],
            superseded=sorted(
                part for part in superseded if _get_write_id(part) not in empty_ids
            ),
            last_runs=current.last_runs | (last_run or {}),
        )

    def expose(self, name: str) -> None:
        """Register a catalog view that tracks the latest version without copying data."""
        current = self._committed()
        if name not in current.names:
            self._define(name, current)
        self._switch(current, names=sorted({*current.names, name}))

    def unused_folders(self) -> list[str]:
        """List directories safe to expire: superseded partitions and old or incomplete writes."""
        current = self.version()
        child_names = filesystem.list_child_names(self.spark, self.path)
        unused = {name for name in child_names if name.startswith(f"{WRITE}=")}
        unused -= {f"{WRITE}={write_id}" for write_id in current.writes}
        unused |= {
            f"{WRITE}={part}".replace("/", f"/{PART}=") for part in current.superseded
        }
        return [filesystem.join(self.path, name) for name in sorted(unused)]

    def _switch(self, current: TableVersion, **changes) -> None:
        updated = replace(current, number=current.number + 1, **changes)
        try:
            filesystem.create_json(
                self.spark, self._version_file(updated.number), asdict(updated)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} got another version meanwhile"
            ) from error
        for name in updated.names:
            self._define(name, updated)

    def _define(self, name: str, version: TableVersion) -> None:
        condition = f"{_in_predicate(WRITE, version.writes)} AND {_current_version_predicate(version)}"
        schema = StructType.fromJson(version.schema)
        define_view(self.spark, name, self.path, schema, (WRITE, PART), condition)

    def _parts_in(self, write_id: str) -> set[str]:
        names = filesystem.list_child_names(self.spark, self._folder(write_id))
        return {
            f"{write_id}/{name.partition('=')[2]}"
            for name in names
            if name.startswith(PART)
        }

    def _committed(self) -> TableVersion:
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"no table at {self.path}")
        return version

    def _load(self, reader, write_ids: Collection[str]) -> DataFrame:
        paths = [
            filesystem.escape_glob(self._folder(write_id)) for write_id in write_ids
        ]
        return strict_load(self.spark, reader, paths)

    def _folder(self, write_id: str) -> str:
        return filesystem.join(self.path, f"{WRITE}={write_id}")

    def _version_file(self, number: int) -> str:
        return filesystem.join(self.path, "_versions", f"{number:010d}.json")


def write_partitions(rows: DataFrame, staging_dir: ManagedFolder) -> int:
    """Write ``rows`` to a staging directory and return the number of rows written."""
    if PART in rows.columns:
        return write_table(rows.drop(WRITE), staging_dir.path, partition_by=[PART])
    return write_table(
        rows, filesystem.join(staging_dir.path, f"{PART}={MIXED_PARTITION_PREFIX}all")
    )


def _current_version_predicate(version: TableVersion) -> str:
    return f"NOT ({_in_predicate(_PARTITION_ID_EXPR, version.superseded)})"


def _in_predicate(expression: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate. Write and partition IDs never need escaping."""
    return f"{expression} IN ({', '.join(map(repr, values))})" if values else "false"


def _get_write_id(part: str) -> str:
    return part.partition("/")[0]
