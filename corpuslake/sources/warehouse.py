"""Catalog and JDBC warehouse tables, written directly from the executors."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from corpuslake.errors import SchemaError
from corpuslake.sources import filesystem
from corpuslake.sources.filesystem import ManagedFolder
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.parquet import observe_row_count, write_table
from corpuslake.sources.scratch import materialize_with_totals


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session catalog, backed by Parquet files under ``location``."""

    spark: SparkSession
    name: str
    location: str

    def read(self) -> DataFrame:
        """Read the table from the catalog by name."""
        return self.spark.table(self.name)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table is missing."""
        if self._exists():
            return self.read().select(*schema.names)
        return create_literal_df(self.spark, [], schema)

    def replace(self, rows: DataFrame) -> int:
        """Create or overwrite the table and return the number of rows written.

        The table location is switched only after the new files are fully written, so a failed
        load leaves the previous data readable.
        """
        table_exists = self._exists()
        if table_exists and self.read().dtypes != rows.dtypes:
            raise SchemaError(
                f"{self.name} holds {self.read().dtypes}, not {rows.dtypes}"
            )
        folder = self._new_folder()
        row_count = write_table(rows, folder)
        if table_exists:
            statement = (
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_literal(folder)}"
            )
            self.spark.sql(statement, args={"name": self.name})
        else:
            self.spark.catalog.createTable(self.name, folder, "parquet", rows.schema)
        return row_count

    def append_run(self, rows: DataFrame, run_id: int) -> int:
        """Append a run's rows, skipping the write if the table already contains ``run_id``."""
        if not self._exists():
            return self.replace(rows)
        if _contains_run(self.read(), run_id):
            return 0
        rows, observation = observe_row_count(rows.select(*self.read().columns))
        rows.write.insertInto(self.name)
        return observation.get["rows"]

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _new_folder(self) -> str:
        return filesystem.qualify_path(
            self.spark, ManagedFolder(self.spark, self.location, "load").path
        )


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC. ``options`` are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self) -> DataFrame:
        """Read the table. Filters and column selections are pushed down to the database."""
        return self.spark.read.jdbc(self.url, self.name, properties=dict(self.options))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, first creating an empty table if it is missing."""
        self._load(create_literal_df(self.spark, [], schema), "ignore")
        return self.read().select(*schema.names)

    def replace(self, rows: DataFrame) -> int:
        """Truncate and reload the table, and return the number of rows written.

        The input is materialized before the table is truncated. A task that fails after committing
        its transaction is retried and inserts duplicates, so the final row count is validated.
        """
        rows, totals = materialize_with_totals(rows, loaded=count("*"))
        self._load(rows, "overwrite")
        count_query = f"(SELECT COUNT(*) AS row_total FROM {self.name}) counted"
        actual_count = self.spark.read.jdbc(
            self.url, count_query, properties=dict(self.options)
        ).first()[0]
        if actual_count != totals["loaded"]:
            raise RuntimeError(
                f"{self.name} holds {actual_count} rows after loading {totals['loaded']}"
            )
        return totals["loaded"]

    def append_run(self, rows: DataFrame, run_id: int) -> int:
        """Append a run's rows, skipping the write if the table already contains ``run_id``."""
        if _contains_run(self.read_or_empty(rows.schema), run_id):
            return 0
        rows, totals = materialize_with_totals(rows, loaded=count("*"))
        self._load(rows, "append")
        return totals["loaded"]

    def _load(self, rows: DataFrame, mode: str) -> None:
        properties = {
            "truncate": "true",
            "numPartitions": str(self.connections),
            **self.options,
        }
        rows.write.jdbc(self.url, self.name, mode, properties)


def warehouse_table(
    spark: SparkSession, warehouse: str, name: str, location: str
) -> CatalogTable | JdbcTable:
    """Return the table ``name`` in ``warehouse``, which is a JDBC URL or a catalog database."""
    if warehouse.startswith("jdbc:"):
        return JdbcTable(spark, warehouse, name)
    return CatalogTable(spark, f"{warehouse}.{name}", location)


def define_view(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_cols: Sequence[str],
    condition: str,
) -> None:
    """Create or update a view over the Parquet partitions that match a SQL condition.

    The folder is registered as an external table alongside the view, one per schema version, and
    the view is switched atomically. Readers only need catalog access and Parquet support.
    """
    location = filesystem.qualify_path(spark, location)
    columns = {
        f"`{column.name.replace('`', '``')}`": column.dataType for column in schema
    }
    column_defs = [
        f"{column} {dtype.simpleString()}" for column, dtype in columns.items()
    ]
    column_defs += [f"{partition_col} string" for partition_col in partition_cols]
    definition_hash = zlib.crc32(repr((location, column_defs)).encode())
    external_table = (
        f"IDENTIFIER({_quote_literal(f'{name}_files_{definition_hash:08x}')})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({', '.join(column_defs)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_quote_literal(location)}"
    )
    spark.sql(f"MSCK REPAIR TABLE {external_table} SYNC PARTITIONS")
    ddl_command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW IDENTIFIER({_quote_literal(name)}) AS "
        f"SELECT {', '.join(columns)} FROM {external_table} WHERE {condition}"
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _contains_run(df: DataFrame, run_id: int) -> bool:
    return not df.filter(col("run_id") == run_id).isEmpty()
