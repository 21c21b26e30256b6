"""Data sources and sinks."""

from corpuslake.sources.listing import list_objects
from corpuslake.sources.parquet import (
    ParquetFolder,
    read_shards,
    read_table,
    write_table,
)
from corpuslake.sources.schema_groups import file_schemas, read_by_schema
from corpuslake.sources.versioned import VersionedTable
from corpuslake.sources.warehouse import CatalogTable, JdbcTable, warehouse_table

LogTable = ParquetFolder | CatalogTable | JdbcTable
Table = LogTable | VersionedTable

__all__ = [
    "CatalogTable",
    "JdbcTable",
    "LogTable",
    "ParquetFolder",
    "Table",
    "VersionedTable",
    "file_schemas",
    "list_objects",
    "read_by_schema",
    "read_shards",
    "read_table",
    "warehouse_table",
    "write_table",
]
