"""Ingest source shards into the bronze landing zone."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
)

from corpuslake.errors import LandingError
from corpuslake.operators.changes import detect_shard_changes
from corpuslake.sources import ParquetFolder, filesystem, read_by_schema, read_shards
from corpuslake.sources.parquet import DATA_FILES

log = logging.getLogger(__name__)


def land(
    spark: SparkSession,
    source: str,
    destination: str,
    pattern: str = DATA_FILES,
    mixed_schemas: bool = False,
    name_depth: int = 1,
) -> set[str]:
    """Copy each matching shard into a folder named after it, and return the shard names.

    Rows are not cleaned, filtered or cast. Landing a shard again overwrites it without affecting
    other shards. With ``mixed_schemas``, column types may differ between files.

    A missing ``shard`` defaults to the last ``name_depth`` segments of the row's file path. If
    two files resolve to the same name, ``LandingError`` is raised before anything is written.
    """
    first_df, *remaining_dfs = read_source(
        spark, source, destination, pattern, mixed_schemas, name_depth
    )
    bronze = ParquetFolder(spark, destination)
    landed_shards = bronze.replace_shards(first_df)
    for df in remaining_dfs:
        # A shard can span files with different schemas, so append if this call already wrote to it.
        is_landed = col("shard").cast("string").isin(landed_shards)
        bronze.extend_shards(df.filter(is_landed))
        landed_shards |= bronze.replace_shards(df.filter(~is_landed))
    log.info("landed %d shard(s) in %s", len(landed_shards), destination)
    return landed_shards


def read_source(
    spark: SparkSession,
    source: str,
    destination: str,
    pattern: str,
    mixed_schemas: bool,
    name_depth: int,
) -> list[DataFrame]:
    """Read and validate the input for :func:`land`, returning one DataFrame per schema."""
    if filesystem.paths_overlap(spark, source, destination):
        raise ValueError(
            f"the source {source} and the landing zone {destination} overlap"
        )
    if mixed_schemas:
        source_dfs = read_by_schema(spark, source, pattern)
    else:
        source_dfs = [read_shards(spark, source, pattern)]
    _require_unique_shard_names(source_dfs, name_depth)
    return [with_shard_name(df, name_depth) for df in source_dfs]


def verify_landing(
    spark: SparkSession,
    source: str,
    destination: str,
    pattern: str = DATA_FILES,
    name_depth: int = 1,
) -> None:
    """Raise ``LandingError`` unless every source shard exists in bronze with identical rows."""
    delivery = with_shard_name(read_shards(spark, source, pattern), name_depth)
    changes_df = detect_shard_changes(
        ParquetFolder(spark, destination).read(), delivery, ignoring=()
    )
    mismatched_df = changes_df.filter(col("status") != "identical")
    count, example = mismatched_df.agg(F.count("*"), F.min("shard")).first()
    if count:
        raise LandingError(
            f"{count} shard(s) differ from their source, such as {example!r}"
        )


def with_shard_name(source_df: DataFrame, name_depth: int = 1) -> DataFrame:
    """Derive ``shard`` from the source file path where it is missing or null."""
    existing_cols = [col("shard")] if "shard" in source_df.columns else []
    return source_df.withColumn(
        "shard", coalesce(*existing_cols, _file_name(name_depth))
    )


def _file_name(depth: int) -> Column:
    path_suffix = substring_index("_metadata.file_path", "/", -depth)
    return url_decode(replace(path_suffix, lit("+"), lit("%2B")))


def _require_unique_shard_names(source_dfs: list[DataFrame], depth: int) -> None:
    def derive_missing_names(df: DataFrame) -> DataFrame:
        unnamed_df = df.filter(col("shard").isNull()) if "shard" in df.columns else df
        return unnamed_df.select(_file_name(depth).alias("name"), "_metadata.file_path")

    files_df = reduce(DataFrame.union, map(derive_missing_names, source_dfs))
    if files_df.isEmpty():
        return
    path_bounds = F.min("file_path").alias("one"), F.max("file_path").alias("other")
    if (
        collision := files_df.groupBy("name")
        .agg(*path_bounds)
        .filter("one != other")
        .first()
    ):
        raise LandingError(
            f"{collision['one']} and {collision['other']} would both land as {collision['name']!r}; "
            f"choose a name depth above {depth}, so that names include their folder"
        )
