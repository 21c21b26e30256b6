"""Compact and cluster a table's files without changing its rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, split_part

from corpuslake.operators.storage import TARGET_FILE_BYTES
from corpuslake.session import overriding
from corpuslake.sources import VersionedTable
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.scratch import materialize_with_totals
from corpuslake.sources.versioned import PART, mixed_partition

log = logging.getLogger(__name__)

SCORE_LAYOUT = ("int_score", "id")


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts in storage before and after a compaction."""

    files_before: int
    files_removed: int
    files_added: int
    files_after: int


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Merge a table's small files into files of about ``target_bytes``.

    Partitions whose files average at least half that size are skipped. No documents are shuffled:
    the scan bin-packs the other files into tasks of the target size, and each task writes one file.
    Readers see the old files until the new ones are complete.
    """
    if target_bytes <= 0:
        raise ValueError("target_bytes must be positive")
    sizes_df, totals = materialize_with_totals(table.part_sizes(), files=F.sum("files"))
    fragmented_df = sizes_df.filter(col("bytes") < col("files") * (target_bytes / 2))
    file_counts = dict(fragmented_df.select("part", "files").collect())
    files_before = files_after = totals["files"] or 0
    files_removed = sum(file_counts.values()) if sum(file_counts.values()) > 1 else 0
    if files_removed:
        bin_packing_conf = {
            "spark.sql.files.maxPartitionBytes": target_bytes,
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.files.minPartitionNum": 1,
        }
        with overriding(table.spark, bin_packing_conf):
            table.replace_parts(
                file_counts,
                table.located(file_counts).withColumn(PART, mixed_partition()),
            )
        files_after = table.part_sizes().agg(F.sum("files")).first()[0] or 0
    files_added = files_after - files_before + files_removed
    log.info(
        "compacted %s: %d file(s) removed, %d added",
        table.path,
        files_removed,
        files_added,
    )
    return CompactionResult(files_before, files_removed, files_added, files_after)


def write_clustered(
    df: DataFrame, table: VersionedTable, files: int, by: Sequence[str] = SCORE_LAYOUT
) -> int:
    """Overwrite a table with at most ``files`` sorted files, range-partitioned on ``by``.

    Filters on the leading column can then skip most files using min/max statistics. There are only
    six scores, so the clustering key includes the id to let a frequent score span many files.
    """
    partitioned_df = df.repartitionByRange(files, *by).withColumn(
        PART, mixed_partition()
    )
    return table.replace(partitioned_df.sortWithinPartitions(PART, *by))


def with_file_numbers(table: VersionedTable) -> DataFrame:
    """Read a clustered table and add ``file_no``, the 1-based file index in range order."""
    df = table.read()
    # Spark names files part-NNNNN-... by partition id, which here identifies the range.
    range_ids = sorted(
        {int(uri.rpartition("/")[2].split("-")[1]) for uri in df.inputFiles()}
    )
    lookup_df = create_literal_df(
        table.spark, enumerate(range_ids, start=1), "file_no int, _range int"
    )
    range_id = split_part("_metadata.file_name", lit("-"), lit(2)).cast("int")
    return (
        df.withColumn("_range", range_id)
        .join(broadcast(lookup_df), "_range")
        .drop("_range")
    )
