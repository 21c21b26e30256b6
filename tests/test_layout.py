"""Tests for file compaction and clustering."""

import math
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sha2, unhex

from corpuslake import compact
from corpuslake.plans.layout import CompactionResult, write_clustered
from corpuslake.queries import sql
from corpuslake.queries.housekeeping import cluster_by_score
from corpuslake.queries.inputs import accepted
from corpuslake.sources import VersionedTable
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.faults import SimulatedCrash, kill, get_current_file_sizes


def make_incompressible_df(spark, num_rows: int, files: int):
    """Build a DataFrame of incompressible rows so that file size scales with row count."""
    digest = unhex(sha2(col("id").cast("string"), 512))
    return spark.range(num_rows, numPartitions=files).withColumn("payload", digest)


def test_compaction_merges_small_files_and_preserves_rows(spark, awkward_tables, lake):
    lake.silver.replace(accepted(spark, awkward_tables).coalesce(1).repartition(40))
    original_df = lake.silver.read()
    assert compact(lake.silver) == CompactionResult(40, 40, 1, 1)
    assert lake.silver.read().schema == original_df.schema
    assert_rows_equal(lake.silver.read(), collect_sorted_rows(original_df))


def test_already_compacted_table_is_not_rewritten(spark, lake):
    lake.silver.replace(make_incompressible_df(spark, 10, files=1))
    assert compact(lake.silver) == CompactionResult(1, 0, 0, 1)
    assert lake.silver.version().number == 1


def test_compaction_bin_packs_to_target_size_and_skips_large_files(spark, lake):
    target_bytes = 100_000
    lake.silver.replace(make_incompressible_df(spark, 3000, files=2))
    large_file_sizes = get_current_file_sizes(lake.silver)
    lake.silver.append(make_incompressible_df(spark, 6000, files=30))
    total_bytes = sum(get_current_file_sizes(lake.silver).values())

    result = compact(lake.silver, target_bytes)
    sizes_after = get_current_file_sizes(lake.silver)
    assert (result.files_before, result.files_removed, result.files_after) == (
        32,
        30,
        len(sizes_after),
    )
    assert 1 < result.files_added and len(sizes_after) <= math.ceil(
        total_bytes / (target_bytes / 2)
    )
    assert large_file_sizes.items() <= sizes_after.items()
    assert all(
        size <= target_bytes
        for file, size in sizes_after.items()
        if file not in large_file_sizes
    )
    assert lake.silver.read().count() == 9000


def test_failed_compaction_leaves_table_and_session_config_unchanged(
    spark, lake, monkeypatch
):
    lake.silver.replace(make_incompressible_df(spark, 10, files=5))
    sizes_before = get_current_file_sizes(lake.silver)
    conf_before = spark.conf.getAll
    monkeypatch.setattr(VersionedTable, "commit", kill)
    with pytest.raises(SimulatedCrash):
        compact(lake.silver)
    assert (
        get_current_file_sizes(lake.silver) == sizes_before
        and lake.silver.read().count() == 10
    )
    assert spark.conf.getAll == conf_before


def test_compacting_a_missing_table_fails(lake):
    with pytest.raises(FileNotFoundError):
        compact(lake.silver)


def test_clustered_files_cover_consecutive_balanced_ranges(spark, any_tables):
    clustered_df = cluster_by_score(spark, any_tables)
    expected = run_sql(f"SELECT id, int_score, chars FROM {sql.silver()}", any_tables)
    assert_rows_equal(clustered_df.drop("file_no"), expected.fetchall())

    rows = collect_sorted_rows(clustered_df, "file_no", "int_score", "id")
    rows_per_file = Counter(row[0] for row in rows)
    rows_per_key = Counter(row[1:] for row in rows)
    assert (
        sorted(rows_per_file) == list(range(1, len(rows_per_file) + 1))
        and len(rows_per_file) <= 8
    )
    assert all(a[1:] < b[1:] for a, b in pairwise(rows) if a[0] != b[0])
    assert all(
        count <= len(rows) / 4 + max(rows_per_key.values())
        for count in rows_per_file.values()
    )


def test_clustered_files_are_sorted_and_keep_all_columns(spark, sample_tables, lake):
    silver_df = accepted(spark, sample_tables)
    write_clustered(silver_df, lake.silver, files=3)
    arrow_tables = [
        pq.ParquetFile(file).read() for file in get_current_file_sizes(lake.silver)
    ]
    assert len(arrow_tables) == 3
    for table in arrow_tables:
        keys = list(
            zip(table["int_score"].to_pylist(), table["id"].to_pylist(), strict=True)
        )
        assert keys == sorted(keys) and table.column_names == silver_df.columns
