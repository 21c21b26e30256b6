"""Tests for Parquet folders, versioned tables, warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, lpad

from corpuslake import ConcurrentWriteError, SchemaError
from corpuslake.sources import (
    CatalogTable,
    JdbcTable,
    ParquetFolder,
    VersionedTable,
    filesystem,
    read_by_schema,
    read_shards,
    read_table,
    write_table,
)
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from corpuslake.sources.versioned import PART, collect_partition_ids
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    data_files,
    with_task_failure,
    get_current_file_sizes,
)
from tests.tables import (
    DRIFTED_SCHEMA,
    EDGE_CASE_SHARDS,
    make_document,
    make_df,
    write_parquet_file,
)


def make_numbers_df(spark, *values, run_id=0):
    return create_literal_df(
        spark, [(run_id, value) for value in values], "run_id bigint, n bigint"
    )


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "folder"))


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "it's 100% [versioned]"))


@pytest.fixture
def gold(lake):
    return lake.gold


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogTable(
        spark, f"default.t_{uuid4().hex}", str(tmp_path / "the table's files")
    )


@pytest.fixture
def jdbc(spark, tmp_path):
    """Return an in-memory Derby table. Derby ships with Spark and needs no server or port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcTable(spark, "jdbc:derby:memory:tests;create=true", f"t_{uuid4().hex}")


@pytest.mark.parametrize("kind", ["folder", "versioned", "catalog", "jdbc"])
def test_replace_overwrites_existing_rows(spark, request, kind):
    table = request.getfixturevalue(kind)
    for values in ([1, 2, 2], [None, 3], []):
        assert table.replace(make_numbers_df(spark, *values)) == len(values)
        assert_rows_equal(table.read(), [(0, value) for value in values])


@pytest.mark.parametrize("kind", ["gold", "versioned", "catalog", "jdbc"])
def test_failed_replace_preserves_existing_rows(spark, request, kind):
    table = request.getfixturevalue(kind)
    table.replace(make_numbers_df(spark, 1))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(with_task_failure(make_numbers_df(spark, 2, 3).repartition(2)))
    assert_rows_equal(table.read(), [(0, 1)])


@pytest.mark.parametrize("kind", ["folder", "catalog", "jdbc"])
def test_append_run_is_idempotent(spark, request, kind):
    table = request.getfixturevalue(kind)
    assert table.read_or_empty(make_numbers_df(spark).schema).isEmpty()
    for run_id in (1, 2, 2, 1):
        table.append_run(make_numbers_df(spark, 5, 5, run_id=run_id), run_id)
    assert_rows_equal(table.read(), [(1, 5), (1, 5), (2, 5), (2, 5)])


def test_catalog_table_rejects_schema_mismatch(spark, catalog):
    catalog.replace(make_numbers_df(spark, 1))
    with pytest.raises(SchemaError):
        catalog.replace(make_numbers_df(spark, 1).drop("n"))


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_tables_round_trip_in_any_format(spark, tmp_path, format):
    path = str(tmp_path / "table")
    assert write_table(make_numbers_df(spark, 1, 2), path, format) == 2
    assert collect_sorted_rows(read_table(spark, path, format), "n") == [(1,), (2,)]


def test_reading_missing_versioned_table_raises(versioned):
    assert not versioned.exists()
    with pytest.raises(FileNotFoundError):
        versioned.read()


def test_uncommitted_files_are_not_visible(spark, versioned):
    versioned.replace(make_numbers_df(spark, 1))
    uncommitted_path = versioned.draft().path
    write_table(make_numbers_df(spark, 2), uncommitted_path)
    versioned.append(make_numbers_df(spark, 3))
    assert collect_sorted_rows(versioned.read(), "n") == [(1,), (3,)]
    assert versioned.unused_folders() == [uncommitted_path]


def test_self_overwrite_preserves_reader_snapshot(spark, versioned):
    versioned.replace(make_numbers_df(spark, 1, 2))
    snapshot_df = versioned.read()
    versioned.replace(snapshot_df.withColumn("n", col("n") * 10))
    assert collect_sorted_rows(versioned.read(), "n") == [(10,), (20,)]
    assert collect_sorted_rows(snapshot_df, "n") == [(1,), (2,)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, versioned):
    versioned.replace(make_numbers_df(spark, 1))
    versioned.append(make_numbers_df(spark, 2).withColumn("note", lit("new")))
    with pytest.raises(SchemaError, match="column n "):
        versioned.append(make_numbers_df(spark, 3).withColumn("n", lit("three")))
    assert_rows_equal(versioned.read(), [(0, 1, None), (0, 2, "new")])


def test_only_target_partitions_are_replaced_and_metadata_lists_no_files(
    spark, versioned
):
    versioned.replace(
        make_numbers_df(spark, 0, 1, 2).withColumn(PART, lpad("n", 3, "0"))
    )
    sizes_before = get_current_file_sizes(versioned)
    partition_ids = collect_partition_ids(versioned.located().filter("n = 1"))
    versioned.replace_parts(partition_ids, make_numbers_df(spark, 7))
    with pytest.raises(ConcurrentWriteError):
        versioned.commit([], make_numbers_df(spark).schema, replacing=partition_ids)
    assert collect_sorted_rows(versioned.read(), "n") == [(0,), (2,), (7,)]
    [replaced_file] = sizes_before.keys() - get_current_file_sizes(versioned).keys()
    assert versioned.unused_folders() == [str(replaced_file.parent)]
    assert (
        "parquet" not in repr(versioned.version())
        and len(versioned.version().writes) == 2
    )

    versioned.replace_parts(
        collect_partition_ids(versioned.located().filter("n < 3")),
        make_numbers_df(spark, 8),
    )
    assert collect_sorted_rows(versioned.read(), "n") == [(7,), (8,)]
    assert versioned.unused_folders() == [str(replaced_file.parent.parent)]


def test_catalog_entry_tracks_commits_without_copying_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "it's named"))
    name = f"t_{uuid4().hex}"

    def read_from_catalog():
        return spark.newSession().sql(f"SELECT * FROM {name}")

    table.replace(make_numbers_df(spark, 1, 2).withColumn(PART, lpad("n", 3, "0")))
    mtimes_before = data_files(tmp_path)
    table.expose(name)
    assert_rows_equal(read_from_catalog(), [(0, 1), (0, 2)])
    assert data_files(tmp_path) == mtimes_before

    table.replace_parts(
        collect_partition_ids(table.located().filter("n = 1")),
        make_numbers_df(spark, 3),
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(with_task_failure(make_numbers_df(spark, 4, 5).repartition(2)))
    assert_rows_equal(read_from_catalog(), [(0, 2), (0, 3)])
    table.replace(make_numbers_df(spark, 6).selectExpr("string(n) AS `a b`"))
    assert read_from_catalog().columns == ["a b"] and collect_sorted_rows(
        read_from_catalog()
    ) == [("6",)]
    table.commit([], make_numbers_df(spark).schema)
    assert read_from_catalog().isEmpty()


def test_shards_with_edge_case_names_can_be_replaced_and_emptied(spark, folder):
    folder.replace_shards(
        make_df(spark, [make_document("old", shard=name) for name in EDGE_CASE_SHARDS])
    )
    assert folder.shard_folders().count() == len(EDGE_CASE_SHARDS)
    unchanged_shard, replaced_shard, *emptied_shards = EDGE_CASE_SHARDS
    folder.replace_shards(
        make_df(spark, [make_document("new", shard=replaced_shard)]),
        delivered=emptied_shards,
    )
    assert collect_sorted_rows(folder.read(), "id", "shard") == [
        ("new", replaced_shard),
        ("old", unchanged_shard),
    ]


def test_read_shards_expands_glob_and_merges_schemas(spark, tmp_path):
    write_table(make_numbers_df(spark, 1), str(tmp_path / "day-1"))
    write_table(
        make_numbers_df(spark, 2).withColumn("note", lit("x")), str(tmp_path / "day-2")
    )
    write_table(make_numbers_df(spark, 3), str(tmp_path / "other"))
    assert_rows_equal(
        read_shards(spark, str(tmp_path / "day-*")), [(0, 1, None), (0, 2, "x")]
    )


def test_files_are_grouped_by_schema(spark, tmp_path):
    write_parquet_file(tmp_path / "a [1] 100%.parquet", [make_document("a")])
    write_parquet_file(
        tmp_path / "b.parquet", [make_document(7, int_score="3")], DRIFTED_SCHEMA
    )
    write_parquet_file(tmp_path / "deeper" / "c+é.parquet", [make_document("c")])
    groups = read_by_schema(spark, str(tmp_path))
    assert [collect_sorted_rows(group, "id") for group in groups] == [
        [("a",), ("c",)],
        [(7,)],
    ]
    with pytest.raises(FileNotFoundError):
        read_by_schema(spark, str(tmp_path), "*.orc")


def test_folder_with_uniform_schema_is_read_as_single_path(spark, tmp_path):
    for name in "abc":
        write_parquet_file(
            tmp_path / "usual" / f"{name}.parquet", [make_document(name)]
        )
        write_parquet_file(
            tmp_path / "drifted" / f"{name}.parquet",
            [make_document(7, int_score="3")],
            DRIFTED_SCHEMA,
        )
    for group in read_by_schema(spark, str(tmp_path)):
        assert "(1 paths)" in group._jdf.queryExecution().executedPlan().toString()
        assert group.count() == 3
    assert [
        group.count() for group in read_by_schema(spark, f"{tmp_path}/*/a.parquet")
    ] == [1, 1]


def test_files_on_hadoop_only_filesystem_are_grouped_by_schema(
    spark, tmp_path, configure
):
    write_parquet_file(tmp_path / "a.parquet", [make_document("a")])
    write_parquet_file(
        tmp_path / "b.parquet", [make_document(7, int_score="3")], DRIFTED_SCHEMA
    )
    write_parquet_file(tmp_path / "c.parquet", [make_document("c")])
    configure({"fs.viewfs.mounttable.tests.link./zone": tmp_path.as_uri()})
    groups = read_by_schema(spark, "viewfs://tests/zone")
    assert [collect_sorted_rows(group, "id") for group in groups] == [
        [("a",), ("c",)],
        [(7,)],
    ]


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_session_config_overrides_write_defaults(
    spark, folder, configure, chosen, codec
):
    configure({"spark.sql.parquet.compression.codec": chosen} if chosen else {})
    conf_before = spark.conf.getAll
    folder.replace(make_df(spark, [make_document()]).select("landed_at"))
    [file] = data_files(folder.path)
    column = pq.read_metadata(file).row_group(0).column(0)
    assert column.compression == codec and column.statistics.has_min_max
    assert spark.conf.getAll == conf_before


def test_overlap_compares_whole_path_segments(spark):
    assert filesystem.paths_overlap(spark, "/lake/a/b", "file:/lake/a/")
    assert not filesystem.paths_overlap(spark, "/lake/a", "/lake/ab")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert_rows_equal(materialize(make_numbers_df(spark, 1)), [(0, 1)])
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert not data_files(new_scratch_path(spark, "trial"))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
