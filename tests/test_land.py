"""Tests for ingesting source shards into the bronze layer."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from corpuslake import LandingError, land
from corpuslake.plans.land import verify_landing
from corpuslake.schemas import BRONZE
from corpuslake.sources import read_by_schema
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import data_files
from tests.tables import DRIFTED_SCHEMA, make_document, write_parquet_file

SCHEMA_WITHOUT_SHARD = StructType([field for field in BRONZE if field.name != "shard"])


def test_landing_is_idempotent_and_matches_source(spark, any_tables, lake):
    source = f"{any_tables}/bronze_docs.parquet"
    source_df = spark.read.parquet(source)
    for _ in range(2):
        land(spark, source, lake.bronze.path)
    assert lake.bronze.read().schema == source_df.schema
    assert_rows_equal(lake.bronze.read(), collect_sorted_rows(source_df))


def test_shards_are_named_after_files_matching_glob(spark, tmp_path, lake):
    for name in ("web 1+1%.parquet", "web-2.parquet", "other.parquet"):
        write_parquet_file(
            tmp_path / "source" / name, [make_document(name)], SCHEMA_WITHOUT_SHARD
        )
    shards = land(spark, str(tmp_path / "source"), lake.bronze.path, "web*.parquet")
    assert shards == {"web 1+1%.parquet", "web-2.parquet"}
    assert collect_sorted_rows(lake.bronze.read(), "id", "shard") == [
        (name, name) for name in sorted(shards)
    ]


def test_same_named_files_in_different_directories_are_not_merged(
    spark, tmp_path, lake
):
    source = tmp_path / "source"
    for folder, row_count in {"w1": 5, "w2": 3}.items():
        write_parquet_file(
            source / folder / "000.parquet",
            [make_document()] * row_count,
            SCHEMA_WITHOUT_SHARD,
        )
    with pytest.raises(LandingError, match="both land as '000.parquet'"):
        land(spark, str(source), lake.bronze.path)
    assert not Path(lake.bronze.path).exists()

    for source_dir in (source, source / "w2"):
        land(spark, str(source_dir), lake.bronze.path, name_depth=2)
    shard_counts_df = lake.bronze.read().groupBy("shard").count()
    assert_rows_equal(shard_counts_df, [("w1/000.parquet", 5), ("w2/000.parquet", 3)])


def test_rerun_overwrites_only_incoming_shards(spark, tmp_path, lake):
    first_source = write_parquet_file(
        tmp_path / "1.parquet", [make_document("a"), make_document("b", shard="s2")]
    )
    land(spark, first_source, lake.bronze.path)
    s1_mtimes = data_files(f"{lake.bronze.path}/shard_folder=s1")
    land(
        spark,
        write_parquet_file(tmp_path / "2.parquet", [make_document("c", shard="s2")]),
        lake.bronze.path,
    )
    assert collect_sorted_rows(lake.bronze.read(), "id", "shard") == [
        ("a", "s1"),
        ("c", "s2"),
    ]
    assert s1_mtimes and s1_mtimes.items() <= data_files(lake.bronze.path).items()


@pytest.mark.parametrize(
    "rows",
    [
        [make_document()] * 3,
        [make_document(), make_document(url=None)],
        [make_document(), make_document(), make_document(shard="never landed")],
    ],
)
def test_verify_landing_detects_source_mismatch(spark, tmp_path, lake, rows):
    source = write_parquet_file(tmp_path / "1.parquet", [make_document()] * 2)
    land(spark, source, lake.bronze.path)
    verify_landing(spark, source, lake.bronze.path)
    with pytest.raises(LandingError, match=rows[-1]["shard"]):
        verify_landing(
            spark, write_parquet_file(tmp_path / "2.parquet", rows), lake.bronze.path
        )


def test_mixed_schema_landing_preserves_source_types(spark, tmp_path, lake):
    write_parquet_file(tmp_path / "source" / "a.parquet", [make_document("a")])
    write_parquet_file(
        tmp_path / "source" / "b.parquet",
        [make_document(7, int_score="x", shard="s2")],
        DRIFTED_SCHEMA,
    )
    land(spark, str(tmp_path / "source"), lake.bronze.path, mixed_schemas=True)
    rows_by_schema = [
        collect_sorted_rows(df, "id", "int_score")
        for df in read_by_schema(spark, lake.bronze.path)
    ]
    assert rows_by_schema == [[("a", 3)], [(7, "x")]]


def test_shard_with_mixed_schemas_retains_all_rows(spark, tmp_path, lake):
    write_parquet_file(tmp_path / "source" / "a.parquet", [make_document("a")])
    write_parquet_file(
        tmp_path / "source" / "b.parquet",
        [make_document(7, int_score="x")],
        DRIFTED_SCHEMA,
    )
    for _ in range(2):
        assert land(
            spark, str(tmp_path / "source"), lake.bronze.path, mixed_schemas=True
        ) == {"s1"}
    dfs = read_by_schema(spark, lake.bronze.path)
    assert sorted(
        str(doc_id) for df in dfs for (doc_id,) in collect_sorted_rows(df, "id")
    ) == ["7", "a"]


def test_unreadable_source_fails_without_writing_bronze(
    spark, tmp_path, lake, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    source = tmp_path / "source"
    with pytest.raises(AnalysisException):
        land(spark, str(source), lake.bronze.path)
    write_parquet_file(source / "good.parquet", [make_document()])
    # Simulate a corrupt Parquet file.
    (source / "bad.parquet").write_text("not Parquet at all")
    with pytest.raises(Exception, match="bad.parquet"):
        land(spark, str(source), lake.bronze.path)
    assert not Path(lake.bronze.path).exists()


def test_target_path_inside_source_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        land(spark, str(tmp_path), str(tmp_path / "bronze"))
