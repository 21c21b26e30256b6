"""Tests for deliveries that overwrite shards in a lakehouse written by the standard jobs."""

from dataclasses import replace

import pytest

from corpuslake import (
    Lakehouse,
    LandingError,
    RefineOptions,
    SchemaError,
    build_gold,
    compact,
    land,
    refine,
    run_lakehouse,
)
from corpuslake.operators.changes import diff_documents
from corpuslake.plans import gold
from corpuslake.plans.deliveries import admit_delivery, backfill
from corpuslake.schemas import BRONZE
from corpuslake.sources import ParquetFolder
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import SimulatedCrash, data_files, kill, get_current_file_sizes
from tests.tables import (
    DRIFTED_SCHEMA,
    EDGE_CASE_SHARDS,
    make_document,
    prose,
    write_parquet_file,
)

EXPECTED_AFTER_BACKFILL = [
    ("kept-3", "silver"),
    ("kept-9", "dlq"),
    ("mended-new", "silver"),
    ("spoiled-new", "dlq"),
    ("added-new", "silver"),
]


def refined(lake: Lakehouse, source_path: str) -> Lakehouse:
    land(lake.spark, source_path, lake.bronze.path)
    refine(lake)
    return lake


@pytest.fixture
def history(tmp_path):
    shards = ("kept", "mended", "spoiled")
    rows = [
        make_document(f"{shard}-{score}", int_score=score, shard=shard)
        for shard in shards
        for score in (3, 9)
    ]
    return write_parquet_file(tmp_path / "1.parquet", rows)


@pytest.fixture
def delivery(tmp_path):
    """Write a delivery with two replacement shards (one valid, one invalid) and one new shard."""
    rows = [
        make_document("mended-new", shard="mended"),
        make_document("spoiled-new", int_score=9, shard="spoiled"),
        make_document("added-new", shard="added"),
    ]
    return write_parquet_file(tmp_path / "2.parquet", rows)


@pytest.mark.parametrize("mode", ["DEV", "PROD"])
def test_backfill_matches_full_refresh_without_rewriting_other_shards(
    lake, history, delivery, mode
):
    def get_kept_shard_mtimes():
        return {
            path: mtime
            for path, mtime in data_files(lake.root).items()
            if "=kept" in str(path)
        }

    lake = refined(Lakehouse.at(lake.spark, lake.root, mode), history)
    original_mtimes = get_kept_shard_mtimes()
    original_df = lake.silver.read()
    assert_rows_equal(
        backfill(lake, delivery),
        [
            ("kept", "kept"),
            ("mended", "replaced"),
            ("spoiled", "replaced"),
            ("added", "added"),
        ],
    )
    assert_rows_equal(lake.refined("id"), EXPECTED_AFTER_BACKFILL)
    backfill(lake, delivery)
    assert_rows_equal(lake.refined("id"), EXPECTED_AFTER_BACKFILL)
    assert collect_sorted_rows(lake.bronze.read(), "id") == sorted(
        (doc_id,) for doc_id, _ in EXPECTED_AFTER_BACKFILL
    )
    assert len(original_mtimes) == 3 and get_kept_shard_mtimes() == original_mtimes
    assert original_mtimes.keys() & get_current_file_sizes(lake.silver).keys()
    assert_rows_equal(
        diff_documents(original_df, lake.silver.read()),
        [
            ("mended-3", "removed", 1, 0),
            ("spoiled-3", "removed", 1, 0),
            ("mended-new", "added", 0, 1),
            ("added-new", "added", 0, 1),
        ],
    )


def test_backfill_is_correct_after_compaction_merges_shards(lake, history, delivery):
    backfill(lake, history)
    assert compact(lake.silver).files_after == 1
    backfill(lake, delivery)
    assert_rows_equal(lake.refined("id"), EXPECTED_AFTER_BACKFILL)


def test_backfill_replaces_shards_with_edge_case_names(lake, tmp_path):
    def write_shards(doc_id: str, shard_names: list[str]) -> str:
        rows = [
            make_document(doc_id, shard=name, int_score=score)
            for name in shard_names
            for score in (3, 9)
        ]
        return write_parquet_file(tmp_path / f"{doc_id}.parquet", rows)

    backfill(
        refined(lake, write_shards("old", EDGE_CASE_SHARDS)),
        write_shards("new", EDGE_CASE_SHARDS[::2]),
    )
    id_by_shard = {
        name: "old" if i % 2 else "new" for i, name in enumerate(EDGE_CASE_SHARDS)
    }
    expected = [
        (*shard_and_id, table)
        for shard_and_id in id_by_shard.items()
        for table in ("silver", "dlq")
    ]
    assert_rows_equal(lake.refined("shard", "id"), expected)


def test_delivery_with_schema_drift_is_rejected_unless_conformed(
    lake, history, tmp_path
):
    rows = [
        make_document(7, int_score=" 3", shard="kept"),
        make_document(8, int_score="x", shard="kept"),
    ]
    drifted_path = write_parquet_file(
        tmp_path / "drifted.parquet", rows, DRIFTED_SCHEMA
    )
    original_mtimes = data_files(refined(lake, history).root)
    with pytest.raises(SchemaError, match="column id"):
        backfill(lake, drifted_path)
    assert data_files(lake.root) == original_mtimes

    backfill(lake, drifted_path, options=RefineOptions(conform_to=BRONZE))
    assert collect_sorted_rows(lake.bronze.read().filter("shard = 'kept'"), "id") == [
        ("7",),
        ("8",),
    ]
    assert_rows_equal(
        lake.refined("id", "shard").filter("shard = 'kept'").drop("shard"),
        [("7", "silver"), ("8", "dlq")],
    )


@pytest.mark.parametrize("job", [backfill, admit_delivery, run_lakehouse])
def test_jobs_requiring_full_input_reject_row_cap(lake, delivery, job):
    with pytest.raises(ValueError, match="row cap"):
        job(lake, delivery, options=RefineOptions(row_cap=1))
    assert not data_files(lake.root)


def test_backfill_requires_bronze_partitioned_by_shard(spark, lake, history, delivery):
    with pytest.raises(LandingError, match="not landed by shard"):
        backfill(replace(lake, bronze=ParquetFolder(spark, history)), delivery)


def test_drifted_shards_are_held_in_full_until_redelivered(lake, history, tmp_path):
    rows = [
        make_document("fine", shard="mended"),
        make_document(None, shard="mended"),
        make_document("low and short", int_score=1, text=prose(300), shard="spoiled"),
        make_document("rejected", int_score=9, shard="spoiled"),
        make_document("short", text=prose(300), shard="cut"),
    ]
    refined(lake, history)
    for _ in range(2):
        admit_delivery(lake, write_parquet_file(tmp_path / "mixed.parquet", rows))
    assert collect_sorted_rows(lake.held_shards.read(), "id", "verdict") == [
        ("low and short", "quality_breach"),
        ("rejected", "quality_breach"),
        ("short", "length_breach"),
    ]
    assert collect_sorted_rows(lake.silver.read(), "id") == [
        ("fine",),
        ("kept-3",),
        ("spoiled-3",),
    ]
    assert_rows_equal(lake.gold.read(), [("a.test", 3, 120.0, 3.0)])
    count_columns = "records_processed_clean", "records_rejected_dlq", "records_held"
    assert collect_sorted_rows(lake.hold_log.read(), *count_columns) == [(1, 1, 3)] * 2

    admit_delivery(
        lake,
        write_parquet_file(
            tmp_path / "again.parquet", [make_document("whole", shard="cut")]
        ),
    )
    assert set(collect_sorted_rows(lake.held_shards.read(), "shard")) == {("spoiled",)}
    assert_rows_equal(lake.gold.read(), [("a.test", 4, 120.0, 3.0)])


def test_failed_publish_preserves_gold_and_recovers_on_retry(
    lake, history, delivery, monkeypatch
):
    build_gold(refined(lake, history))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(gold, "publish", kill)
        admit_delivery(lake, delivery)
    assert collect_sorted_rows(lake.gold.read(), "total_documents") == [(3,)]

    # Simulate another job writing to silver before the retry, making the stored totals stale.
    lake.silver.append(lake.silver.read().filter("shard = 'kept'"))
    admit_delivery(lake, delivery)
    assert collect_sorted_rows(lake.gold.read(), "total_documents") == [(5,)]
