"""Tests for the refine job, run tracking and environment modes."""

import logging
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from corpuslake import (
    Lakehouse,
    RefineOptions,
    SchemaError,
    build_gold,
    land,
    refine,
    start_run,
)
from corpuslake.plans.refine import RefineResult
from corpuslake.schemas import AUDIT_LOG, DEAD_LETTERS
from corpuslake.sources import ParquetFolder
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import SimulatedCrash, data_files, kill
from tests.tables import make_document, make_df, write_parquet_file

ROWS = [
    make_document("a"),
    make_document("a"),
    make_document("b", text="short"),
    make_document("c", int_score=None),
]


@pytest.fixture
def landed(lake):
    write_parquet_file(f"{lake.bronze.path}/s1.parquet", ROWS)
    return lake


def test_run_writes_each_row_once_and_logs_accepted_and_rejected_counts(landed, caplog):
    caplog.set_level(logging.INFO, "corpuslake")
    started_at = datetime(2026, 2, 1, 6, 30)
    assert refine(landed, run=start_run(landed, at=started_at)) == RefineResult(
        1, 2, 2, audited=True
    )
    assert collect_sorted_rows(landed.silver.read(), "id") == [("a",), ("a",)]
    assert collect_sorted_rows(
        landed.dead_letters.read(), "id", "run_id", "rejected_at"
    ) == [
        ("b", 1, started_at),
        ("c", 1, started_at),
    ]
    assert_rows_equal(
        landed.audit_log.read(),
        [
            (
                1,
                "silver_clean_processing",
                "2026-02-01T06:30:00.000000",
                "PROD",
                2,
                2,
                "SUCCESS",
            )
        ],
    )
    assert "int_score:bigint" in caplog.text
    assert not any("rejected" in str(path) for path in data_files(landed.silver.path))


@pytest.mark.parametrize(
    ("mode", "runs"), [("dev", [2]), ("PROD", [1, 2]), ("staging", [1, 2])]
)
def test_dlq_is_overwritten_only_in_dev_mode(spark, landed, mode, runs):
    lake = Lakehouse.at(spark, landed.root, mode)
    refine(lake)
    initial_audit_mtimes = data_files(lake.audit_log.path)
    refine(lake)
    assert lake.silver.read().count() == 2
    assert_rows_equal(
        lake.dead_letters.read().groupBy("run_id").count(), [(run, 2) for run in runs]
    )
    assert (
        collect_sorted_rows(lake.audit_log.read(), "env_mode") == [(mode.upper(),)] * 2
    )
    assert initial_audit_mtimes.items() <= data_files(lake.audit_log.path).items()


def test_retry_is_idempotent(landed):
    def collect_outputs():
        return [
            collect_sorted_rows(t.read())
            for t in (landed.silver, landed.dead_letters, landed.audit_log)
        ]

    run_id = refine(landed).run_id
    before = collect_outputs()
    refine(landed, run=start_run(landed, run_id))
    assert collect_outputs() == before


def test_retry_on_corrected_shards_removes_stale_rejects(spark, lake, tmp_path):
    for score in (9, 3):
        rows = [
            make_document("a", int_score=score),
            make_document("b", int_score=9, shard="s2"),
        ]
        land(
            spark,
            write_parquet_file(tmp_path / f"{score}.parquet", rows),
            lake.bronze.path,
        )
        refine(lake, run=start_run(lake, 1))
    assert_rows_equal(lake.refined("id"), [("a", "silver"), ("b", "dlq")])


def test_run_ids_increment_from_highest_existing_id(lake):
    write_parquet_file(f"{lake.audit_log.path}/old.parquet", [{"run_id": 7}], AUDIT_LOG)
    assert start_run(lake).id == 8
    write_parquet_file(
        f"{lake.dead_letters.path}/old.parquet", [{"run_id": 20}], DEAD_LETTERS
    )
    assert [start_run(lake).id, start_run(lake).id, start_run(lake, after=20).id] == [
        21,
        22,
        23,
    ]


@pytest.mark.parametrize("folder", ["run-{}", "shard_folder=a/run_folder={}"])
def test_run_id_allocation_skips_files_from_known_runs(lake, folder):
    start_run(lake, 5)
    # Simulate a corrupt file, which fails any job that reads it.
    known_run_file = Path(lake.dead_letters.path, folder.format(5), "damaged.parquet")
    known_run_file.parent.mkdir(parents=True)
    known_run_file.write_text("not Parquet")
    assert start_run(lake).id == 6
    unknown_run_file = f"{lake.dead_letters.path}/{folder.format(9)}/copied.parquet"
    write_parquet_file(unknown_run_file, [{"run_id": 9}], DEAD_LETTERS)
    assert start_run(lake).id == 10


def test_restarted_run_preserves_original_start_time(lake):
    run = start_run(lake)
    assert (datetime.now(UTC) - run.started_at).total_seconds() < 300
    assert start_run(lake, run.id, at=datetime(2000, 1, 1)).started_at == run.started_at


def test_audit_write_failure_is_logged_without_failing_the_job(spark, landed, caplog):
    # Force a write failure by placing a file at the audit log's directory path.
    audit_path = Path(landed.root) / "audit.parquet"
    audit_path.write_text("in the way")
    result = refine(replace(landed, audit_log=ParquetFolder(spark, str(audit_path))))
    assert result == RefineResult(1, 2, 2, audited=False)
    assert "audit record was not stored" in caplog.text
    assert landed.silver.read().count() == landed.dead_letters.read().count() == 2


def test_silver_is_not_committed_if_dlq_write_fails(landed, monkeypatch):
    monkeypatch.setattr(ParquetFolder, "append_run", kill)
    with pytest.raises(SimulatedCrash):
        refine(landed)
    assert not landed.silver.exists()


def test_missing_input_fails_the_job(lake):
    with pytest.raises(AnalysisException):
        refine(lake)


def test_schema_error_lists_missing_columns(spark, lake):
    lake.bronze.replace(make_df(spark, ROWS).drop("id", "int_score"))
    with pytest.raises(SchemaError, match="id, int_score"):
        refine(lake)


def test_row_cap_works_with_only_required_columns(spark, lake):
    lake.bronze.replace(make_df(spark, ROWS).select("id", "text", "int_score"))
    refine(lake, RefineOptions(row_cap=3))
    assert_rows_equal(
        lake.refined("id"), [("a", "silver"), ("a", "silver"), ("b", "dlq")]
    )
    counts = collect_sorted_rows(
        lake.audit_log.read(), "records_processed_clean", "records_rejected_dlq"
    )
    assert counts == [(2, 1)]


def test_build_gold_fails_without_silver(lake):
    with pytest.raises(FileNotFoundError):
        build_gold(lake)


@pytest.mark.parametrize(
    ("mode", "tables"), [("DEV", []), ("PROD", ["audit_log", "domain_quality_profile"])]
)
def test_warehouse_is_used_only_outside_dev_mode(spark, landed, mode, tables):
    database = f"warehouse_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    lake = Lakehouse.at(spark, landed.root, mode, warehouse=database)
    for _ in range(2):
        assert refine(lake).audited
        assert build_gold(lake) == 1
    assert sorted(table.name for table in spark.catalog.listTables(database)) == tables
    assert collect_sorted_rows(lake.audit_log.read(), "run_id") == [(1,), (2,)]
    assert_rows_equal(lake.gold.read(), [("a.test", 2, 120.0, 3.0)])
