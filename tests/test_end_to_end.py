"""End-to-end pipeline tests: stage order, retries, restarts and the final drift gate."""

import pytest

from corpuslake import Lakehouse, RefineOptions, run_lakehouse, start_run
from corpuslake.plans import end_to_end
from corpuslake.schemas import BRONZE
from corpuslake.sources import ParquetFolder
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    SimulatedCrash,
    data_files,
    kill,
    get_current_file_sizes,
)
from tests.tables import DRIFTED_SCHEMA, make_document, write_parquet_file

EXPECTED_SUMMARY = [
    (1, "land", 4, "SUCCESS"),
    (2, "refine", 3, "SUCCESS"),
    (3, "compact", 3, "SUCCESS"),
    (4, "profile", 1, "SUCCESS"),
    (5, "drift_gate", 1, "SUCCESS"),
]
EXPECTED_GOLD = [("a.test", 2, 120.0, 3.0)]
STEPS = ["land", "replace_silver", "finish_run", "compact", "measure_corpus", "publish"]


@pytest.fixture
def source(tmp_path):
    rows = [
        make_document("a"),
        make_document("b", shard="s2"),
        make_document("c", url=None),
        make_document(None),
    ]
    return write_parquet_file(tmp_path / "source" / "all.parquet", rows)


def test_rerun_produces_same_result(lake, source):
    for _ in range(2):
        assert_rows_equal(run_lakehouse(lake, source), EXPECTED_SUMMARY)
    assert_rows_equal(lake.gold.read(), EXPECTED_GOLD)
    assert len(get_current_file_sizes(lake.silver)) == 1
    assert collect_sorted_rows(lake.audit_log.read(), "run_id") == [(1,), (2,)]


def test_reports_breach_and_preserves_previous_gold(lake, source, tmp_path):
    run_lakehouse(lake, source)
    low_quality_path = write_parquet_file(
        tmp_path / "low.parquet", [make_document(int_score=0, shard="s3")] * 5
    )
    assert collect_sorted_rows(run_lakehouse(lake, low_quality_path))[-2:] == [
        (4, "profile", 1, "SUCCESS"),
        (5, "drift_gate", 0, "BREACH"),
    ]
    assert_rows_equal(lake.gold.read(), EXPECTED_GOLD)


@pytest.mark.parametrize("step", STEPS)
def test_crashed_run_resumes_without_repeating_completed_steps(
    spark, lake, source, monkeypatch, step
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(end_to_end, step, kill)
        run_lakehouse(lake, source)

    for completed_step in STEPS[: STEPS.index(step)]:
        monkeypatch.setattr(end_to_end, completed_step, kill)
    lake = Lakehouse.at(spark, lake.root, lake.mode)
    assert_rows_equal(
        run_lakehouse(lake, source, run=start_run(lake, 1)), EXPECTED_SUMMARY
    )
    assert lake.dead_letters.read().count() == lake.audit_log.read().count() == 1
    assert_rows_equal(lake.gold.read(), EXPECTED_GOLD)

    original_mtimes = data_files(lake.root)
    assert_rows_equal(
        run_lakehouse(lake, source, run=start_run(lake, 1)), EXPECTED_SUMMARY
    )
    assert data_files(lake.root) == original_mtimes


@pytest.mark.parametrize(("failures", "logged_at_once"), [(1, True), (2, False)])
def test_failed_audit_write_is_retried_or_recovered_on_resume(
    lake, source, monkeypatch, failures, logged_at_once
):
    errors = [OSError(INJECTED_FAILURE_MESSAGE)] * failures
    original_append_run = ParquetFolder.append_run

    def flaky_append_run(table, rows, run_id):
        if errors and table == lake.audit_log:
            raise errors.pop()
        return original_append_run(table, rows, run_id)

    monkeypatch.setattr(ParquetFolder, "append_run", flaky_append_run)
    assert_rows_equal(run_lakehouse(lake, source), EXPECTED_SUMMARY)
    assert bool(data_files(lake.audit_log.path)) == logged_at_once
    run_lakehouse(lake, source, run=start_run(lake, 1))
    assert collect_sorted_rows(
        lake.audit_log.read(), "run_id", "records_processed_clean"
    ) == [(1, 3)]


@pytest.fixture
def flaky_compaction(monkeypatch):
    """Stub compaction to fail once for each error added to the returned list."""
    errors = []

    def flaky_compact(_table):
        if errors:
            raise errors.pop()

    monkeypatch.setattr(end_to_end, "compact", flaky_compact)
    return errors


def test_failed_stage_is_retried_once(lake, source, flaky_compaction):
    flaky_compaction.append(OSError(INJECTED_FAILURE_MESSAGE))
    assert_rows_equal(run_lakehouse(lake, source), EXPECTED_SUMMARY)


def test_stage_failing_twice_aborts_downstream_stages(lake, source, flaky_compaction):
    flaky_compaction += [OSError(INJECTED_FAILURE_MESSAGE)] * 3
    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        run_lakehouse(lake, source)
    assert len(flaky_compaction) == 1
    assert not data_files(lake.gold.path) and not data_files(lake.path("runs"))


def test_mixed_schema_source_is_conformed_and_published_to_gold(lake, source, tmp_path):
    drifted_rows = [
        make_document(7, int_score=" 3", shard="s9"),
        make_document(8, int_score="3.0", shard="s9"),
    ]
    write_parquet_file(
        tmp_path / "source" / "drifted.parquet", drifted_rows, DRIFTED_SCHEMA
    )
    run_lakehouse(
        lake, str(tmp_path / "source"), options=RefineOptions(conform_to=BRONZE)
    )
    assert_rows_equal(lake.gold.read(), [("a.test", 3, 120.0, 3.0)])
    assert collect_sorted_rows(lake.dead_letters.read(), "id") == [(None,), ("8",)]
