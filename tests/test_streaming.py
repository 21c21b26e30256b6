"""Tests that streaming jobs match their batch equivalents across micro-batches, restarts and crashes."""

import os
import time
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from corpuslake import Lakehouse, compact, refine, streaming
from corpuslake.queries.domains import DOMAIN_PROFILE_SQL
from corpuslake.sources import VersionedTable
from corpuslake.streaming import Pace
from corpuslake.streaming.refine import IdempotentBatchWriter
from corpuslake.streaming.reports import DRIFT_REPORT, GATE_COUNTS
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, data_files
from tests.tables import LANDED_AT, make_document, write_parquet_file


def write_bronze_file(lake, name: str, *rows: dict) -> str:
    return write_parquet_file(f"{lake.bronze.path}/{name}.parquet", rows)


def make_document_on_day(day_offset: int, id: str | None, **overrides) -> dict:
    return make_document(
        id, landed_at=LANDED_AT + timedelta(days=day_offset), **overrides
    )


def crash_after(monkeypatch, owner, method_name: str, start_stream) -> None:
    """Run a stream and inject a failure right after its first call to the given method completes."""
    original = getattr(owner, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        patched.setattr(owner, method_name, call_then_fail)
        start_stream().awaitTermination()


def test_refine_stream_matches_batch_job(spark, awkward_tables, tmp_path):
    bronze_path = f"{awkward_tables}/bronze_docs.parquet"
    stream_lake, batch_lake = (
        Lakehouse.at(spark, str(tmp_path / name), bronze=bronze_path) for name in "sb"
    )
    streaming.refine_stream(stream_lake, pace=Pace(max_files=1)).awaitTermination()
    result = refine(batch_lake)
    columns = batch_lake.silver.read().columns
    assert_rows_equal(
        stream_lake.refined(*columns), collect_sorted_rows(batch_lake.refined(*columns))
    )
    audit_df = stream_lake.audit_log.read()
    assert collect_sorted_rows(audit_df, "run_id") == [(1,), (2,), (3,)]
    totals_df = audit_df.groupBy().sum(
        "records_processed_clean", "records_rejected_dlq"
    )
    assert_rows_equal(totals_df, [(result.accepted, result.rejected)])


def test_restart_processes_only_new_files_regardless_of_mtime(lake):
    write_bronze_file(lake, "first", make_document("a"))
    streaming.refine_stream(lake).awaitTermination()
    mtimes_before = data_files(lake.root)
    streaming.refine_stream(lake).awaitTermination()
    assert data_files(lake.root) == mtimes_before

    a_year_ago = time.time() - 365 * 86_400
    os.utime(
        write_bronze_file(lake, "late", make_document("b")), (a_year_ago, a_year_ago)
    )
    streaming.refine_stream(lake).awaitTermination()
    assert collect_sorted_rows(lake.silver.read(), "id") == [("a",), ("b",)]


def test_new_batches_are_not_skipped_after_checkpoint_reset(lake):
    processed_file = write_bronze_file(lake, "first", make_document("a"))
    streaming.refine_stream(lake).awaitTermination()
    os.rename(processed_file, f"{processed_file}.archived")
    os.rename(lake.path("streams", "refine"), lake.path("streams", "archived"))

    write_bronze_file(lake, "second", make_document("b"))
    streaming.refine_stream(lake).awaitTermination()
    assert collect_sorted_rows(lake.silver.read(), "id") == [("a",), ("b",)]


@pytest.mark.parametrize(
    "crash", [(VersionedTable, "commit"), (IdempotentBatchWriter, "store")]
)
def test_batch_replay_is_idempotent_after_compaction(lake, monkeypatch, crash):
    write_bronze_file(lake, "first", make_document("a"))
    streaming.refine_stream(lake).awaitTermination()
    write_bronze_file(lake, "second", make_document("b"), make_document("c", text=None))
    crash_after(monkeypatch, *crash, lambda: streaming.refine_stream(lake))
    assert compact(lake.silver).files_removed == 2

    streaming.refine_stream(lake).awaitTermination()
    assert_rows_equal(
        lake.refined("id"), [("a", "silver"), ("b", "silver"), ("c", "dlq")]
    )
    assert collect_sorted_rows(
        lake.audit_log.read(), "run_id", "records_rejected_dlq"
    ) == [(1, 0), (2, 1)]


def test_streamed_gold_matches_domain_profile_after_crash(
    spark, awkward_tables, lake, monkeypatch
):
    lake = Lakehouse.at(
        spark, lake.root, bronze=f"{awkward_tables}/bronze_docs.parquet"
    )

    def start_stream():
        return streaming.maintain_gold(lake, pace=Pace(max_files=1))

    crash_after(monkeypatch, VersionedTable, "append", start_stream)
    start_stream().awaitTermination()
    assert_matches_sql(
        streaming.streamed_gold(lake), DOMAIN_PROFILE_SQL, awkward_tables
    )
    streaming.fold_gold(lake)
    assert_matches_sql(lake.gold.read(), DOMAIN_PROFILE_SQL, awkward_tables)


def test_micro_batch_writes_only_changed_domains(lake):
    def run_micro_batch(name: str, domains: str) -> None:
        write_bronze_file(
            lake, name, *(make_document(url=f"http://{domain}") for domain in domains)
        )
        streaming.maintain_gold(lake, fold_every=3).awaitTermination()

    run_micro_batch("first", "aabbcc")
    mtimes_before = data_files(lake.path("streams"))
    run_micro_batch("second", "b")
    added_rows = pq.read_table(
        [*data_files(lake.path("streams")).keys() - mtimes_before.keys()]
    )
    assert added_rows.select(["domain", "total_documents"]).to_pydict() == {
        "domain": ["b"],
        "total_documents": [3],
    }
    run_micro_batch("third", "c")
    assert collect_sorted_rows(lake.gold.read(), "domain", "total_documents") == [
        ("a", 2),
        ("b", 3),
        ("c", 3),
    ]


def test_running_stream_updates_counts_for_late_data(lake, tmp_path):
    pre_epoch_time = datetime(1969, 12, 31, 23)
    write_bronze_file(
        lake,
        "first",
        make_document(crawled_at=pre_epoch_time),
        make_document(crawled_at=None),
    )
    query = streaming.maintain_gate_counts(lake, pace=Pace(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(lake.state(GATE_COUNTS).read(), "reject_rate") == [
            (0.0,),
            (0.0,),
        ]
        late_file = write_parquet_file(
            tmp_path / "late.parquet", [make_document(None, crawled_at=pre_epoch_time)]
        )
        os.link(late_file, f"{lake.bronze.path}/late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        lake.state(GATE_COUNTS).read(),
        [(datetime(1969, 12, 31), 1, 1, 0.5), (datetime(2026, 1, 10), 1, 0, 0.0)],
    )


def test_drift_report_counts_rows_in_three_windows_and_continues_after_breach(lake):
    for name, row in {
        "later": make_document_on_day(2, "a", int_score=1),
        "earlier": make_document_on_day(0, "b"),
    }.items():
        write_bronze_file(lake, name, row)
        streaming.maintain_drift_report(lake).awaitTermination()
    report = collect_sorted_rows(
        lake.state(DRIFT_REPORT).read(), "window_start", "avg_quality", "passed"
    )
    assert report == [
        (datetime(2026, 1, 8), 3.0, True),
        (datetime(2026, 1, 9), 3.0, True),
        (datetime(2026, 1, 10), 2.0, False),
        (datetime(2026, 1, 11), 1.0, False),
        (datetime(2026, 1, 12), 1.0, False),
    ]


def test_breach_quarantines_later_days_across_crashes_and_restarts(lake, monkeypatch):
    write_bronze_file(
        lake,
        "first",
        make_document_on_day(0, "a"),
        make_document_on_day(1, "b", int_score=0),
        make_document_on_day(2, "c"),
    )
    crash_after(
        monkeypatch,
        IdempotentBatchWriter,
        "run_of",
        lambda: streaming.release_healthy_days(lake),
    )
    streaming.release_healthy_days(lake).awaitTermination()
    write_bronze_file(
        lake, "second", make_document_on_day(3, "d"), make_document_on_day(3, None)
    )
    streaming.release_healthy_days(lake).awaitTermination()

    states = [
        state
        for _, state in collect_sorted_rows(
            streaming.day_verdicts(lake), "landed_on", "state"
        )
    ]
    assert states == ["released", "breached", "held", "held"]
    assert_rows_equal(lake.refined("id"), [("a", "silver"), (None, "dlq")])
    quarantined_rows = collect_sorted_rows(lake.quarantine.read(), "id", "verdict")
    assert quarantined_rows == [("b", "breached"), ("c", "held"), ("d", "held")]
    count_columns = "records_processed_clean", "records_rejected_dlq", "records_held"
    assert collect_sorted_rows(lake.hold_log.read(), *count_columns) == [
        (0, 1, 1),
        (1, 0, 2),
    ]


def test_lift_hold_releases_only_new_days_until_next_breach(lake, monkeypatch):
    write_bronze_file(lake, "first", make_document_on_day(0, "a", int_score=0))
    streaming.release_healthy_days(lake).awaitTermination()
    write_bronze_file(lake, "second", make_document_on_day(1, "b"))
    crash_after(
        monkeypatch,
        IdempotentBatchWriter,
        "store",
        lambda: streaming.release_healthy_days(lake),
    )
    assert streaming.held_since(lake) == date(2026, 1, 10)

    streaming.lift_hold(lake)
    streaming.release_healthy_days(lake).awaitTermination()
    assert streaming.held_since(lake) is None
    write_bronze_file(
        lake,
        "third",
        make_document_on_day(2, "c"),
        make_document_on_day(3, "d", int_score=0),
        make_document_on_day(4, "e"),
    )
    streaming.release_healthy_days(lake).awaitTermination()

    states = [
        state
        for _, state in collect_sorted_rows(
            streaming.day_verdicts(lake), "landed_on", "state"
        )
    ]
    assert states == ["breached", "held", "released", "breached", "held"]
    assert collect_sorted_rows(lake.silver.read(), "id") == [("c",)]
    assert streaming.held_since(lake) == date(2026, 1, 13)


def test_null_landed_at_falls_back_to_file_modification_date(lake):
    file = write_bronze_file(
        lake,
        "undated",
        make_document("a", landed_at=None),
        make_document_on_day(-1, "b"),
    )
    os.utime(file, (LANDED_AT.timestamp(), LANDED_AT.timestamp()))
    streaming.release_healthy_days(lake).awaitTermination()
    assert collect_sorted_rows(streaming.day_verdicts(lake), "landed_on", "state") == [
        (date(2026, 1, 9), "released"),
        (date(2026, 1, 10), "released"),
    ]
    assert collect_sorted_rows(lake.silver.read(), "id") == [("a",), ("b",)]
