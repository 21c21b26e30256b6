"""Tests for query plan properties that matter at scale but are not visible in query results."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, repeat

from corpuslake import check_drift, compact, domain_profile, gate, land, refine
from corpuslake.operators.changes import get_incoming_shards, document_changes
from corpuslake.operators.dead_letters import (
    find_unresolved_documents,
    find_recoverable_documents,
)
from corpuslake.operators.lookups import BROADCAST_THRESHOLD_KEY, broadcast_if_small
from corpuslake.operators.ordering import get_latest_per_key
from corpuslake.plans.gold import merge_into_gold
from corpuslake.plans.upsert import upsert
from corpuslake.queries import (
    auditing,
    documents,
    domains,
    housekeeping,
    refining,
    rejects,
)
from corpuslake.queries.inputs import HISTORY, accepted, load, table_path
from corpuslake.schemas import DEAD_LETTERS, SCORE_REVISIONS
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import with_first_attempt_failure, shuffles
from tests.tables import make_document, make_df


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_text_is_cleaned_once_and_other_filters_are_pushed_down(spark, sample_tables):
    plan = get_query_plan(
        domain_profile(gate(load(spark, sample_tables, HISTORY)).accepted)
    )
    assert plan.count("regexp_replace") == 1
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)
    assert (
        "IsNotNull(id)" in pushed_filters
        and "LessThanOrEqual(int_score,5)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        refining.gate_counts_by_shard,
        refining.reject_rate_by_domain,
        domains.domain_score_matrix,
        domains.layer_reconciliation,
        rejects.dlq_open_documents,
    ],
)
def test_validation_reports_skip_text_cleaning(spark, sample_tables, query):
    assert "regexp_replace" not in get_query_plan(query(spark, sample_tables))


def test_gold_and_drift_check_prune_unused_columns(spark, sample_tables, lake):
    lake.silver.replace(accepted(spark, sample_tables))
    silver_df = lake.silver.read()
    assert get_scanned_columns(domain_profile(silver_df)) == {
        "id",
        "url",
        "int_score",
        "cleaned_text",
    }
    assert get_scanned_columns(check_drift(silver_df)) == {"int_score", "cleaned_text"}


def test_retention_filter_is_pushed_down(spark, sample_tables):
    assert "GreaterThan(landed_at," in get_query_plan(
        housekeeping.retention_filter(spark, sample_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        domains.rank_domains,
        domains.top_domains_per_dump,
        domains.domain_token_distribution,
        domains.gold_snapshot_diff,
        documents.silver_key_violations,
        documents.silver_snapshot_diff,
        auditing.audit_reject_spikes,
    ],
)
def test_queries_avoid_text_shuffles_and_single_task_stages(
    spark, sample_tables, query
):
    plan = get_query_plan(query(spark, sample_tables))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_top_domains_limit_is_applied_before_shuffle(spark, sample_tables):
    plan = get_query_plan(domains.top_domains_per_dump(spark, sample_tables))
    assert "row_number(), 11, Partial" in plan


def test_latest_per_key_uses_partial_aggregation_to_handle_skew(spark, sample_tables):
    latest_df = get_latest_per_key(
        load(spark, sample_tables, HISTORY), "id", ["landed_at"]
    )
    assert "partial_max" in get_query_plan(latest_df)


def test_land_refine_and_compact_do_not_shuffle_documents(spark, sample_tables, lake):
    with shuffles(spark) as ingest_shuffle:
        land(spark, table_path(sample_tables, HISTORY), lake.bronze.path)
        refine(lake)
    assert ingest_shuffle["rows"] == 0
    with shuffles(spark) as compaction_shuffle:
        result = compact(lake.silver)
    assert result.files_removed > 1
    assert compaction_shuffle["rows"] <= result.files_before + 2 * result.files_after


def test_small_id_lookups_shuffle_only_matching_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    corpus = gate(make_df(spark, [make_document(f"d{n}") for n in range(2000)]))
    incoming_df = make_df(spark, [make_document("d1", shard="new")])
    dead_letters_df = make_df(
        spark,
        [make_document("d2", run_id=1), make_document("lost", run_id=1)],
        DEAD_LETTERS,
    )
    with shuffles(spark) as shuffle_metrics:
        shards = get_incoming_shards(incoming_df)
        revisions_df = make_df(spark, [], SCORE_REVISIONS)
        changes_df = document_changes(
            corpus.accepted, gate(incoming_df).accepted, shards
        )
        assert_rows_equal(changes_df, [("d1", "changed", 1, 2)])
        assert collect_sorted_rows(
            find_unresolved_documents(dead_letters_df, corpus), "id"
        ) == [("lost",)]
        recoverable_df = find_recoverable_documents(
            dead_letters_df, revisions_df, corpus.accepted
        )
        assert collect_sorted_rows(recoverable_df, "id") == [("lost",)]
    assert shuffle_metrics["rows"] < 100


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, configure, limit, join):
    configure({BROADCAST_THRESHOLD_KEY: limit})
    keys_df = spark.range(100).select(
        repeat(col("id").cast("string"), 100).alias("key")
    )
    assert join in get_query_plan(keys_df.join(broadcast_if_small(keys_df), "key"))


def test_task_retries_preserve_rows_and_counts(spark, lake, tmp_path):
    rows = [make_document(f"d{n % 30}", int_score=n % 7) for n in range(70)]
    incoming_df = with_first_attempt_failure(
        make_df(spark, rows).coalesce(2), tmp_path / "lost"
    )
    result = upsert(lake, incoming_df)
    merge_into_gold(lake, incoming_df)

    assert (tmp_path / "lost").exists()
    assert (result.accepted, result.rejected, lake.dead_letters.read().count()) == (
        60,
        10,
        10,
    )
    assert collect_sorted_rows(lake.silver.read(), "id") == sorted(
        (f"d{n}",) for n in range(30)
    )
    assert_rows_equal(lake.gold.read(), [("a.test", 60, 120.0, 2.5)])
