"""Tests that reports on a live lakehouse match the equivalent queries on the exported tables."""

from dataclasses import replace
from pathlib import Path

import pytest

from corpuslake import Lakehouse, refine
from corpuslake.plans.guards import store_learned_thresholds
from corpuslake.plans.reports import COMPARISONS, REPORTS
from corpuslake.queries import (
    auditing,
    content,
    documents,
    domains,
    estimates,
    intake,
    monitoring,
    refining,
    rejects,
    sql,
)
from corpuslake.queries.inputs import (
    AUDIT_LOG,
    DEAD_LETTERS,
    DELIVERY,
    HISTORY,
    load,
    table_path,
)
from corpuslake.sources import ParquetFolder, list_objects
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.faults import data_files
from tests.tables import make_document, write_parquet_file

REPORT_SQL = {
    "missing-values": intake.NULL_PROFILE_SQL,
    "gate-counts": f"FROM ({refining.SHARD_GATE_COUNTS_SQL}) SELECT * EXCLUDE rejected_if_dropping",
    "thresholds": f"""
        SELECT * EXCLUDE batch FROM ({refining.THRESHOLD_SWEEP_SQL}) WHERE batch = '{HISTORY}'""",
    "open-documents": rejects.OPEN_DOCUMENTS_SQL.replace(sql.BOTH_BATCHES, HISTORY),
    "shard-health": f"FROM ({monitoring.SHARD_VERDICTS_SQL}) WHERE documents > 0",
    "reject-rates": refining.DOMAIN_REJECT_RATES_SQL,
    "layers": domains.LAYER_RECONCILIATION_SQL,
    "reject-causes": rejects.CAUSE_BREAKDOWN_SQL,
    "daily-runs": auditing.DAILY_SUMMARY_SQL,
    "reject-spikes": auditing.REJECT_SPIKES_SQL,
    "logged-rejects": auditing.REJECT_RECONCILIATION_SQL,
    "key-violations": documents.KEY_VIOLATIONS_SQL,
    "corpus": domains.CORPUS_ROLLUP_SQL,
    "domain-ranks": domains.DOMAIN_RANKS_SQL,
    "top-domains": domains.TOP_DOMAINS_SQL,
    "domain-tokens": domains.TOKEN_DISTRIBUTION_SQL,
    "domain-scores": domains.SCORE_MATRIX_SQL,
    "token-calibration": domains.TOKEN_CALIBRATION_SQL,
    "moving-baseline": monitoring.MOVING_BASELINE_SQL,
    "trusted-baseline": monitoring.TRUSTED_BASELINE_SQL,
    "languages": monitoring.LANGUAGE_BASELINE_SQL,
    "distances": monitoring.DISTRIBUTION_DISTANCE_SQL,
}
COMPARISON_SQL = {
    "shards": intake.SHARD_CHANGES_SQL,
    "documents": documents.DOCUMENT_CHANGES_SQL,
    "gold": domains.PROFILE_CHANGES_SQL,
    "learned-floors": monitoring.LEARNED_FLOOR_VERDICTS_SQL,
    "distributions": monitoring.DISTRIBUTION_DIFF_SQL,
    "domains": monitoring.DOMAIN_ATTRIBUTION_SQL,
    "vocabulary": monitoring.VOCABULARY_SHIFT_SQL,
}
# The remaining reports are checked against separately tested queries that use the same operator.
REPORT_QUERIES = {
    "distinct-counts": estimates.approx_distinct_counts,
    "heavy-domains": estimates.approx_heavy_domains,
    "length-quantiles": estimates.approx_length_quantiles,
    "outlier-domains": monitoring.drift_outlier_domains,
}
COMPARISON_QUERIES = {
    "suspects": content.poisoning_suspects,
    "wording": content.semantic_drift_score,
}


@pytest.fixture(scope="module")
def live(spark, sample_tables, tmp_path_factory):
    """Return a lakehouse with the refined sample history and the sample DLQ and audit log."""
    root = str(tmp_path_factory.mktemp("live"))
    lake = Lakehouse.at(spark, root, bronze=table_path(sample_tables, HISTORY))
    refine(lake)
    store_learned_thresholds(lake, lake.silver.read())
    return replace(
        lake,
        dead_letters=ParquetFolder(spark, table_path(sample_tables, DEAD_LETTERS)),
        audit_log=ParquetFolder(spark, table_path(sample_tables, AUDIT_LOG)),
    )


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_sql(live, sample_tables, name):
    assert_matches_sql(REPORTS[name](live), REPORT_SQL[name], sample_tables)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_matches_reference_query(spark, live, sample_tables, name):
    assert_rows_equal(
        REPORTS[name](live),
        collect_sorted_rows(REPORT_QUERIES[name](spark, sample_tables)),
    )


def test_row_count_after_last_rule_matches_silver(live):
    assert (
        collect_sorted_rows(REPORTS["rule-costs"](live))[-1][-1]
        == live.silver.read().count()
    )


def test_schemas_are_reported_per_column(spark, live, sample_tables):
    expected = [
        (position, *column)
        for position, column in enumerate(live.bronze.read().dtypes, 1)
    ]
    assert_rows_equal(REPORTS["schema"](live), expected)
    comparison_df = COMPARISONS["schema"](
        live, load(spark, sample_tables, DELIVERY).drop("url")
    )
    diff_df = comparison_df.filter("status != 'same'")
    assert collect_sorted_rows(diff_df, "column_name", "status") == [("url", "missing")]


def test_file_report_totals_match_files_on_disk(live):
    sizes = [file.stat().st_size for file in data_files(live.silver.path)]
    silver_filter = "startswith(folder, 'silver')"
    small_files_df, expiry_df = (
        REPORTS[name](live).filter(silver_filter) for name in ("small-files", "expiry")
    )
    assert_rows_equal(
        small_files_df.groupBy().sum("data_files", "total_bytes"),
        [(len(sizes), sum(sizes))],
    )
    assert_rows_equal(
        expiry_df.groupBy().sum("expired_objects", "kept_bytes"), [(0, sum(sizes))]
    )


@pytest.mark.parametrize("name", COMPARISON_SQL)
def test_comparison_matches_sql(spark, live, sample_tables, name):
    result = COMPARISONS[name](live, load(spark, sample_tables, DELIVERY))
    assert_matches_sql(result, COMPARISON_SQL[name], sample_tables)


@pytest.mark.parametrize("name", COMPARISON_QUERIES)
def test_comparison_matches_reference_query(spark, live, sample_tables, name):
    result = COMPARISONS[name](live, load(spark, sample_tables, DELIVERY))
    assert_rows_equal(
        result, collect_sorted_rows(COMPARISON_QUERIES[name](spark, sample_tables))
    )


def test_objects_are_listed_relative_to_the_root(spark, tmp_path):
    root = tmp_path / "a lake [é] 100%"
    file = Path(
        write_parquet_file(root / "silver" / "part 1.parquet", [make_document()])
    )
    objects = collect_sorted_rows(
        list_objects(spark, f"{root}/"), "object_path", "size_bytes"
    )
    assert objects == [("silver/part 1.parquet", file.stat().st_size)]
