"""Tests comparing every SQL-expressible query with DuckDB on sample, edge-case and empty tables."""

import pytest

from corpuslake.queries import (
    auditing,
    documents,
    domains,
    housekeeping,
    intake,
    monitoring,
    refining,
    rejects,
    stages,
)
from tests.comparison import assert_matches_sql

QUERY_SQL_PAIRS = [
    (intake.bronze_null_profile, intake.NULL_PROFILE_SQL),
    (intake.delivery_shard_changes, intake.SHARD_CHANGES_SQL),
    (intake.conform_schema, intake.CONFORMED_ROWS_SQL),
    (intake.refine_mixed_schemas, intake.MIXED_SCHEMA_COUNTS_SQL),
    (refining.normalized_texts, refining.NORMALIZED_TEXTS_SQL),
    (refining.gate_rule_verdicts, refining.RULE_VERDICTS_SQL),
    (refining.gate_counts_by_shard, refining.SHARD_GATE_COUNTS_SQL),
    (refining.gate_custom_rules, refining.RULE_COSTS_SQL),
    (refining.gate_threshold_sweep, refining.THRESHOLD_SWEEP_SQL),
    (refining.reject_rate_by_domain, refining.DOMAIN_REJECT_RATES_SQL),
    (refining.refine_bronze_to_silver, refining.SILVER_SQL),
    (refining.refine_capped_run, refining.CAPPED_RUN_SQL),
    (refining.refine_dropping_undecided, refining.DECIDED_REJECTS_SQL),
    (rejects.dlq_replace, rejects.REPLACED_DEAD_LETTERS_SQL),
    (rejects.dlq_append_runs, rejects.DEAD_LETTERS_PER_RUN_SQL),
    (rejects.dlq_cause_breakdown, rejects.CAUSE_BREAKDOWN_SQL),
    (rejects.dlq_drop_retry_copies, rejects.RETRY_REPAIR_SQL),
    (rejects.dlq_replay, rejects.RECOVERED_DOCUMENTS_SQL),
    (rejects.dlq_open_documents, rejects.OPEN_DOCUMENTS_SQL),
    (auditing.audit_append, auditing.APPENDED_LOG_SQL),
    (auditing.audit_daily_summary, auditing.DAILY_SUMMARY_SQL),
    (auditing.audit_reject_spikes, auditing.REJECT_SPIKES_SQL),
    (auditing.audit_dlq_reconciliation, auditing.REJECT_RECONCILIATION_SQL),
    (documents.silver_key_violations, documents.KEY_VIOLATIONS_SQL),
    (documents.silver_snapshot_diff, documents.DOCUMENT_CHANGES_SQL),
    (documents.refine_redelivered_shards, documents.BACKFILLED_SHARDS_SQL),
    (documents.silver_upsert, documents.NEWEST_DOCUMENTS_SQL),
    (documents.silver_apply_score_revisions, documents.REVISED_SCORES_SQL),
    (documents.silver_catalog_table, documents.CATALOG_PHASES_SQL),
    (housekeeping.small_file_report, housekeeping.SMALL_FILES_SQL),
    (housekeeping.retention_filter, housekeeping.RETAINED_ROWS_SQL),
    (housekeeping.retention_expired_objects, housekeeping.EXPIRED_OBJECTS_SQL),
    (domains.domain_quality_profile, domains.DOMAIN_PROFILE_SQL),
    (domains.publish_gold_warehouse, domains.DELIVERY_PROFILE_SQL),
    (domains.gold_incremental_merge, domains.MERGED_PROFILE_SQL),
    (domains.gold_snapshot_diff, domains.PROFILE_CHANGES_SQL),
    (domains.document_features, domains.DOCUMENT_FEATURES_SQL),
    (domains.rank_domains, domains.DOMAIN_RANKS_SQL),
    (domains.top_domains_per_dump, domains.TOP_DOMAINS_SQL),
    (domains.corpus_profile_rollup, domains.CORPUS_ROLLUP_SQL),
    (domains.domain_token_distribution, domains.TOKEN_DISTRIBUTION_SQL),
    (domains.domain_score_matrix, domains.SCORE_MATRIX_SQL),
    (domains.layer_reconciliation, domains.LAYER_RECONCILIATION_SQL),
    (domains.learn_token_estimate, domains.TOKEN_CALIBRATION_SQL),
    (monitoring.drift_check, monitoring.DRIFT_REPORT_SQL),
    (monitoring.drift_circuit_breaker, monitoring.GUARDED_GOLD_SQL),
    (monitoring.drift_quarantine_shards, monitoring.SHARD_VERDICTS_SQL),
    (monitoring.drift_moving_baseline, monitoring.MOVING_BASELINE_SQL),
    (monitoring.drift_language_quality, monitoring.LANGUAGE_BASELINE_SQL),
    (monitoring.drift_trusted_baseline, monitoring.TRUSTED_BASELINE_SQL),
    (monitoring.learn_drift_floors, monitoring.LEARNED_FLOOR_VERDICTS_SQL),
    (monitoring.drift_distribution, monitoring.DISTRIBUTION_DIFF_SQL),
    (monitoring.drift_distribution_distance, monitoring.DISTRIBUTION_DISTANCE_SQL),
    (monitoring.drift_domain_attribution, monitoring.DOMAIN_ATTRIBUTION_SQL),
    (monitoring.drift_vocabulary_shift, monitoring.VOCABULARY_SHIFT_SQL),
    (stages.lakehouse_end_to_end, stages.STAGE_SUMMARY_SQL),
    (stages.lakehouse_admit_delivery, stages.ADMITTED_LAYERS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, any_tables, query, sql):
    assert_matches_sql(query(spark, any_tables), sql, any_tables)
