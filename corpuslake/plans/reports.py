"""Registry of named reports on a live lakehouse's tables. None of them modifies a layer.

Reports that validate raw rows use the default quality gate. To use a custom gate, call their
operators directly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from corpuslake.operators import (
    audit,
    baselines,
    changes,
    conform,
    dead_letters,
    distributions,
    gate_reports,
    poisoning,
    profile,
    sketches,
    storage,
    word_model,
)
from corpuslake.operators.drift import compute_corpus_profile, with_drift_verdict
from corpuslake.operators.gate import QualityGate, gate, lazy_gate, normalize_text
from corpuslake.plans.guards import judge_by_learned_floors, load_or_fit_baseline
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.sources import list_objects

Report = Callable[[Lakehouse], DataFrame]
Comparison = Callable[[Lakehouse, DataFrame], DataFrame]


def _validate_bronze(lake: Lakehouse) -> QualityGate:
    return lazy_gate(lake.bronze.read())


def _build_domain_profile(lake: Lakehouse) -> DataFrame:
    return profile.domain_profile(lake.silver.read())


def _build_corpus_profile(lake: Lakehouse, group_col: str) -> DataFrame:
    return compute_corpus_profile(lake.silver.read(), group_col)


def _build_language_baseline(lake: Lakehouse) -> DataFrame:
    return baselines.compare_to_language_baseline(
        baselines.language_totals(lake.silver.read())
    )


def _reconcile_logged_rejects(lake: Lakehouse) -> DataFrame:
    return audit.reconcile_with_dead_letters(
        lake.audit_log.read(), lake.dead_letters.read()
    )


def _find_unresolved_documents(lake: Lakehouse) -> DataFrame:
    return dead_letters.find_unresolved_documents(
        lake.dead_letters.read(), _validate_bronze(lake)
    )


def _find_suspect_documents(lake: Lakehouse, delivery: DataFrame) -> DataFrame:
    return poisoning.find_suspect_documents(
        load_or_fit_baseline(lake), gate(delivery).accepted
    )


def _make_silver_comparison(operator: Callable[..., DataFrame]) -> Comparison:
    return lambda lake, delivery: operator(lake.silver.read(), gate(delivery).accepted)


def _make_shard_replacement_comparison(
    operator: Callable[..., DataFrame],
) -> Comparison:
    def compare(lake: Lakehouse, delivery: DataFrame) -> DataFrame:
        shards = changes.get_incoming_shards(delivery)
        return operator(lake.silver.read(), gate(delivery).accepted, shards)

    return compare


REPORTS: dict[str, Report] = {
    # Bronze and the quality gate
    "schema": lambda lake: conform.describe_schema(lake.bronze.read()),
    "missing-values": lambda lake: gate_reports.profile_nulls(lake.bronze.read()),
    "gate-counts": lambda lake: _validate_bronze(lake).counts("shard"),
    "rule-costs": lambda lake: gate_reports.compute_rule_impact(_validate_bronze(lake)),
    "reject-rates": lambda lake: gate_reports.reject_rates_by_domain(
        _validate_bronze(lake)
    ),
    "thresholds": lambda lake: gate_reports.sweep_thresholds(
        normalize_text(lake.bronze.read())
    ),
    "layers": lambda lake: profile.reconcile_layers(_validate_bronze(lake)),
    # Dead letters and the audit log
    "reject-causes": lambda lake: dead_letters.summarize_rejection_causes(
        lake.dead_letters.read()
    ),
    "open-documents": _find_unresolved_documents,
    "daily-runs": lambda lake: audit.daily_summary(lake.audit_log.read()),
    "reject-spikes": lambda lake: audit.detect_reject_spikes(lake.audit_log.read()),
    "logged-rejects": _reconcile_logged_rejects,
    # Silver profiling
    "key-violations": lambda lake: changes.find_duplicate_keys(lake.silver.read()),
    "corpus": lambda lake: profile.compute_corpus_rollup(lake.silver.read()),
    "domain-ranks": lambda lake: profile.rank_domains(_build_domain_profile(lake)),
    "top-domains": lambda lake: profile.get_top_domains(lake.silver.read()),
    "domain-tokens": lambda lake: profile.compute_token_percentiles(lake.silver.read()),
    "domain-scores": lambda lake: profile.build_score_matrix(lake.silver.read()),
    "token-calibration": lambda lake: profile.calibrate_token_estimate(
        lake.silver.read()
    ),
    "length-quantiles": lambda lake: sketches.estimate_length_quantiles(
        lake.silver.read()
    ),
    "distinct-counts": lambda lake: sketches.estimate_distinct_counts(
        lake.silver.read()
    ),
    "heavy-domains": lambda lake: sketches.find_heavy_hitter_domains(
        lake.silver.read()
    ),
    # Drift within silver
    "shard-health": lambda lake: with_drift_verdict(
        _build_corpus_profile(lake, "shard")
    ),
    "moving-baseline": lambda lake: baselines.compare_to_moving_baseline(
        _build_corpus_profile(lake, "dump")
    ),
    "trusted-baseline": lambda lake: baselines.compare_to_passing_baseline(
        _build_corpus_profile(lake, "dump")
    ),
    "languages": _build_language_baseline,
    "distances": lambda lake: distributions.compute_ks_distance(lake.silver.read()),
    "outlier-domains": lambda lake: baselines.find_outlier_domains(
        _build_domain_profile(lake)
    ),
    # Storage
    "small-files": lambda lake: storage.small_file_report(
        list_objects(lake.spark, lake.root)
    ),
    "expiry": lambda lake: storage.build_expiry_report(
        list_objects(lake.spark, lake.root)
    ),
}

# Compare a raw delivery with the existing lakehouse data before it is landed.
COMPARISONS: dict[str, Comparison] = {
    "schema": lambda lake, delivery: conform.compare_schemas(
        delivery, lake.bronze.read().schema
    ),
    "shards": lambda lake, delivery: changes.detect_shard_changes(
        lake.bronze.read(), delivery
    ),
    "documents": _make_shard_replacement_comparison(changes.document_changes),
    "gold": _make_shard_replacement_comparison(changes.profile_changes),
    "learned-floors": judge_by_learned_floors,
    "distributions": _make_silver_comparison(distributions.distribution_diff),
    "domains": _make_silver_comparison(distributions.domain_attribution),
    "vocabulary": _make_silver_comparison(distributions.vocabulary_shift),
    "wording": _make_silver_comparison(word_model.semantic_drift),
    "suspects": _find_suspect_documents,
}
