"""Tests for drift thresholds, the circuit breaker, quarantine and learned baselines."""

import statistics

import pytest

from corpuslake import DriftError, Floor, check_drift, drift_gate, enforce
from corpuslake.operators import baselines, distributions
from corpuslake.plans.guards import (
    LEARNED_THRESHOLDS,
    publish_if_healthy,
    store_learned_thresholds,
)
from corpuslake.plans.quarantine import refine_with_quarantine, release_from_quarantine
from corpuslake.queries import sql
from corpuslake.queries.monitoring import drift_outlier_domains
from corpuslake.sources.literals import create_literal_df
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.tables import make_document, make_df, prose, make_silver_df


def make_batch_df(spark, *scores_and_lengths):
    rows = [
        make_document(int_score=score, text=prose(length))
        for score, length in scores_and_lengths
    ]
    return make_silver_df(spark, rows)


def make_summaries_df(spark, *quality_scores):
    rows = [
        (f"c{n}", float(quality), 1000.0) for n, quality in enumerate(quality_scores)
    ]
    return create_literal_df(
        spark, rows, "dump string, avg_quality double, avg_char_length double"
    )


def test_metrics_equal_to_thresholds_pass(spark, lake):
    lake.silver.replace(make_batch_df(spark, (2, 500), (3, 500)))
    assert_rows_equal(
        drift_gate(lake),
        [
            ("avg_quality", 2.5, 2.5, True, "2.50", False),
            ("avg_char_length", 500.0, 500.0, True, "500.00", False),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "metric", "observed"),
    [
        ([(2, 900), (2, 900)], "avg_quality", 2.0),
        ([(4, 499), (4, 500)], "avg_char_length", 499.5),
        ([(1, 300)], "avg_quality", 1.0),
        ([], "avg_quality", 0.0),
    ],
)
def test_reports_first_breached_metric_and_preserves_gold(
    spark, lake, rows, metric, observed
):
    publish_if_healthy(make_batch_df(spark, (5, 600), (5, 600)), lake.gold)
    lake.silver.replace(make_batch_df(spark, *rows))
    with pytest.raises(DriftError, match=metric) as gate_error:
        drift_gate(lake)
    with pytest.raises(DriftError, match=metric) as publish_error:
        publish_if_healthy(lake.silver.read(), lake.gold)
    assert gate_error.value.observed == publish_error.value.observed == observed
    assert_rows_equal(lake.gold.read(), [("a.test", 2, 120.0, 5.0)])


def test_threshold_check_uses_unrounded_mean(spark):
    report_df = check_drift(
        make_batch_df(spark, (3, 600), (3, 600), (2, 600)), [Floor("avg_quality", 2.67)]
    )
    assert collect_sorted_rows(report_df, "shown", "passed") == [("2.67", False)]
    with pytest.raises(DriftError):
        enforce(report_df)


def test_missing_table_raises_file_not_found_instead_of_drift_error(lake):
    with pytest.raises(FileNotFoundError):
        drift_gate(lake)


def test_breaching_shards_are_quarantined_without_data_loss(spark, lake):
    rows = [
        make_document("fine", shard="good"),
        make_document("low", int_score=1, text=prose(300), shard="polluted"),
        make_document("cut", text=prose(300), shard="truncated"),
        make_document("bad", int_score=9, shard="hollow"),
    ]
    lake.bronze.replace(make_df(spark, rows))
    assert collect_sorted_rows(
        refine_with_quarantine(lake), "shard", "documents", "verdict"
    ) == [
        ("good", 1, "pass"),
        ("hollow", 0, "quality_breach"),
        ("polluted", 1, "quality_breach"),
        ("truncated", 1, "length_breach"),
    ]
    assert_rows_equal(lake.refined("id"), [("fine", "silver"), ("bad", "dlq")])
    assert lake.silver.read().columns == make_silver_df(spark, []).columns
    quarantined = collect_sorted_rows(lake.quarantine.read(), "id", "verdict")
    assert quarantined == [("cut", "length_breach"), ("low", "quality_breach")]


def test_release_from_quarantine_is_idempotent(spark, lake):
    lake.bronze.replace(
        make_df(
            spark, [make_document(doc_id, int_score=1, shard=doc_id) for doc_id in "ab"]
        )
    )
    refine_with_quarantine(lake)
    columns = lake.silver.read().columns
    with pytest.raises(LookupError):
        release_from_quarantine(lake, 1, "shard = 'misspelt'")
    assert [release_from_quarantine(lake, 1, "shard = 'b'") for _ in range(2)] == [1, 0]
    assert (
        collect_sorted_rows(lake.silver.read(), "id") == [("b",)]
        and lake.silver.read().columns == columns
    )


def test_sustained_drift_shifts_moving_baseline_but_not_passing_baseline(spark):
    summaries_df = make_summaries_df(spark, 4, 2, 2, 2, 2, 4)
    moving_baseline_breaches_df = baselines.compare_to_moving_baseline(
        summaries_df
    ).filter("metric = 'avg_quality' AND breached")
    assert collect_sorted_rows(moving_baseline_breaches_df, "dump") == [
        ("c1",),
        ("c2",),
        ("c3",),
    ]
    passing_baseline_breaches_df = baselines.compare_to_passing_baseline(
        summaries_df
    ).filter("NOT passed")
    assert collect_sorted_rows(
        passing_baseline_breaches_df, "dump", "baseline_quality"
    ) == [(f"c{n}", 4.0) for n in range(1, 5)]


def test_learned_thresholds_are_robust_to_outlier_shard_and_persisted(spark, lake):
    rows = [
        make_document(text=prose(n), shard=f"s{n}")
        for n in (210, 990, 1000, 1010, 1020)
    ]
    store_learned_thresholds(lake, make_silver_df(spark, rows))
    thresholds_df = lake.state(LEARNED_THRESHOLDS).read()
    assert_rows_equal(thresholds_df, [("avg_quality", 3.0), ("avg_char_length", 955.0)])


def compute_removal_passes(scores: dict) -> dict:
    """Map each outlier domain to the iteration that removes it, by brute-force 3-sigma clipping."""
    remaining, removed = dict(scores), {}
    for iteration in range(1, len(scores) + 1):
        values = list(remaining.values())
        cutoff = statistics.fmean(values) - 3 * statistics.pstdev(values) - 1e-9
        removed |= {
            domain: iteration for domain, score in remaining.items() if score < cutoff
        }
        remaining = {
            domain: score for domain, score in scores.items() if domain not in removed
        }
    return removed


def test_outlier_domains_match_brute_force(spark, any_tables):
    columns = "domain, total_documents, avg_educational_score"
    gold_rows = run_sql(f"SELECT {columns} FROM {sql.gold()}", any_tables).fetchall()
    removal_passes = compute_removal_passes(
        {domain: score for domain, _, score in gold_rows}
    )
    expected = [(*row, removal_passes.get(row[0])) for row in gold_rows]
    assert_rows_equal(drift_outlier_domains(spark, any_tables), expected)


def test_extreme_outlier_does_not_mask_milder_outliers(spark):
    scores = [0.0, 3.5, 3.95] + [4.0] * 30
    profile_df = create_literal_df(
        spark,
        [(f"d{n}", 2, score) for n, score in enumerate(scores)],
        "domain string, total_documents bigint, avg_educational_score double",
    )
    outliers_df = baselines.find_outlier_domains(profile_df).dropna()
    assert collect_sorted_rows(outliers_df, "domain", "removed_in_round") == [
        ("d0", 1),
        ("d1", 2),
        ("d2", 3),
    ]


def test_ks_distance_detects_distribution_shift_with_unchanged_mean(spark):
    rows = [make_document(int_score=s, dump="even") for s in (3, 3)]
    rows += [make_document(int_score=s, dump="split") for s in (1, 5)]
    assert_rows_equal(
        distributions.compute_ks_distance(make_silver_df(spark, rows)),
        [("even", 2, 0.25, 0.0), ("split", 2, 0.25, 0.0)],
    )


@pytest.mark.parametrize(
    "compare", [distributions.domain_attribution, distributions.vocabulary_shift]
)
def test_comparison_is_empty_when_either_input_is_empty(spark, compare):
    assert compare(make_batch_df(spark, (3, 600)), make_batch_df(spark)).isEmpty()
    assert compare(make_batch_df(spark), make_batch_df(spark, (3, 600))).isEmpty()


def test_language_or_confidence_shift_breaches_baseline(spark):
    batches = {
        "c1": [("en", 0.9), ("en", 0.8), ("de", 1.0), (None, float("nan"))],
        "c2": [("en", 0.9), ("en", 0.9), ("de", 0.9), (None, None)],
        "c3": [("en", 1.0), ("EN", 1.0)],
        "c4": [("en", 0.5)] * 3 + [("de", 0.5), (None, 0.5), ("EN", 0.5)],
        None: [("fr", 0.1)],
    }
    rows = [
        make_document(dump=dump, language=language, language_score=score)
        for dump, languages in batches.items()
        for language, score in languages
    ]
    assert_rows_equal(
        baselines.compare_to_language_baseline(
            baselines.language_totals(make_silver_df(spark, rows))
        ),
        [
            ("c1", 4, 0.9, None, 0.75, None, None, False),
            ("c2", 4, 0.9, 0.9, 0.75, 0.75, 0.0, False),
            ("c3", 2, 1.0, 0.9, 1.0, 0.75, 0.5, True),
            ("c4", 6, 0.5, 2.8 / 3, 0.0, 2.5 / 3, 0.0, True),
        ],
    )
