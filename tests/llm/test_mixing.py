"""Tests for mixing sources to target weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from corpuslake.llm.mixing import (
    MixtureConfig,
    with_copy_counts,
    mix_sources,
    compute_source_targets,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import make_df

SCHEMA = "doc_id bigint, text string, source string"


def make_sources_df(spark, doc_counts: dict):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)], SCHEMA
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, as_if_large
):
    # In code-point order the weights are 5, 2, 1 and 5. "a" hits its cap only after "Z" does.
    docs_df = make_sources_df(spark, {None: 80, "é": 12, "a": 7, "Z": 1})
    assert_rows_equal(
        compute_source_targets(docs_df, MixtureConfig((5, 2, 1))).drop("rate"),
        [("Z", 10, 30.0), ("a", 70, 210.0), ("é", 120, 760 / 6), (None, 800, 3800 / 6)],
    )


def test_caps_oversized_budget_and_drops_unweighted_or_empty_sources(spark):
    rows = [
        (None, "a b", "named"),
        (1, None, "named"),
        (2, "c", "unnamed"),
        (3, "", None),
    ]
    mixed_df = mix_sources(
        make_df(spark, rows * 2, SCHEMA), MixtureConfig({"named": 1, None: 1}, budget=9)
    )
    assert_rows_equal(mixed_df, rows[:2] * 6)


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    docs_df = make_sources_df(spark, {"large": 8000, "small": 2000})
    config = MixtureConfig((1, 1))
    plan_rows = collect_sorted_rows(
        with_copy_counts(docs_df, config), "doc_id", "source", "copies"
    )
    assert {row[1:] for row in plan_rows} == {
        ("large", 0),
        ("large", 1),
        ("small", 2),
        ("small", 3),
    }
    mixed_rows = collect_sorted_rows(
        mix_sources(docs_df.repartition(5), config), "doc_id", "source"
    )
    assert Counter(mixed_rows) == Counter({row[:2]: row[2] for row in plan_rows})
    source_counts = Counter(source for _, source in mixed_rows)
    assert source_counts == pytest.approx({"large": 5000, "small": 5000}, rel=0.03)


def test_multiple_trials_reduce_sampling_error_for_small_sources(spark, as_if_large):
    sources = [None, *"abcdefghijk"]
    rows = [
        (n, "word " * (1 + n * n % 97), sources[n % len(sources)]) for n in range(240)
    ]
    docs_df = make_df(spark, rows, SCHEMA).withColumn("trial", lit("own"))
    baseline_config = MixtureConfig((2, 1))
    multi_trial_config = MixtureConfig((2, 1), trials=32)

    def total_absolute_error(df) -> float:
        totals_df = df.groupBy("source", "target").agg(expr("sum(size * copies)"))
        return sum(abs(n_words - target) for _, target, n_words in totals_df.collect())

    plan_df = with_copy_counts(docs_df, multi_trial_config)
    assert (
        total_absolute_error(plan_df)
        < total_absolute_error(with_copy_counts(docs_df, baseline_config)) / 8
    )
    assert plan_df.filter(
        "copies NOT IN (floor(rate), ceil(rate)) OR trial != 'own'"
    ).isEmpty()
    copy_counts = Counter(
        row.doc_id
        for row in mix_sources(docs_df.coalesce(1), multi_trial_config).collect()
    )
    assert copy_counts == Counter(
        dict(collect_sorted_rows(plan_df, "doc_id", "copies"))
    )
