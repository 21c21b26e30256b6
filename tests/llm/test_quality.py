"""Tests for the quality classifier and adaptive rules. The low-quality texts are synthetic."""

import numpy as np
import pytest

from corpuslake.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from corpuslake.llm.quality_rules import apply_quality_rules, build_signal_sketches
from corpuslake.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    numbered,
    prose,
    make_repetitive_corpus,
)

GROUPED_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_symbol_heavy_text(seed: int) -> str:
    return prose(seed, 50).replace(" ", "* ")


def test_classifier_learns_from_bounded_sample_with_edge_case_labels(spark):
    docs = [
        (n, make_symbol_heavy_text(n) if n % 4 == 0 else prose(n, 50))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] * 2 + [
        (None, 1),
        (1, None),
        (999, 0),
    ]
    corpus_df = make_df(spark, docs + docs[:9] + [(None, None)])
    model = fit_quality_model(
        corpus_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=100
    )
    held_out_df = make_df(spark, docs[300:])
    assert_rows_equal(
        drop_low_quality(held_out_df, model), [doc for doc in docs[300:] if doc[0] % 4]
    )

    edge_case_df = make_df(spark, numbered([*EDGE_CASE_TEXTS, prose(1, 110_000)]))
    scores = dict(
        collect_sorted_rows(score_quality(edge_case_df, model), "text", "score")
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_model_without_labels_scores_one_half_and_keeps_all_rows(spark):
    docs_df = make_df(spark, numbered(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs_df, make_df(spark, [], LABELS_SCHEMA))
    assert set(collect_sorted_rows(score_quality(docs_df, model), "score")) == {(0.5,)}
    assert drop_low_quality(docs_df, model).count() == len(EDGE_CASE_TEXTS)


def test_base_signals_match_brute_force(spark):
    docs = [*make_repetitive_corpus(), (None, "one"), (None, "one")]
    result_df = apply_quality_rules(
        make_df(spark, [(*doc, None, None) for doc in docs], GROUPED_SCHEMA)
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *brute_force.compute_quality_signals(text)) for doc_id, text in docs
    ]
    assert_rows_equal(result_df.select("doc_id", *signal_columns), expected)


def test_quality_thresholds_adapt_per_group(spark, as_if_large):
    baseline_rows = [(0, prose(n, 50), "en", "news") for n in range(200)]
    baseline_rows += [(0, make_symbol_heavy_text(n), "en", "forum") for n in range(40)]
    baseline_rows += [(0, prose(n, 50), None, None) for n in range(40)]
    groups = [
        ("en", "news"),
        ("en", "forum"),
        ("en", "tiny"),
        (None, None),
        ("rare", "news"),
    ]
    test_rows = [
        (doc_id, make_symbol_heavy_text(999), *group)
        for doc_id, group in enumerate(groups, 1)
    ]
    expected = [(1, False), (2, True), (3, False), (4, False), (5, True)]
    result_df = apply_quality_rules(
        make_df(spark, baseline_rows + test_rows, GROUPED_SCHEMA)
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "kept") == [(0, True)] * 280 + expected
    )

    even_sketches, odd_sketches = (
        build_signal_sketches(make_df(spark, baseline_rows[offset::2], GROUPED_SCHEMA))
        for offset in (0, 1)
    )
    incremental_df = apply_quality_rules(
        make_df(spark, test_rows[:2], GROUPED_SCHEMA),
        sketches=even_sketches.union(odd_sketches),
    )
    assert collect_sorted_rows(incremental_df, "doc_id", "failed_signals") == [
        (1, ["symbols"]),
        (2, []),
    ]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [*np.random.default_rng(1).lognormal(0, 3, 900).tolist(), *[0.0] * 100]
    values_df = make_df(
        spark,
        [(0, n % 7, v) for n, v in enumerate(values)],
        "g int, part int, v double",
    )
    merged_sketches = merge_sketches(
        build_sketches(values_df, ["g", "part"], "v"), ["g"]
    )
    [(_, count, *estimates)] = collect_sorted_rows(
        estimate_quantiles(merged_sketches, ["g"], low=0.05, middle=0.5, high=0.99)
    )
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)
