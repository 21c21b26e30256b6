"""Tests for the quality gate and its reports."""

from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, create_map, lit

from corpuslake import (
    Rule,
    gate,
    in_range,
    lazy_gate,
    normalize_text,
    not_null,
    standard_rules,
)
from corpuslake.operators.gate import REJECTION_REASON, annotate_rejects
from corpuslake.operators.gate_reports import (
    profile_nulls,
    compute_rule_impact,
    sweep_thresholds,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.tables import make_document, make_df, prose

ACCEPTED_CASES = {
    "shortest text, lowest score": make_document(text="x" * 201, int_score=0),
    "repeated id, highest score": make_document(text="x" * 201, int_score=5),
    "empty id": make_document(""),
    "edge newline becomes a space": make_document(text="x" * 200 + "\n"),
    "no-break spaces stay": make_document(text="\u00a0" * 201),
}
REJECTED_CASES = {
    "on the boundary": make_document(text="x" * 200),
    "edge spaces are trimmed": make_document(text=f" {'x' * 200} "),
    "short once collapsed": make_document(text="x" + " " * 300 + "x"),
    "code points, not bytes": make_document(text="\U0001f600" * 200),
    "null id": make_document(None),
    "null text": make_document(text=None),
    "score too low": make_document(int_score=-1),
    "score too high": make_document(int_score=6),
    "null score and short text": make_document(text="x", int_score=None),
}
UNDECIDED = {"null score only": make_document(int_score=None)}


@pytest.fixture
def cases(spark):
    """Return a DataFrame with one row per test case and the case name in the url column."""
    return make_df(
        spark,
        (
            row | {"url": name}
            for name, row in (ACCEPTED_CASES | REJECTED_CASES | UNDECIDED).items()
        ),
    )


def names(df) -> list[str]:
    return [name for (name,) in collect_sorted_rows(df, "url")]


def test_every_row_is_either_accepted_or_rejected(cases):
    result = gate(cases)
    assert names(result.accepted) == sorted(ACCEPTED_CASES)
    assert names(result.rejected) == sorted(REJECTED_CASES | UNDECIDED)
    assert_rows_equal(result.counts(), [(15, 5, 1, 10)])


def test_on_unknown_drop_excludes_undecided_rows_from_both_outputs(cases):
    result = gate(cases, on_unknown="drop")
    assert names(result.accepted) == sorted(ACCEPTED_CASES)
    assert names(result.rejected) == sorted(REJECTED_CASES)
    assert_rows_equal(result.counts(), [(15, 5, 1, 9)])


@pytest.mark.parametrize("on_unknown", ["reject", "drop"])
def test_lazy_gate_matches_eager_gate(cases, on_unknown):
    lazy = lazy_gate(cases, on_unknown)
    eager = gate(cases, on_unknown=on_unknown)
    assert_rows_equal(
        lazy.verdicts(*eager.rows.columns),
        collect_sorted_rows(eager.verdicts(*eager.rows.columns)),
    )
    assert_rows_equal(lazy.rejected, collect_sorted_rows(eager.rejected))


def test_extra_columns_pass_through_regardless_of_type(cases):
    extended_df = cases.withColumn("extra", create_map(lit("k"), array(lit(1.5))))
    accepted_df = gate(extended_df).accepted
    assert accepted_df.columns == [*extended_df.columns, "cleaned_text"]
    assert accepted_df.first()["extra"] == {"k": [1.5]}


def test_normalize_text_supports_custom_column_names(spark):
    renamed_df = make_df(spark, [make_document(text=" a\t b ")]).select(
        col("text").alias("body")
    )
    assert_rows_equal(normalize_text(renamed_df, "body", out="body"), [("a b",)])


def test_thresholds_are_configurable(cases):
    assert names(
        gate(cases, standard_rules(min_length=2, min_score=4, max_score=6)).accepted
    ) == [
        "repeated id, highest score",
        "score too high",
    ]


def test_empty_rule_list_accepts_all_rows(cases):
    assert_rows_equal(gate(cases, []).counts(), [(15, 15, 0, 0)])


def test_invalid_gate_configuration_raises(cases):
    with pytest.raises(ValueError, match="unique"):
        gate(cases, [not_null("id"), not_null("id")])
    with pytest.raises(ValueError, match="on_unknown"):
        gate(cases, on_unknown="accept")


def test_annotate_rejects_adds_reason_and_shared_timestamp(cases):
    rejected_at = datetime(2026, 2, 1, 6, 30)
    annotated_df = annotate_rejects(gate(cases).rejected, rejected_at)
    assert set(
        collect_sorted_rows(annotated_df, "rejection_reason", "rejected_at")
    ) == {(REJECTION_REASON, rejected_at)}


def test_rule_impact_distinguishes_single_and_multi_rule_failures(spark):
    rows = [
        make_document(language="en"),
        make_document(language="de"),
        make_document(language=None),
        make_document(language="de", int_score=1),
    ]
    rules = [in_range("int_score", 2, 5), Rule("english", col("language") == "en")]
    assert_rows_equal(
        compute_rule_impact(gate(make_df(spark, rows), rules)),
        [(1, "int_score_range", 3, 1, 0, 0, 3), (2, "english", 1, 2, 1, 2, 1)],
    )


def test_profile_nulls_does_not_count_whitespace_as_empty(spark):
    df = make_df(
        spark,
        [make_document(text=" "), make_document(text=""), make_document(text=None)],
    )
    assert_rows_equal(
        profile_nulls(df, ["text"]), [("s1", "text", 3, 1, 1, 2 / 3, False)]
    )


def test_sweep_includes_thresholds_that_reject_all_rows(spark):
    rows = [
        make_document(text=prose(500), int_score=4),
        make_document(text=prose(700), int_score=1),
    ]
    assert_rows_equal(
        sweep_thresholds(normalize_text(make_df(spark, rows)), [500, 10], [3, 1]),
        [
            (10, 1, 2, 240, 2.5, 600.0, True),
            (10, 3, 1, 100, 4.0, 500.0, True),
            (500, 1, 1, 140, 1.0, 700.0, False),
            (500, 3, 0, 0, 0.0, 0.0, False),
        ],
    )
