"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import pytest

from corpuslake.llm.decontamination import (
    ContaminationRule,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_df, prose, make_repetitive_corpus

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(13, 20, 400, 3000)]
)
def test_find_contamination_matches_brute_force(spark, rule):
    items = [
        (10, prose(1, 45).upper()),
        (9, prose(1, 14)),
        (9, "HA-HA!"),
        (None, "straße 漢字"),
    ]
    items += [
        (1, None),
        (2, " ?! "),
        (3, prose(2, 16).replace(" ", ", ")),
        (4, prose(77, 30)),
    ]
    docs = make_repetitive_corpus()
    result_df = find_contamination(
        make_df(spark, docs), make_df(spark, items, ITEMS_SCHEMA), rule
    )
    assert_rows_equal(
        result_df.drop("text", "hit_spans"),
        brute_force.compute_contamination(docs, items, 13),
    )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = [(1, f"leak {prose(1, 19)}"), (None, f"leak {prose(1, 20)}"), (3, None)] * 2
    clean_df = drop_contaminated(
        make_df(spark, docs), make_df(spark, [(1, "leak")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(None,), (None,), (3,), (3,)]
    assert_rows_equal(
        drop_contaminated(make_df(spark, docs), make_df(spark, [], ITEMS_SCHEMA)), docs
    )


def test_removes_overlapping_hits_as_one_span_without_crossing_documents(spark):
    docs_df = make_df(spark, [(1, "Start: A b, c (end) a"), (2, "b")]).coalesce(1)
    flagged_df = find_contamination(
        docs_df, make_df(spark, [(1, "a b"), (2, "b c")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(
        remove_contaminated_spans(flagged_df), "doc_id", "hit_spans", "kept_text"
    ) == [
        (1, [{"start": 1, "end": 4}], "Start:  (end) a"),
        (2, [], "b"),
    ]
