"""Removing repeated words and bytes."""

import pytest

from corpuslake.llm.byte_repeats import remove_repeated_bytes
from corpuslake.llm.word_repeats import remove_repeated_words
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_df, prose, make_repetitive_corpus


@pytest.mark.parametrize(
    ("window", "group_leaves"), [(20, 30_000), (20, 7), (5, 20), (1, 20)]
)
def test_removes_repeated_words_regardless_of_suffix_grouping(
    spark, window, group_leaves
):
    docs = make_repetitive_corpus()
    deduped_df = remove_repeated_words(make_df(spark, docs), window, group_leaves)
    assert_rows_equal(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        brute_force.deduplicate_word_spans(docs, window),
    )


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(200, 2 << 20), (200, 900), (21, 300)]
)
def test_removes_repeated_bytes_regardless_of_fragment_grouping(
    spark, as_if_large, length, group_bytes
):
    docs = make_repetitive_corpus()
    deduped_df = remove_repeated_bytes(make_df(spark, docs), length, group_bytes)
    assert_rows_equal(
        deduped_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
        ),
        brute_force.deduplicate_byte_spans(docs, length),
    )


def test_handles_null_and_duplicate_ids(spark, as_if_large):
    first, second, third = (prose(seed, 60) for seed in range(3))
    docs_df = make_df(
        spark, [(None, first), (9, first), (1, second), (1, second), (1, third)]
    )
    removed_word_counts = collect_sorted_rows(
        remove_repeated_words(docs_df), "doc_id", "n_removed"
    )
    assert removed_word_counts == [(None, 60), (1, 0), (1, 0), (1, 0), (9, 0)]
    kept_bytes = collect_sorted_rows(
        remove_repeated_bytes(docs_df), "doc_id", "kept_bytes"
    )
    assert kept_bytes == [
        (None, b""),
        (1, b""),
        (1, b""),
        (1, third.encode()),
        (9, b""),
    ]


def test_repeated_spans_do_not_cross_document_boundaries(spark):
    words = prose(1, 38).split()
    halves = [(1, " ".join(words[:19]) + " "), (2, " ".join(words[19:]))]
    docs_df = make_df(spark, [*halves, (3, " ".join(words))]).coalesce(1)
    for deduplicate in (remove_repeated_words, remove_repeated_bytes):
        assert collect_sorted_rows(deduplicate(docs_df), "n_removed") == [(0,)] * 3
