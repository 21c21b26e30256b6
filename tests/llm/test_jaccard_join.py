"""Tests for the Jaccard similarity join and connected components."""

import random

import pytest

from corpuslake.llm import jaccard_join
from corpuslake.llm.components import find_connected_components
from corpuslake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from corpuslake.llm.workspace import Workspace
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import shuffles
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    numbered,
    prose,
)


def make_near_threshold_texts() -> list[str]:
    """Build texts that span the size bands, with similarities on both sides of the thresholds."""
    original = prose(1, 200)
    edit_chain = [prose(2, 120)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    texts = [
        replace_random_words(original, seed, seed % 7) for seed in range(1, 50)
    ] + edit_chain
    texts += [prose(3, n_words) for n_words in (*range(1, 15), *range(15, 300, 13))]
    texts += [prose(seed, 25, vocabulary=2) for seed in range(40)]
    return list(dict.fromkeys([*texts, original.upper().replace(" ", "\n")]))


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_similarity_classes_match_brute_force(
    spark, as_if_large, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 5)
    docs = numbered(
        [
            *make_near_threshold_texts(),
            *EDGE_CASE_TEXTS * 2,
            prose(4, 110_000),
            prose(4, 105_000),
        ]
    )
    classes_df = similarity_classes(make_df(spark, docs), width, float(threshold))
    assert_rows_equal(
        classes_df.drop("text"), brute_force.classes(docs, width, threshold)
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (1, "0.5")])
def test_finds_all_pairs_at_or_above_threshold(spark, width, threshold):
    docs = numbered(make_near_threshold_texts())
    expected = brute_force.links(docs, width, threshold)
    assert float(threshold) in [similarity for *_, similarity in expected]
    assert_rows_equal(
        find_similar_pairs(make_df(spark, docs), width, float(threshold)), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    duplicates = [
        (None, text),
        (7, replace_random_words(text, 1, 1)),
        (5, text),
        (5, text),
    ]
    singletons = [(5, other_text), (None, prose(3, 50)), (1, ""), (2, ""), (3, None)]
    assert_rows_equal(
        drop_near_duplicates(make_df(spark, duplicates + singletons)),
        [(5, text), *singletons],
    )


def test_large_near_duplicate_cluster_avoids_quadratic_shuffle(spark):
    docs = numbered(
        [
            prose(1, 80),
            *(replace_random_words(prose(1, 80), seed, 1) for seed in range(2000)),
        ]
    )
    with shuffles(spark) as shuffle_metrics:
        component_ids = collect_sorted_rows(
            similarity_classes(make_df(spark, docs)), "component_id"
        )
    assert set(component_ids) == {min(docs)[:1]}
    assert shuffle_metrics["rows"] < 200 * len(docs)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(200, 300)),
    ]
    with Workspace(spark) as workspace:
        roots = collect_sorted_rows(
            find_connected_components(
                make_df(spark, edges, "a bigint, b bigint"), workspace
            )
        )
    star_roots = [(node, 200) for node in (*range(201, 300), 500)]
    assert roots == [(node, 0) for node in range(1, 100)] + star_roots
