"""Tests for the attention language model and its unigram baseline."""

import math
import random

import numpy as np
import pytest

from corpuslake.llm.attention import AttentionNetwork
from corpuslake.llm.language_model import score_texts, train_language_model
from corpuslake.llm.unigram import score_by_unigrams
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    numbered,
    prose,
    make_repetitive_corpus,
)

TOPICS = ["cat", "dog", "red", "sun"]


def make_topic_text(topics: list[str]) -> str:
    """Join the topics, prefixing each with the same word so predicting it requires attention."""
    return " ".join(f"the {topic}" for topic in topics)


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_topic_text([topic] * 200) for topic in TOPICS] * 600
    return train_language_model(make_df(spark, numbered(texts)).coalesce(2))


def test_model_uses_context_beyond_previous_word(spark, model):
    texts = [
        make_topic_text(["cat"] * 100),
        make_topic_text(random.Random(1).choices(TOPICS, k=100)),
    ]
    scored_df = score_texts(make_df(spark, list(enumerate(texts))), model)
    (_, single_topic_score), (_, random_topic_score) = collect_sorted_rows(
        scored_df, "doc_id", "score"
    )
    bigram_baseline = 100 * math.log10(1 / len(TOPICS))
    assert (
        single_topic_score > bigram_baseline / 3
        and random_topic_score < bigram_baseline
    )


@pytest.mark.parametrize("overlap", [0, 4, 15])
def test_each_subword_is_scored_once_in_its_first_window(model, overlap):
    offsets = np.cumsum([0, 1, 16, 17, 75])
    ids = np.random.default_rng(1).choice(np.argsort(model.rows)[:6], offsets[-1])
    inputs, targets = (
        np.pad(values, (0, 16)) for values in model.examples(ids, offsets)
    )
    network = AttentionNetwork(model.architecture, model.weights)
    expected = {}
    for doc_start, doc_end in zip(offsets, offsets[1:], strict=False):
        for start in range(doc_start, doc_end, 16 - overlap):
            window = slice(start, start + 16)
            [scores] = network.log_probabilities(
                inputs[None, window], targets[None, window]
            )
            for pos in range(start, min(start + 16, doc_end)):
                expected.setdefault(
                    pos, scores[pos - start] + model.log_shares[ids[pos]]
                )
    actual = model.log_probabilities(ids, offsets, overlap)
    assert actual == pytest.approx(list(expected.values()), abs=1e-3)


def test_edge_case_scores_are_finite_and_ignore_case_and_whitespace(spark, model):
    texts = [*EDGE_CASE_TEXTS, "two words", prose(1, 110_000)]
    scored_df = score_texts(make_df(spark, [(None, text) for text in texts]), model)
    scores = dict(collect_sorted_rows(scored_df, "text", "score"))
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert scores["Two\twords\n"] == pytest.approx(scores["two words"])


def test_untrained_model_predicts_uniform_distribution(spark):
    untrained_model = train_language_model(make_df(spark, []))
    scored_df = score_texts(make_df(spark, [(1, "the cat")]), untrained_model)
    expected = 3, pytest.approx(-3 * math.log10(len(untrained_model.rows)), abs=1e-4)
    assert collect_sorted_rows(scored_df, "n_subwords", "score") == [expected]


@pytest.mark.parametrize(
    ("step", "broadcast_words"), [(2, 10**6), (2, 50), (2, 0), (None, 50)]
)
def test_unigram_scores_are_independent_of_broadcast_limit(
    spark, step, broadcast_words
):
    docs = [
        *make_repetitive_corpus(),
        *[(None, "w1 unseen"), (5, prose(9, 30)), (5, "w2")] * 2,
    ]
    train_docs = docs[::step] if step else []
    scored_df = score_by_unigrams(
        make_df(spark, docs), make_df(spark, train_docs), broadcast_words
    )
    assert_rows_equal(
        scored_df.drop("text"), brute_force.compute_unigram_scores(docs, train_docs)
    )
