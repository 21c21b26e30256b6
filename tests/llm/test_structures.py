"""The data structures that run inside tasks, against their definitions."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpuslake.llm import suffix_array
from corpuslake.llm.additive_model import BoostingConfig, fit_additive_model
from corpuslake.llm.attention import NetworkConfig, AttentionNetwork
from corpuslake.llm.fm_index import FMIndex
from corpuslake.llm.grammar import compress
from corpuslake.llm.min_cut import min_cut_source_side
from corpuslake.llm.subwords import Encoder, default_tokenizer
from corpuslake.llm.suffix_tree import Subtree
from corpuslake.llm.texts import Texts
from tests.llm import brute_force

no_deadline = settings(deadline=None, derandomize=True, database=None)
symbol_lists = st.lists(st.integers(1, 3), max_size=80)
text_fragments = [
    *" \t\n\r\x0b\x00\x1c.'<aZ1é漢  　\x85",
    " the",
    "'s",
    "<|endoftext|>",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(text_fragments), max_size=30).map("".join)
)


def make_sliced_texts(strings: list) -> Texts:
    return Texts.of(pa.array(["skipped", *strings], pa.string())[1:])


@no_deadline
@given(texts)
def test_words_are_found_joined_and_hashed(strings):
    expected = [brute_force.words(brute_force.lowered(text)) for text in strings]
    words = make_sliced_texts(strings).lowered().words()
    assert words.joined().to_arrow().to_pylist() == [
        " ".join(own).encode() for own in expected
    ]
    flat = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes, strict=True)))
    )


@no_deadline
@given(symbol_lists, st.integers(1, 6), st.integers(1, 90), st.sampled_from([1, 2**17]))
def test_suffixes_are_sorted_as_deep_as_asked(unit, repeats, depth, scale):
    text = [(symbol - 1) * scale for symbol in unit * repeats]
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(suffix_array, "_SLAB_SUFFIXES", 7)
        whole = suffix_array.build_suffix_array(np.array(text, int))
        partly = suffix_array.build_suffix_array(np.array(text, int), depth)
    assert whole.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    assert [text[at : at + depth] for at in partly] == [
        text[at : at + depth] for at in whole
    ]


@no_deadline
@given(st.lists(st.lists(st.sampled_from([1, 256, 70_000]), max_size=4), min_size=1))
def test_rows_share_a_node_as_deep_as_their_common_prefix(rows):
    tree = Subtree(np.array([row + [0] * (4 - len(row)) for row in rows]))
    for depth, (i, one), (j, other) in product(
        range(5), enumerate(rows), enumerate(rows)
    ):
        agree = i == j or (len(one) >= depth and one[:depth] == other[:depth])
        assert (tree.ancestors(depth)[i] == tree.ancestors(depth)[j]) == agree


@no_deadline
@given(
    symbol_lists, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 9)
)
def test_the_index_locates_every_occurrence(text, phrase, sample_every):
    text = [*text, 3]
    index = FMIndex(np.array(text), sample_every)
    (first,), (count,) = index.search(np.array([[*phrase, 0]]))
    expected = [at for at in range(len(text)) if text[at : at + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@no_deadline
@given(symbol_lists, st.integers(1, 9), st.data())
def test_any_stretch_of_a_grammar_expands_to_the_original(unit, repeats, data):
    ids = np.array([*unit * repeats, 0]) * 25_000
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert (
        compress(ids, min_count=2).extract(start, stop).tolist()
        == ids[start:stop].tolist()
    )


def test_repeats_shrink_to_a_few_nested_rules():
    grammar = compress(np.tile(np.arange(16), 4096))
    assert len(grammar.sequence) <= 4 and len(grammar.rules) < 40


@no_deadline
@given(st.lists(st.integers(-9, 9), min_size=2, max_size=7), st.data())
def test_the_cut_is_the_cheapest_labelling(leanings, data):
    node = st.integers(0, len(leanings) - 1)
    edges = data.draw(st.lists(st.tuples(node, node, st.integers(0, 6)), max_size=12))

    def cost(labels):
        lost = sum(
            leaning for leaning, kept in zip(leanings, labels, strict=True) if not kept
        )
        return lost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    labellings = product([False, True], repeat=len(leanings))
    assert cost(min_cut_source_side(leanings, edges)) == min(map(cost, labellings))


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_librarys_ids(file):
    path = default_tokenizer().replace("byte_bpe_50k.json", file)
    encoder = Encoder(path)
    library = Tokenizer.from_file(path)

    @settings(no_deadline, max_examples=300)
    @given(texts)
    def check(strings):
        ids, offsets = encoder.encode(make_sliced_texts(strings), end_id=0)
        expected = [
            library.encode(text or "", add_special_tokens=False).ids for text in strings
        ]
        assert ids.tolist() == [id for own in expected for id in [*own, 0]]
        assert np.diff(offsets).tolist() == [len(own) + 1 for own in expected]

    check()


def test_only_a_pair_table_learns_an_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def accuracy(pairs: int) -> float:
        model = fit_additive_model(
            features[:2000], labels[:2000], BoostingConfig(pairs=pairs)
        )
        return np.mean((model.probabilities(features[2000:]) >= 0.5) == labels[2000:])

    assert accuracy(pairs=0) < 0.6 and accuracy(pairs=1) > 0.9


@pytest.fixture
def network():
    architecture = NetworkConfig(inputs=5, width=3, context=4, classes=6)
    size = len(architecture.initial(np.ones(6)))
    return AttentionNetwork(architecture, np.random.default_rng(1).normal(size=size))


def test_gradients_equal_finite_differences(network):
    random = np.random.default_rng(2)
    inputs, targets, shares = random.integers(5, size=(3, 2, 4))
    gradient = network.gradient(inputs, targets, shares)
    for place, weight in enumerate(network.flat.copy()):
        losses = []
        for step in (1e-6, -1e-6, 0):
            network.flat[place] = weight + step
            losses.append(-(network.log_probabilities(inputs, targets) * shares).sum())
        assert gradient[place] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-5
        )


def test_predictions_sum_to_one_and_ignore_later_inputs(network):
    inputs = np.array([[1, 2, 3, 4], [1, 2, 0, 0], [0, 2, 3, 4]])
    chances = np.exp(
        [network.log_probabilities(inputs, 0 * inputs + c) for c in range(6)]
    )
    assert np.allclose(chances.sum(axis=0), 1)
    assert np.allclose(chances[:, 0, :2], chances[:, 1, :2])
    assert not np.allclose(chances[:, 0, 3], chances[:, 2, 3])
