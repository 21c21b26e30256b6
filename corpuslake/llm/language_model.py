"""Train a small self-attention language model on a whole corpus and score texts with it.

The model uses a class-factored softmax: a subword's probability is its class probability, predicted
from the preceding subwords, times its relative corpus frequency within that class. Probabilities
sum to one over the vocabulary, at a fraction of the cost of a full softmax.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned

from corpuslake.llm import arrays
from corpuslake.llm.attention import Adam, NetworkConfig, AttentionNetwork
from corpuslake.llm.identity import select_keyed_texts
from corpuslake.llm.subwords import ENCODE_CHUNK_BYTES, default_tokenizer, encoder_for
from corpuslake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_chunks,
    with_text_columns,
)
from corpuslake.llm.texts import Texts
from corpuslake.llm.workspace import Workspace

# (fraction of documents, learning rate) per phase. Early phases are short so that tasks converge
# on a shared representation before they train independently for long.
DEFAULT_PHASES = ((0.03, 0.06), (0.12, 0.04), (0.85, 0.02))

_SCORE_SCHEMA = "n_subwords bigint, score double"

_BATCH_TOKENS = 4096
_SHUFFLE_BUFFER_BYTES = 1 << 20
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and three lookup arrays indexed by token id, with the EOS token last.

    The arrays hold each token's embedding row, class and within-class log probability.
    """

    tokenizer: str
    architecture: NetworkConfig
    weights: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, overlap: int
    ) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its document.

        Consecutive windows share ``overlap`` positions, which the later one uses only as context.
        """
        network = AttentionNetwork(self.architecture, self.weights)
        context = self.architecture.context
        inputs, targets = self.examples(ids, offsets)
        log_probs = self.log_shares.take(ids)
        for positions, score_mask in _iter_window_batches(
            _build_windows(offsets, context, overlap), context
        ):
            batch = inputs.take(positions, mode="clip"), targets.take(
                positions, mode="clip"
            )
            log_probs[positions[score_mask]] += network.log_probabilities(*batch)[
                score_mask
            ]
        return log_probs

    def examples(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input embedding row and target class for each token.

        The input is the previous token, or EOS at the start of a document.
        """
        inputs = self.rows.take(np.roll(ids, 1))
        inputs[offsets[:-1]] = self.rows[-1]
        return inputs, self.classes.take(ids)


def train_language_model(
    docs: DataFrame,
    tokenizer: str | None = None,
    architecture: NetworkConfig = NetworkConfig(),
    phases: tuple[tuple[float, float], ...] = DEFAULT_PHASES,
) -> LanguageModel:
    """Train for one epoch, in which every subword of every row is a target exactly once.

    Documents are assigned to phases by hash. In each phase, every task runs Adam on its partition
    from the same initial weights, and Spark averages the results, weighted by subword count. Only
    model-sized vectors are collected or broadcast. Results are reproducible up to rounding, given
    the same input partitioning. Null and empty texts contribute only the EOS token, duplicate rows
    all count, and an empty table yields a uniform distribution over subwords.
    """
    tokenizer = tokenizer or default_tokenizer()
    with Workspace(docs.sparkSession) as workspace:
        corpus = workspace.store(_with_token_ids(select_keyed_texts(docs), tokenizer))
        return _train(corpus, tokenizer, architecture, phases)


def attention_scores(
    docs: DataFrame,
    is_training: Column,
    tokenizer: str | None = None,
    architecture: NetworkConfig = NetworkConfig(),
    phases: tuple[tuple[float, float], ...] = DEFAULT_PHASES,
) -> DataFrame:
    """Train on the rows matching ``is_training`` and score all rows, encoding each text only once.

    Returns the columns that :func:`score_texts` adds, with one row per ``doc`` and ``variant``.
    """
    tokenizer = tokenizer or default_tokenizer()
    with Workspace(docs.sparkSession) as workspace:
        corpus = workspace.store(
            _with_token_ids(
                select_keyed_texts(docs, is_training.alias("trains")), tokenizer
            )
        )
        model = _train(corpus.filter("trains"), tokenizer, architecture, phases)
        broadcast_model = workspace.spark.sparkContext.broadcast(model)
        score = partial(
            _score_packed, shared=broadcast_model, overlap=architecture.context // 4
        )
        scored = with_text_columns(
            corpus, score, _SCORE_SCHEMA, chunk_bytes=_SHUFFLE_BUFFER_BYTES
        )
        return workspace.keep(
            scored.drop("text", "trains").dropDuplicates(["doc", "variant"])
        )


def score_texts(
    docs: DataFrame, model: LanguageModel, overlap: int | None = None
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, and ``n_subwords``, including EOS.

    Texts are normalized by lowercasing A-Z and collapsing whitespace. Windows overlap by a quarter
    of the context length by default, and every subword is scored once. A null or empty text is
    encoded as just the EOS token. Ids and duplicate rows do not affect scores; extra columns and
    empty tables follow the conventions of this package.
    """
    overlap = model.architecture.context // 4 if overlap is None else overlap
    if not 0 <= overlap < model.architecture.context:
        raise ValueError("the overlap must be shorter than the context")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = partial(_score_texts, shared=broadcast_model, overlap=overlap)
    return with_text_columns(docs, score, _SCORE_SCHEMA, chunk_bytes=ENCODE_CHUNK_BYTES)


def _with_token_ids(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the ``text`` column with its packed token ids."""
    encode = partial(_encode_texts, tokenizer=tokenizer)
    return with_text_columns(
        texts, encode, "text binary", chunk_bytes=ENCODE_CHUNK_BYTES
    )


def _encode_texts(texts: Texts, tokenizer: str) -> Columns:
    return {"text": _pack_token_ids(texts, tokenizer).to_arrow()}


def _pack_token_ids(texts: Texts, tokenizer: str) -> Texts:
    encoder = encoder_for(tokenizer)
    ids, offsets = encoder.encode(texts.lowered().single_spaced(), end_id=encoder.size)
    compact_ids = ids.astype(np.min_scalar_type(encoder.size))
    return Texts(compact_ids.view(np.uint8), compact_ids.itemsize * offsets)


def _unpack_token_ids(packed: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    compact_ids = packed.data.view(np.min_scalar_type(size - 1))
    return compact_ids.astype(np.intp), packed.offsets // compact_ids.itemsize


def _iter_token_ids(
    batches: Batches, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _unpack_token_ids(packed, size)
        for _, packed in iter_text_chunks(batches, _SHUFFLE_BUFFER_BYTES)
    )


def _train(
    corpus: DataFrame, tokenizer: str, architecture: NetworkConfig, phases: tuple
) -> LanguageModel:
    model = _init_model(
        tokenizer, architecture, _collect_subword_counts(corpus, tokenizer)
    )
    uniform_hash = shiftrightunsigned("variant", 11) / 2.0**53
    bounds = np.cumsum([0, *(fraction for fraction, _ in phases)])
    for phase, (_, rate) in enumerate(phases):
        low, high = (bounds[phase : phase + 2] / bounds[-1]).tolist()
        model = _train_phase(
            corpus.filter((uniform_hash >= low) & (uniform_hash < high)), model, rate
        )
    return model


def _collect_subword_counts(corpus: DataFrame, tokenizer: str) -> np.ndarray:
    counts = np.zeros(encoder_for(tokenizer).size + 1)
    count = partial(_count_subwords, size=len(counts))
    totals = (
        map_batches(corpus, count, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _count_subwords(batches: Batches, size: int) -> Iterator[Columns]:
    counts = np.zeros(size, np.int64)
    for ids, _ in _iter_token_ids(batches, size):
        counts += np.bincount(ids, minlength=size)
    yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}


def _init_model(
    tokenizer: str, architecture: NetworkConfig, counts: np.ndarray
) -> LanguageModel:
    """Initialize a model to the smoothed unigram distribution of ``counts``."""
    probs = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum()
    by_frequency = np.argsort(-probs[:-1], kind="stable")

    # EOS and the most frequent subwords get dedicated embedding rows; the rest share the last 1/8.
    n_dedicated = architecture.inputs * 7 // 8
    ranks = np.arange(1, len(probs))
    rows = np.zeros(len(probs), np.int64)
    rows[by_frequency] = np.where(
        ranks < n_dedicated,
        ranks,
        n_dedicated + ranks % (architecture.inputs - n_dedicated),
    )

    # Class 0 is EOS. Word-initial and continuation subwords each get half of the other classes,
    # and are binned by frequency into classes of roughly equal probability mass.
    classes = np.zeros(len(probs), np.int64)
    midpoint = architecture.classes // 2
    starts_word = encoder_for(tokenizer).starts_word[by_frequency]
    for ids, start, stop in (
        (by_frequency[starts_word], 1, midpoint),
        (by_frequency[~starts_word], midpoint, architecture.classes),
    ):
        preceding_mass = np.cumsum(probs[ids]) - probs[ids]
        classes[ids] = start + (
            preceding_mass / probs[ids].sum() * (stop - start)
        ).astype(int)

    class_probs = np.bincount(classes, probs, architecture.classes)
    within_class_log_probs = np.log(probs / class_probs[classes]).astype(np.float32)
    weights = architecture.initial(class_probs)
    return LanguageModel(
        tokenizer, architecture, weights, rows, classes, within_class_log_probs
    )


def _train_phase(corpus: DataFrame, model: LanguageModel, rate: float) -> LanguageModel:
    broadcast_model = corpus.sparkSession.sparkContext.broadcast(model)
    train = partial(_train_partition, shared=broadcast_model, rate=rate)
    partition_weights = map_batches(
        corpus, train, "place bigint, weight double, seen bigint"
    )
    weighted_mean = F.sum(col("weight") * col("seen")) / F.sum("seen")
    averaged = partition_weights.groupBy("place").agg(weighted_mean).toArrow()
    broadcast_model.destroy()
    weights = model.weights.copy()
    weights[averaged[0].to_numpy()] = averaged[1].to_numpy()
    return replace(model, weights=weights)


def _train_partition(
    batches: Batches, shared: Broadcast, rate: float
) -> Iterator[Columns]:
    model, n_tokens = shared.value, 0
    network = AttentionNetwork(model.architecture, model.weights.copy())
    context = model.architecture.context
    optimiser = Adam(network.flat, rate)
    rng = np.random.default_rng(0)
    for ids, offsets in _iter_token_ids(batches, len(model.rows)):
        inputs, targets = model.examples(ids, offsets)
        windows = _build_windows(offsets, context, overlap=0)
        for positions, loss_mask in _iter_window_batches(
            windows[rng.permutation(len(windows))], context
        ):
            batch = inputs.take(positions, mode="clip"), targets.take(
                positions, mode="clip"
            )
            optimiser.step(
                network.gradient(*batch, loss_mask * np.float32(1 / _BATCH_TOKENS))
            )
            network.decay(rate)
        n_tokens += len(ids)
    if n_tokens:
        n_params = len(network.flat)
        weights = network.flat.astype(np.float64)
        yield {
            "place": np.arange(n_params),
            "weight": weights,
            "seen": np.full(n_params, n_tokens),
        }


def _score_texts(texts: Texts, shared: Broadcast, overlap: int) -> Columns:
    return _score_packed(
        _pack_token_ids(texts, shared.value.tokenizer), shared, overlap
    )


def _score_packed(packed: Texts, shared: Broadcast, overlap: int) -> Columns:
    model = shared.value
    ids, offsets = _unpack_token_ids(packed, len(model.rows))
    doc_log_probs = arrays.row_sums(
        model.log_probabilities(ids, offsets, overlap), offsets, np.float64
    )
    return {"n_subwords": np.diff(offsets), "score": doc_log_probs / math.log(10)}


def _build_windows(offsets: np.ndarray, context: int, overlap: int) -> np.ndarray:
    """Return one row per sliding window: start, first scored position and document end."""
    stride = context - overlap
    counts = 1 - (-np.maximum(np.diff(offsets) - context, 0) // stride)
    window_indices = arrays.concat_ranges(0, counts)
    starts = np.repeat(offsets[:-1], counts) + stride * window_indices
    score_starts = starts + overlap * (window_indices > 0)
    return np.column_stack([starts, score_starts, np.repeat(offsets[1:], counts)])


def _iter_window_batches(
    windows: np.ndarray, context: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token positions and scoring mask for each batch of windows."""
    batch_size = max(1, _BATCH_TOKENS // context)
    for batch_start in range(0, len(windows), batch_size):
        starts, score_starts, ends = windows[batch_start : batch_start + batch_size].T[
            :, :, None
        ]
        positions = starts + np.arange(context)
        yield positions, (positions >= score_starts) & (positions < ends)
