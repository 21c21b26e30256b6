"""A single-layer causal self-attention network in NumPy, with backpropagation and an optimiser."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Logits are in base 2 because exp2 is the fastest exponential.
_NATS_PER_BIT = math.log(2)
# Softmax skips subtracting the max logit when its denominators are within this factor of one.
_MAX_SOFTMAX_SUM = 1e20
_ATTENTION_DECAY = 0.5


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: ``inputs`` embeddings of size ``width``, and ``classes`` outputs."""

    inputs: int = 2048
    width: int = 16
    context: int = 16
    classes: int = 32

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each weight array, by name."""
        square = (self.width, self.width)
        return {
            "embeddings": (self.inputs, self.width),
            "positions": (self.context, self.width),
            "query_key": square,
            "value": square,
            "output": (self.width, self.classes),
            "bias": (self.classes,),
        }

    def split(self, params: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into named views, one per weight array."""
        views, start = {}, 0
        for name, shape in self.shapes.items():
            views[name] = params[start : start + math.prod(shape)].reshape(shape)
            start += math.prod(shape)
        return views

    def initial(self, class_priors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return randomly initialised parameters that predict the class priors."""
        size = sum(math.prod(shape) for shape in self.shapes.values())
        params = np.random.default_rng(seed).normal(
            0, 0.5 / math.sqrt(self.width), size
        )
        weights = self.split(params)
        weights["output"][:] = 0
        weights["bias"][:] = np.log2(np.maximum(class_priors, 1e-12))
        return params.astype(np.float32)


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    attention: np.ndarray
    mixtures: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


class AttentionNetwork:
    """Predicts a class at each position in a window from the inputs up to and including it.

    All methods take a batch of windows as arrays of shape (windows, context). With a single head,
    the query and key projections only appear as a product, so they are fused into one matrix.
    Attention is laid out as (window, key, query) and unnormalised class probabilities as
    (class, token) for efficient matrix multiplication.
    """

    def __init__(self, config: NetworkConfig, params: np.ndarray):
        self.architecture, self.flat = config, params
        self._weights = config.split(params)
        self._causal = np.tri(config.context, dtype=params.dtype).T.copy()

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target class."""
        state = self._forward(inputs)
        ratios = state.odds.take(_flat_target_indices(targets)) / state.totals
        bits = np.log2(ratios + np.finfo(ratios.dtype).tiny)
        return (
            bits.reshape(targets.shape) + self._weights["bias"].take(targets)
        ) * _NATS_PER_BIT

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_weights: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, weighted by ``loss_weights``."""
        weights = self._weights
        state = self._forward(inputs)
        flat_grad = np.empty_like(self.flat)
        grads = self.architecture.split(flat_grad)
        priors = np.exp2(weights["bias"])
        loss_weights = loss_weights.ravel().astype(flat_grad.dtype) * _NATS_PER_BIT
        windows = state.embedded.reshape(*inputs.shape, -1)
        attention = state.attention

        # The logit gradient is this times the class prior, which is applied to the small matrices.
        d_logits = state.odds
        d_logits *= loss_weights / state.totals
        d_logits.ravel()[_flat_target_indices(targets)] -= loss_weights / priors.take(
            targets.ravel()
        )
        grads["output"][:] = (d_logits @ state.hidden).T * priors
        grads["bias"][:] = d_logits @ np.ones_like(loss_weights) * priors
        d_hidden = d_logits.T @ (weights["output"] * priors).T
        grads["value"][:] = state.mixtures.T @ d_hidden

        d_scores = windows @ _reshape_by_window(
            _NATS_PER_BIT * weights["value"] @ d_hidden.T, inputs
        )
        d_scores -= _sum_over_keys(d_scores * attention)
        d_scores *= attention
        d_query, d_key, d_value = (
            (left @ right.reshape(windows.shape)).reshape(d_hidden.shape)
            for left, right in (
                (d_scores.mT, windows),
                (d_scores, windows),
                (attention, d_hidden),
            )
        )
        grads["query_key"][:] = state.embedded.T @ d_query
        d_embedded = d_hidden
        d_embedded += d_query @ weights["query_key"].T
        d_embedded += d_key @ weights["query_key"]
        d_embedded += d_value @ weights["value"].T

        grads["positions"][:] = d_embedded.reshape(windows.shape).sum(axis=0)
        input_ids = inputs.ravel().astype(np.intp)
        for column, d_column in zip(grads["embeddings"].T, d_embedded.T, strict=True):
            column[:] = np.bincount(input_ids, d_column, len(column))
        return flat_grad

    def decay(self, rate: float) -> None:
        """Apply AdamW-style weight decay to the query-key matrix at learning rate ``rate``.

        Without it the weights grow throughout training until the softmax saturates and overflows.
        """
        self._weights["query_key"] *= 1 - _ATTENTION_DECAY * rate

    def _forward(self, inputs: np.ndarray) -> _ForwardPass:
        weights = self._weights
        windows = weights["embeddings"].take(inputs, axis=0, mode="clip")
        windows += weights["positions"]
        embedded = windows.reshape(-1, self.architecture.width)
        queries = _reshape_by_window(weights["query_key"].T @ embedded.T, inputs)
        attention, totals = _softmax_terms(
            lambda: windows @ queries, _sum_over_keys, self._causal
        )
        attention *= 1 / totals
        context_vectors = (attention.mT @ windows).reshape(embedded.shape)
        hidden = context_vectors @ weights["value"]
        hidden += embedded
        sum_over_classes = np.exp2(weights["bias"]).dot
        exp_logits, totals = _softmax_terms(
            lambda: weights["output"].T @ hidden.T, sum_over_classes
        )
        return _ForwardPass(
            embedded, attention, context_vectors, hidden, exp_logits, totals
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates a flat parameter vector in place."""

    def __init__(self, params: np.ndarray, rate: float):
        self._flat = params
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step for the given gradient."""
        self._steps += 1
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
        gradient = gradient + 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._flat -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)


def _softmax_terms(
    logits_fn: Callable[[], np.ndarray],
    sum_fn: Callable[[np.ndarray], np.ndarray],
    mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominators of a softmax over the second-to-last axis.

    Finding the max logit dominates the cost, so it is only subtracted after overflow or underflow.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        terms = logits_fn()
        np.exp2(terms, out=terms)
        if mask is not None:
            terms *= mask
        totals = sum_fn(terms)
    if 1 / _MAX_SOFTMAX_SUM < totals.min() and totals.max() < _MAX_SOFTMAX_SUM:
        return terms, totals
    masked_logits = (
        logits_fn() if mask is None else np.where(mask, logits_fn(), -np.inf)
    )
    terms = np.exp2(masked_logits - masked_logits.max(axis=-2, keepdims=True))
    return terms, sum_fn(terms)


def _sum_over_keys(values: np.ndarray) -> np.ndarray:
    """Sum over the key axis with a matmul, which is much faster than ``sum`` on a short axis."""
    return np.ones((1, values.shape[1]), values.dtype) @ values


def _reshape_by_window(features: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Reshape a (feature, token) array to (window, feature, position) without copying."""
    return features.reshape(-1, *inputs.shape).transpose(1, 0, 2)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    return targets.ravel().astype(np.intp) * targets.size + np.arange(targets.size)
