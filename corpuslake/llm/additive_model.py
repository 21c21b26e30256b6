"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are a sum of table lookups: one per feature, indexed by its bin, and one per
selected feature pair, indexed by both bins. Each table can be inspected and plotted independently.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]

_L2_PENALTY = 1.0
_MAX_NEWTON_STEP = 4.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic gradient boosting.

    Each of the ``cycles`` rounds fits one tree per term, with maximum depth ``depth`` and learning
    rate ``rate``.
    """

    bins: int = 32
    cycles: int = 60
    rate: float = 0.05
    depth: int = 2
    pairs: int = 6


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin edges, an intercept and per-term log-odds lookup tables."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[feature] for feature in term)]
        return sigmoid(logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects by boosting, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts a probability of 0.5.
    """
    edges = [_compute_bin_edges(values, config.bins) for values in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    bins = _bin_features(features, edges)
    logits = np.full(len(labels), intercept)
    tables = {}

    def fit_term_tree(term: Term) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit one tree and return its lookup table, each row's cell index and the estimated gain."""
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        cell_indices = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = sigmoid(logits)
        residuals, hessians = (
            np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        tree = _fit_tree(residuals, hessians, config.depth)
        return tree, cell_indices, float((tree * residuals).sum())

    def boost(terms: list[Term]) -> None:
        for term in terms * config.cycles:
            tree, cell_indices, _ = fit_term_tree(term)
            tables[term] = tables.get(term, 0) + config.rate * tree
            logits[:] += config.rate * tree.ravel()[cell_indices]

    nonconstant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost([(feature,) for feature in nonconstant_features])
    boost(
        sorted(
            combinations(nonconstant_features, 2),
            key=lambda pair: -fit_term_tree(pair)[2],
        )[: config.pairs]
    )
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < 2:
        return distinct[:0]
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), max_bins - 3)[1:-1]
    )
    gap_indices = np.argsort(np.diff(distinct), kind="stable")[-4:]
    lower_indices = np.union1d(
        np.minimum(quantile_indices, len(distinct) - 2), gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T, strict=True)
    ]


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree on a histogram; return the Newton step of each cell's leaf."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + _L2_PENALTY)
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        left_residual, left_hessian = (
            np.cumsum(histogram.sum(other_axes))[:-1]
            for histogram in (residuals, hessians)
        )
        scores = left_residual**2 / (left_hessian + _L2_PENALTY) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _L2_PENALTY)
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = ([scores.argmax() + 1], axis)
    if best_split is None:
        step = np.clip(
            residual_sum / (hessian_sum + _L2_PENALTY),
            -_MAX_NEWTON_STEP,
            _MAX_NEWTON_STEP,
        )
        return np.full(residuals.shape, step)
    children = zip(
        np.split(residuals, *best_split), np.split(hessians, *best_split), strict=True
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], axis=best_split[1]
    )
