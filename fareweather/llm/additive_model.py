"""A generalised additive model with pairwise interactions (Lou et al., 2013).

Features are binned, and cyclic boosting adds shallow trees to each feature's lookup table. The
feature pairs that best explain the residuals are then fitted as two-dimensional tables in the same
way. A prediction is the sum of one cell per table, so each table is interpretable on its own.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. The L2 penalty ``ridge`` shrinks leaves with little support."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 80
    pair_cycles: int = 40
    depth: int = 2
    learning_rate: float = 0.08
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """Lookup table for a feature or feature pair, with the bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose log odds are an intercept plus one lookup value per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(samples))
        return sigmoid(logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to binary labels by minimising logistic loss.

    If either class is absent, return an intercept-only model of the smoothed positive rate.
    """
    num_positives = int(labels.sum())
    intercept = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    logits = np.full(len(samples), intercept)

    fine_edges = [_bin_edges(column, config.bins) for column in samples.T]
    main_effects = [
        _empty_term((feature,), fine_edges) for feature in range(len(fine_edges))
    ]
    _boost(main_effects, samples, labels, logits, config.cycles, config)

    coarse_edges = [_bin_edges(column, config.pair_bins) for column in samples.T]
    interactions = [
        _empty_term(pair, coarse_edges)
        for pair in combinations(range(len(coarse_edges)), 2)
    ]
    interactions.sort(
        key=lambda term: -_score_interaction(
            _sums(term, term.cells(samples), labels, logits), config
        )
    )
    _boost(
        interactions[: config.pairs],
        samples,
        labels,
        logits,
        config.pair_cycles,
        config,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions[: config.pairs]))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at quantiles and the widest gaps, always midway between observed values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    quantiles = np.quantile(
        values, np.linspace(0, 1, num_bins - num_bins // 8), method="lower"
    )
    widest_gap_indices = np.argsort(np.diff(distinct))[::-1][: num_bins // 8]
    edge_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gap_indices)
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_cycles: int,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and ``logits`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_cycles):
        for term, cells in zip(terms, cells_by_term):
            tree = _fit_tree(
                _sums(term, cells, labels, logits), config.depth, config.ridge
            )
            step = config.learning_rate * tree
            term.table[...] += step
            logits += step.take(cells)


def _sums(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Return per-cell sums of the residuals (negative gradients) and Hessians of the loss."""
    probs = sigmoid(logits)
    sums = [
        np.bincount(cells, values, term.table.size)
        for values in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + ridge)


def _fit_tree(sums: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Grow a tree greedily over the bins, and return its Newton step for every cell."""
    total = sums.reshape(2, -1).sum(axis=1)
    best_gain = _leaf_gain(total, ridge)
    best_split = None
    for axis in range(1, sums.ndim) if depth else ():
        axis_sums = (
            np.moveaxis(sums, axis, 1).reshape(2, sums.shape[axis], -1).sum(axis=2)
        )
        left = axis_sums.cumsum(axis=1)[:, :-1]
        gains = _leaf_gain(left, ridge) + _leaf_gain(total[:, None] - left, ridge)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(sums.shape[1:], total[0] / (total[1] + ridge))
    axis, split_index = best_split
    subtrees = [
        _fit_tree(child, depth - 1, ridge)
        for child in np.split(sums, [split_index], axis)
    ]
    return np.concatenate(subtrees, axis - 1)


def _score_interaction(sums: np.ndarray, config: BoostingConfig) -> float:
    """Score a feature pair by the gain of its best four-quadrant split, using cumulative sums."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    return float(
        sum(_leaf_gain(quadrant, config.ridge) for quadrant in quadrants).max()
    )
