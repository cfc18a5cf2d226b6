"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per binned feature, and one for each of a few
feature pairs. The tables are learned by cyclic boosting: each cycle updates every table in turn
with a shallow tree, fitted to the residuals over that table's bins and scaled by the learning rate.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16
TREE_DEPTH = 2
LEAF_PENALTY = 2.0


@dataclass
class Term:
    """A lookup table of log-odds contributions, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        """Create an all-zero term. ``edges`` lists the bin edges of all features."""
        term_edges = [edges[feature] for feature in features]
        return cls(
            features, term_edges, np.zeros([len(cuts) + 1 for cuts in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(cuts, rows[:, f])
            for f, cuts in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """A fitted model. Its tables can be inspected and plotted, and take a few kilobytes."""

    intercept: float
    terms: list[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
        if len(distinct) > 1
        else distinct[:0]
    )


def _split_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums.reshape(2, -1).sum(axis=1)
    return np.full(sums.shape[1:], gradient / (hessian + LEAF_PENALTY))


def _fit_single_feature_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    if not depth or sums.shape[1] == 1:
        return _leaf_values(sums)
    left_sums = sums.cumsum(axis=1)
    split = (_split_gain(left_sums) + _split_gain(left_sums[:, -1:] - left_sums))[
        :-1
    ].argmax() + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(sums, [split], 1)
        ]
    )


def _fit_pair_tree(sums: np.ndarray) -> np.ndarray:
    """Split on the first feature, then split each child on the second. The three splits are chosen
    jointly, because in a pure interaction the root split alone has no gain."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    child_sums = np.stack([prefix_sums, prefix_sums[:, -1:] - prefix_sums], axis=1)
    gains = _split_gain(child_sums) + _split_gain(child_sums[..., -1:] - child_sums)
    root_split = gains.max(axis=2).sum(axis=0).argmax()
    child_splits = zip(
        np.split(sums, [root_split + 1], 1), gains[:, root_split].argmax(axis=1) + 1
    )
    return np.block(
        [
            [_leaf_values(leaf) for leaf in np.split(child, [split], 2)]
            for child, split in child_splits
        ]
    )


def _fit_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a shallow tree and return per-cell Newton steps. ``sums`` is ``[gradients, hessians]``."""
    if sums.ndim == 2:
        return _fit_single_feature_tree(sums, TREE_DEPTH)
    candidate_trees = _fit_pair_tree(sums), _fit_pair_tree(sums.swapaxes(1, 2)).T
    return max(candidate_trees, key=lambda steps: (sums[0] * steps).sum())


class _Booster:
    def __init__(self, rows: np.ndarray, labels: np.ndarray, intercept: float):
        self._rows, self._labels = rows, labels
        self._log_odds = np.full(len(labels), intercept)

    def _sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        probs = _sigmoid(self._log_odds)
        derivatives = (self._labels - probs, probs * (1 - probs))
        sums = [
            np.bincount(cells, derivative, term.table.size)
            for derivative in derivatives
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def promise(self, term: Term) -> float:
        """Estimate the loss reduction from fitting one tree to this term."""
        sums = self._sums(term, term.cells(self._rows))
        return float((sums[0] * _fit_tree(sums)).sum())

    def cycle(self, terms: list[Term], cycles: int, learning_rate: float) -> None:
        """Boost the terms round-robin, so no feature absorbs the effect of a correlated one."""
        term_cells = [(term, term.cells(self._rows)) for term in terms]
        for term, cells in term_cells * cycles:
            step = learning_rate * _fit_tree(self._sums(term, cells))
            term.table += step
            self._log_odds += step.ravel()[cells]


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    cycles: int = 40,
    pairs: int = 6,
    learning_rate: float = 0.04,
) -> AdditiveModel:
    """Fit all main effects, then the ``pairs`` interactions that best explain the residuals.

    If either class is missing, returns an intercept-only model that predicts the smoothed positive
    rate (0.5 for empty input).
    """
    positives = labels.sum()
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return AdditiveModel(intercept, [])
    booster = _Booster(rows, labels, intercept)
    features = range(rows.shape[1])
    fine_edges, coarse_edges = (
        [_bin_edges(f, num_bins) for f in rows.T]
        for num_bins in (FEATURE_BINS, PAIR_BINS)
    )
    main_effects = [Term.flat((feature,), fine_edges) for feature in features]
    booster.cycle(main_effects, cycles, learning_rate)
    candidates = [Term.flat(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=booster.promise, reverse=True)[:pairs]
    booster.cycle(interactions, cycles, learning_rate)
    return AdditiveModel(intercept, main_effects + interactions)
