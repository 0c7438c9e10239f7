"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair. Boosting cycles
through the terms and fits a shallow tree on each term's features only, so each table is interpretable on its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features, identified by column index."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


@dataclass(frozen=True)
class CyclicBooster:
    """Fits the main effects first, then the top ``pairs`` pairwise interactions ranked by gain on the residuals."""

    rounds: int = 40
    learning_rate: float = 0.1
    depth: int = 2
    bins: int = 128
    pairs: int = 6
    pair_bins: int = 16
    ridge: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to 0/1 labels. If either class is absent, return an intercept-only model that predicts the
        smoothed positive rate (0.5 for empty input)."""
        n_positive = labels.sum()
        intercept = float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5)))
        if n_positive in (0, len(labels)):
            return AdditiveModel(intercept, ())
        log_odds = np.full(len(labels), intercept)
        features = range(samples.shape[1])
        main_edges, pair_edges = (
            [_quantile_edges(col, n) for col in samples.T]
            for n in (self.bins, self.pair_bins)
        )
        main_effects = [_init_term((feature,), main_edges) for feature in features]
        self._boost(main_effects, samples, labels, log_odds)

        def compute_gain(term: Term) -> float:
            return self._tree(
                *_histograms(term, term.cells(samples), labels, log_odds), self.depth
            )[1]

        candidates = (
            _init_term(pair, pair_edges) for pair in combinations(features, 2)
        )
        interactions = sorted(candidates, key=compute_gain, reverse=True)[: self.pairs]
        self._boost(interactions, samples, labels, log_odds)
        return AdditiveModel(intercept, (*main_effects, *interactions))

    def _boost(
        self,
        terms: Sequence[Term],
        samples: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Run the boosting rounds, updating the terms' lookup tables and ``log_odds`` in place."""
        cells_per_term = [term.cells(samples) for term in terms]
        for _ in range(self.rounds):
            for term, cells in zip(terms, cells_per_term):
                step = (
                    self.learning_rate
                    * self._tree(
                        *_histograms(term, cells, labels, log_odds), self.depth
                    )[0]
                )
                term.table[...] += step
                log_odds += step.take(cells)

    def _tree(
        self, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> tuple[np.ndarray, float]:
        """Fit a tree to gradient and Hessian histograms. Return each cell's Newton step and the total leaf gain.

        A split on one feature of a pair is scored together with the best child splits on the other feature. Scored
        alone, it would show no gain when the features matter only through their interaction.
        """
        best_gain = self._gain(gradients.sum(), hessians.sum())
        best_axis = 0
        best_split = 0
        for axis in range(gradients.ndim if depth else 0):
            sums = (
                np.stack([gradients, hessians])
                .swapaxes(1, axis + 1)
                .reshape(2, gradients.shape[axis], -1)
            )
            left_sums = (sums if depth > 1 else sums.sum(axis=2, keepdims=True)).cumsum(
                axis=1
            )
            gains = (
                self._gain_of_best_cut(left_sums)
                + self._gain_of_best_cut(left_sums[:, -1:] - left_sums)
            )[:-1]
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                best_axis = axis
                best_split = gains.argmax() + 1
        if not best_split:
            return (
                np.full(
                    gradients.shape, gradients.sum() / (hessians.sum() + self.ridge)
                ),
                best_gain,
            )
        children = zip(
            np.split(gradients, [best_split], best_axis),
            np.split(hessians, [best_split], best_axis),
        )
        steps, gains = zip(*(self._tree(*child, depth - 1) for child in children))
        return np.concatenate(steps, best_axis), sum(gains)

    def _gain_of_best_cut(self, sums: np.ndarray) -> np.ndarray:
        """Return the best gain with at most one split, for each row of the stacked gradient and Hessian sums."""
        left_sums = sums.cumsum(axis=2)
        return (
            self._gain(*left_sums) + self._gain(*(left_sums[:, :, -1:] - left_sums))
        ).max(axis=1)

    def _gain(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + self.ridge)


def _init_term(
    features: tuple[int, ...], edges_by_feature: Sequence[np.ndarray]
) -> Term:
    term_edges = tuple(edges_by_feature[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _quantile_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, n_bins) / n_bins))


def _histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negated Hessian of the log-likelihood in each cell of a term's lookup table."""
    probabilities = _sigmoid(log_odds)
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
