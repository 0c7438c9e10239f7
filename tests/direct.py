"""Naive reference implementations used to verify the results of the Spark plans."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd


def brute_force_removal_effects(
    paths: Sequence[tuple[Sequence[str], bool]],
) -> dict[str, float]:
    """Compute removal effects by running the Markov chain to absorption, first intact, then with each state removed."""
    states = sorted({state for path, _ in paths for state in path})
    state_index = {state: i for i, state in enumerate(states)}
    start, success, failure = range(len(states), len(states) + 3)
    transition_matrix = np.zeros((failure + 1, failure + 1))
    for path, converted in paths:
        for transition in pairwise(
            [start, *map(state_index.get, path), success if converted else failure]
        ):
            transition_matrix[transition] += 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)

    def compute_conversion_probability(removed_state: int) -> float:
        state_probs = transition_matrix[start].copy()
        conversion_prob = 0.0
        while state_probs.sum() > 1e-15:
            conversion_prob += state_probs[success]
            state_probs[removed_state] = 0
            state_probs = np.einsum("i,ij", state_probs, transition_matrix)
        return conversion_prob

    baseline = compute_conversion_probability(removed_state=failure)
    return {
        state: 1 - compute_conversion_probability(i) / baseline
        for state, i in state_index.items()
    }


def lloyd_kmeans(
    points: np.ndarray, labels: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's final cluster label and its distance to the centroid used in the last assignment step."""
    unique_labels = np.array(sorted(set(labels)))
    centroids = np.zeros((len(unique_labels), points.shape[1]))
    for _ in range(max_iterations):
        for i, label in enumerate(unique_labels):
            if label in labels:
                centroids[i] = points[labels == label].mean(axis=0)
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        previous_labels = labels
        labels = unique_labels[distances.argmin(axis=1)]
        if (previous_labels == labels).all():
            break
    return labels, distances.min(axis=1)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive example scores higher than a negative one, counting ties as half."""
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )
