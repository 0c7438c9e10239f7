"""Reassign vectors to their nearest centroid after a k-means update, skipping most distance computations.

Each vector stores a lower bound on its distance to every centroid except its own (Hamerly, SDM 2010). The standard
algorithm reduces that bound by the largest centroid drift. However, a centroid moving past or away from a cluster
approaches it by less than its drift, so each cluster's bounding sphere is compared with each displacement in the plane
they span (Rysavy and Hamerly, "Geometric methods to accelerate k-means algorithms", SDM 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds are floating-point, so they are relaxed by this relative tolerance, which far exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-6
_DISTANCE_BATCH_SIZE = 1 << 21


def compute_drift_bounds(
    centre: np.ndarray, radius: float, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Return, for each centroid, an upper bound on the decrease in its distance to any point in a sphere.

    For a displacement of length d, take a point at distance s from its midpoint and at angle a to its direction. The
    decrease is ``2 d s cos(a)`` divided by the sum of the point's distances to both endpoints. That sum is at least
    2 s and at least d. Within the sphere, the angle is smallest on a tangent, and ``s cos(a)`` is largest one radius
    from the centre in the direction of the displacement.
    """
    deltas = after - before
    to_centre = centre - (before + after) / 2
    drift = np.linalg.norm(deltas, axis=1)
    distance = np.linalg.norm(to_centre, axis=1)
    parallel = np.divide(
        (to_centre * deltas).sum(axis=1),
        drift,
        out=np.zeros_like(drift),
        where=drift > 0,
    )
    perpendicular = np.sqrt(np.maximum(distance**2 - parallel**2, 0))
    tangent_angle = np.where(
        distance > radius,
        np.arctan2(radius, np.sqrt(np.abs(distance**2 - radius**2))),
        np.pi,
    )
    angular_bound = drift * np.cos(
        np.maximum(np.arctan2(perpendicular, parallel) - tangent_angle, 0)
    )
    return (
        np.clip(np.minimum(angular_bound, 2 * (parallel + radius)), 0, drift)
        + _ROUNDING_TOLERANCE * drift
    )


@dataclass(frozen=True)
class Centroids:
    """Integer centroid ``positions`` and the per-cluster ``slack`` to subtract from each vector's lower bound."""

    positions: np.ndarray
    slack: np.ndarray

    @classmethod
    def starting_at(cls, positions: np.ndarray) -> Centroids:
        return cls(positions, np.zeros(len(positions)))

    def moved_to(self, positions: np.ndarray, radii: np.ndarray) -> Centroids:
        """Return centroids at the new ``positions``. ``radii`` are the cluster radii around the current positions."""
        before = self.positions.astype(float)
        after = positions.astype(float)
        slack = [
            np.delete(
                compute_drift_bounds(before[cluster], radius, before, after), cluster
            ).max(initial=0)
            for cluster, radius in enumerate(radii * (1 + _ROUNDING_TOLERANCE))
        ]
        return Centroids(positions, np.array(slack))

    def assign(
        self, vectors: np.ndarray, clusters: np.ndarray, lower_bounds: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each vector's new ``cluster``, squared ``distance``, ``lower_bound`` and ``scanned`` flag.

        The full scan is skipped only if the bound proves that every other centroid is strictly farther away.
        """
        clusters, lower_bounds = clusters.copy(), lower_bounds - self.slack[clusters]
        distances = np.square(vectors - self.positions[clusters]).sum(axis=1)
        needs_scan = np.sqrt(distances) >= lower_bounds
        scan_idx = np.flatnonzero(needs_scan)
        batch_size = max(1, _DISTANCE_BATCH_SIZE // len(self.positions))
        for start in range(0, len(scan_idx), batch_size):
            rows = scan_idx[start : start + batch_size]
            clusters[rows], distances[rows], lower_bounds[rows] = self._scan(
                vectors[rows]
            )
        return {
            "cluster": clusters,
            "distance": distances,
            "lower_bound": lower_bounds,
            "scanned": needs_scan,
        }

    def _scan(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan all centroids and return each vector's nearest cluster, exact squared distance and lower bound.

        Floating-point products are faster, so they are used where they are exact (below 2 ** 53).
        """
        max_product = (
            int(np.abs(vectors).max())
            * int(np.abs(self.positions).max())
            * vectors.shape[1]
        )
        dtype = np.float64 if max_product < 1 << 53 else np.int64
        products = (vectors.astype(dtype) @ self.positions.T.astype(dtype)).astype(
            np.int64
        )
        sq_distances = (
            np.square(vectors).sum(axis=1)[:, None]
            - 2 * products
            + np.square(self.positions).sum(axis=1)
        )
        nearest = sq_distances.argmin(axis=1)
        other_distances = np.sqrt(sq_distances)
        other_distances[np.arange(len(vectors)), nearest] = np.inf
        return (
            nearest,
            sq_distances.min(axis=1),
            other_distances.min(axis=1) * (1 - _ROUNDING_TOLERANCE),
        )
