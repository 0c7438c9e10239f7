"""Compare clustering with a pure-Python integer k-means, and check the drift bound on sampled points."""

import hashlib
from math import inf, nan

import numpy as np
import pytest

from almoner.llm import queries
from almoner.llm.clustering import cluster_vectors, quantize_embeddings
from almoner.llm.drift_bounds import Centroids, compute_drift_bounds
from almoner.llm.sql import VECTOR_CLUSTERS
from tests.llm.corpus import write_data_dir, run_duckdb_query
from tests.support import assert_same, make_dataframe, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string, distance string, draw string"
VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_kmeans(
    vectors: list[tuple], k: int, n_iterations: int
) -> tuple[list[tuple], list[list[int]]]:
    def get_sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    centroids = [vector for _, vector in sorted(vectors, key=get_sampling_key)[:k]]
    for _ in range(n_iterations):
        labels = [find_nearest_centroid(vector)[1] for _, vector in vectors]
        clusters = [
            [row[1] for row, label in zip(vectors, labels) if label == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return [
        (vec_id, *find_nearest_centroid(vector)[::-1]) for vec_id, vector in vectors
    ], centroids


def blobs(n: int, dimensions: int, stddev: float, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 10 * stddev, (12, dimensions))
    return np.floor(
        centres[rng.integers(12, size=n)] + rng.normal(0, stddev, (n, dimensions))
    ).astype(np.int64)


@pytest.mark.parametrize(
    ("points", "k"),
    [
        (blobs(600, 4, 30), 16),
        (np.random.default_rng(1).integers(-1, 2, (300, 2)), 16),
        (
            np.random.default_rng(2).integers(-2, 3, (200, 3))
            + [10**8, -(10**8), 10**8],
            5,
        ),
        (blobs(5, 3, 9), 16),
        (blobs(50, 3, 9), 1),
    ],
    ids=[
        "blobs",
        "ties and empty clusters",
        "beyond exact doubles",
        "fewer vectors than clusters",
        "one cluster",
    ],
)
def test_clusters_match_reference_kmeans(spark, points, k):
    vectors = list(enumerate(points.tolist()))
    vectors += [vectors[0], (1, vectors[2][1]), (None, vectors[3][1])]
    members, centroids = reference_kmeans(vectors, k, 4)
    actual = cluster_vectors(
        make_dataframe(spark, VECTORS_SCHEMA, vectors).repartition(3), k, 4
    )
    assert sorted(rows(actual.members.drop("scanned")), key=repr) == sorted(
        members, key=repr
    )
    cluster_distances = [
        [distance for _, cluster, distance in members if cluster == i]
        for i in range(len(centroids))
    ]
    assert rows(actual.clusters) == [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(cluster_distances)
    ]


@pytest.mark.parametrize("dimensions", [1, 2, 3, 8])
def test_drift_bound_holds_for_points_within_radius(dimensions):
    rng = np.random.default_rng(dimensions)
    old_centroids = rng.normal(0, 10, (200, dimensions))
    new_centroids = old_centroids + rng.normal(0, 1, old_centroids.shape) * rng.choice(
        [0, 0.1, 3, 30], (200, 1)
    )
    drift = np.linalg.norm(new_centroids - old_centroids, axis=1)
    for radius in (0, 0.5, 4, 40):
        directions = rng.normal(size=(2000, dimensions))
        point_radii = radius * np.minimum(rng.uniform(0, 2, (2000, 1)), 1)
        points = (
            directions / np.linalg.norm(directions, axis=1, keepdims=True) * point_radii
        )[:, None]
        distance_decreases = np.linalg.norm(
            points - old_centroids, axis=2
        ) - np.linalg.norm(points - new_centroids, axis=2)
        bounds = compute_drift_bounds(
            np.zeros(dimensions), radius, old_centroids, new_centroids
        )
        assert (distance_decreases.max(axis=0) <= bounds).all() and (
            bounds <= drift * 1.00001
        ).all()
        assert radius > 4 or bounds.sum() < drift.sum() / 2


def test_geometric_bound_needs_fewer_scans_than_full_drift_bound():
    vectors = blobs(5000, 8, 30)

    def count_scans(use_full_drift: bool) -> int:
        centroids = Centroids.starting_at(vectors[:16])
        n_scans = 0
        state = centroids.assign(
            vectors, np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        )
        for _ in range(6):
            masks = [state["cluster"] == i for i in range(16)]
            means = np.array(
                [vectors[mask].sum(axis=0) // mask.sum() for mask in masks]
            )
            new_centroids = centroids.moved_to(
                means, np.sqrt([state["distance"][mask].max() for mask in masks])
            )
            drift = np.linalg.norm(means - centroids.positions, axis=1)
            max_other_drift = np.array([np.delete(drift, i).max() for i in range(16)])
            centroids = (
                Centroids(means, max_other_drift) if use_full_drift else new_centroids
            )
            state = centroids.assign(vectors, state["cluster"], state["lower_bound"])
            assert (
                state["cluster"]
                == np.square(vectors[:, None] - means).sum(axis=2).argmin(axis=1)
            ).all()
            n_scans += state["scanned"].sum()
        return n_scans

    assert (
        count_scans(False) < 0.9 * count_scans(True)
        and count_scans(False) < 6 * len(vectors) / 3
    )


def test_sample_vectors_match_sql(spark, small_dir):
    assert_same(
        queries.vector_clusters(spark, small_dir),
        run_duckdb_query(VECTOR_CLUSTERS, small_dir, "embeddings"),
    )


def test_quantization_drops_invalid_vectors_and_ignores_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
        [3e17, 1.0],
    ]
    df = make_dataframe(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            (i, vector, *"wxyz")
            for i, vector in enumerate([[-0.01, 0.99], *invalid_vectors])
        ],
    )
    assert rows(quantize_embeddings(df, 2, 64)) == [(0, [-1, 63])]


def test_returns_no_rows_without_valid_vectors(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, embeddings=make_dataframe(spark, EMBEDDINGS_SCHEMA, [(1, None)])
    )
    assert_same(
        queries.vector_clusters(spark, data_dir),
        run_duckdb_query(VECTOR_CLUSTERS, data_dir, "embeddings"),
    )


def test_raises_when_centroids_exceed_broadcast_limit(spark):
    with pytest.raises(Exception, match="k times the number of dimensions"):
        cluster_vectors(
            make_dataframe(spark, VECTORS_SCHEMA, [(1, [1, 2])]), 1 << 22, 1
        )
