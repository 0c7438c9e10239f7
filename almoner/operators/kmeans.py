"""Lloyd's k-means with given initial cluster assignments, which MLlib's DataFrame estimator does not support."""

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import with_scalar_columns

Centroids = dict[str, tuple[float, ...]]


def standardize(points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Divide each feature by its population standard deviation. Constant features become 0."""
    stddevs = points.agg(
        *(
            F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            for name in feature_cols
        )
    )
    return points.withColumns(
        {
            name: F.col(name) / stddev if stddev else F.lit(0.0)
            for name, stddev in zip(feature_cols, stddevs.first())
        }
    )


def refine_clusters(
    points: DataFrame,
    cluster_col: str,
    feature_cols: Sequence[str],
    max_iterations: int,
) -> DataFrame:
    """Add each point's final cluster as ``nearest``, and its ``distance`` from that cluster's centroid.

    ``cluster_col`` must have low cardinality: each iteration is one scan that collects one centroid per cluster.
    A cluster that becomes empty keeps its centroid, and ties go to the alphabetically first cluster.
    """
    centroids = _compute_centroids(points, cluster_col, feature_cols)
    if not centroids:
        return points.withColumns(
            {"nearest": F.col(cluster_col), "distance": F.lit(0.0)}
        )
    features = points.select(*feature_cols).persist()
    try:
        for _ in range(max_iterations - 1):
            updated = centroids | _compute_centroids(
                _assign_nearest_centroid(features, centroids, feature_cols),
                "nearest",
                feature_cols,
            )
            if updated == centroids:
                break
            centroids = updated
    finally:
        features.unpersist()
    return _assign_nearest_centroid(points, centroids, feature_cols)


def _compute_centroids(
    points: DataFrame, cluster_col: str, feature_cols: Sequence[str]
) -> Centroids:
    return {
        name: tuple(centroid)
        for name, *centroid in points.groupBy(cluster_col).avg(*feature_cols).collect()
    }


def _assign_nearest_centroid(
    points: DataFrame, centroids: Centroids, feature_cols: Sequence[str]
) -> DataFrame:
    """Add ``nearest`` and ``distance``. Centroids are passed as data, not literals, so iterations reuse compiled code."""
    names = sorted(centroids)
    flat_centroids = [coordinate for name in names for coordinate in centroids[name]]
    centroids_df = points.sparkSession.createDataFrame(
        pa.table({"_names": [names], "_at": [flat_centroids]})
    )
    diffs = [
        f"({feature} - _at[{index}])"
        for index, feature in enumerate([*feature_cols] * len(names))
    ]
    squared_distances = (
        " + ".join(f"{diff} * {diff}" for diff in vector)
        for vector in batched(diffs, len(feature_cols))
    )
    return (
        with_scalar_columns(points, centroids_df)
        .selectExpr("*", f"array({', '.join(squared_distances)}) AS _squares")
        .selectExpr(
            *points.columns,
            "_names[array_position(_squares, array_min(_squares)) - 1] AS nearest",
            "sqrt(array_min(_squares)) AS distance",
        )
    )
