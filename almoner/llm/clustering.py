"""Exact k-means on integer vectors, using distance bounds to skip the full centroid scan for most vectors.

Each pass reassigns the vectors and checkpoints them with their bounds to shared storage, so losing an executor only
reruns its tasks. Vectors are never shuffled: only per-cluster partial sums and the centroids cross the network.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.drift_bounds import Centroids
from almoner.llm.tasks import ship_library
from almoner.sources.locations import Location, TempFolderManager
from almoner.sources.scratch import create_scratch_folder

_STATE_SCHEMA = "vec_id long, vector array<long>, cluster int, distance long, lower_bound double, scanned boolean"
# The centroids are broadcast to every task. This limit keeps them within 32 MB.
_MAX_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``members`` has ``vec_id, cluster, distance`` (squared) and ``scanned``, which is true if the last pass compared
    the vector with all centroids. ``clusters`` has one ``cluster, centroid, size, inertia`` row per centroid,
    including empty clusters.
    """

    members: DataFrame
    clusters: DataFrame


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. A component
    large enough for a squared distance to overflow 64 bits is treated as infinite: 1.9e8 after scaling, with 64
    dimensions. Other columns are ignored.
    """
    max_magnitude = isqrt((2**63 - 1) // dimensions) // 2
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < max_magnitude
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(
        (F.array_size("embedding") == dimensions) & is_finite
    )
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def cluster_vectors(
    vectors: DataFrame, k: int, updates: int, seed: int = 1
) -> Clustering:
    """Run up to ``updates`` k-means iterations on the output of ``quantize_embeddings``, then a final assignment.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, null ids last, and
    updated to the floor of their cluster's mean. Empty clusters keep their centroid, and ties go to the lower cluster
    id. Rows and ids are not deduplicated. With fewer than ``k`` vectors there are as many clusters as vectors, and
    empty input returns two empty DataFrames.
    """
    if k < 1 or updates < 0:
        raise ValueError("k must be at least 1, and updates at least 0.")
    spark = vectors.sparkSession
    ship_library(spark)
    checkpoints = TempFolderManager(create_scratch_folder(spark, "clustering"))
    centroids = Centroids.starting_at(_seeds(vectors, k, seed))
    checkpoint = checkpoints.new("pass")
    state = _assign_clusters(
        vectors.selectExpr("vec_id", "vector", "0 AS cluster", "0D AS lower_bound"),
        centroids,
        checkpoint,
    )
    for _ in range(updates):
        means, radii = _means_and_radii(state, centroids.positions)
        if np.array_equal(means, centroids.positions):
            break
        centroids = centroids.moved_to(means, radii)
        old_checkpoint = checkpoint
        checkpoint = checkpoints.new("pass")
        state = _assign_clusters(state, centroids, checkpoint)
        checkpoints.discard(old_checkpoint.name)
    members = state.select("vec_id", "cluster", "distance", "scanned")
    return Clustering(members, _summarize_clusters(members, centroids.positions))


def _seeds(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    size_error = F.raise_error(
        f"k times the number of dimensions must be at most {_MAX_COMPONENTS}."
    )
    vector = F.when(
        F.array_size("vector") > _MAX_COMPONENTS // k, size_error
    ).otherwise(F.col("vector"))
    ordered = vectors.select(id_hash.alias("draw"), vector.alias("vector")).orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    seed_vectors = [row.vector for row in ordered.take(k)]
    return (
        np.array(seed_vectors, np.int64) if seed_vectors else np.zeros((0, 0), np.int64)
    )


def _assign_clusters(
    state: DataFrame, centroids: Centroids, checkpoint: Location
) -> DataFrame:
    """Update each vector's cluster and bound, write the result to ``checkpoint`` and read it back."""
    centroids_bc = checkpoint.spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            assignments = centroids_bc.value.assign(
                vectors, batch["cluster"].to_numpy(), batch["lower_bound"].to_numpy()
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **assignments}
            )

    state.select("vec_id", "vector", "cluster", "lower_bound").mapInArrow(
        assign, _STATE_SCHEMA
    ).write.parquet(checkpoint.path)
    centroids_bc.unpersist()
    return checkpoint.spark.read.schema(_STATE_SCHEMA).parquet(checkpoint.path)


def _means_and_radii(
    state: DataFrame, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's next centroid and its radius around the current centroid."""
    components = state.select(
        "cluster", "distance", F.posexplode("vector").alias("axis", "x")
    )
    totals = (
        components.groupBy("cluster", "axis")
        .agg(F.sum("x"), F.count("*"), F.max("distance"))
        .toArrow()
    )
    cluster, axis, total, size, max_sq_distance = (
        column.to_numpy() for column in totals.columns
    )
    means = positions.copy()
    radii = np.zeros(len(positions))
    means[cluster, axis], radii[cluster] = total // size, np.sqrt(max_sq_distance)
    return means, radii


def _summarize_clusters(members: DataFrame, positions: np.ndarray) -> DataFrame:
    centroids = pa.table(
        {
            "cluster": pa.array(range(len(positions)), pa.int32()),
            "centroid": pa.array(list(positions), pa.list_(pa.int64())),
        }
    )
    inertia = F.sum(F.col("distance").cast("decimal(28,0)")).alias("inertia")
    totals = members.groupBy("cluster").agg(F.count("*").alias("size"), inertia)
    return (
        members.sparkSession.createDataFrame(centroids)
        .join(totals, "cluster", "left")
        .fillna(0, ["size", "inertia"])
    )
