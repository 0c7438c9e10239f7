"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import lookup_join
from almoner.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node linked to another by an edge ``a, b``. Each component is
    identified by one of its nodes.

    Each iteration merges every node into a randomly ranked neighbour, which shrinks the graph by a constant factor
    regardless of topology. A chain of n nodes takes about log2(n) iterations, and later iterations are cheap.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mapping = _lowest_ranked_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = lookup_join(edges, mapping.toDF(endpoint, "merged"), endpoint)
            edges = joined.withColumn(endpoint, F.col("merged")).drop("merged")
        edges = _normalize_edges(edges)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("component", "final"), "component"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _lowest_ranked_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, itself included. High-degree nodes are aggregated map-side."""
    ranked = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
