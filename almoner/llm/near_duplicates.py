"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Identical sets are first deduplicated into a single node. MinHash LSH assigns the nodes to buckets, candidate pairs that
share a bucket are verified on their full sets, and the groups are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import (
    broadcast_if_small,
    materialize_and_clean_up,
    row_key,
    unpack_struct,
    sanitize_text,
    with_group_aggregates,
)
from almoner.llm.jaccard_links import verify_candidate_links
from almoner.llm.minhash import SKETCH_SCHEMA, CirculantMinHash
from almoner.llm.tasks import map_texts
from almoner.operators.components import connected_components
from almoner.operators.joins import lookup_join
from almoner.sources.scratch import materialize


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning ``doc_id, n_shingles, component_id, kept``.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. A group is identified by
    its minimum document ID, and rows with that ID are flagged as ``kept``. Null texts and texts without words are never
    linked. Links depend only on the text, so rows with null or duplicate IDs are grouped normally; a group's ID is null
    only if all its document IDs are. Texts are never truncated and other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    return _assign_duplicate_groups(documents, threshold, minhash).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns, deduplicated by ID and text."""

    def find_dropped_or_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_duplicate_groups(documents, threshold, minhash)
            .groupBy("row", "kept")
            .count()
        )
        return key_counts.filter("NOT kept OR count > 1")

    flagged_keys = materialize_and_clean_up(
        documents.sparkSession, find_dropped_or_duplicate_keys
    )
    n_flagged, n_duplicate_keys = flagged_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    keyed_docs = documents.select(
        row_key().alias("row"), F.struct("*").alias("document")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(flagged_keys, n_flagged), "row", "anti"
    )
    if n_duplicate_keys:
        duplicates = keyed_docs.join(
            broadcast_if_small(flagged_keys.filter("kept"), n_duplicate_keys),
            "row",
            "semi",
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(["row"]))
    return unpack_struct(deduplicated, "document")


def link_components(links: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Return ``node, component`` for the endpoints of links ``a, b``. Each task first finds its local components."""
    links = materialize(links)
    partitioned_links = links.repartition(max(1, ceil(links.count() / links_per_task)))
    local_roots = materialize(
        partitioned_links.mapInArrow(_local_roots, "node long, root long")
    )
    min_roots = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    global_components = connected_components(
        local_roots.join(min_roots, "node").selectExpr("root AS a", "lowest AS b")
    )
    joined = lookup_join(
        min_roots,
        global_components.toDF("lowest", "component"),
        "lowest",
        spread_by="xxhash64(node)",
    )
    return joined.selectExpr("node", "coalesce(component, lowest) AS component")


def _assign_duplicate_groups(
    documents: DataFrame, threshold: float, minhash: CirculantMinHash
) -> DataFrame:
    """Assign groups in two passes over the texts: sketch all of them, then build full shingle sets for candidates."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    spark = documents.sparkSession
    texts = documents.select(row_key().alias("row"), sanitize_text().alias("text"))
    sketch = map_texts(spark, minhash.sketches, SKETCH_SCHEMA, F.col("text"))
    sketches = materialize(
        texts.select("row", sketch.alias("sketch")).select("row", "sketch.*")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row.doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in ("row", "buckets")),
        )
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = materialize(_find_bucket_collisions(nodes))
    candidate_keys = broadcast_if_small(
        nodes.join(candidates, "node", "semi").select("row", "node"), candidates.count()
    )
    shingles = map_texts(spark, minhash.shingle_lists, "array<long>", F.col("text"))
    shingle_sets = materialize(
        texts.join(candidate_keys, "row")
        .dropDuplicates(["node"])
        .select("node", shingles.alias("shingles"))
    )
    components = link_components(
        verify_candidate_links(
            candidates, shingle_sets, Fraction(threshold).limit_denominator(10_000)
        )
    )

    linked_nodes = materialize(components.join(nodes.select("node", "doc_id"), "node"))
    min_doc_ids = with_group_aggregates(
        linked_nodes, "component", "node", smallest=F.min("doc_id")
    ).select("node", "smallest")
    groups = nodes.join(min_doc_ids, "node", "left").selectExpr(
        "digest", "coalesce(smallest, doc_id) AS component_id"
    )
    assignments = lookup_join(
        sketches.drop("buckets"),
        materialize(groups),
        "digest",
        spread_by="xxhash64(row)",
    )
    assignments = assignments.withColumn(
        "component_id", F.coalesce("component_id", "row.doc_id")
    )
    return assignments.withColumn("kept", F.expr("row.doc_id <=> component_id"))


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return ``node, buckets, mates``: each node's shared buckets and its total collision count across them."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        members, "bucket", "node", "mates > 0", mates=F.count("*") - 1
    )
    return collisions.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("mates").alias("mates")
    )


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node reachable within this partition, using hooking and pointer jumping."""
    links = [np.array([batch["a"], batch["b"]]) for batch in batches]
    if not links:
        return
    nodes, endpoints = np.unique(np.hstack(links), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})
