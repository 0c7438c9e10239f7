"""Verify LSH candidates by exact Jaccard similarity, without enumerating the pairs in any bucket.

The links connect all nodes that all-pairs verification within each bucket would connect, and only nodes connected by a
chain of similar sets. Three stages each resolve part of the candidates, and only the last does more than linear work:

1. Compare each node with one leader, the most central node in its buckets. A match takes the leader's label, and a
   bucket with a single label is resolved. This fully handles a cluster of near-duplicates of any size.
2. Prune nodes whose shingles mostly occur under no other label, since they cannot match a node with another label.
   This empties buckets whose members only share boilerplate.
3. Pool the remaining buckets by leader and split the pools into tiles of bounded size. Each task compares two tiles,
   skips pairs it has already connected, and returns a spanning forest. A pool whose unresolved nodes exceed one tile
   is first partitioned by their differences from the pool's template; see ``templates``.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import with_group_aggregates
from almoner.llm.tasks import ship_library
from almoner.llm.templates import overlap_weight, excess, template_links
from almoner.operators.joins import lookup_join
from almoner.sources.scratch import materialize

# Minimum load per node, so that the tile size limits the number of nodes as well as the number of shingles.
_LEAST_LOAD = 1000


def verify_candidate_links(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    tile_load: int = 200_000,
) -> DataFrame:
    """Return verified links ``a, b`` from ``candidates`` (``node, buckets, mates``) and ``sets`` (``node, shingles``).

    Each tile holds about ``tile_load`` shingles.
    """
    ship_library(candidates.sparkSession)
    labelled = materialize(_label_by_leader(candidates, sets, threshold))
    unresolved = (
        _filter_mixed_label_buckets(labelled)
        .groupBy("node", "label", "leader")
        .agg(_buckets())
    )
    eligible = materialize(
        _filter_by_overlap_bound(materialize(unresolved.join(sets, "node")), threshold)
    )
    members, sets = materialize(_assign_pools(eligible, threshold)), eligible.select(
        "node", "shingles"
    )
    find_links = partial(_links_within_groups, threshold=threshold, tile_load=tile_load)
    links = labelled.filter("node != label").selectExpr("node AS a", "label AS b")

    unresolved_loads = (
        members.filter("NOT follows").groupBy("pool").agg(F.sum("load").alias("load"))
    )
    large_pools = materialize(
        unresolved_loads.filter(F.col("load") > tile_load).select("pool")
    )
    if not large_pools.isEmpty():
        large_pool_members, members = (
            lookup_join(members, large_pools, "pool", how, "xxhash64(node)")
            for how in ("semi", "anti")
        )
        large_pool_members = materialize(
            large_pool_members.select("pool", "node", "label").join(sets, "node")
        )
        links = links.unionByName(
            template_links(large_pool_members, threshold, find_links)
        )
    unsplit_pools = members.withColumnRenamed("pool", "group").withColumn(
        "trails", F.lit(False)
    )
    return links.unionByName(find_links(unsplit_pools, sets))


def _is_similar[Numbers: (Column, np.ndarray)](
    overlap: Numbers, size_sum: Numbers, threshold: Fraction
) -> Numbers:
    """Check ``overlap / union >= threshold`` using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _buckets() -> Column:
    """Collect a node's buckets. The list is bounded, since a node has at most one bucket per band."""
    return F.collect_list("bucket").alias("buckets")


def _size(shingles: Column | str) -> Column:
    return F.size(shingles).cast("long")


def _label_by_leader(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``node, buckets, leader, label``. The label is the leader's id if the two are similar, else the node's."""
    members = candidates.select(
        "node",
        F.struct("mates", "node").alias("claim"),
        F.explode("buckets").alias("bucket"),
    )
    bucket_leaders = with_group_aggregates(
        members, "bucket", "node", best=F.max("claim")
    )
    node_leaders = materialize(
        bucket_leaders.groupBy("node").agg(F.max("best").alias("leader"), _buckets())
    )
    node_leaders = node_leaders.withColumn("led_by", F.col("leader.node"))
    paired = lookup_join(
        node_leaders, sets.toDF("led_by", "theirs"), "led_by", "inner", "xxhash64(node)"
    ).join(sets, "node")
    overlap = _size(F.array_intersect("shingles", "theirs"))
    is_match = _is_similar(overlap, _size("shingles") + _size("theirs"), threshold)
    label = F.when(
        (F.col("node") != F.col("led_by")) & is_match, F.col("led_by")
    ).otherwise(F.col("node"))
    return paired.select("node", "buckets", "leader", label.alias("label"))


def _filter_mixed_label_groups(
    df: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    return with_group_aggregates(
        df, key, "node", "mixed", mixed=F.min("label") != F.max("label"), **aggregates
    )


def _filter_mixed_label_buckets(nodes: DataFrame, **aggregates: Column) -> DataFrame:
    members = nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")
    return _filter_mixed_label_groups(members, "bucket", **aggregates)


def _filter_by_overlap_bound(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop nodes that cannot reach the threshold with a node of another label.

    Adds ``common``, the number of shingles that also occur under another label, which bounds any new link's overlap.
    """
    occurrences = nodes.select("node", "label", F.explode("shingles").alias("shingle"))
    common_counts = (
        _filter_mixed_label_groups(occurrences, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("common"))
    )
    with_sizes = nodes.join(common_counts, "node").withColumn("size", _size("shingles"))
    return with_sizes.filter(
        _is_similar(F.col("common"), F.col("size") + F.col("common"), threshold)
    )


def _assign_pools(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign buckets to pools and return one row per pool and node.

    A bucket is never split across pools, and the buckets of a near-duplicate cluster usually share a pool.
    """
    members = _filter_mixed_label_buckets(
        nodes.drop("shingles"), pool=F.max("leader")["node"], smallest=F.min("size")
    )
    eligible = members.filter(
        _is_similar(F.col("common"), F.col("size") + F.col("smallest"), threshold)
    )
    return (
        eligible.select("pool", "node", "label", "size", "common")
        .distinct()
        .withColumns(
            {
                "follows": F.col("label") == F.col("pool"),
                "load": F.greatest("size", F.lit(_LEAST_LOAD)),
                "excess": excess(F.col("size"), F.col("size"), threshold),
            }
        )
    )


def _links_within_groups(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tile_load: int
) -> DataFrame:
    """Find links between labels in each group, given ``group, node, label, follows, trails, load, excess, common``."""

    def compare_tiles(cell: pa.Table) -> pa.Table:
        return _spanning_links(cell, threshold)

    tile_pairs = _dealt_to_tile_pairs(members, sets, tile_load)
    return tile_pairs.groupBy("group", "low", "high").applyInArrow(
        compare_tiles, "a long, b long"
    )


def _dealt_to_tile_pairs(
    members: DataFrame, sets: DataFrame, tile_load: int
) -> DataFrame:
    """Replicate each member and its shingles to every tile pair ``low <= high`` that includes its ``tile``.

    Two ``follows`` members are already connected, and two ``trails`` members are compared in another group if they
    are similar. Unless the group fits in one tile, the larger of these two categories is assigned to the last tiles,
    which are not compared with each other.
    """
    loads = {
        f"{flag}_load": F.expr(f"sum(if({flag}, load, 0))")
        for flag in ("follows", "trails")
    }
    is_mixed = F.min("label") != F.max("label")
    with_loads = with_group_aggregates(
        members,
        "group",
        "node",
        "mixed",
        mixed=is_mixed,
        all_load=F.sum("load"),
        **loads,
    )
    skippable_load = "greatest(follows_load, trails_load)"
    with_tile_counts = with_loads.filter(f"all_load > {skippable_load}").selectExpr(
        "*",
        f"all_load > {tile_load} AND if(follows_load >= trails_load, follows, trails) AS rests",
        f"if(all_load > {tile_load}, ceil({skippable_load} / {tile_load}), 0) AS last_tiles",
        f"ceil((all_load - {skippable_load}) / {tile_load}) AS open_tiles",
    )
    replicated = with_tile_counts.join(sets, sets.drop("shingles").columns).selectExpr(
        "*",
        "if(rests, open_tiles + pmod(xxhash64(node), last_tiles), pmod(xxhash64(node), open_tiles)) AS tile",
        "explode(sequence(0, open_tiles + if(rests, 0, last_tiles) - 1)) AS partner",
    )
    pair = F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias(
        "high"
    )
    return replicated.select(
        "group", *pair, "tile", "label", "excess", "common", "shingles"
    )


class _DenseSets:
    """Non-empty sets, dictionary-encoded so that one set can be intersected with all of them in a single pass."""

    def __init__(self, lists: pa.ChunkedArray):
        lists = lists.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self._members = encoded.indices.to_numpy().astype(np.intp)
        self._offsets = np.append(0, lists.value_lengths().to_numpy().cumsum())
        self._distinct = len(encoded.dictionary)

    def overlaps(self, row: int) -> np.ndarray:
        in_set = np.zeros(self._distinct, np.int32)
        in_set[self._members[self._offsets[row] : self._offsets[row + 1]]] = 1
        return np.add.reduceat(
            in_set.take(self._members), self._offsets[:-1], dtype=np.int32
        ).astype(np.int64)


def _spanning_links(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of links between labels that connects all similar members of a tile pair."""
    columns = ("label", "excess", "common", "tile", "low", "high")
    labels, excesses, common, tile, low, high = (
        cell[name].to_numpy() for name in columns
    )
    shingles = _DenseSets(cell["shingles"])
    weight = overlap_weight(threshold)
    components, links = labels.copy(), []
    for row in np.flatnonzero(tile == low):
        min_overlap = excesses + excesses[row]
        matches = (
            (tile == high)
            & (components != components[row])
            & (np.minimum(common, common[row]) * weight >= min_overlap)
        )
        if matches.any():
            matches &= shingles.overlaps(row) * weight >= min_overlap
            for component in set(components[matches].tolist()):
                links.append((labels[row], component))
                components[components == component] = components[row]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])
