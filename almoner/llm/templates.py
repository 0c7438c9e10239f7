"""Find near-duplicates in a large candidate pool by comparing their deviations from the pool's template.

Pages generated from one template share most shingles, so neither bucketing nor rare shingles can separate them. Their
*deviations* can: the symmetric difference between a page's shingles and the template. Two shingle sets differ exactly
where their deviations do, so comparing deviations is lossless:

- Texts that are similar without sharing a deviation are also each similar to the pool's most central text.
- *Equivalent nodes*, which differ only in an equal number of deviations unique to each, match the same nodes. Only
  one representative needs to be compared.
- Any other similar pair is grouped by its rarest shared deviation, which must occur in the prefix of both lists
  (the prefix and position filters of Xiao, Wang, Lin and Yu, WWW 2008).
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import with_group_aggregates
from almoner.operators.joins import lookup_join
from almoner.sources.scratch import materialize

# Minimum load that a deviation list adds to a tile. A list is about a tenth the size of its shingle set.
_MIN_LOAD = 100
# Estimated cost of shuffling one list to a task, measured in comparisons.
_COMPARISONS_PER_ROW = 100
_NODE_HASH_EXPR = "xxhash64(node)"


def excess(n_deviations: Column, size: Column, threshold: Fraction) -> Column:
    """Compute a set's contribution to the weighted deviation overlap required for a match.

    Two sets are similar if and only if their shared deviation count times ``overlap_weight`` is at least the sum of
    their excesses. This holds for any template. With an empty template, a set's deviations are its shingles.
    """
    p, q = threshold.as_integer_ratio()
    return n_deviations.cast("long") * (q + p) - size.cast("long") * (q - p)


def overlap_weight(threshold: Fraction) -> int:
    return 2 * sum(threshold.as_integer_ratio())


def template_links(
    members: DataFrame,
    threshold: Fraction,
    compare: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return edges ``a, b`` connecting all similar nodes in each pool, given ``pool, node, label, shingles``.

    Nodes with the same label are already connected. ``compare(candidates, sets)`` returns the edges in each ``group``.
    """
    deviations = materialize(_with_deviations(members, threshold))
    nodes = materialize(_assign_centres(deviations.drop("deviations")))
    equivalents = materialize(
        _with_representatives(
            nodes.join(_shared_deviations(deviations), ["pool", "node"])
        )
    )
    representatives = equivalents.filter("node = representative")
    candidates = materialize(
        _select_cheaper_layout(
            materialize(_build_candidate_layouts(representatives, threshold))
        )
    )
    edges = materialize(
        compare(
            candidates, representatives.selectExpr("pool", "node", "shared AS shingles")
        )
    )
    centre_edges = nodes.filter("follows AND label != centre.label").selectExpr(
        "label AS a", "centre.label AS b"
    )
    return edges.unionByName(centre_edges).unionByName(
        _link_equivalent_nodes(equivalents, edges, threshold)
    )


def _with_deviations(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each node's ``deviations`` and ``excess`` relative to its pool's template.

    The template holds the shingles found in over half of the pool's nodes, so it is less than twice the mean set size.
    """
    sizes = materialize(members.groupBy("pool").agg(F.count("*").alias("n_nodes")))
    counts = (
        members.select("pool", F.explode("shingles").alias("shingle"))
        .groupBy("pool", "shingle")
        .count()
    )
    frequent = lookup_join(
        counts.filter("count > 1"), sizes, "pool", "inner", "shingle"
    ).filter("2 * count > n_nodes")
    templates = materialize(
        frequent.groupBy("pool").agg(F.collect_list("shingle").alias("template"))
    )
    symmetric_diff = F.concat(
        F.array_except("shingles", "template"), F.array_except("template", "shingles")
    )
    with_template = lookup_join(members, templates, "pool", spread_by=_NODE_HASH_EXPR)
    deviations = with_template.withColumn(
        "deviations", F.coalesce(symmetric_diff, "shingles")
    )
    node_excess = excess(F.size("deviations"), F.size("shingles"), threshold)
    return deviations.select(
        "pool", "node", "label", "deviations", node_excess.alias("excess")
    )


def _assign_centres(nodes: DataFrame) -> DataFrame:
    """Add ``centre``, the pool's minimum-excess node, and ``follows``, true if linking to it needs no comparison."""
    with_centre = with_group_aggregates(
        nodes, "pool", "node", centre=F.min(F.struct("excess", "label"))
    )
    return with_centre.withColumn(
        "follows", F.expr("excess + centre.excess <= 0 OR label = centre.label")
    )


def _shared_deviations(deviations: DataFrame) -> DataFrame:
    """Return ``pool, node, shared``: the deviations shared with another node in the pool, rarest first."""
    exploded = deviations.select(
        "pool", "node", F.explode("deviations").alias("shingle")
    )
    keyed = exploded.select("node", F.struct("pool", "shingle").alias("deviation"))
    counted = with_group_aggregates(
        keyed, "deviation", "node", "n_nodes > 1", n_nodes=F.count("*")
    )
    by_frequency = F.sort_array(
        F.collect_list(F.struct("n_nodes", "deviation.shingle"))
    )["shingle"]
    return counted.groupBy(F.col("deviation.pool").alias("pool"), "node").agg(
        by_frequency.alias("shared")
    )


def _with_representatives(nodes: DataFrame) -> DataFrame:
    keyed = nodes.select(
        "node", "centre", F.struct("pool", "follows", "excess", "shared").alias("kind")
    )
    with_representative = with_group_aggregates(
        keyed, "kind", "node", representative=F.min("node")
    )
    return with_representative.select("node", "centre", "representative", "kind.*")


def _build_candidate_layouts(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build two candidate layouts: one group per pool, and groups split by prefix deviation.

    The split layout indexes a node under every deviation that could be the first it shares with a match. ``trails``
    means too few deviations remain from that position to match a node of equal excess. Two nodes for which this holds
    at their first shared deviation cannot be similar. A deviation's ``host`` is its minimum-excess node. Deviations
    with the same host, such as the shingles around a changed word, form one group.
    """
    n_shared = F.size("shared").cast("long")
    label = F.when(F.col("follows"), F.col("centre.label")).otherwise(F.col("node"))
    sized = nodes.withColumns(
        {
            "label": label,
            "common": n_shared,
            "load": F.greatest(n_shared, F.lit(_MIN_LOAD)),
        }
    )
    cols = "pool", "node", "label", "follows", "excess", "common", "load"
    exploded = sized.select(
        *cols, "centre", F.posexplode("shared").alias("position", "shingle")
    ).withColumns(
        {
            "deviation": F.struct("pool", "shingle"),
            "reach": F.expr("common - position") * overlap_weight(threshold),
        }
    )
    prefixes = exploded.filter("reach >= excess + centre.excess")
    host = F.min(F.struct("excess", "node"))
    pruned = with_group_aggregates(prefixes, "deviation", "node", host=host).filter(
        "reach >= excess + host.excess"
    )
    split = pruned.groupBy(*cols, F.col("host.node").alias("host")).agg(
        F.expr("every(reach < 2 * excess) AS trails")
    )
    unsplit = sized.selectExpr(
        *cols, "pool AS host", "false AS trails", "false AS split"
    )
    return split.withColumn("split", F.lit(True)).unionByName(unsplit)


def _select_cheaper_layout(candidates: DataFrame) -> DataFrame:
    """Select the cheaper layout per pool. Both find the same matches, but long lists can cost less in one group."""
    n_comparisons = "count(*) - greatest(count_if(follows), count_if(trails))"
    cost = f"if(count(*) > 1 AND {n_comparisons} > 0, double(sum(load)) * ({_COMPARISONS_PER_ROW} + {n_comparisons}), 0)"
    group_costs = candidates.groupBy("pool", "split", "host").agg(
        F.expr(f"{cost} AS work")
    )
    layouts = materialize(
        group_costs.groupBy("pool").agg(
            F.expr("sum(if(split, work, -work)) < 0 AS split")
        )
    )
    selected = lookup_join(
        candidates, layouts, ["pool", "split"], "semi", _NODE_HASH_EXPR
    )
    return selected.withColumn("group", F.struct("pool", "host")).drop("split", "host")


def _link_equivalent_nodes(
    equivalents: DataFrame, edges: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link equivalent nodes to their representative if they are similar to it or it matches any other node."""
    members = equivalents.filter("node != representative AND NOT follows")
    are_similar = F.size("shared").cast("long") * overlap_weight(
        threshold
    ) >= 2 * F.col("excess")
    linked = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("representative")).distinct()
    )
    transitive_matches = lookup_join(
        members.filter(~are_similar), linked, "representative", "semi", _NODE_HASH_EXPR
    )
    return (
        members.filter(are_similar)
        .unionByName(transitive_matches)
        .selectExpr("node AS a", "representative AS b")
    )
