"""Pack document chunks into fixed-length training sequences with little padding.

Each task packs its partition using best-fit decreasing and emits the nearly full bins. Underfull bins are promoted
to the next level of a merge tree and packed as items themselves, so one task's leftovers can fill another's gaps.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import unpack_struct
from almoner.llm.tasks import ship_library
from almoner.sources.scratch import materialize

_PLACEMENT_SCHEMA = (
    "item long, bin long, offset long, fill long, goes_up boolean, group long"
)


def pack(
    chunks: DataFrame,
    capacity: int,
    min_fill: float = 0.99,
    items_per_task: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Chunks in a sequence are contiguous from offset 0.

    Every row is placed exactly once, based only on its ``length``, so null or duplicate IDs and duplicate rows are
    packed normally. A length outside 1 to ``capacity`` raises an error. Chunks of equal length are placed in input
    order. The two output columns are overwritten if present and all others are preserved. Empty input produces no
    sequences.
    """
    if not 2 <= fan_in <= items_per_task:
        raise ValueError("fan_in must be from 2 to items_per_task.")
    ship_library(chunks.sparkSession)
    length_error = F.raise_error(
        F.lit(f"Pieces must have a length from 1 to {capacity}.")
    )
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(length_error)
    # Materialize the generated IDs so they are stable across task retries.
    item_id = F.monotonically_increasing_id()
    keyed_chunks = materialize(
        chunks.select(
            F.struct("*").alias("piece"), item_id.alias("item"), length.alias("length")
        )
    )

    def pack_group(items: pa.Table) -> pa.Table:
        return _pack_node(
            items, capacity, min_fill * capacity, items_per_task // fan_in
        )

    n_groups = max(1, ceil(keyed_chunks.count() / items_per_task))
    items = keyed_chunks.select(
        "item", "length", F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group")
    )
    levels = []
    while True:
        levels.append(
            materialize(
                items.repartition(n_groups, "group")
                .groupBy("group")
                .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
            )
        )
        if n_groups == 1:
            break
        n_groups = ceil(n_groups / fan_in)
        items = (
            levels[-1]
            .filter("goes_up")
            .selectExpr("bin AS item", "fill AS length", f"group DIV {fan_in} AS group")
        )

    placements = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        joined = level.join(placements.toDF("bin", "outer_bin", "shift"), "bin", "left")
        placements = joined.selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    assignments = placements.toDF("item", "sequence_id", "offset").hint(
        "merge"
    )  # One row per chunk, so never broadcast.
    return unpack_struct(
        keyed_chunks.join(assignments, "item"), "piece", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``token_ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .withColumns(
            {
                "token_ids": token_ids,
                "doc_ids": F.col("parts.doc_id"),
                "offsets": F.col("parts.offset"),
            }
        )
        .drop("parts")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the fullest bin it fits. Return each item's bin ID (the bin's first item index) and offset."""
    bins, offsets = [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    for item_idx, length in enumerate(lengths):
        space_idx = bisect_left(free_spaces, length)
        if space_idx == len(free_spaces):
            bin_id, free_space = item_idx, capacity
        else:
            free_space = free_spaces[space_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[space_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_node(
    items: pa.Table, capacity: int, fill_threshold: float, max_promoted: int
) -> pa.Table:
    """Pack one node of the merge tree. ``goes_up`` on a bin's first item marks the bin for promotion to the next level.

    Only the least full bins are promoted, which bounds the parent node's input size. The loss in packing efficiency is
    negligible: best fit leaves at most one bin half full or less, and two bins over half full can never be merged.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    bin_fills = np.bincount(bins, lengths, len(ids)).astype(np.int64)
    underfull_bins = np.flatnonzero((bin_fills > 0) & (bin_fills < fill_threshold))
    is_promoted = np.zeros(len(ids), bool)
    is_promoted[
        underfull_bins[
            np.argsort(bin_fills[underfull_bins], kind="stable")[:max_promoted]
        ]
    ] = True
    placements = {
        "item": ids,
        "bin": ids[bins],
        "offset": offsets,
        "fill": bin_fills[bins],
        "goes_up": is_promoted,
    }
    return pa.table({**placements, "group": items["group"]})
