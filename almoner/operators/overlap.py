"""Exact intersection sizes between sets, such as campaign audiences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_ENTRIES = 1_000_000


def count_shared_members(
    memberships: DataFrame,
    member_col: str,
    group_col: str,
    block_entries: int = _BLOCK_ENTRIES,
) -> DataFrame:
    """Return ``a, b, n_shared`` for groups ``a <= b`` with a member in common. For ``a = b`` it is the group's size.

    This is the product M'M of the member-by-group incidence matrix. Members are partitioned across tasks, and
    each task multiplies them in blocks, which avoids exploding each member into a row per pair of groups. A
    block yields at most as many rows as the final result has.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count_pairs(rows: pa.ListArray) -> Iterator[pa.RecordBatch]:
            encoded = rows.flatten().dictionary_encode()
            names = encoded.dictionary
            codes = encoded.indices.to_numpy()
            lengths = pc.list_value_length(rows).to_numpy()
            # A member's groups are sorted, so each entry pairs with itself and every later entry in its row.
            pairs_per_entry = np.repeat(np.cumsum(lengths), lengths) - np.arange(
                len(codes)
            )
            entries_by_group = np.split(
                np.argsort(codes), np.cumsum(np.bincount(codes))[:-1]
            )
            for code, entries in enumerate(entries_by_group):
                spans = pairs_per_entry[entries]
                paired_indices = np.repeat(
                    entries - np.cumsum(spans) + spans, spans
                ) + np.arange(spans.sum())
                paired_codes, counts = np.unique(
                    codes[paired_indices], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "a": pa.repeat(names[code], len(paired_codes)),
                        "b": names.take(paired_codes),
                        "n": counts,
                    }
                )

        block, n_entries = [], 0
        for batch in batches:
            block.append(batch.column(0))
            n_entries += len(batch.column(0).flatten())
            if n_entries >= block_entries:
                yield pa.concat_batches(count_pairs(pa.concat_arrays(block)))
                block, n_entries = [], 0
        if n_entries:
            yield pa.concat_batches(count_pairs(pa.concat_arrays(block)))

    by_member = memberships.dropna(subset=[member_col, group_col]).groupBy(member_col)
    incidence = by_member.agg(
        F.sort_array(F.collect_set(group_col)).alias("groups")
    ).select("groups")
    partial_counts = incidence.mapInArrow(
        multiply_blocks, "a string, b string, n bigint"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("n").alias("n_shared"))
