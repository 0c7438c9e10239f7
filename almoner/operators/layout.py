"""Partitioning helpers. They control parallelism and never change results."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import estimate_size_bytes, fits_broadcast

_WORTH_A_SHUFFLE_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20
# About 60 MB of narrow rows in a sort or a hash table.
_ROWS_PER_TASK = 500_000


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Read a stored table as one partition if it is small enough to broadcast, avoiding downstream shuffles."""
    return table.coalesce(1) if fits_broadcast(table) else table


def repartition_if_unsplittable(table: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before expensive work. A single Parquet file with one row group is read by one task."""
    if (
        _WORTH_A_SHUFFLE_BYTES < estimate_size_bytes(table) < _ROW_GROUP_BYTES
        and len(table.inputFiles()) == 1
    ):
        return table.repartition(
            table.sparkSession.sparkContext.defaultParallelism, F.hash(key)
        )
    return table


def repartition_by_row_count(table: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition a table of at most ``n_rows`` narrow rows by ``key``, for an aggregation or window on that key.

    The partition count grows with the row count, regardless of the session's number of shuffle partitions.
    """
    n_partitions = max(
        table.sparkSession.sparkContext.defaultParallelism,
        ceil(n_rows / _ROWS_PER_TASK),
    )
    return table.repartition(n_partitions, *key)
