"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from almoner.operators.ranking import top_k

# Any key with more than 0.1% of the rows is among the 1,000 most frequent keys.
_MAX_HOT_KEY_CANDIDATES = 1000
_SAMPLE_FRACTION = 0.01

# The input partition ID can separate even exact duplicates, and is stable across task retries.
_INPUT_PARTITION = "spark_partition_id()"


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str = _INPUT_PARTITION,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a large table to one that has few rows per key (``left``, ``inner``, ``semi`` or ``anti``).

    If either side is within the session's broadcast threshold, a regular join is used. Otherwise the join
    key is salted: the fact rows of each hot key, null included, are distributed across all tasks by the
    integer SQL expression ``spread_by``. If the facts have an ID, its hash gives the most even distribution.
    Hot keys are detected from a sample of the facts. Pass ``hot_keys`` to share one sample across several joins.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension) or fits_broadcast(facts):
        return facts.join(dimension, join_keys, how)
    return (
        (hot_keys or HotKeys(facts, join_keys))
        .salted(join_keys)
        .join(facts, dimension, how, spread_by)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For file sources this is the size of the files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class HotKeys:
    """Detects the hot values of a table's join keys from a single sample, taken lazily on first use.

    A value is hot if it has over a quarter of one task's share of rows. This affects partitioning, never join results.
    """

    def __init__(self, facts: DataFrame, *keys: Sequence[str]):
        self._facts = facts
        self._keys = [list(columns) for columns in keys]

    def salted(self, columns: Sequence[str]) -> SaltedKey:
        key_index = self._keys.index(list(columns))
        counts = {
            key_hash: count
            for index, _, key_hash, count in self._most_frequent
            if index == key_index
        }
        n_partitions = int(
            self._facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = max(2, counts.pop(None, 0) / (4 * n_partitions))
        return SaltedKey(
            list(columns),
            [key_hash for key_hash, count in counts.items() if count > threshold],
            n_partitions,
        )

    @cached_property
    def _most_frequent(self) -> list[Row]:
        """The most frequent hashes as ``key, rank, hash, count``. A row with a null hash holds the sample size."""
        hashes = F.posexplode(
            F.array(*(F.xxhash64(*columns) for columns in self._keys))
        ).alias("key", "hash")
        sample = self._facts.sample(_SAMPLE_FRACTION, seed=0).select(hashes)
        counts = sample.groupingSets([["key", "hash"], ["key"]], "key", "hash").count()
        return top_k(
            counts, _MAX_HOT_KEY_CANDIDATES + 1, [F.desc("count"), "hash"], per=["key"]
        ).collect()


@dataclass(frozen=True)
class SaltedKey:
    """Join columns, the hashes of their hot values, and the number of salts per hot value."""

    columns: list[str]
    hot_hashes: list[int]
    salts: int

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Salt the fact rows with hot keys, replicate the matching dimension rows for every salt, and join."""
        if not self.hot_hashes:
            return facts.join(dimension, self.columns, how)
        is_hot = f"xxhash64({', '.join(self.columns)}) IN ({', '.join(map(str, self.hot_hashes))})"
        n_salts = f"if({is_hot}, {self.salts}, 1)"
        salted_facts = facts.withColumn(
            "_salt", F.expr(f"pmod({spread_by}, {n_salts})")
        )
        replicated_dimension = dimension.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {n_salts} - 1))")
        )
        return salted_facts.join(
            replicated_dimension, [*self.columns, "_salt"], how
        ).drop("_salt")


def with_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row, using a scalar subquery."""
    scalars = single_row_df.select(F.struct("*")).scalar()
    return df.withColumn("_scalars", scalars).select(*df.columns, "_scalars.*")
