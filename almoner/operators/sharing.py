"""Avoid recomputing work that is shared by several parts of a query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown and column pruning.

    Pushed-down filters re-evaluate the expressions they test, which is expensive for parsed text. Branches that
    prune an aggregate differently also each scan its input, whereas identical branches reuse one shuffle.
    Select the required columns before adding the barrier.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
