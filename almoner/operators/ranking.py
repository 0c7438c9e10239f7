"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with a 1-based ``rank``. ``order_by`` must break all ties.

    Each task limits its input to ``k`` rows (per group) before the shuffle, so large groups do not cause skew.
    """
    rank = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).alias("rank")
    )
    other_cols = [name for name in df.columns if name not in per]
    if per:
        return df.select(*per, rank, *other_cols).filter(F.col("rank") <= k)
    return df.orderBy(*order_by).limit(k).select(rank, *other_cols)
