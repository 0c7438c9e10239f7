"""Time series operators. Inputs have one row per period, so their size depends on the date range, not data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_period_gaps(
    series: DataFrame,
    period_col: str,
    per: Sequence[str] = (),
    through: int | None = None,
) -> DataFrame:
    """Fill the years, months or days missing after a series' first period, setting all measures to 0. The series
    ends at its last period, or at ``through`` if that is later.

    Each row is exploded into the periods up to the next row, so the input is read once and no bounds are joined in.
    """
    current_period = F.col(period_col)
    next_period = F.lead(current_period).over(
        Window.partitionBy(*per).orderBy(period_col)
    )
    fill_end = F.coalesce(
        next_period - 1,
        (
            current_period
            if through is None
            else F.greatest(current_period, F.lit(through))
        ),
    )
    exploded = series.withColumn("_until", fill_end).withColumn(
        "_period", F.explode(F.sequence(period_col, "_until"))
    )
    measures = [
        F.when(F.col("_period") == current_period, F.col(name)).otherwise(0).alias(name)
        for name in series.columns
        if name not in (period_col, *per)
    ]
    return exploded.select(*per, F.col("_period").alias(period_col), *measures)


def trailing_sums(
    daily: DataFrame,
    date_col: str,
    measures: Sequence[str],
    days: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each measure's daily value and rolling sum for every day whose window contains an input row.
    ``trailing_<measure>`` sums that day and the preceding ``days`` days. Rows with a null date are excluded.

    Each row is exploded into the ``days + 1`` windows it falls in. Unlike a window frame, this needs no sort and
    no single task holds a whole series.
    """
    exploded = daily.filter(F.col(date_col).isNotNull()).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    return exploded.groupBy(
        *per, F.date_add(date_col, F.col("_offset")).alias(date_col)
    ).agg(
        *(
            F.sum(F.when(F.col("_offset") == 0, F.col(name))).alias(name)
            for name in measures
        ),
        *(F.sum(name).alias(f"trailing_{name}") for name in measures),
    )
