"""Exact quantiles and ranks without a global sort.

Spark's ``percentile`` collects every distinct value of a group in one buffer, and ``rank`` over a whole table
runs in one task. This module counts equal values first, which handles any number of ties. The distinct
values are then split into order-preserving buckets; running totals are computed within each bucket in parallel,
and only the few bucket totals are accumulated sequentially. When only quantiles are needed, a histogram identifies
the buckets containing the target positions, and values in other buckets are never shuffled or sorted.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.arithmetic import MONEY_TOTAL_TYPE
from almoner.operators.sharing import add_pushdown_barrier

# Buckets are 0.4% wide on a logarithmic scale, so the whole range of decimal(28,2) has under 31,000 of them.
# A bucket with m distinct cent values sums to over 2.5 m^2 dollars, so m stays below 2e7 even at a quadrillion.
_BUCKET_EXPR = (
    "CAST(signum(value) * floor(256 * log1p(abs(CAST(value AS DOUBLE)))) AS INT)"
)


def value_counts(
    df: DataFrame, measures: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value of each measure per group, as ``metric, value, ties``."""
    return (
        _unpivot_measures(df, measures, per)
        .groupBy(*per, "metric", "value")
        .agg(F.count("*").alias("ties"))
    )


def _unpivot_measures(
    df: DataFrame, measures: Sequence[str], per: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS {MONEY_TOTAL_TYPE})" for name in measures
    )
    return df.selectExpr(
        *per, f"stack({len(measures)}, {stack_args}) AS (metric, value)"
    ).filter("value IS NOT NULL")


def _sum_preceding(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def add_cumulative_totals(
    counts: DataFrame, per: Sequence[str], few_groups: bool = True
) -> DataFrame:
    """Add cumulative and group totals to each ``value, ties`` row.

    Adds ``n_below`` and ``sum_below`` (count and sum of all smaller values in the group) and ``n`` and ``sum_all``
    (the same for the whole group). ``few_groups`` indicates low, fixed cardinality, as with measures, years
    or personas. That bounds the number of bucket totals, which are then broadcast.
    """
    bucketed = add_pushdown_barrier(counts).selectExpr(
        "*", f"{_BUCKET_EXPR} AS bucket", "value * ties AS mass"
    )

    offsets = (
        bucketed.groupBy(*per, "bucket")
        .agg(F.sum("ties").alias("ties"), F.sum("mass").alias("mass"))
        .select(
            *per,
            "bucket",
            _sum_preceding("ties", per, "bucket").alias("n_offset"),
            _sum_preceding("mass", per, "bucket").alias("sum_offset"),
            F.sum("ties").over(Window.partitionBy(*per)).alias("n"),
            F.sum("mass").over(Window.partitionBy(*per)).alias("sum_all"),
        )
    )
    bucket_cols = [*per, "bucket"]
    within_bucket = bucketed.withColumns(
        {
            "n_within": _sum_preceding("ties", bucket_cols, "value"),
            "sum_within": _sum_preceding("mass", bucket_cols, "value"),
        }
    )
    return within_bucket.join(
        F.broadcast(offsets) if few_groups else offsets, bucket_cols
    ).selectExpr(
        *per,
        "value",
        "ties",
        "n_offset + n_within AS n_below",
        "sum_offset + sum_within AS sum_below",
        "n",
        "sum_all",
    )


def cumulative_distribution(
    df: DataFrame,
    measures: Sequence[str],
    per: Sequence[str] = (),
    few_groups: bool = True,
) -> DataFrame:
    """Compute each measure's cumulative distribution: ``value_counts`` followed by ``add_cumulative_totals``."""
    return add_cumulative_totals(
        value_counts(df, measures, per), [*per, "metric"], few_groups
    )


def distribution_near_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    levels: Sequence[Decimal],
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute the distribution only for the buckets containing the given quantile levels.

    Returns ``metric, value, ties, n_below, n`` as in ``cumulative_distribution``. Any ``per`` columns should have
    low, fixed cardinality, which bounds the number of buckets that are broadcast.
    """
    group_cols = [*per, "metric"]
    values = _unpivot_measures(add_pushdown_barrier(df), measures, per).withColumn(
        "bucket", F.expr(_BUCKET_EXPR)
    )
    histogram = (
        values.groupBy(*group_cols, "bucket")
        .count()
        .withColumns(
            {
                "n_offset": _sum_preceding("count", group_cols, "bucket"),
                "n": F.sum("count").over(Window.partitionBy(*group_cols)),
            }
        )
    )
    # A position between two buckets needs both. The margin is wider than any rounding error.
    is_near_quantile = " OR ".join(
        f"{level}D * (n - 1) BETWEEN n_offset - 2 AND n_offset + count + 1"
        for level in levels
    )
    candidates = values.join(
        F.broadcast(histogram.filter(is_near_quantile)), [*group_cols, "bucket"]
    )
    counts = candidates.groupBy(*group_cols, "bucket", "n_offset", "n", "value").agg(
        F.count("*").alias("ties")
    )
    n_below = F.col("n_offset") + _sum_preceding(
        "ties", [*group_cols, "bucket"], "value"
    )
    return counts.select(*group_cols, "value", "ties", n_below.alias("n_below"), "n")


def quantile_contributions(
    distribution: DataFrame, levels: Sequence[Decimal]
) -> DataFrame:
    """Return the one or two rows adjacent to position ``quantile * (n - 1)``, for each level and group.

    Their ``part`` values sum to the linearly interpolated quantile. Positions and values stay decimal,
    so a cut point that should equal a data value does so exactly.
    """
    with_levels = distribution.withColumn("quantile", F.explode(F.lit(list(levels))))
    return with_levels.filter(f"{_rank_distance_sql('quantile')} < 1").withColumn(
        "part", F.expr(_contribution_sql("quantile"))
    )


def quantile(metric: str, level: Decimal) -> Column:
    """Return an aggregate over a distribution that sums one measure's ``quantile_contributions`` at ``level``."""
    return F.expr(
        f"sum(if(metric = '{metric}' AND {_rank_distance_sql(level)} < 1, {_contribution_sql(level)}, NULL))"
    )


def _rank_distance_sql(level: Decimal | str) -> str:
    return f"greatest(n_below - {level} * (n - 1), {level} * (n - 1) - (n_below + ties - 1), 0)"


def _contribution_sql(level: Decimal | str) -> str:
    """Build SQL for a weighted value. The weight is 1 in its rank range and falls linearly to 0 one rank outside it."""
    return f"value * CAST(greatest(1 - {_rank_distance_sql(level)}, 0) AS DECIMAL(7,6))"


def percentile_ranks(distribution: DataFrame) -> DataFrame:
    """Return ``metric, value, percentile``: each value's ascending rank, averaged over ties, divided by ``n``."""
    return distribution.selectExpr(
        "metric", "value", "(n_below + (ties + 1) / 2) / n AS percentile"
    )
