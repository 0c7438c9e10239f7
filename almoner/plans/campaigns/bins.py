"""Giving binned by open count for the top campaigns by giving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import money_sum
from almoner.operators.sharing import add_pushdown_barrier

_MARGIN = 0.001


def gifts_by_opens_bin(
    events: DataFrame, campaigns: DataFrame, k: int = 5, num_bins: int = 10
) -> DataFrame:
    """Sum giving per equal-width ``(lo, hi]`` bin of ``num_opens`` for the top ``k`` campaigns by giving,
    including empty bins. ``events`` must have a ``total_gifts`` column.

    The first edge is lowered by 0.1% of the range to include the minimum. If all counters are equal, the
    range is instead padded by 0.1% of their value on each side.

    Events are aggregated once; the ranking, range and binning all reuse that shuffle.
    """
    join_keys = ["campaign_id", "campaign_name"]
    gift_totals = (
        events.filter("campaign_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.sum("total_gifts").alias("gifts"))
    )
    joined = gift_totals.join(campaigns, join_keys, "left")
    campaign_metrics = add_pushdown_barrier(
        joined.selectExpr(
            "campaign_id", "gifts", "CAST(num_opens AS DECIMAL(19,0)) AS opens"
        )
    )

    # Use integer arithmetic so that rounding errors cannot put a boundary value in the wrong bin.
    bin_sql = f"if(span = 0, {(num_bins + 1) // 2}, greatest(1, ((opens - least) * {num_bins} + span - 1) DIV span))"
    bin_totals = (
        campaign_metrics.join(
            F.broadcast(_top_campaigns_with_counter_range(campaign_metrics, k)),
            "campaign_id",
        )
        .withColumn(
            "bin",
            F.explode(
                F.sequence(F.lit(1), F.when(F.col("span").isNotNull(), num_bins))
            ),
        )
        .groupBy("campaign_id", "bin", "least", "span")
        .agg(
            money_sum(
                F.expr(f"if(opens IS NOT NULL AND bin = {bin_sql}, gifts, NULL)")
            ).alias("total_gifts")
        )
    )

    min_opens = F.col("least").cast("double")
    span = F.col("span").cast("double")
    bin_number = F.col("bin")
    padding = (
        F.when(span > 0, 0.0)
        .when(min_opens == 0, _MARGIN)
        .otherwise(F.abs(min_opens) * _MARGIN)
    )
    start = min_opens - padding
    width = (span + 2 * padding) / num_bins
    lo = F.when(bin_number == 1, start - span * _MARGIN).otherwise(
        start + (bin_number - 1) * width
    )
    return bin_totals.select(
        "campaign_id",
        "bin",
        lo.alias("lo"),
        (start + bin_number * width).alias("hi"),
        "total_gifts",
    )


def _top_campaigns_with_counter_range(campaign_metrics: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` campaigns by giving with their overall minimum (``least``) and range (``span``) of opens."""
    per_campaign = campaign_metrics.groupBy("campaign_id").agg(
        money_sum("gifts").alias("gifts"),
        F.min("opens").alias("least"),
        F.max("opens").alias("most"),
    )
    top_campaigns = per_campaign.orderBy(F.desc("gifts"), "campaign_id").limit(k)
    min_opens_sql = "min(least) OVER ()"
    return top_campaigns.selectExpr(
        "campaign_id",
        f"{min_opens_sql} AS least",
        f"max(most) OVER () - {min_opens_sql} AS span",
    )
