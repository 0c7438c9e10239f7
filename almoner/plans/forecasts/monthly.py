"""Twelve-month giving forecast for churches and other donors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.arithmetic import money_sum
from almoner.plans.churches.accounts import SEGMENTS, segment

# Clamp growth so that an incomplete first or last year is not mistaken for a steep trend.
_SLOWEST_GROWTH, _FASTEST_GROWTH = 0.75, 1.25
_LATEST_YEAR_WEIGHT = 1_000_000


def monthly_forecast(
    closed_gifts: DataFrame, predicted_year: int, decay: float = 0.7
) -> DataFrame:
    """Return the ``actual`` closed amount per segment and month, with a ``forecast`` based on all prior years.

    Annual growth is fitted to each segment's yearly totals. Historical monthly amounts are projected at that
    rate, and the forecast is their weighted median, which is robust to a single outlier gift. Both steps give
    each year ``decay`` times the weight of the following year.
    """
    is_history = F.col("year") < predicted_year
    by_month = F.array(
        *(
            money_sum(F.expr(f"if(month = {month}, amount, NULL)"))
            for month in range(1, 13)
        )
    )
    yearly = (
        closed_gifts.filter(F.col("year") <= predicted_year)
        .groupBy(segment(), "year")
        .agg(by_month.alias("amounts"), F.sum("amount").alias("total"))
    )
    latest_year = F.max(F.when(is_history, F.col("year"))).over(
        Window.partitionBy("segment")
    )
    yearly = yearly.withColumn("age", F.when(is_history, latest_year - F.col("year")))
    yearly = yearly.withColumn("weight", F.pow(F.lit(decay), "age"))
    slope = -_weighted_slope(F.log("total"), F.col("age"), F.col("weight"))
    growth = F.least(
        F.greatest(F.exp(F.coalesce(slope, F.lit(0.0))), F.lit(_SLOWEST_GROWTH)),
        F.lit(_FASTEST_GROWTH),
    )
    monthly = yearly.withColumn("growth", growth).select(
        "*", F.posexplode("amounts").alias("position", "amount")
    )

    month_spine = closed_gifts.sparkSession.range(12, numPartitions=1).select(
        F.col("id").cast("int").alias("position"),
        F.explode(F.lit(list(SEGMENTS))).alias("segment"),
    )
    projected_amount = F.when(
        is_history, F.col("amount") * F.pow("growth", predicted_year - F.col("year"))
    )
    frequency = F.coalesce(F.ceil(_LATEST_YEAR_WEIGHT * F.col("weight")), F.lit(0))
    return (
        monthly.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("segment", (F.col("position") + 1).alias("month"))
        .agg(
            money_sum(F.when(~is_history, F.col("amount"))).alias("actual"),
            F.greatest(
                F.percentile(projected_amount, 0.5, frequency), F.lit(0.0)
            ).alias("forecast"),
        )
    )


def _weighted_slope(y: Column, x: Column, weight: Column) -> Column:
    """Return the weighted least-squares slope per segment, skipping rows with nulls; null if fewer than two remain."""
    segment_window, weight = Window.partitionBy("segment"), F.when(
        y.isNotNull(), weight
    )

    def mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(segment_window),
            F.sum(weight).over(segment_window),
        )

    slope = F.try_divide(
        mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) * mean(x)
    )
    return F.when(F.count(weight).over(segment_window) > 1, slope)
