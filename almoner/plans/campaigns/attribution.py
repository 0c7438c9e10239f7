"""Attribute gifts to the campaigns that donors opened beforehand. A contact maps to the account with the same ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.arithmetic import money_sum
from almoner.operators.markov import removal_effects
from almoner.plans.campaigns.events import filter_valid_opens


def last_open_attribution(
    gifts: DataFrame, events: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Return gift count, donor count and amount per campaign. Each gift is attributed to the last campaign its donor
    opened on that day or in the preceding ``lookback_days``. Gifts without such an open get a null campaign.

    This as-of join is one pass over a combined timeline. Both sides are aggregated to one row per account and day
    before the union, which limits skew from catch-all accounts and email scanners.
    """
    recency_key = F.struct(
        F.col("day").cast("timestamp_ntz") - F.col("activity_at"), "campaign_id"
    )
    daily_opens = (
        filter_valid_opens(events)
        .withColumn("day", F.to_date("activity_at"))
        .groupBy(F.col("contact_id").alias("account_id"), "day")
        .agg(
            F.struct(
                "day", F.min(recency_key)["campaign_id"].alias("campaign_id")
            ).alias("open")
        )
    )
    daily_gifts = gifts.groupBy("account_id", F.col("close_date").alias("day")).agg(
        F.count("*").alias("n_gifts"), F.sum("amount").alias("amount")
    )

    # Opens sort before gifts on the same day.
    account_window = Window.partitionBy("account_id").orderBy(
        "day", F.col("n_gifts").isNotNull()
    )
    timeline = daily_opens.unionByName(
        daily_gifts, allowMissingColumns=True
    ).withColumn(
        "open",
        F.last("open", ignorenulls=True).over(
            account_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    attributed_campaign = F.when(
        F.datediff("day", "open.day") <= lookback_days, F.col("open.campaign_id")
    ).alias("campaign_id")
    return (
        timeline.filter("n_gifts IS NOT NULL")
        .groupBy("account_id", attributed_campaign)
        .agg(F.sum("n_gifts").alias("n_gifts"), F.sum("amount").alias("amount"))
        .groupBy("campaign_id")
        .agg(
            F.sum("n_gifts").alias("n_gifts"),
            F.count("*").alias("n_donors"),
            money_sum("amount").alias("amount"),
        )
    )


def count_path_transitions(gifts: DataFrame, events: DataFrame) -> DataFrame:
    """Count campaign-to-campaign transitions along contacts' paths, in the schema ``removal_effects`` expects.

    A path lists the campaigns a contact opened, ordered by first open, up to their first gift on or after the day
    of their earliest open. The path converts if there is such a gift. A contact's timeline has at most one row per
    campaign and one per day.
    """
    first_opens = (
        filter_valid_opens(events)
        .groupBy(F.col("contact_id").alias("account_id"), "campaign_id")
        .agg(F.min("activity_at").alias("opened_at"))
    )
    gift_dates = (
        gifts.filter("amount > 0").select("account_id", "close_date").distinct()
    )

    account_window = Window.partitionBy("account_id")
    touchpoints = (
        first_opens.unionByName(gift_dates, allowMissingColumns=True)
        .withColumn("began_on", F.to_date(F.min("opened_at").over(account_window)))
        .withColumn(
            "gave_on",
            F.min(F.expr("if(close_date >= began_on, close_date, NULL)")).over(
                account_window
            ),
        )
        .filter(
            "campaign_id IS NOT NULL AND (gave_on IS NULL OR to_date(opened_at) <= gave_on)"
        )
    )
    transitions = touchpoints.withColumn(
        "target",
        F.lead("campaign_id").over(account_window.orderBy("opened_at", "campaign_id")),
    )
    return transitions.groupBy(F.col("campaign_id").alias("source"), "target").agg(
        F.count("*").alias("n"),
        F.expr("count_if(target IS NULL AND gave_on IS NOT NULL) AS successes"),
    )


def multi_touch_attribution(gifts: DataFrame, events: DataFrame) -> DataFrame:
    """Return each campaign's path count and removal effect: the share of conversions that would be lost without it."""
    return removal_effects(count_path_transitions(gifts, events)).toDF(
        "campaign_id", "n_paths", "removal_effect"
    )
