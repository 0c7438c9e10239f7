"""Lift in the donation rate of campaign openers over comparable non-openers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import safe_divide, sum_or_zero
from almoner.plans.campaigns.events import OPENED, SENT, has_activity


def giving_lift(
    events: DataFrame,
    gifts: DataFrame,
    accounts: DataFrame,
    days: int = 7,
    lookback_days: int = 365,
) -> DataFrame:
    """Compute ``lift`` per campaign: openers who donated, divided by the number expected at the non-opener rate.

    A recipient is an account that was sent the campaign. Its opens and gifts count from the first send date through
    ``days`` days later. Recent donors have higher baseline open and donation rates, so recipients are stratified by
    whether they donated in the preceding ``lookback_days``. Openers in a stratum with no non-openers are excluded.

    Before the join, events are aggregated to one row per account and campaign, and gifts to a set of dates per account.
    """
    activity_date = F.to_date("activity_at")
    recipients = (
        events.filter(has_activity(SENT, OPENED))
        .dropna(subset=["campaign_id", "contact_id", "activity_at"])
        .groupBy(F.col("contact_id").alias("account_id"), "campaign_id")
        .agg(
            F.min(F.when(has_activity(SENT), activity_date)).alias("sent_on"),
            F.collect_set(F.when(has_activity(OPENED), activity_date)).alias(
                "open_days"
            ),
        )
        .filter("sent_on IS NOT NULL")
        .join(accounts, "account_id", "semi")
        .join(
            gifts.groupBy("account_id").agg(
                F.collect_set("close_date").alias("gift_days")
            ),
            "account_id",
            "left",
        )
    )

    def has_date_in_window(column: str, start_offset: int, end_offset: int) -> Column:
        return F.exists(
            column,
            lambda date: F.datediff(date, "sent_on").between(start_offset, end_offset),
        ).eqNullSafe(True)

    outcomes = recipients.select(
        "campaign_id",
        has_date_in_window("gift_days", -lookback_days, -1).alias("is_recent_donor"),
        has_date_in_window("open_days", 0, days).alias("opened"),
        has_date_in_window("gift_days", 0, days).alias("gave"),
    )
    strata = outcomes.groupBy("campaign_id", "is_recent_donor").agg(
        F.count("*").alias("recipients"),
        F.count_if("opened").alias("openers"),
        F.expr("count_if(opened AND gave) AS givers"),
        F.expr("avg(int(gave)) FILTER (WHERE NOT opened) AS base_rate"),
    )
    has_baseline = F.col("base_rate").isNotNull()
    campaign_totals = strata.groupBy("campaign_id").agg(
        F.sum("recipients").alias("n_recipients"),
        sum_or_zero(F.when(has_baseline, F.col("openers"))).alias("n_openers"),
        sum_or_zero(F.when(has_baseline, F.col("givers"))).alias("n_gave"),
        sum_or_zero(F.col("openers") * F.col("base_rate")).alias("expected"),
    )
    return campaign_totals.withColumn("lift", safe_divide("n_gave", "expected"))
