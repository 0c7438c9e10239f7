"""Campaign audience metrics: reach, persona funnels, mailing fatigue and audience overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.arithmetic import safe_divide
from almoner.operators.overlap import count_shared_members
from almoner.operators.sharing import add_pushdown_barrier
from almoner.plans.campaigns.events import (
    CLICKED,
    OPENED,
    SENT,
    UNSUBSCRIBED,
    has_activity,
    filter_valid_opens,
)
from almoner.plans.donors.personas import NO_PERSONA

_FUNNEL_STEPS = {
    "sent": SENT,
    "opened": OPENED,
    "clicked": CLICKED,
    "unsubscribed": UNSUBSCRIBED,
}


def estimate_reach(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count opens and estimate distinct openers per campaign and month. A null key marks a subtotal.

    HyperLogLog sketches (about 1% error at 14 bits) are built once from the events and merged for the subtotals.
    """
    month = F.trunc(F.to_date("activity_at"), "month").alias("month")
    # Hash the IDs first because the sketch ignores empty strings.
    opener_sketch = F.hll_sketch_agg(F.xxhash64("contact_id"), sketch_bits)
    monthly_sketches = (
        filter_valid_opens(events)
        .groupBy("campaign_id", month)
        .agg(F.count("*").alias("n"), opener_sketch.alias("openers"))
    )
    return monthly_sketches.cube("campaign_id", "month").agg(
        F.sum("n").alias("opens"),
        F.least(F.hll_sketch_estimate(F.hll_union_agg("openers")), F.sum("n")).alias(
            "reach"
        ),
    )


def persona_funnel(events: DataFrame, personas: DataFrame) -> DataFrame:
    """Count distinct contacts at each funnel step (sent, opened, clicked, unsubscribed) per campaign and
    persona, and compute the open rate among contacts who were sent the campaign.

    Events are pre-aggregated to one row per campaign and contact to limit join skew from any single contact.
    """
    recipients = (
        events.filter("campaign_id IS NOT NULL AND contact_id IS NOT NULL")
        .groupBy("campaign_id", F.col("contact_id").alias("account_id"))
        .agg(
            *(
                F.bool_or(has_activity(activity)).alias(step)
                for step, activity in _FUNNEL_STEPS.items()
            )
        )
    )
    return (
        recipients.join(personas, "account_id", "left")
        .groupBy(
            "campaign_id", F.coalesce("persona", F.lit(NO_PERSONA)).alias("persona")
        )
        .agg(
            *(F.count_if(step).alias(step) for step in _FUNNEL_STEPS),
            safe_divide(
                F.count_if(F.col("sent") & F.col("opened")), F.count_if("sent")
            ).alias("open_rate"),
        )
    )


def mailing_fatigue(events: DataFrame, days: int = 30) -> DataFrame:
    """Compute open and unsubscribe rates by ``recent_mailings``, the number of other campaigns sent to the
    recipient in the preceding ``days`` days. A mailing is one campaign sent to one contact.
    """
    mailings = (
        events.filter(has_activity(SENT, OPENED, UNSUBSCRIBED))
        .filter("campaign_id IS NOT NULL AND contact_id IS NOT NULL")
        .groupBy("contact_id", "campaign_id")
        .agg(
            F.unix_date(
                F.to_date(F.min(F.when(has_activity(SENT), F.col("activity_at"))))
            ).alias("sent_on"),
            F.bool_or(has_activity(OPENED)).alias("opened"),
            F.bool_or(has_activity(UNSUBSCRIBED)).alias("unsubscribed"),
        )
        .filter("sent_on IS NOT NULL")
    )
    lookback_window = (
        Window.partitionBy("contact_id").orderBy("sent_on").rangeBetween(-days, -1)
    )
    return (
        mailings.withColumn("recent_mailings", F.count("*").over(lookback_window))
        .groupBy("recent_mailings")
        .agg(
            F.count("*").alias("n_mailings"),
            F.expr("avg(int(opened)) AS open_rate"),
            F.expr("avg(int(unsubscribed)) AS unsubscribe_rate"),
        )
        .orderBy("recent_mailings")
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Return the shared opener count and Jaccard similarity for each campaign pair with an opener in common."""
    pair_counts = add_pushdown_barrier(
        count_shared_members(
            events.filter(has_activity(OPENED)), "contact_id", "campaign_id"
        )
    )
    audience_sizes = pair_counts.filter("a = b").select("a", "n_shared")
    return (
        pair_counts.filter("a != b")
        .join(audience_sizes.toDF("a", "size_a"), "a")
        .join(audience_sizes.toDF("b", "size_b"), "b")
        .selectExpr(
            "a AS campaign_a",
            "b AS campaign_b",
            "n_shared",
            "n_shared / (size_a + size_b - n_shared) AS overlap",
        )
    )
