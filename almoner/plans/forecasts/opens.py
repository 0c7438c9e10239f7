"""Predict which recipients will open a mailing."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.joins import lookup_join
from almoner.operators.layout import repartition_by_row_count
from almoner.operators.regression import fit_logistic_regression
from almoner.plans.campaigns.events import OPENED, SENT, has_activity
from almoner.sources.scratch import materialize

# Smoothing pseudo-counts, in mailings, that shrink each open rate toward the rate of its parent group.
_TOPIC_PRIOR = 200
_CONTACT_PRIOR = 3

_FEATURES = (
    "ln(contact_rate / (1 - contact_rate))",
    "contact_topic_rate - contact_rate",
    "ln(topic_rate / (1 - topic_rate))",
)


def build_mailings(events: DataFrame, campaigns: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per campaign and recipient, with the campaign's first tag as its topic.

    ``is_past`` marks mailings first sent before the cutoff, and ``past_open`` those also opened before it.
    ``opened`` is the final outcome, regardless of the cutoff.
    """
    topics = campaigns.groupBy("campaign_id").agg(
        F.min(F.substring_index("tags", ";", 1)).alias("topic")
    )
    valid_events = events.filter(has_activity(SENT, OPENED)).filter(
        "campaign_id IS NOT NULL AND contact_id IS NOT NULL"
    )

    def event_date(activity: str) -> Column:
        return F.when(has_activity(activity), F.to_date("activity_at"))

    dated_events = lookup_join(valid_events, topics, "campaign_id").select(
        "campaign_id",
        "contact_id",
        "topic",
        event_date(SENT).alias("sent_on"),
        event_date(OPENED).alias("opened_on"),
    )
    # Most mailings have one or two events, so map-side aggregation would hold nearly a whole input split in memory.
    mailings = (
        repartition_by_row_count(
            dated_events, events.count(), "campaign_id", "contact_id"
        )
        .groupBy(
            "campaign_id", "contact_id", F.coalesce("topic", F.lit("")).alias("topic")
        )
        .agg(F.min("sent_on").alias("sent_on"), F.min("opened_on").alias("opened_on"))
        .filter("sent_on IS NOT NULL")
    )
    is_past = F.col("sent_on") < cutoff
    opened = F.col("opened_on").isNotNull()
    flags = {
        "is_past": is_past,
        "opened": opened,
        "past_open": is_past & opened & (F.col("opened_on") < cutoff),
    }
    return mailings.withColumns(flags).drop("sent_on", "opened_on")


def open_probabilities(
    events: DataFrame, campaigns: DataFrame, cutoff: date
) -> DataFrame:
    """Return the open probability and actual outcome for each mailing sent on or after the cutoff.

    Fits a logistic regression on past mailings, using pre-cutoff open rates by contact, by contact and topic,
    and by topic. The contact-level rates are leave-one-out, so they exclude the row's own label.
    Events are first aggregated to one row per contact and campaign, which bounds the window size.
    """
    mailings = materialize(build_mailings(events, campaigns, cutoff))
    n_sent, base_rate = mailings.selectExpr(
        "count(*)", "(count_if(past_open) + 1) / (count_if(is_past) + 2)"
    ).first()
    topic_rate = (F.count_if("past_open") + _TOPIC_PRIOR * base_rate) / (
        F.count_if("is_past") + _TOPIC_PRIOR
    )
    topic_rates = materialize(
        mailings.groupBy("topic").agg(topic_rate.alias("topic_rate"))
    )

    def leave_one_out_rate(partition_cols: list[str], prior: Column) -> Column:
        n_opens, n_mailings = (
            F.count_if(flag).over(Window.partitionBy(*partition_cols))
            - F.col(flag).cast("int")
            for flag in ("past_open", "is_past")
        )
        return (n_opens + _CONTACT_PRIOR * prior) / (n_mailings + _CONTACT_PRIOR)

    features = materialize(
        repartition_by_row_count(
            lookup_join(mailings, topic_rates, "topic"), n_sent, "contact_id"
        )
        .withColumn(
            "contact_rate", leave_one_out_rate(["contact_id"], F.lit(base_rate))
        )
        .withColumn(
            "contact_topic_rate",
            leave_one_out_rate(["contact_id", "topic"], F.col("contact_rate")),
        )
    )
    probability = fit_logistic_regression(
        features.filter("is_past"), _FEATURES, "past_open"
    ).alias("open_probability")
    return features.filter("NOT is_past").select(
        "campaign_id", "contact_id", "opened", probability
    )
