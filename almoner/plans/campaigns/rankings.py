"""Campaign totals and rankings. Unless noted, the input is the output of ``aggregate_events``."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from almoner.functions.arithmetic import money_sum, rounded_mean
from almoner.functions.labels import with_thousands
from almoner.operators.ranking import top_k
from almoner.plans.campaigns.events import OPENED, activity_category, has_activity
from almoner.plans.donors.personas import PERSONAS

COMPARED_GENDERS = ("Female", "Male")


def top_by_gifts(event_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` campaigns by event-weighted lifetime giving."""
    return top_k(
        _group_by_campaign(event_totals).agg(_sum_total_gifts()),
        k,
        _order_by_measure_desc("total_gifts"),
    )


def gifts_by_activity(event_totals: DataFrame) -> DataFrame:
    """Sum giving per campaign, separately by activity and by activity category. Null keys are kept."""
    unpivoted = event_totals.select("*", activity_category()).unpivot(
        ["campaign_id", "total_gifts"],
        ["activity", "activity_cat"],
        "breakdown",
        "label",
    )
    return unpivoted.groupBy("breakdown", "label", "campaign_id").agg(
        _sum_total_gifts()
    )


def top_per_activity(event_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` campaigns by giving for each activity. Null campaign IDs are ranked as one group."""
    totals = (
        event_totals.filter("activity IS NOT NULL")
        .groupBy("activity", "campaign_id")
        .agg(_sum_total_gifts())
    )
    return top_k(totals, k, _order_by_measure_desc("total_gifts"), per=["activity"])


def top_per_category(event_totals: DataFrame, k: int = 5) -> DataFrame:
    """Rank campaigns as in ``top_per_activity``, but per activity category (unsubscribes and others)."""
    totals = event_totals.groupBy(activity_category(), "campaign_id").agg(
        _sum_total_gifts()
    )
    return top_k(totals, k, _order_by_measure_desc("total_gifts"), per=["activity_cat"])


def top_by_count(event_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` campaigns by event count per activity category (unsubscribes and others)."""
    counts = _group_by_campaign(event_totals, activity_category()).agg(
        F.sum("n_events").alias("n")
    )
    return top_k(counts, k, _order_by_measure_desc("n"), per=["activity_cat"])


def top_opened(event_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` campaigns by tracked opens, ignoring the email provider's ``num_opens`` counter."""
    opens = _group_by_campaign(event_totals.filter(has_activity(OPENED))).agg(
        F.sum("n_events").alias("opens")
    )
    return top_k(opens, k, _order_by_measure_desc("opens"))


def summarize_performance(event_totals: DataFrame) -> DataFrame:
    """Sum each campaign's counters over its events, with a name and recipient count from its matching rows."""
    return _group_by_campaign(event_totals).agg(
        F.max("campaign_name").alias("campaign_name"),
        *(
            F.sum(name).cast("bigint").alias(name)
            for name in ("num_opens", "num_clicks", "num_unsubscribed")
        ),
        F.max("num_recipients").alias("num_recipients"),
    )


def top_unsubscribed(event_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` campaigns by event-weighted unsubscribe counter."""
    engagement = summarize_performance(event_totals).select(
        "campaign_id", "num_opens", "num_unsubscribed"
    )
    return top_k(engagement, k, _order_by_measure_desc("num_unsubscribed"))


def gender_engagement(event_totals: DataFrame) -> DataFrame:
    """Compute event-weighted counts and rounded means of opens, giving and clicks for female and male contacts."""
    agg_exprs = []
    for name in ("num_opens", "total_gifts", "num_clicks"):
        count = F.sum(f"{name}_count")
        mean = rounded_mean(F.sum(name), count).cast("bigint")
        agg_exprs += [count.alias(f"{name}_count"), mean.alias(f"{name}_mean")]
    return (
        event_totals.filter(F.col("gender").isin(*COMPARED_GENDERS))
        .groupBy("gender")
        .agg(*agg_exprs)
    )


def opens_by_persona(persona_counts: DataFrame) -> DataFrame:
    """Rank ``count_events_per_persona`` output by opens, descending. Opens by non-donors are excluded."""
    opens = persona_counts.filter("persona IS NOT NULL AND opens > 0").select(
        "persona", "opens"
    )
    return top_k(opens, len(PERSONAS), [F.desc("opens"), "persona"])


def highest_campaigns(campaigns: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of the campaigns table by opens, then clicks, with their rank as ``position``."""
    campaign_metrics = campaigns.select(
        "campaign_id", "campaign_name", "num_opens", "num_clicks", "num_recipients"
    )
    return top_k(
        campaign_metrics, k, _order_by_counters(F.desc_nulls_last)
    ).withColumnRenamed("rank", "position")


def lowest_campaigns(campaigns: DataFrame, k: int = 5) -> DataFrame:
    """Return the bottom ``k`` rows of the campaigns table, ranked from highest to lowest."""
    return highest_campaigns(
        campaigns.orderBy(*_order_by_counters(F.asc_nulls_last)).limit(k), k
    )


def campaign_summary(campaigns: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` campaigns with display labels. In a small table a row can appear in both."""
    highest = highest_campaigns(campaigns, k).selectExpr("'highest' AS side", "*")
    lowest = lowest_campaigns(campaigns, k).selectExpr("'lowest' AS side", "*")
    labels = {
        f"{name}_label": with_thousands(f"num_{name}")
        for name in ("opens", "clicks", "recipients")
    }
    return highest.union(lowest).withColumns(labels)


def _order_by_counters(direction) -> list[Column]:
    tie_breakers = map(
        F.asc_nulls_last, ("campaign_id", "campaign_name", "num_recipients")
    )
    return [direction("num_opens"), direction("num_clicks"), *tie_breakers]


def _group_by_campaign(event_totals: DataFrame, *keys: Column) -> GroupedData:
    return event_totals.filter("campaign_id IS NOT NULL").groupBy(*keys, "campaign_id")


def _order_by_measure_desc(measure: str) -> list[Column]:
    return [F.desc(measure), F.asc_nulls_last("campaign_id")]


def _sum_total_gifts() -> Column:
    return money_sum("total_gifts").alias("total_gifts")
