"""Trailing-window event metrics based on each contact's last gift date.

An event's window runs from ``days`` days before its contact's ``last_gift_date`` through that date; the event
timestamp is not used. A self-join of events would be quadratic, so events are aggregated per day, windows
are computed over the daily totals, and the result is joined back or weighted by each day's event count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from almoner.functions.arithmetic import safe_divide, sum_or_zero
from almoner.operators.joins import lookup_join
from almoner.operators.layout import coalesce_if_small
from almoner.operators.periods import trailing_sums
from almoner.plans.campaigns.events import OPENED, has_activity, filter_by_campaigns
from almoner.sources.scratch import materialize

DATE_COLUMN = "last_gift_date"


def with_window_open_count(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Return each open with the count of opens in its window across all campaigns, or 0 if its date is null."""
    opens = materialize(
        enriched.filter(has_activity(OPENED)).select(
            "campaign_id", "contact_id", DATE_COLUMN, "total_gifts"
        )
    )
    daily_counts = coalesce_if_small(opens).groupBy(DATE_COLUMN).count()
    trailing_counts = trailing_sums(daily_counts, DATE_COLUMN, ["count"], days).filter(
        "count IS NOT NULL"
    )
    return lookup_join(
        opens,
        materialize(trailing_counts.select(DATE_COLUMN, "trailing_count")),
        DATE_COLUMN,
    ).selectExpr(
        "campaign_id",
        "contact_id",
        DATE_COLUMN,
        "total_gifts",
        f"coalesce(trailing_count, 0) AS opened_count_{days}d",
    )


def mask_non_open_giving(events: DataFrame) -> DataFrame:
    """Set ``total_gifts`` to null on non-open events, so that later aggregations need not group by activity."""
    return events.withColumn(
        "total_gifts", F.when(has_activity(OPENED), F.col("total_gifts"))
    )


def opener_giving_by_day(event_totals: DataFrame, days: int = 7) -> DataFrame:
    """Return ``n_events`` and ``window_mean`` per campaign and day, given daily totals of ``mask_non_open_giving``
    output. ``window_mean`` is the mean lifetime giving over the campaign's opens in that day's window.

    A campaign has at most one row per day, so its window partition stays small.
    """
    trailing_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date(DATE_COLUMN))
        .rangeBetween(-days, 0)
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_events", "total_gifts", "total_gifts_count")
    )
    daily_totals = (
        event_totals.filter(F.isnotnull(DATE_COLUMN))
        .groupBy("campaign_id", DATE_COLUMN)
        .agg(*sum_exprs)
    )
    mean = safe_divide(
        F.sum("total_gifts").over(trailing_window),
        F.sum("total_gifts_count").over(trailing_window),
    )
    return daily_totals.select(
        "campaign_id", DATE_COLUMN, "n_events", mean.alias("window_mean")
    )


def event_opener_giving(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Return each event, regardless of activity, with the trailing mean of opener giving for its campaign and day."""
    events = materialize(
        enriched.select(
            "campaign_id", "contact_id", "activity", DATE_COLUMN, "total_gifts"
        )
    )
    event_totals = (
        mask_non_open_giving(events)
        .groupBy("campaign_id", DATE_COLUMN)
        .agg(
            *map(
                F.expr,
                (
                    "count(*) n_events",
                    "sum(total_gifts) total_gifts",
                    "count(total_gifts) total_gifts_count",
                ),
            )
        )
    )
    trailing_means = materialize(
        opener_giving_by_day(event_totals, days).drop("n_events")
    )
    return lookup_join(events, trailing_means, ["campaign_id", DATE_COLUMN]).selectExpr(
        "campaign_id",
        "contact_id",
        "activity",
        DATE_COLUMN,
        f"window_mean AS avg_gifts_{days}d",
    )


def campaign_opener_giving(
    event_totals: DataFrame, campaign_ids: Sequence[str], days: int = 7
) -> DataFrame:
    """Average the events' window means for each selected campaign. The result is null if no event has one."""
    trailing_means = opener_giving_by_day(
        filter_by_campaigns(event_totals, campaign_ids), days
    ).filter("window_mean IS NOT NULL")
    weighted_mean = safe_divide(
        F.sum(F.col("n_events") * F.col("window_mean")), F.sum("n_events")
    )
    return _group_by_selected_campaign(trailing_means, campaign_ids).agg(
        weighted_mean.alias(f"avg_gifts_{days}d")
    )


def campaign_window_giving(
    event_totals: DataFrame, campaign_ids: Sequence[str], days: int = 7
) -> DataFrame:
    """Sum giving over every event's window for each selected campaign. Overlaps are counted once per window."""
    trailing_totals = trailing_sums(
        filter_by_campaigns(event_totals, campaign_ids),
        DATE_COLUMN,
        ["n_events", "total_gifts"],
        days,
        per=["campaign_id"],
    )
    weighted_total = sum_or_zero(
        F.col("n_events") * F.col("trailing_total_gifts")
    ).cast("decimal(38,2)")
    return _group_by_selected_campaign(trailing_totals, campaign_ids).agg(
        weighted_total.alias(f"total_gifts_{days}d")
    )


def _group_by_selected_campaign(
    daily_metrics: DataFrame, campaign_ids: Sequence[str]
) -> GroupedData:
    """Group by campaign, adding a placeholder row per ID so that campaigns without dated events are retained."""
    campaign_id_col = F.explode(F.lit(list(campaign_ids)).cast("array<string>")).alias(
        "campaign_id"
    )
    placeholder_rows = daily_metrics.sparkSession.range(1, numPartitions=1).select(
        campaign_id_col
    )
    return daily_metrics.unionByName(
        placeholder_rows, allowMissingColumns=True
    ).groupBy("campaign_id")
