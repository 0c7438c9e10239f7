"""Streaming jobs that compute campaign metrics from email events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import safe_divide
from almoner.operators.copies import drop_stream_duplicates
from almoner.operators.periods import trailing_sums
from almoner.plans.campaigns.events import (
    CLICKED,
    OPENED,
    UNSUBSCRIBED,
    enrich_events,
    has_activity,
    with_contacts,
)
from almoner.sources.locations import Location
from almoner.streaming.job import RunningTotals, StreamJob

_HAS_CAMPAIGN_AND_TIMESTAMP = "campaign_id IS NOT NULL AND activity_at IS NOT NULL"


class EnrichedEvents(StreamJob):
    """Enriches each event with campaign metrics and contact giving data, and appends it to the table."""

    def __init__(self, location: Location, campaigns: DataFrame, contacts: DataFrame):
        super().__init__(location)
        self._campaigns = campaigns
        self._contacts = contacts

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_id, enrich_events(batch, self._campaigns, self._contacts)
        )


class CampaignDailyActivity(RunningTotals):
    """Counts events, opens, clicks and unsubscribes per campaign and day, deduplicating re-synced events."""

    key = ("campaign_id", "day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(_HAS_CAMPAIGN_AND_TIMESTAMP).select(
            "campaign_id", "contact_id", "activity", "activity_at"
        )
        return drop_stream_duplicates(events)

    def totals(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("campaign_id", F.to_date("activity_at").alias("day")).agg(
            F.count("*").alias("n_events"),
            F.count_if(has_activity(OPENED)).alias("opens"),
            F.count_if(has_activity(CLICKED)).alias("clicks"),
            F.count_if(has_activity(UNSUBSCRIBED)).alias("unsubscribes"),
        )


class TrailingOpens(RunningTotals):
    """Computes each campaign's opens and its openers' mean lifetime giving over a sliding window (a week by default).

    The table stores daily aggregates, so a late open updates one row instead of all eight windows that contain it.
    """

    key = ("campaign_id", "day")

    def __init__(self, location: Location, contacts: DataFrame, days: int = 7):
        super().__init__(location)
        self._contacts = contacts
        self._days = days

    def prepare(self, stream: DataFrame) -> DataFrame:
        opens = stream.filter(has_activity(OPENED)).filter(_HAS_CAMPAIGN_AND_TIMESTAMP)
        return opens.select(
            "campaign_id", "contact_id", F.to_date("activity_at").alias("day")
        )

    def totals(self, batch: DataFrame) -> DataFrame:
        return (
            with_contacts(batch, self._contacts)
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("opens"),
                F.sum("total_gifts").alias("gifts"),
                F.count("total_gifts").alias("givers"),
            )
        )

    def result(self) -> DataFrame:
        window_totals = trailing_sums(
            self.table.read(),
            "day",
            ["opens", "gifts", "givers"],
            self._days,
            ["campaign_id"],
        )
        return window_totals.select(
            *self.key,
            F.col("trailing_opens").alias(f"opens_{self._days}d"),
            safe_divide("trailing_gifts", "trailing_givers").alias(
                f"avg_gifts_{self._days}d"
            ),
        )
