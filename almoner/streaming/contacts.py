"""Streaming jobs that track contact sessions and unsubscribes from email events."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.joins import lookup_join
from almoner.plans.campaigns.events import (
    CLICKED,
    OPENED,
    SENT,
    UNSUBSCRIBED,
    has_activity,
)
from almoner.sources.locations import Location
from almoner.sources.scratch import materialize
from almoner.streaming.job import StreamJob
from almoner.streaming.log import DatePartitionedLog

_SENDS_SCHEMA = "contact_id string, campaign_id string, sent_at timestamp_ntz"


class ContactSessions(StreamJob):
    """Sessionizes each contact's opens and clicks, starting a new session after more than ``gap`` of inactivity.

    Events in the same tumbling window of length ``gap`` always share a session, so they are pre-aggregated into
    one interval before the shuffle. This bounds the intervals per day, even for an email scanner. The intervals
    are then merged with the contact's stored sessions, so a late event can bridge two sessions.
    """

    key = ("contact_id",)

    def __init__(self, location: Location, gap: timedelta = timedelta(minutes=30)):
        super().__init__(location)
        self._gap = gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        engagement_events = stream.filter(has_activity(OPENED, CLICKED)).select(
            "contact_id", "activity", "activity_at"
        )
        return engagement_events.filter(
            "contact_id IS NOT NULL AND activity_at IS NOT NULL"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tumbling_window = F.window(
            "activity_at", f"{self._gap // timedelta(seconds=1)} seconds"
        )
        intervals = batch.groupBy("contact_id", tumbling_window).agg(
            F.min("activity_at").alias("started_at"),
            F.max("activity_at").alias("ended_at"),
            F.count_if(has_activity(OPENED)).alias("opens"),
            F.count_if(has_activity(CLICKED)).alias("clicks"),
        )
        self.table.merge(batch_id, intervals.drop("window"), self._unite)

    def _unite(self, intervals: DataFrame) -> DataFrame:
        contact_window = Window.partitionBy("contact_id").orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            contact_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = F.when(
            prev_max_end.isNull() | (F.col("started_at") > prev_max_end + self._gap),
            F.col("started_at"),
        )
        return (
            intervals.withColumn("begins", session_start)
            .withColumn("started_at", F.max("begins").over(contact_window))
            .groupBy("contact_id", "started_at")
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("opens").alias("opens"),
                F.sum("clicks").alias("clicks"),
            )
        )


class SuppressionList(StreamJob):
    """Tracks each unsubscribed contact's first unsubscribe time and the number of campaigns sent to them since.

    New sends are checked against the list. An unsubscribe event may arrive after the sends that followed it, so
    sends are also logged, and new unsubscribes are checked against log partitions from the unsubscribe month onward.
    """

    key = ("contact_id",)

    def __init__(self, location: Location):
        super().__init__(location)
        self._sends = DatePartitionedLog(
            location / "sends", _SENDS_SCHEMA, "sent_at", "month"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(has_activity(SENT, UNSUBSCRIBED)).filter(
            "contact_id IS NOT NULL"
        )
        return events.select("contact_id", "campaign_id", "activity", "activity_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sends = batch.filter(has_activity(SENT)).selectExpr(
            "contact_id", "campaign_id", "activity_at AS sent_at"
        )
        self._sends.append(sends)

        unsubscribes = batch.filter(has_activity(UNSUBSCRIBED))
        first_unsubscribes = materialize(
            unsubscribes.groupBy("contact_id").agg(
                F.min("activity_at").alias("unsubscribed_at")
            )
        )
        start_date = first_unsubscribes.agg(
            F.to_date(F.min("unsubscribed_at"))
        ).first()[0]
        entries = [
            first_unsubscribes.withColumn(
                "mailed_after", F.array().cast("array<string>")
            ),
            _campaigns_sent_after_unsubscribe(
                self._sends.periods_between(start_date), first_unsubscribes
            ),
        ]
        if self.table.batch_ids:
            entries.append(
                _campaigns_sent_after_unsubscribe(sends, self.table.read_around(sends))
            )
        self.table.merge(
            batch_id, reduce(DataFrame.union, entries), _merge_suppression_entries
        )

    def result(self) -> DataFrame:
        sends_after = F.size("mailed_after").cast("bigint").alias("sends_after")
        return self.table.read().select("contact_id", "unsubscribed_at", sends_after)


def _campaigns_sent_after_unsubscribe(
    sends: DataFrame, unsubscribes: DataFrame
) -> DataFrame:
    joined_df = lookup_join(
        sends,
        unsubscribes.select("contact_id", "unsubscribed_at"),
        "contact_id",
        "inner",
    )
    sends_after_unsubscribe = joined_df.filter("sent_at > unsubscribed_at").groupBy(
        "contact_id", "unsubscribed_at"
    )
    return sends_after_unsubscribe.agg(
        F.collect_set("campaign_id").alias("mailed_after")
    )


def _merge_suppression_entries(entries: DataFrame) -> DataFrame:
    """Keep each contact's earliest unsubscribe time and union their campaign sets.

    A send after any unsubscribe is also after the first, so the sets (at most four per contact) only grow.
    """
    return entries.groupBy("contact_id").agg(
        F.min("unsubscribed_at").alias("unsubscribed_at"),
        F.array_distinct(F.flatten(F.collect_list("mailed_after"))).alias(
            "mailed_after"
        ),
    )
