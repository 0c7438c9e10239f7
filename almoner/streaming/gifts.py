"""Streaming jobs that compute donor personas, church giving and campaign attribution from gifts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.jobs.incremental.profiles import ProfileStore
from almoner.operators.joins import lookup_join
from almoner.plans.campaigns.events import filter_valid_opens
from almoner.plans.churches.accounts import clean_accounts, aggregate_closed_gifts
from almoner.plans.churches.series import monthly_giving
from almoner.plans.donors.personas import SEGMENTATION_MEASURES, assign_personas
from almoner.plans.donors.profile import value_donors, with_tenure
from almoner.plans.gifts.ledger import parse_ledger, received_gifts
from almoner.sources.locations import Location
from almoner.sources.scratch import materialize
from almoner.streaming.job import RunningTotals, StreamJob
from almoner.streaming.log import DatePartitionedLog

_GIFTS_SCHEMA = (
    "row_no bigint, account_id string, close_date date, amount decimal(18,2)"
)
_OPENS_SCHEMA = "account_id string, campaign_id string, opened_on date"


class DonorPersonas(StreamJob):
    """Maintains each donor's persona. Every batch of gifts is merged into the stored totals. This shifts the
    segmentation thresholds, so all personas are then recomputed from the updated totals.
    """

    def __init__(self, location: Location, as_of_year: int):
        super().__init__(location)
        self._as_of_year = as_of_year
        self._profiles = ProfileStore(location, as_of_year)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profiles.merge(batch_id, batch_df)
        donors = value_donors(with_tenure(self._profiles.profiles(), self._as_of_year))
        self.table.replace(
            batch_id,
            assign_personas(donors.select("account_id", *SEGMENTATION_MEASURES)),
        )


class ChurchGiving(RunningTotals):
    """Monthly closed-gift totals for churches and other donors. Late-arriving gifts update the month they closed in."""

    key = ("year", "month")

    def __init__(self, location: Location, accounts: DataFrame):
        super().__init__(location)
        self._accounts = clean_accounts(accounts)

    def totals(self, batch_df: DataFrame) -> DataFrame:
        return monthly_giving(
            aggregate_closed_gifts(
                parse_ledger(batch_df), self._accounts, "year", "month"
            )
        )


class GiftsAfterOpens(StreamJob):
    """Matches each received gift to every campaign its donor opened on the close date or up to ``days`` days earlier.
    Consumes two streams, opportunities and email events; either side of a match may arrive first.

    Both streams are appended to date-partitioned logs, and each batch is joined to the partitions of the other log
    that overlap its window. A stream-stream join would fix its join keys on the first run. These per-batch joins
    instead detect skewed (catch-all) accounts in every batch and distribute their rows across all tasks.
    """

    def __init__(self, location: Location, days: int = 7):
        super().__init__(location)
        window_file = location / "window_days"
        if not window_file.exists():
            window_file.write_text(str(days))
        if window_file.read_text() != str(days):
            raise ValueError(
                f"{location.path} was started with a window of {window_file.read_text()} days"
            )
        self._days = days
        self._gifts = DatePartitionedLog(
            location / "gifts", _GIFTS_SCHEMA, "close_date", "year"
        )
        self._opens = DatePartitionedLog(
            location / "opens", _OPENS_SCHEMA, "opened_on", "month"
        )

    def prepare(self, opportunities: DataFrame, events: DataFrame) -> DataFrame:
        gifts = received_gifts(parse_ledger(opportunities)).select(
            "row_no", "account_id", "close_date", "amount"
        )
        opens = filter_valid_opens(events).selectExpr(
            "contact_id AS account_id",
            "campaign_id",
            "to_date(activity_at) AS opened_on",
        )
        return gifts.unionByName(opens, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        gifts = batch_df.filter("close_date IS NOT NULL").drop(
            "campaign_id", "opened_on"
        )
        opens = batch_df.filter("opened_on IS NOT NULL").select(
            "account_id", "campaign_id", "opened_on"
        )
        self._gifts.append(gifts)
        self._opens.append(opens)

        # Exclude extreme years, which could overflow Python's date type. No gift is dated in those years.
        date_bounds = (
            batch_df.filter(
                "year(coalesce(close_date, opened_on)) BETWEEN 1000 AND 9000"
            )
            .selectExpr(
                f"min(close_date) - {self._days} AS first_open",
                "max(close_date) AS last_open",
                "min(opened_on) AS first_gift",
                f"max(opened_on) + {self._days} AS last_gift",
            )
            .first()
        )
        new_gift_pairs = self._pairs(
            gifts,
            self._opens.periods_between(date_bounds.first_open, date_bounds.last_open),
        )
        new_open_pairs = self._pairs(
            self._gifts.periods_between(date_bounds.first_gift, date_bounds.last_gift),
            opens,
        )
        pairs = new_gift_pairs.union(new_open_pairs).distinct()
        if self.table.batch_ids and (
            boundary_dates := [day for day in date_bounds if day]
        ):
            # Literal bounds can be pushed down, so the scan skips files outside the date range.
            existing_pairs = self.table.read().filter(
                F.col("close_date").between(min(boundary_dates), max(boundary_dates))
            )
            pairs = pairs.join(existing_pairs, ["row_no", "campaign_id"], "anti")
        self.table.append(batch_id, pairs)

    def _pairs(self, gifts: DataFrame, opens: DataFrame) -> DataFrame:
        """Range-join gifts to opens on account and date bin, so each gift is compared only with nearby opens."""
        overlapping_bins = F.sequence(
            self._block("opened_on"), self._block(F.date_add("opened_on", self._days))
        )
        gifts = gifts.withColumn("block", self._block("close_date"))
        opens = opens.withColumn("block", F.explode(overlapping_bins))
        return (
            lookup_join(
                gifts, opens, ["account_id", "block"], "inner", spread_by="hash(row_no)"
            )
            .filter(F.datediff("close_date", "opened_on").between(0, self._days))
            .select("row_no", "campaign_id", "account_id", "close_date", "amount")
        )

    def _block(self, date_col: Column | str) -> Column:
        return F.floor(F.unix_date(date_col) / (self._days + 1))
