"""Update donor profiles incrementally from batches of gifts."""

from pyspark.sql import DataFrame

from almoner.plans.donors.profile import (
    giving_totals,
    merge_totals,
    profile_from_totals,
)
from almoner.plans.gifts.ledger import parse_ledger
from almoner.sources.locations import Location
from almoner.sources.stored_table import BatchId, StoredTable


class ProfileStore:
    """Store each account's profile as mergeable aggregates.

    Batches may arrive in any order and contain gifts from any date. Some aggregates are specific to the as-of year
    and the prior year, so each as-of year has its own table.
    """

    def __init__(self, location: Location, as_of_year: int):
        self._as_of_year = as_of_year
        self._totals = StoredTable(
            location / f"totals_as_of_{as_of_year}", key=["account_id"]
        )

    def merge(self, batch_id: BatchId, opportunities: DataFrame) -> None:
        """Merge a batch of raw opportunities. This is a no-op if ``batch_id`` has already been merged."""
        if not self._totals.has(batch_id):
            self._totals.merge(
                batch_id,
                giving_totals(parse_ledger(opportunities), self._as_of_year),
                merge_totals,
            )

    def profiles(self) -> DataFrame:
        """Return the current profiles, equivalent to running ``donor_profile`` on all merged batches."""
        return profile_from_totals(self._totals.read())
