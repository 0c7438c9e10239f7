"""Maintain a contact table from incremental exports of inserts, updates and deletes."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.locations import Location
from almoner.sources.stored_table import BatchId, StoredTable

_VALUE_COLUMNS = ("gender", "last_gift_date", "total_gifts")
# Versions are compared field by field in this order. Initial snapshot rows have a null timestamp, which sorts first.
_VERSION_COLUMNS = ("modified_at", "update_no", "is_deleted", *_VALUE_COLUMNS)


class ContactStore:
    """Store the latest version of each contact, ordered by ``modified_at`` and then ``update_no``.

    Deletes are stored as tombstones, so a late-arriving older update cannot restore a deleted contact. The result
    is independent of batch order, batch boundaries and replays.
    """

    def __init__(self, location: Location):
        self._versions = StoredTable(location, key=["contact_id"])

    def start_from(self, contacts: DataFrame) -> None:
        """Load the full export as the initial snapshot. Only the first snapshot is applied to a store."""
        initial_versions = contacts.selectExpr(
            "contact_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS modified_at",
            "CAST(NULL AS BIGINT) AS update_no",
            "false AS is_deleted",
            *_VALUE_COLUMNS,
        )
        self._versions.merge("full-export", initial_versions, _get_latest_versions)

    def apply(self, batch_id: BatchId, updates: DataFrame) -> None:
        self._versions.merge(
            batch_id,
            updates.select("contact_id", *_VERSION_COLUMNS),
            _get_latest_versions,
        )

    def apply_in_batches(self, updates: DataFrame, n_batches: int = 3) -> None:
        """Apply a backlog of updates in ``update_no`` order, skipping completed batches on restart.

        The batch id combines the range, row count and checksum, so a batch with new or changed rows is reapplied.
        This is idempotent for rows that were already applied.
        """
        min_update_no, max_update_no = updates.agg(
            F.min("update_no"), F.max("update_no")
        ).first()
        if min_update_no is None:
            return
        boundaries = {
            min_update_no + (max_update_no + 1 - min_update_no) * i // n_batches
            for i in range(n_batches + 1)
        }
        row_hash = F.xxhash64(
            F.to_json(F.struct("contact_id", *_VERSION_COLUMNS))
        ).cast("decimal(20,0)")
        for start, end in pairwise(sorted(boundaries)):
            batch = updates.filter(F.col("update_no").between(start, end - 1))
            n_rows, checksum = batch.agg(F.count("*"), F.sum(row_hash)).first()
            if n_rows:
                self.apply(
                    f"updates-{start}-to-{end - 1}-rows-{n_rows}-sum-{checksum}", batch
                )

    def contacts(self) -> DataFrame:
        """Return the current, non-deleted contacts. ``modified_at`` is null for those that were never updated."""
        return (
            self._versions.read()
            .filter("NOT is_deleted")
            .select("contact_id", *_VALUE_COLUMNS, "modified_at")
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each contact.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    latest_versions = versions.groupBy("contact_id").agg(
        F.max(F.struct(*_VERSION_COLUMNS)).alias("version")
    )
    return latest_versions.select("contact_id", "version.*")
