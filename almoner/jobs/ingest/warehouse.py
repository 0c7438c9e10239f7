"""Warehouse tables for ingested extracts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.jobs.concurrency import run_concurrently
from almoner.jobs.ingest.records import (
    RECORD_KEY,
    entity_rows,
    detect_file_layouts,
    parse_records,
    rejected_records,
    skipped_files,
)
from almoner.jobs.ingest.validation import FILE_KEY
from almoner.sources.entities import ENTITIES
from almoner.sources.locations import Location
from almoner.sources.scratch import materialize, scratch_scope
from almoner.sources.stored_table import StoredTable

_FROM_RECORDS = {
    **{entity.name: partial(entity_rows, entity=entity) for entity in ENTITIES},
    "rejected_records": rejected_records,
}


class Warehouse:
    """One typed table per entity, plus ``rejected_records``, ``skipped_files`` and the parsed ``records``.

    A load atomically appends new records to ``records``, then backfills any batches missing from the derived
    tables. This makes loads idempotent: a repeated or restarted load never stores a record twice.
    """

    def __init__(self, location: Location):
        self._spark = location.spark
        self._tables = {
            name: StoredTable(location / name)
            for name in ("records", "skipped_files", *_FROM_RECORDS)
        }

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def load(self, lines: DataFrame) -> None:
        """Load complete files, skipping records that are already stored."""
        with scratch_scope(self._spark):
            layouts = materialize(detect_file_layouts(lines))
            self._store_new_records(lines, layouts)
            steps = [
                partial(self._note_skipped, layouts),
                *(partial(self._catch_up, name) for name in _FROM_RECORDS),
            ]
            run_concurrently(self._spark, lambda step: step(), steps)

    def _store_new_records(self, lines: DataFrame, layouts: DataFrame) -> None:
        records = self._tables["records"]
        parsed = parse_records(lines, layouts)
        if records.batch_ids:
            # Delivery IDs increase in arrival order, so a range filter lets the scan skip most of the stored data.
            min_id, max_id = layouts.agg(
                F.min("delivery_id"), F.max("delivery_id")
            ).first()
            parsed = parsed.join(
                records.read().filter(F.col("delivery_id").between(min_id, max_id)),
                RECORD_KEY,
                "anti",
            )
        records.append(len(records.batch_ids), parsed)

    def _note_skipped(self, layouts: DataFrame) -> None:
        """Update ``skipped_files``. Redelivered files are revalidated and removed from the table if now valid."""
        table = self._tables["skipped_files"]
        skipped = skipped_files(layouts)
        if table.batch_ids:
            skipped = table.read().join(layouts, FILE_KEY, "anti").unionByName(skipped)
        table.replace(len(table.batch_ids), skipped)

    def _catch_up(self, name: str) -> None:
        records = self._tables["records"]
        table = self._tables[name]
        for batch_id in records.batch_ids:
            if not table.has(batch_id):
                table.append(
                    batch_id, _FROM_RECORDS[name](records.read_batch(batch_id))
                )
