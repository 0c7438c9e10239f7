"""Incremental index of document counts per line hash, stored as levels of sorted runs (an LSM tree).

Each run is a Spark table bucketed and sorted by hash. Joins and compactions can therefore merge runs bucket by bucket:
only the new batch is shuffled, never the existing data.
"""

import json
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.locations import Location, TempFolderManager
from almoner.sources.scratch import materialize

# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]

_RUN_SCHEMA = "high long, low long, n_documents long"
_SETTINGS_FILE = "settings.json"
_COMPLETE_MARK = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    """A sorted run holding the counts for batch IDs from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    folder: Location


class LineIndex:
    """A line index stored in a new or existing folder. Concurrent writers are not supported.

    A line is *frequent* once it occurs in at least ``min_documents`` documents. Whenever ``fan_in`` runs cover the same
    number of batches, they are compacted into a single run at the next level. After n batches there are at most
    ``(fan_in - 1) log n`` runs, and each count is rewritten ``log n`` times. ``buckets`` defaults to the session's
    shuffle partition count and is fixed when the index is created.
    """

    def __init__(
        self,
        location: Location,
        min_documents: int,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2.")
        self._spark = location.spark
        self._location = location
        self._own_folders = TempFolderManager(location)
        if not (location / _SETTINGS_FILE).exists():
            buckets = buckets or int(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            (location / _SETTINGS_FILE).write_text(
                json.dumps({"min_documents": min_documents, "buckets": buckets})
            )
        settings = json.loads((location / _SETTINGS_FILE).read_text())
        if settings["min_documents"] != min_documents:
            raise ValueError(
                f"{location.path} counts lines only up to {settings['min_documents']} documents."
            )
        self._min_documents = min_documents
        self._fan_in = fan_in
        self._buckets = settings["buckets"]
        self.runs = self._stored_runs()

    @property
    def n_batches(self) -> int:
        return self.runs[-1].end if self.runs else 0

    def add(self, batch_id: int, counts: DataFrame) -> None:
        """Add the next batch's ``high, low, n_documents``. Batch IDs start at 0; already indexed batches are skipped.

        Hashes that are already frequent in an existing run need no further counting and are removed by a sort-merge
        anti-join. The rest are merged with any runs due for compaction and written as a new run. A failed attempt
        leaves the index unchanged.
        """
        if batch_id > self.n_batches:
            raise ValueError(f"Batch {self.n_batches} comes next, not {batch_id}.")
        if batch_id < self.n_batches:
            return
        tables = [self._read(run) for run in self.runs]
        batch_counts = counts.select(*HASH_COLUMNS, "n_documents").repartition(
            self._buckets, *HASH_COLUMNS
        )
        for table in tables:
            batch_counts = batch_counts.join(
                self._frequent_in(table).hint("merge"), HASH_COLUMNS, "anti"
            )

        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        n_retained = sum(run.end <= batch_id + 1 - span for run in self.runs)
        new_run = self._write(
            _merge_counts([batch_counts, *tables[n_retained:]]),
            batch_id + 1 - span,
            batch_id + 1,
        )
        self.runs, compacted_runs = [*self.runs[:n_retained], new_run], self.runs[
            n_retained:
        ]
        for run in compacted_runs:
            self._own_folders.discard(run.folder.name)

    def frequent_hashes(self) -> DataFrame:
        """Return ``high, low`` for the frequent lines, as a materialized snapshot unaffected by later batches."""
        tables = [self._read(run) for run in self.runs] or [
            self._spark.createDataFrame([], _RUN_SCHEMA).limit(0)
        ]
        return materialize(self._frequent_in(_merge_counts(tables)))

    def _frequent_in(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_documents") >= self._min_documents).select(
            *HASH_COLUMNS
        )

    def _stored_runs(self) -> list[Run]:
        """List the complete runs with the widest batch ranges. Compaction leaves earlier processes' runs on disk."""
        folders = (
            folder
            for folder in self._location.glob("run-*")
            if (folder / _COMPLETE_MARK).exists()
        )
        complete_runs = (
            Run(*map(int, folder.name.split("-")[1:3]), folder) for folder in folders
        )
        runs: list[Run] = []
        for run in sorted(complete_runs, key=lambda run: (run.start, -run.end)):
            if not runs or run.start == runs[-1].end:
                runs.append(run)
        return runs

    def _write(self, counts: DataFrame, start: int, end: int) -> Run:
        """Write a run. Bucketing requires the catalog, so save an external table and drop it, which keeps the files."""
        folder = self._own_folders.new(f"run-{start}-{end}")
        table_name = _temp_table_name()
        writer = counts.write.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(
            *HASH_COLUMNS
        )
        writer.saveAsTable(table_name, "parquet", path=unquote(folder.uri))
        self._spark.sql(f"DROP TABLE {table_name}")
        (folder / _COMPLETE_MARK).write_text("")
        return Run(start, end, folder)

    def _read(self, run: Run) -> DataFrame:
        table_name = _temp_table_name()
        bucket_cols = ", ".join(HASH_COLUMNS)
        bucket_spec = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self._buckets} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {unquote(run.folder.uri)!r}"
        )
        table = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return table


def _merge_counts(tables: list[DataFrame]) -> DataFrame:
    """Sum document counts per hash across tables. Hashes must be unique within each table."""
    if len(tables) == 1:
        return tables[0]
    # No-op filter: without it, Spark 4.1 assumes a union of bare scans is co-partitioned but does not co-partition it.
    filtered_tables = (table.filter("n_documents > 0") for table in tables)
    return (
        reduce(DataFrame.union, filtered_tables)
        .groupBy(*HASH_COLUMNS)
        .agg(F.sum("n_documents").alias("n_documents"))
    )


def _temp_table_name() -> str:
    return f"almoner_line_run_{uuid4().hex}"
