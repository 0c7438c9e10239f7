"""A Parquet table with atomic batch commits for incremental and streaming jobs.

Each batch is written to its own folder and committed by creating an empty marker file. A job that fails
midway leaves the previous version readable, and writes are idempotent because replayed batches are skipped.
Concurrent writers are not supported.

A keyed table is hash-bucketed by key and sorted within each bucket, so a batch reads only the
buckets that contain its keys.

Spark estimates the size of the key columns from their share of the schema. IDs compress far worse than counts and
sums, so it would broadcast several times its threshold. Keys are therefore eligible for automatic broadcast only
if the full size of their files is within that threshold.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.operators.joins import fits_broadcast
from almoner.operators.sharing import add_pushdown_barrier
from almoner.sources.locations import Location, TempFolderManager
from almoner.sources.scratch import materialize

BatchId = int | str

# Commit kinds: a full snapshot, appended rows, or a delta that replaces the rows of some keys.
_WHOLE = "whole"
_ADDED = "added"
_CHANGED = "changed"
_MAX_PENDING_CHANGES = 16
_SCHEMA_FILE = "_schema.json"


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: str
    batch_id: str

    @property
    def marker(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.folder}.{quote(self.batch_id, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> "_Commit":
        number, kind, folder, batch_id = marker.split(".", 3)
        return cls(int(number), kind, folder, unquote(batch_id))


class StoredTable:
    """A table at ``location`` that is either appended to or upserted by a non-null ``key``.

    A keyed table has ``buckets`` buckets, by default one per cluster core. If the bucket count
    changes between runs, earlier batches are scanned in full until the next compaction.
    """

    def __init__(
        self, location: Location, key: Sequence[str] = (), buckets: int | None = None
    ):
        self._location = location
        self._key = list(key)
        self._buckets = buckets or location.spark.sparkContext.defaultParallelism
        self._markers = location / "_commits"
        self._folders = TempFolderManager(location)
        self._commits = [
            _Commit.from_marker(marker.name) for marker in self._markers.glob("[0-9]*")
        ]
        self._schema: StructType | None = None

    @property
    def batch_ids(self) -> list[str]:
        """The IDs of the committed batches, oldest first."""
        return [commit.batch_id for commit in self._commits]

    def has(self, batch_id: BatchId) -> bool:
        return str(batch_id) in self.batch_ids

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._read()

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the buckets that contain the keys in ``df``, or the whole table if it is small."""
        if self._is_small():
            return self.read()
        return self._read(
            [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]
        )

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Read the rows that one batch appended to an unkeyed table."""
        return self._scan([self._commits[self.batch_ids.index(str(batch_id))]])

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        self._commit(batch_id, _ADDED, df)

    def replace(self, batch_id: BatchId, df: DataFrame) -> None:
        self._commit(batch_id, _WHOLE, df)

    def merge(
        self,
        batch_id: BatchId,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch into the table. ``merge_fn`` receives the union of existing and new rows and must
        reduce them by key, returning at least one row per key.

        Large tables use merge-on-read: only the affected keys are written, as a delta that takes precedence
        over older rows. Deltas are periodically compacted into a new snapshot.
        """
        if self.has(batch_id):
            return
        if not self._commits:
            self.replace(batch_id, merge_fn(df))
        elif len(self._live()) > _MAX_PENDING_CHANGES or self._is_small():
            self.replace(batch_id, merge_fn(self.read().unionByName(df)))
        else:
            df = materialize(df)
            self._commit(
                batch_id, _CHANGED, merge_fn(df.unionByName(self._touched_by(df)))
            )

    def superseded(self) -> list[Location]:
        """List the folders that the table no longer references, for a retention job to delete.

        A writer deletes only its own output, so earlier runs and failed batches leave orphaned folders.
        """
        live_folders = {commit.folder for commit in self._live()}
        candidates = (
            folder
            for folder in self._location.glob("v[0-9]*-*")
            if folder.name not in live_folders
        )
        return [
            folder
            for folder in candidates
            if int(folder.name[1:].partition("-")[0]) < len(self._commits)
        ]

    @property
    def _bucket_column(self) -> str:
        return f"bucket_of_{self._buckets}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(self._buckets))

    def _is_small(self) -> bool:
        return fits_broadcast(self._scan(self._live()))

    def _touched_by(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows whose keys appear in a materialized batch."""
        candidates = self.read_around(batch)
        batch_keys = batch.select(*self._key).distinct()
        if fits_broadcast(batch):
            return candidates.join(batch_keys, self._key, "semi")
        # Without the pushdown barrier, the join would be repeated for each pending delta.
        return add_pushdown_barrier(candidates).join(
            batch_keys.hint("merge"), self._key, "semi"
        )

    def _read(self, buckets: list[int] | None = None) -> DataFrame:
        live_commits = self._live()
        if not live_commits:
            raise FileNotFoundError(
                f"Nothing has been stored in {self._location.path} yet"
            )
        base_df = self._scan(
            [commit for commit in live_commits if commit.kind != _CHANGED], buckets
        )
        deltas = [
            self._scan([c], buckets).withColumn("_commit", F.lit(c.number))
            for c in live_commits
            if c.kind == _CHANGED
        ]
        if not deltas:
            return base_df
        changes_df = reduce(DataFrame.union, deltas)
        if not fits_broadcast(changes_df):
            versions = base_df.withColumn("_commit", F.lit(-1)).unionByName(changes_df)
            is_latest = F.col("_commit") == F.max("_commit").over(
                Window.partitionBy(*self._key)
            )
            return (
                versions.withColumn("_is_newest", is_latest)
                .filter("_is_newest")
                .select(*base_df.columns)
            )
        latest_commits = changes_df.groupBy(*self._key).agg(
            F.max("_commit").alias("_commit")
        )
        latest_changes = changes_df.join(
            latest_commits, [*self._key, "_commit"], "semi"
        ).drop("_commit")
        return (
            base_df.join(latest_commits, self._key, "anti")
            .unionByName(latest_changes)
            .select(*base_df.columns)
        )

    def _live(self) -> list[_Commit]:
        snapshot_index = max(
            (commit.number for commit in self._commits if commit.kind == _WHOLE),
            default=0,
        )
        return self._commits[snapshot_index:]

    def _scan(
        self, commits: Sequence[_Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        """Read the given commits, pruning partitions to ``buckets`` if specified."""
        folders = [self._location / commit.folder for commit in commits]
        self._schema = self._schema or _read_schema(folders[0])
        reader = self._location.spark.read.schema(self._schema)
        if buckets is None:
            return reader.option("recursiveFileLookup", True).parquet(
                *(folder.path for folder in folders)
            )
        return reduce(
            DataFrame.union,
            (self._pruned(reader.parquet(folder.path), buckets) for folder in folders),
        )

    def _pruned(self, batch: DataFrame, buckets: list[int]) -> DataFrame:
        """Prune a batch to ``buckets``.

        A batch that is empty or has a different bucket count lacks the partition column and is scanned in full.
        """
        if self._bucket_column in batch.columns:
            batch = batch.filter(F.col(self._bucket_column).isin(buckets))
        return batch.drop(
            *(name for name in batch.columns if name not in self._schema.names)
        )

    def _write(self, df: DataFrame, folder: Location) -> None:
        if self._key:
            bucket_col = self._bucket_column
            bucketed_df = df.withColumn(bucket_col, self._bucket()).hint(
                "rebalance", bucket_col
            )
            bucketed_df.sortWithinPartitions(bucket_col, *self._key).write.partitionBy(
                bucket_col
            ).parquet(folder.path)
        else:
            df.write.parquet(folder.path)
        (folder / _SCHEMA_FILE).write_text(df.schema.json())

    def _commit(self, batch_id: BatchId, kind: str, df: DataFrame) -> None:
        if self.has(batch_id):
            return
        stale_commits = self._commits[: len(self._commits) - len(self._live())]
        folder = self._folders.new(f"v{len(self._commits)}")
        self._write(df, folder)
        commit = _Commit(len(self._commits), kind, folder.name, str(batch_id))
        (self._markers / commit.marker).write_text("")
        self._commits.append(commit)
        self._schema = df.schema
        # Retain the version just replaced for one more batch, so in-flight readers can finish.
        for stale_commit in stale_commits:
            self._folders.discard(stale_commit.folder)


def _read_schema(folder: Location) -> StructType:
    """Read a batch's schema from its sidecar file, falling back to the Parquet metadata.

    The sidecar is needed because an empty bucketed batch has no Parquet files to infer a schema from.
    """
    schema_file = folder / _SCHEMA_FILE
    if schema_file.exists():
        return StructType.fromJson(json.loads(schema_file.read_text()))
    return folder.spark.read.parquet(folder.path).schema
