"""Base classes for streaming jobs, which read a landing directory and keep checkpoint and tables in a job directory."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almoner.session import session_settings
from almoner.sources.locations import Location
from almoner.sources.scratch import scratch_scope
from almoner.sources.stored_table import StoredTable
from almoner.sources.tables import SCHEMAS

# State is unbounded without a watermark, so store it on disk in RocksDB instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files of one exported table as they arrive in a landing directory."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that applies each micro-batch to a stored table.

    After a restart, Spark replays any in-flight batch with the same batch ID. Stored tables ignore batch IDs
    they have already committed, which gives exactly-once semantics.
    """

    key: Sequence[str] = ()

    def __init__(self, location: Location):
        self.location = location
        self.table = StoredTable(location / "table", self.key)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations. Each micro-batch of the result is passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch. ``table`` must be written last."""

    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""
        return self.table.read()

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If unset, process the available input and stop.

        ``partitions`` overrides the session's shuffle partition count. A stateful job keeps the count from its
        first run, and every partition adds overhead to every batch, however little data it holds.
        """
        spark = self.location.spark
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = self.prepare(*streams).writeStream.foreachBatch(self._apply_once)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with session_settings(spark, settings):
            return writer.start(checkpointLocation=(self.location / "checkpoint").path)

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits the state of stateful operators only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.location.spark):
                self.apply(batch_df, batch_id)


class RunningTotals(StreamJob):
    """A streaming job that maintains running counts and sums per key."""

    @abstractmethod
    def totals(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one micro-batch into per-key increments."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, self.totals(batch_df), self._add_up)

    def _add_up(self, df: DataFrame) -> DataFrame:
        measures = (field for field in df.schema if field.name not in self.key)
        return df.groupBy(*self.key).agg(
            *(F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures)
        )
