"""Persistent storage for streaming rows whose join matches may arrive years later."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.locations import Location


class DatePartitionedLog:
    """An append-only Parquet log partitioned by the month or year of ``date_col``. Files are never rewritten.

    Appends are not idempotent: a replayed batch is written again, so readers must tolerate duplicate rows.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        date_col: str,
        granularity: Literal["month", "year"],
    ):
        if (location / "_commits").exists():
            raise ValueError(
                f"{location.path} holds a log of an older layout. Start the job in a new folder."
            )
        self._location = location
        self._schema = schema
        self._dated_by = date_col
        self._months = 1 if granularity == "month" else 12

    def append(self, df: DataFrame) -> None:
        """Append rows to the log, dropping those with a null date."""
        month_index = F.year(self._dated_by) * 12 + F.month(self._dated_by) - 1
        dated_df = df.dropna(subset=self._dated_by).withColumn(
            "period", F.floor(month_index / self._months)
        )
        sorted_df = dated_df.hint("rebalance", "period").sortWithinPartitions(
            "period", self._dated_by
        )
        sorted_df.write.partitionBy("period").parquet(
            self._location.path, mode="append"
        )

    def periods_between(
        self, start_date: date | None, end_date: date | None = date.max
    ) -> DataFrame:
        """Read all partitions that overlap the inclusive date range. Return no rows if either bound is None."""
        periods = (
            range(self._period(start_date), self._period(end_date) + 1)
            if start_date and end_date
            else ()
        )
        paths = {
            int(folder.name.partition("=")[2]): folder.path
            for folder in self._location.glob("period=*")
        }
        return self._location.spark.read.schema(self._schema).parquet(
            *(paths[p] for p in paths if p in periods)
        )

    def _period(self, day: date) -> int:
        return (day.year * 12 + day.month - 1) // self._months
