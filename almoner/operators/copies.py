"""Partially deduplicate rows before a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_stream_duplicates(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream in which a single row may have a very large number of duplicates.

    Streaming ``dropDuplicates`` shuffles every duplicate to the one task that holds the row's state. Each Arrow
    batch is deduplicated first, so that task receives at most one copy per batch.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
