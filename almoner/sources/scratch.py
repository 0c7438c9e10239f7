"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts the lineage of iterative jobs. Unlike a
checkpoint it can be read column by column, and the planner knows its true size when it chooses a join.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from almoner.sources.locations import Location, TempFolderManager

_scope: ContextVar[TempFolderManager | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch folder, falling back to a temporary folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return (
            Location(spark, checkpoint_dir)
            / f"almoner-{spark.sparkContext.applicationId}"
        )
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Location(spark, f"file://{_local_scratch_root().name}")


@cache
def _local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is created once and deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="almoner-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Allocate a unique scratch folder that is deleted when the enclosing ``scratch_scope``, if any, exits."""
    folder_manager = _scope.get() or TempFolderManager(scratch_root(spark))
    return folder_manager.new(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Results must be written before then."""
    folder_manager = TempFolderManager(scratch_root(spark))
    token = _scope.set(folder_manager)
    try:
        yield
    finally:
        _scope.reset(token)
        folder_manager.discard_all()


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back, so downstream consumers do not recompute it.

    ``compression`` overrides the session's Parquet codec.
    """
    spark = frame.sparkSession
    path = create_scratch_folder(spark, "table").path
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_totals(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Return ``materialize(frame)`` and the ``totals`` observed during the write. Retried tasks are counted once."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(total.alias(name) for name, total in totals.items())
        )
    )
    return materialized_df, observation.get
