"""Helpers for running Arrow and NumPy code on size-limited text batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import almoner
from almoner.sources.locations import TempFolderManager
from almoner.sources.scratch import scratch_root

# Intermediate arrays are several times larger than the input text and perform best when they fit in the CPU cache.
_SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, including on executors added later."""
    package_dir = Path(almoner.__file__).parent
    archive = io.BytesIO()
    if (
        not package_dir.is_dir()
    ):  # Already loaded from an archive, which spark-submit distributes to the executors.
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = TempFolderManager(scratch_root(spark)).new("library")
    archive_path = folder / f"{folder.name}.zip"
    archive_path.write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)


def text_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``slice_bytes`` each. Texts are never split, so a slice may overshoot by one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the library and cap the Arrow batch size at a few slices, unless the session already sets a limit.

    Spark's default lets each task hold 64 MB of text off-heap, once in the JVM and once in Python.
    """
    ship_library(spark)
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(4 * _SLICE_BYTES)),
    )


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
) -> Column:
    """Apply ``func`` to a non-null text column as an Arrow UDF. ``return_type`` is a DDL type string."""
    prepare_text_tasks(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in text_slices(texts)
        )

    return F.arrow_udf(apply_to_slices, return_type)(text)


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
