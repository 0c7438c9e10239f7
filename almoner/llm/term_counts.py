"""Count terms per language and source without creating a Python object or Spark row per occurrence.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Terms are bucketed by length. Terms of
up to 16 bytes are packed into one or two 64-bit words and radix-sorted. Longer terms are sorted as bytes, in buckets
of doubling width. Sorting makes equal terms adjacent, so counts are exact, with no risk of hash collisions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import sanitize_text
from almoner.llm.tasks import prepare_text_tasks, text_slices
from almoner.llm.words import BYTE_PREFIX_MASKS, concat_text_bytes

GROUP = ["lang", "source"]

_COUNTS_SCHEMA = "lang string, source string, term string, count long, n_documents long"
_PACKED_BYTES = 16
# Larger slices pre-aggregate more repeated terms and emit fewer rows. Intermediate arrays are about 15x this size.
_SLICE_BYTES = 4 << 20


def count_terms(documents: DataFrame) -> DataFrame:
    """Return term and document frequencies as ``lang, source, term, count, n_documents``.

    A null text, language or source is treated as an empty string. Each row counts as a document, including duplicates.
    Texts and terms are never truncated, other columns are ignored, and empty input produces empty output.
    """
    prepare_text_tasks(documents.sparkSession)
    sanitized_cols = (sanitize_text(name).alias(name) for name in (*GROUP, "text"))
    partial = documents.select(*sanitized_cols).mapInArrow(
        _partial_counts, _COUNTS_SCHEMA
    )
    return partial.groupBy(*GROUP, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "n_documents"))
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by([(name, "ascending") for name in GROUP])
        for row_slice in text_slices(sorted_batch["text"], _SLICE_BYTES):
            yield from _counts_by_bucket(sorted_batch[row_slice])


def _counts_by_bucket(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield term counts per length bucket. Input must be sorted by group; stable sorts keep that order per term."""
    data, bounds = concat_text_bytes(pc.ascii_lower(documents["text"]), after=b"\n")
    in_term = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    doc_indices = np.repeat(
        np.arange(len(documents)), np.diff(np.searchsorted(starts, bounds))
    )
    group_codes = np.column_stack(
        [documents[name].dictionary_encode().indices.to_numpy() for name in GROUP]
    )
    group_ids = _change_mask(group_codes).cumsum()
    lengths = ends - starts
    width = 8
    while len(starts):
        if (fits := lengths <= width).any():
            keys, order = (
                _radix_sort_terms if width <= _PACKED_BYTES else _byte_sort_terms
            )(data, starts[fits], lengths[fits], width)
            yield _aggregate_term_runs(
                keys[order], doc_indices[fits][order], group_ids, documents
            )
        starts = starts[~fits]
        lengths = lengths[~fits]
        doc_indices = doc_indices[~fits]
        width = 2 * width


def _radix_sort_terms(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return terms as rows of zero-padded 64-bit words, and their sort order from one radix pass per 16-bit digit."""
    uint64s = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    words = [
        uint64s[starts + pos] & BYTE_PREFIX_MASKS[np.minimum(lengths - pos, 8)]
        for pos in range(0, width, 8)
    ]
    keys = np.column_stack(words)
    order = np.arange(len(starts))
    for digits in keys.view(np.uint16).T:
        order = order[np.argsort(digits[order], kind="stable")]
    return keys, order


def _byte_sort_terms(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return terms as rows of zero-padded bytes, and their sort order. Padding at most doubles a term's size."""
    keys = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    keys[np.arange(width, dtype=np.uint32) >= lengths[:, None]] = 0
    return keys, np.argsort(keys.view(f"S{width}").ravel(), kind="stable")


def _aggregate_term_runs(
    keys: np.ndarray,
    doc_indices: np.ndarray,
    group_ids: np.ndarray,
    documents: pa.RecordBatch,
) -> pa.RecordBatch:
    """Aggregate sorted terms into one row per term and group. Terms contain no zero bytes, so all zeros are padding."""
    is_run_start = _change_mask(keys) | _change_mask(group_ids[doc_indices])
    starts = np.flatnonzero(is_run_start)
    padded = keys[starts].view(np.uint8)
    offsets = np.append(0, np.count_nonzero(padded, axis=1).cumsum()).astype(np.int32)
    return pa.record_batch(
        {
            **{name: documents[name].take(doc_indices[starts]) for name in GROUP},
            "term": pa.StringArray.from_buffers(
                len(starts), pa.py_buffer(offsets), pa.py_buffer(padded[padded != 0])
            ),
            "count": np.diff(starts, append=len(keys)),
            "n_documents": np.add.reduceat(
                is_run_start | _change_mask(doc_indices), starts, dtype=np.int64
            ),
        }
    )


def _change_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    rows = rows.reshape(len(rows), -1)
    return np.append(True, (rows[1:] != rows[:-1]).any(axis=1))
