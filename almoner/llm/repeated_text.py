"""Deduplicate lines, paragraphs or sentences across a corpus, keeping the first occurrence of each.

Text units are grouped by digest to find each one's first occurrence. The ``min`` is partially aggregated before
the shuffle, so even a line that appears in a third of all documents causes no skew. The first occurrences are
then joined back to their documents, and all other units are treated as duplicates.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import row_key, unpack_struct, sanitize_text
from almoner.llm.tasks import map_texts, text_slices
from almoner.llm.text_units import Splitter, Units

_CUT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_removed_words": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_CUT_RESULT_DDL = (
    "text string, n_removed_words long, removed array<struct<start long, end long>>"
)


def remove_repeated_text(
    documents: DataFrame,
    splitter: Splitter = Splitter(),
    min_words: int = 1,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate spans from ``text``, adding ``n_removed_words`` and the list of ``removed`` spans.

    Occurrences are ordered by ``rank`` if given, then by id and position, with nulls last. Adjacent duplicates are
    merged into a span, which is removed if it has at least ``min_words`` words. This preserves short phrases that
    recur by chance. If the splitter sets ``whole_lines``, duplicate lines are removed regardless of length. Spans
    include trailing whitespace, and their ``start`` and ``end`` are code point offsets into the original text.

    All rows are returned, and null or empty text is preserved. Rows with the same id and text count as one
    occurrence and get the same result. Existing columns with the two new names are replaced; others are unchanged.
    Text is never truncated. Empty input returns an empty DataFrame.
    """
    digests = map_texts(
        documents.sparkSession, splitter.digests, "array<long>", sanitize_text()
    )
    sort_key = F.struct(
        *([] if rank is None else [F.isnull(rank), rank]), F.isnull("doc_id")
    )
    hashed = documents.select(
        sort_key.alias("standing"), row_key().alias("row"), digests.alias("digests")
    )
    units = hashed.select(
        "standing", "row", F.posexplode_outer("digests").alias("unit", "digest")
    )
    earliest = (
        units.groupBy("digest")
        .agg(F.min(F.struct("standing", "row", "unit")).alias("first"))
        .select("first.*")
    )
    first_occurrences = earliest.groupBy("row").agg(
        F.collect_list("unit").alias("originals")
    )

    @F.arrow_udf(_CUT_RESULT_DDL)
    def deduplicate(texts: pa.Array, keep_idx: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeats(texts[batch], keep_idx[batch], splitter, min_words)
                for batch in text_slices(texts)
            ]
        )

    keyed = documents.select(
        row_key().alias("row"),
        F.struct("*").dropFields("text").alias("document"),
        "text",
    )
    deduped = keyed.join(first_occurrences, "row", "left").withColumn(
        "cut", deduplicate(sanitize_text(), "originals")
    )
    deduped = deduped.selectExpr(
        "document",
        "coalesce(cut.text, text) AS text",
        "cut.n_removed_words",
        "cut.removed",
    )
    return unpack_struct(deduped, "document", "text", "n_removed_words", "removed")


def _remove_repeats(
    texts: pa.Array, keep_idx: pa.ListArray, splitter: Splitter, min_words: int
) -> pa.Array:
    """Remove duplicate spans from a batch. Unchanged text is returned as null to avoid sending it back to the JVM."""
    units = splitter.split(texts)
    words = units.words
    removal_mask = _build_removal_mask(units, keep_idx, min_words)
    results = [(None, 0, [])] * len(texts)
    for row in np.flatnonzero(np.bincount(words.owners(), removal_mask)).tolist():
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        runs = np.flatnonzero(
            np.diff(removal_mask[word_slice], prepend=False, append=False)
        ).reshape(-1, 2)
        start = words.bounds[row]
        end = words.bounds[row + 1] - 1
        boundaries = [
            start,
            *np.append(words.starts[word_slice], end)[runs.ravel()],
            end,
        ]
        parts = [
            words.data[left:right].tobytes().decode()
            for left, right in pairwise(boundaries)
        ]
        spans = np.cumsum([len(part) for part in parts[:-1]]).reshape(-1, 2).tolist()
        results[row] = (
            "".join(parts[::2]),
            int(np.diff(runs).sum()),
            list(map(tuple, spans)),
        )
    return pa.array(results, _CUT_RESULT_TYPE)


def _build_removal_mask(
    units: Units, keep_idx: pa.ListArray, min_words: int
) -> np.ndarray:
    """Flag the words in duplicate lines or long runs of duplicates. Units not listed in ``keep_idx`` are duplicates."""
    is_duplicate = np.ones(len(units.first), bool)
    unit_offsets = np.repeat(units.offsets[:-1], keep_idx.value_lengths().fill_null(0))
    is_duplicate[unit_offsets + keep_idx.flatten().to_numpy()] = False
    in_duplicate_unit = _build_unit_word_mask(units, is_duplicate)
    is_run_start = np.diff(in_duplicate_unit, prepend=False)
    is_run_start[units.words.offsets[:-1][units.words.counts > 0]] = True
    run_ids = is_run_start.cumsum()
    in_long_run = in_duplicate_unit & (np.bincount(run_ids) >= min_words)[run_ids]
    return in_long_run | _build_unit_word_mask(units, is_duplicate & units.is_line)


def _build_unit_word_mask(units: Units, unit_mask: np.ndarray) -> np.ndarray:
    """Flag the words covered by any unit selected in ``unit_mask``."""
    n_positions = len(units.words.starts) + 1
    n_starts, n_ends = (
        np.bincount(bounds[unit_mask], minlength=n_positions)
        for bounds in (units.first, units.last)
    )
    return (n_starts - n_ends).cumsum()[:-1] > 0
