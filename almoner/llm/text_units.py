"""Split texts into paragraphs, lines or sentences, and hash each normalized unit."""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from almoner.llm.words import Words, byte_set, window_fingerprints

_SENTENCE_END = byte_set(".!?")
_TRAILING_PUNCTUATION = byte_set(".,;:!?")
# Units longer than this many phrases also get content-defined phrases, selected by winnowing.
_LONG_UNIT_PHRASES = 4


@dataclass(frozen=True)
class Units:
    """The units in a batch of texts, ordered by start position.

    Unit u spans words ``first[u]:last[u]``, and text t contains units ``offsets[t]:offsets[t + 1]``.
    ``lowered`` holds the lowercased words. ``is_line`` marks the units added by ``Splitter.whole_lines``.
    """

    words: Words
    lowered: Words
    first: np.ndarray
    last: np.ndarray
    offsets: np.ndarray
    is_line: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Split texts into units for duplicate detection.

    Paragraphs end at a blank line, lines at any line break, and sentences at a line break or ``.``, ``!`` or ``?``.

    A copied passage may not align with unit boundaries, so longer units are also split into phrases of
    ``phrase_words`` words, emitted as additional units. For any two copies of a passage longer than four phrases, the
    shared units cover the whole passage except for less than one phrase at each end. ``None`` disables phrases.

    ``whole_lines`` emits each line as an additional unit that matches only other whole lines, never part of a line.
    """

    unit: Literal["paragraph", "line", "sentence"] = "line"
    phrase_words: int | None = None
    whole_lines: bool = False

    def __post_init__(self) -> None:
        if self.unit not in ("paragraph", "line", "sentence"):
            raise ValueError(f"Unknown unit: {self.unit}")
        if self.phrase_words is not None and self.phrase_words < 1:
            raise ValueError("phrase_words must be at least 1.")

    def split(self, texts: pa.Array) -> Units:
        words = Words.of(texts)
        lowered = Words.of(pc.utf8_lower(texts))
        spans = _unit_spans(words, self.unit)
        if self.phrase_words:
            phrase_starts = _phrase_starts(lowered, *spans, self.phrase_words)
            spans = np.hstack(
                [spans, (phrase_starts, phrase_starts + self.phrase_words)]
            )
        whole_line_offset = spans.shape[1]
        if self.whole_lines:
            spans = np.hstack([spans, _unit_spans(words, "line")])
        order = np.argsort(spans[0], kind="stable")
        starts, ends = spans[:, order]
        return Units(
            words,
            lowered,
            starts,
            ends,
            np.searchsorted(starts, words.offsets),
            order >= whole_line_offset,
        )

    def digests(self, texts: pa.Array) -> pa.ListArray:
        """Return a 64-bit digest for each unit of each text, ignoring case, whitespace differences and one trailing
        punctuation mark per word. Signs, operators, decimal points and word boundaries are significant.
        """
        units = self.split(texts)
        content, word_offsets = _normalize_words(units.lowered)
        spans = zip(
            word_offsets[units.first].tolist(), word_offsets[units.last].tolist()
        )
        digests = np.fromiter(
            (xxh3_64_intdigest(content[start:end]) for start, end in spans), np.uint64
        )
        np.invert(
            digests, out=digests, where=units.is_line
        )  # Distinguish a line from a sentence with the same words.
        return pa.ListArray.from_arrays(
            units.offsets.astype(np.int32), digests.view(np.int64)
        )


def _normalize_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Return space-terminated words, each stripped of one trailing punctuation mark, and their byte offsets."""
    ends = words.ends - (
        _TRAILING_PUNCTUATION[words.data[words.ends - 1]]
        & (words.ends - words.starts > 1)
    )
    data = words.data.copy()
    keep_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    data[ends], keep_mask[ends] = 0x20, True
    return data[keep_mask].tobytes(), np.append(0, (ends - words.starts + 1).cumsum())


def _unit_spans(words: Words, unit: str) -> np.ndarray:
    """Return a two-row array of each unit's start (inclusive) and end (exclusive) word index."""
    is_unit_end = words.line_breaks() >= (2 if unit == "paragraph" else 1)
    is_unit_end[words.offsets[1:][words.counts > 0] - 1] = True
    if unit == "sentence":
        is_unit_end |= _SENTENCE_END[words.data[words.ends - 1]]
    ends = np.flatnonzero(is_unit_end) + 1
    return np.stack([np.append(0, ends)[:-1], ends])


def _phrase_starts(
    words: Words, unit_starts: np.ndarray, unit_ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the word index at which each phrase starts.

    Phrases are tiled from both ends of a unit, so they align across copies of a passage that includes a unit boundary.
    A passage in the middle of a long unit has no such boundary, so winnowing also selects the minimum-hash phrase in
    each window of ``width`` phrases, which is the same in every copy (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
    """
    lengths = unit_ends - unit_starts
    unit_idx, step = _enumerate_ranges((lengths - 1) // width)
    starts = [
        unit_starts[unit_idx] + step * width,
        unit_ends[unit_idx] - (step + 1) * width,
    ]
    unit_idx, step = _enumerate_ranges(
        np.where(lengths > _LONG_UNIT_PHRASES * width, lengths - 2 * (width - 1), 0)
    )
    if len(unit_idx):
        hash_windows = sliding_window_view(
            window_fingerprints(words.fingerprints(), width), width
        )
        window_starts = unit_starts[unit_idx] + step
        starts.append(window_starts + hash_windows[window_starts].argmin(axis=1))
    return np.flatnonzero(
        np.bincount(np.concatenate(starts))
    )  # Deduplicate so a phrase cannot match itself.


def _enumerate_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two parallel arrays."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices)) - (counts.cumsum() - counts)[range_indices],
    )
