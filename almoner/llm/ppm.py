"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), with escape method C and exclusion.

Each n-gram is a byte and its preceding context, packed into one integer with the predicted byte in the least
significant position. The order of an n-gram is its context length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from almoner.llm.words import concat_text_bytes

MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_START_BYTE = 0xFF
_WINDOW_BYTES = 1 << 21
_GRAM_SENTINEL = np.iinfo(np.int64).max


def gram_mask(order: int) -> int:
    """Return the bitmask that truncates an n-gram to the given order."""
    return (1 << 8 * (order + 1)) - 1


def iter_grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's n-grams, one per text byte, and the offsets of the text boundaries within the window."""
    data, bounds = concat_text_bytes(texts, before=bytes([_START_BYTE] * 7))
    packed_grams = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    bounds = bounds - 7 * np.arange(len(bounds))
    for offset in range(0, len(packed_grams), _WINDOW_BYTES):
        is_text = data[offset + 7 : offset + 7 + _WINDOW_BYTES] != _START_BYTE
        grams = (packed_grams[offset : offset + _WINDOW_BYTES] & gram_mask(order))[
            is_text
        ]
        yield grams, bounds.clip(0, len(grams))
        bounds = bounds - len(grams)


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth of a context tree. Each array ends in a sentinel that keeps failed lookups in bounds."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Escape count per context: the number of distinct bytes that follow it.
    escapes: np.ndarray
    # Total count of those bytes in the next lower-order context, where they are excluded after an escape.
    ruled_out: np.ndarray


class ContextTree:
    """A static PPM model of one language. Encoding a text does not update its counts.

    All non-empty contexts of a byte end in the preceding byte, so the tree can be partitioned into ``branches`` by that
    byte, each with a copy of the root. The code lengths from the branches sum to exactly those from the full tree.
    """

    def __init__(
        self,
        gram_counts: Sequence[tuple[np.ndarray, np.ndarray]],
        branches: range = range(256),
    ):
        """Build the tree. ``gram_counts[k]`` holds the sorted n-grams of order k and their counts."""
        self._branches = branches
        self._levels: list[_Level] = []
        for order, (grams, counts) in enumerate(gram_counts):
            contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
            lower_order_counts = np.zeros(len(grams))
            if order:
                prev_level = self._levels[-1]
                lower_order_counts = prev_level.counts[
                    np.searchsorted(prev_level.grams, grams & gram_mask(order - 1))
                ]
            level = _Level(
                grams=np.append(grams, _GRAM_SENTINEL),
                counts=np.append(counts, 0),
                contexts=np.append(contexts, _GRAM_SENTINEL),
                totals=np.append(np.bincount(context_idx, counts), 0),
                escapes=np.append(np.bincount(context_idx), 0),
                ruled_out=np.append(np.bincount(context_idx, lower_order_counts), 0),
            )
            self._levels.append(level)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes from contexts that lack it.

        N-grams outside this tree's branches get a length of zero.
        """
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        branch = grams >> 8 & 0xFF
        pending = np.flatnonzero(
            (branch >= self._branches.start) & (branch < self._branches.stop)
        )
        for order, level in reversed(list(enumerate(self._levels))):
            suffixes = grams[pending] & gram_mask(order)
            gram_idx = np.searchsorted(level.grams, suffixes)
            node_idx = np.searchsorted(level.contexts, suffixes >> 8)
            has_gram = level.grams[gram_idx] == suffixes
            has_context = level.contexts[node_idx] == suffixes >> 8
            count = np.where(has_gram, level.counts[gram_idx], level.escapes[node_idx])[
                has_context
            ]
            coded = pending[has_context]
            node_idx = node_idx[has_context]
            bits[coded] -= np.log2(
                count
                / (level.totals[node_idx] - excluded[coded] + level.escapes[node_idx])
            )
            excluded[coded] = level.ruled_out[node_idx]
            pending = pending[~has_gram]
        bits[pending] += np.log2(256 - np.count_nonzero(self._levels[0].counts))
        return bits


def text_code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return code lengths in bits per text (rows) and tree (columns). N-grams are deduplicated before lookup."""
    bits = np.zeros((len(texts), len(trees)))
    for grams, bounds in iter_grams(texts, order):
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        gram_idx = encoded.indices.to_numpy().astype(np.intp)
        sort_idx = np.argsort(unique_grams)
        window_rows = np.flatnonzero(np.diff(bounds))
        lengths = np.empty(len(unique_grams))
        for column, tree in enumerate(trees):
            lengths[sort_idx] = tree.code_lengths(unique_grams[sort_idx])
            bits[window_rows, column] += np.add.reduceat(
                lengths.take(gram_idx), bounds[window_rows]
            )
    return bits
