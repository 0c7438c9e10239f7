"""Vectorised word splitting and fingerprinting for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Masks for the first n bytes of a little-endian 64-bit integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_VECTORISED_BYTES = 32
# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated UTF-8 bytes and boundary offsets."""
    prefix, suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    _, offsets, data = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, bounds[-1]), bounds


def byte_set(characters: str) -> np.ndarray:
    """Build a lookup table that is true for the bytes of the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, split on ASCII whitespace.

    Text t is ``data[bounds[t]:bounds[t + 1]]``, including an appended newline. Its word indices run from
    ``offsets[t]`` to ``offsets[t + 1]`` (exclusive), and word w is ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, bounds = concat_text_bytes(texts, after=b"\n")
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def line_breaks(self) -> np.ndarray:
        """Count the line breaks between each word and the next."""
        next_word_indices = np.searchsorted(
            self.starts, np.flatnonzero(self.data == 0x0A)
        )
        return np.bincount(next_word_indices, minlength=len(self.starts) + 1)[1:]

    def fingerprints(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        chunks = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = (
            _mix(chunks[self.starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _GOLDEN
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_BYTES, 8):
            next_chunks = (
                chunks[self.starts[pending] + offset]
                & BYTE_PREFIX_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = _mix(hashes[pending] ^ next_chunks)
            pending = pending[lengths[pending] > offset + 8]
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxh3_64_intdigest(self.data[start:end]) for start, end in spans), np.uint64
        )
        return hashes


def window_fingerprints(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word fingerprints."""
    window_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
    for position in range(1, width):
        window_hashes *= _GOLDEN
        window_hashes += word_hashes[position : position + len(window_hashes)]
    return window_hashes


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
