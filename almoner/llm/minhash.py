"""Shingle sets and their circulant MinHash sketches (Li and Li, "C-MinHash", ICML 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash applies an initial permutation to the
shingles, then derives all coordinates from successive circular shifts of a second one. A shingle's hash values are
therefore contiguous in memory, and a signature is the element-wise minimum of rows in a precomputed lookup table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from almoner.llm.tasks import list_array
from almoner.llm.words import Words, window_fingerprints

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"

# Shingles are hashed to this many bits. Collisions can add false-positive candidates, which are verified later.
_UNIVERSE_BITS = 20
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Circulant MinHash with LSH banding.

    Two sets with Jaccard similarity s share no bucket with a probability of about ``(1 - s ** band_rows) ** bands``.
    With the defaults, this false-negative rate is 3e-6 at 0.8 and 7e-9 at 0.85, and falls quickly above that.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle fingerprints of each text, after lowercasing A-Z.

        A text shorter than ``shingle_words`` words is treated as a single shingle. A text without words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.fingerprints()
        shingle_hashes = window_fingerprints(word_hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                yield window_fingerprints(word_hashes[start:end], end - start)
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_perm, shifts, _ = _random_tables(self)
        row_indices = initial_perm[shingles >> 64 - _UNIVERSE_BITS]
        signature = np.full(shifts.shape[1], 1 << _UNIVERSE_BITS, shifts.dtype)
        for start in range(0, len(row_indices), _ROW_BATCH_SIZE):
            np.minimum(
                signature,
                shifts[row_indices[start : start + _ROW_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
        return signature

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set size, a 128-bit digest of the set, and one LSH bucket per band."""
        shingle_sets = list(self.shingle_sets(texts))
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.int64
        )
        buckets = (
            ((signatures + 1) * _random_tables(self)[2])
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": list_array(buckets, [self.bands] * len(shingle_sets)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        shingle_sets = list(self.shingle_sets(texts))
        return list_array(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )


@lru_cache(maxsize=2)
def _random_tables(
    minhash: CirculantMinHash,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the initial permutation, the circulant permutation (shift k in column k), and per-coordinate weights."""
    rng = np.random.default_rng(minhash.seed)
    n_hashes = minhash.bands * minhash.band_rows
    initial_perm, circulant_perm = (
        rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32) for _ in range(2)
    )
    shifts = sliding_window_view(
        np.append(circulant_perm, circulant_perm[: n_hashes - 1]), n_hashes
    )
    return initial_perm, shifts, rng.integers(-(2**63), 2**63, n_hashes) | 1
