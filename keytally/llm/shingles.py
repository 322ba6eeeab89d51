"""Word shingle sets and their circulant MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from keytally.execution import register_module_by_value
from keytally.llm.arrays import sorted_unique, split_words, hash_strings, hash_windows

register_module_by_value(__name__)

# The permutations cover 2**SLOT_BITS slots. Slot collisions only produce extra candidates.
SLOT_BITS = 22

# Sized so that the hash values for one batch of shingles fit in the CPU cache.
_SHINGLES_PER_BATCH = 256


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `width` words.

    Only ASCII letters are lower-cased. A text with fewer than `width` words has a single shingle,
    and a text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    shingles = hash_windows(word_hashes, width)
    for start, end in pairwise(offsets):
        if end - start >= width:
            yield sorted_unique(shingles[start : end - width + 1])
        else:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))


class CirculantMinHash:
    """MinHash using two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation randomises the slots. Signature element `k` is the minimum over those
    slots of the second permutation, circularly shifted by `k`. A shingle's values for all shifts
    are therefore contiguous in a single lookup table.
    """

    def __init__(self, n_bands: int, band_width: int, seed: int):
        rng = np.random.default_rng(seed)
        n_hashes = n_bands * band_width
        slots = np.arange(1 << SLOT_BITS, dtype=np.uint32)
        self.first = rng.permutation(slots)
        self.second = rng.permutation(slots)
        self._shifts = sliding_window_view(
            np.r_[self.second, self.second[: n_hashes - 1]], n_hashes
        )
        self._multipliers = (
            rng.integers(0, 1 << 64, (n_bands, band_width), np.uint64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set."""
        slots = self.first[shingles >> np.uint64(64 - SLOT_BITS)]
        min_hashes = self._shifts[slots[0]]
        for start in range(1, len(slots), _SHINGLES_PER_BATCH):
            min_hashes = np.minimum(
                min_hashes,
                self._shifts[slots[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
            )
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._multipliers.shape)
        return (bands * self._multipliers).sum(axis=1).view(np.int64)
