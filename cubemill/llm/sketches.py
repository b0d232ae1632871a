"""Vectorized shingling, MinHash signatures and LSH keys for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cubemill.llm.batches import (
    lengths_to_bounds,
    concat_ranges,
    splitmix64,
    split_words,
)

SIGNATURE_SLOTS = 192
PARITY_BYTES = 256
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_UNSET = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes: set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def members(self, index: int) -> np.ndarray:
        """Return the shingle hashes of the set at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Return the distinct word shingle hashes of each text, after ASCII lowercasing.

    A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that a short text still fills one shingle.
    n_words = np.diff(words.bounds)
    offsets = lengths_to_bounds(n_words + shingle_words)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes[words.codes]
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for word_idx in range(shingle_words):
        hashes = hashes * np.uint64(_ODD_MULTIPLIER) + padded[word_idx:][starts]
    hashes = splitmix64(hashes)

    bounds = lengths_to_bounds(n_shingles)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_duplicate[bounds] = False
    duplicates = np.flatnonzero(is_duplicate)
    return ShingleSets(
        np.delete(hashes, duplicates), bounds - duplicates.searchsorted(bounds)
    )


def super_minhash(sets: ShingleSets, slots: int = SIGNATURE_SLOTS) -> np.ndarray:
    """Compute a signature for each set, following Ertl, "SuperMinHash" (2017).

    Each element seeds its own permutation of the slots. Its candidate value for the slot of rank
    ``j`` is ``j`` plus a random fraction, and each slot keeps the minimum. A single element thus
    rarely determines many slots, which lowers the variance of the estimate. A set exits early once
    all its slots are filled, since higher ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets.sizes), slots), _UNSET, np.uint64)
    active = np.flatnonzero(sets.sizes)
    elements, sizes = sets.hashes, sets.sizes[active]
    swaps = np.empty((0, len(elements)), np.min_scalar_type(slots))
    for rank in range(slots):
        if not len(active):
            break
        draws = splitmix64(elements + np.uint64((rank + 1) * _ODD_MULTIPLIER % 2**64))
        swap = (rank + ((draws >> 32) * np.uint64(slots - rank) >> 32)).astype(
            swaps.dtype
        )
        # Undo the earlier Fisher-Yates swaps to find which slot is now at the swap position.
        slot = swap.copy()
        for prev_rank in reversed(range(rank)):
            np.putmask(slot, slot == swaps[prev_rank], prev_rank)
        candidates = draws & np.uint64(2**32 - 1) | np.uint64(rank << 32)
        np.minimum.at(
            signatures.reshape(-1), np.repeat(active * slots, sizes) + slot, candidates
        )

        is_active = signatures[active].max(axis=1) == _UNSET
        remaining = np.flatnonzero(np.repeat(is_active, sizes))
        active = active[is_active]
        sizes = sizes[is_active]
        elements = elements[remaining]
        swaps = np.vstack([swaps, swap]).take(remaining, axis=1)
    return signatures


def band_keys(signatures: np.ndarray, band_slots: int) -> np.ndarray:
    """Hash each LSH band of ``band_slots`` slots to a 64-bit key.

    The hash is seeded with the band index so that different bands get different keys.
    """
    n_signatures = len(signatures)
    n_bands = signatures.shape[1] // band_slots
    banded = signatures[:, : n_bands * band_slots].reshape(
        n_signatures, n_bands, band_slots
    )
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for slot in range(band_slots):
        keys = splitmix64(keys + banded[:, :, slot])
    return keys.view(np.int64)


def parity_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Build a parity bitmap per set: a row of 64-bit words in which each element flips one bit.

    Shared elements flip the same bits, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference.
    """
    n_sets, n_bits = len(sets.sizes), 8 * PARITY_BYTES
    bit_idx = (
        np.repeat(np.arange(n_sets) * n_bits, sets.sizes)
        + sets.hashes.view(np.int64) % n_bits
    )
    flip_counts = np.zeros(n_sets * n_bits, np.uint8)
    np.add.at(flip_counts, bit_idx, np.uint8(1))
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(n_sets, n_bits // 64)
