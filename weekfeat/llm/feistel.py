"""A keyed permutation of an integer range of any size, computed without a lookup table or a sort."""

from __future__ import annotations

import hashlib

import numpy as np

from weekfeat.llm.arrays import combine_hashes

_N_SUBKEYS = 8


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each index to its position in the permutation of ``range(size)`` defined by ``key``.

    A Feistel network permutes integers of an even bit width. It is reapplied to any result that is out of range
    (cycle walking), which takes fewer than four iterations on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"numbers must be from 0 to {size - 1}")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    half_mask = np.uint64((1 << half_bits) - 1)
    subkeys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _N_SUBKEYS), dtype="<u8"
    )
    positions = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & half_mask
        for subkey in subkeys:
            left, right = right, left ^ (combine_hashes(right, subkey) & half_mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)
