"""A keyed permutation of 0 ... n - 1 that any task can evaluate at any index, without a lookup table or a sort."""

from __future__ import annotations

import numpy as np

from landfall.llm.batches import GOLDEN, mix64

_ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply the keyed permutation of ``[0, size)`` to ``indices``, or its inverse if ``inverse`` is set.

    A Feistel network permutes the smallest domain of 4 ** h values that covers ``size``. Out-of-range outputs are
    permuted again until they are in range (cycle-walking), which takes fewer than four passes on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"numbers must lie in 0 ... {size - 1}")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    keys = mix64(
        mix64(np.full(_ROUNDS, key % 2**64, np.uint64))
        + np.arange(_ROUNDS, dtype=np.uint64) * GOLDEN
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in keys[::-1] if inverse else keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        permuted[pending] = (right << half_bits) | left
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
