"""Indexing along the Hilbert space-filling curve, which visits every grid cell in unit steps."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``. Coordinates must be below ``2**bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections at
    each level, decode the Gray code, and interleave the bits of the axes.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("The keys would not fit into 63 bits.")
    axes = cells.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | (((axis >> level) ^ keys) & 1)
    return keys
