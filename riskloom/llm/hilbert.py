"""Hilbert curve indices in any number of dimensions (Skilling, 2004)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import rows_to_binary

# Maximum bits per key, split across the dimensions, and maximum bits per dimension.
KEY_BITS = 128
AXIS_BITS = 16


class HilbertCurve(NamedTuple):
    """A Hilbert curve over the bounding box from ``lows`` to ``highs``. Points outside are clamped to the box."""

    lows: np.ndarray
    highs: np.ndarray

    def keys(self, points: np.ndarray) -> pa.Array:
        """Return binary sort keys that order the points along the curve."""
        bits = min(KEY_BITS // len(self.lows), AXIS_BITS)
        cells = (points - self.lows) / np.maximum(self.highs - self.lows, 1) * 2**bits
        return rows_to_binary(
            compute_hilbert_indices(cells.clip(0, 2**bits - 1).astype(np.uint16), bits)
        ).cast(pa.binary())


def compute_hilbert_indices(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert index as a row of big-endian bytes, on a grid of ``2 ** bits`` cells per side."""
    axes = cells.T.copy()
    level_masks = [axes.dtype.type(1 << bit) for bit in reversed(range(bits))]
    # From the coarsest level down, reflect or rotate each half so that the curve enters it at its origin.
    for mask in level_masks[:-1]:
        for axis in axes:
            is_upper = axis & mask > 0
            swap_bits = np.where(is_upper, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_upper, mask - 1, swap_bits)
            axis ^= swap_bits
    gray_code = np.concatenate([axes & mask > 0 for mask in level_masks])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
