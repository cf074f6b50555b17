"""Exact inner products of integer vectors, and conservative bounds on them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores that overflow int64 are clamped to plus or minus this value.
OVERFLOW_SENTINEL = 2**63 - 1

# Doubles represent all integers below this limit exactly. Their rounding error, relative to a sum of
# absolute values, is far below the tolerance.
_MAX_EXACT_DOUBLE_INT = 2**53
ROUNDING_TOLERANCE = 1e-9


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Convert vectors to a matrix, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    vectors = pc.list_slice(vectors, 0, width) if width else vectors
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise inner products of left and right rows, exact unless clamped to ``OVERFLOW_SENTINEL``."""
    left, right = _align_widths(left, right)
    scores = left.astype(float) @ right.T.astype(float)
    l1_norms = np.abs(left, dtype=float).sum(axis=1)
    max_norms = np.abs(right, dtype=float).max(axis=1, initial=0)
    if l1_norms.max(initial=0) * max_norms.max(initial=0) < _MAX_EXACT_DOUBLE_INT:
        return scores.astype(np.int64)
    may_be_inexact = np.outer(l1_norms, max_norms) >= _MAX_EXACT_DOUBLE_INT
    scores = np.where(may_be_inexact, 0, scores).astype(np.int64)
    for row in np.flatnonzero(may_be_inexact.any(axis=1)):
        exact_scores = right[may_be_inexact[row]].astype(object) @ left[row].astype(
            object
        )
        scores[row, may_be_inexact[row]] = exact_scores.clip(
            -OVERFLOW_SENTINEL, OVERFLOW_SENTINEL
        )
    return scores


def product_bounds(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each vector's score with any point in each bounding box, by interval arithmetic."""
    vectors, lows, highs = (
        matrix.astype(float) for matrix in _align_widths(vectors, lows, highs)
    )
    centres = (highs + lows) / 2
    radii = (highs - lows) / 2
    midpoints = vectors @ centres.T
    margins = (
        np.abs(vectors) @ (radii + ROUNDING_TOLERANCE * (radii + np.abs(centres))).T
    )
    clamp_limit = np.nextafter(float(OVERFLOW_SENTINEL), 0)
    return np.minimum(midpoints - margins, clamp_limit), np.maximum(
        midpoints + margins, -clamp_limit
    )


def checked_score(score_expr: str) -> str:
    """Wrap a SQL score expression so that overflow fails the job instead of returning a wrong value."""
    error_message = "a score is too large for 64 bits: quantize with a smaller scale"
    return f"IF(abs({score_expr}) < {OVERFLOW_SENTINEL}L, {score_expr}, raise_error('{error_message}'))"


def _align_widths(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate matrices to the smallest width. Missing components are zeros, so they do not affect the product."""
    width = min(matrix.shape[1] for matrix in matrices)
    return [matrix[:, :width] for matrix in matrices]
