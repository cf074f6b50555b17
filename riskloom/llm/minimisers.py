"""Super-k-mers (runs of consecutive windows that share a minimiser) and partition keys that co-locate equal windows.

A window's minimiser is its n-gram with the smallest hash, with ties going to the leftmost. Equal windows
have it at the same offset, so any substring determined by that offset is a valid partition key. With a
stride of ``s``, up to ``s`` adjacent windows share one key: the hash of the range where they all overlap.
The largest stride keys on the minimiser itself, and a stride of 1 keys on the whole window.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from riskloom.llm.arrays import GOLDEN_RATIO, changes, concat_ranges

_BLOCK_SIZE = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)


class SymbolSequence(NamedTuple):
    """A shard's texts concatenated into one sequence of symbols (bytes or words)."""

    codes: np.ndarray  # integer code of each symbol; equal symbols have equal codes
    grams: np.ndarray  # 64-bit value of the n-gram starting at each symbol
    starts: np.ndarray  # index of each text's first symbol
    stops: np.ndarray
    pack: Callable[[int, int], bytes]  # serializes a range of symbols losslessly


class Pieces(NamedTuple):
    """Runs of windows, each with its first window's position, its window count and its minimiser's position."""

    firsts: np.ndarray
    counts: np.ndarray
    minimisers: np.ndarray

    def where(self, mask: np.ndarray) -> "Pieces":
        """Return the pieces selected by ``mask``."""
        return Pieces(*(column[mask] for column in self))


def split_super_k_mers(
    symbols: SymbolSequence, window_size: int, gram_size: int
) -> Pieces:
    """Group all windows that lie within a single text into maximal runs with the same minimiser."""
    grams_per_window = window_size - gram_size + 1
    n_windows = len(symbols.grams) - (window_size - gram_size)
    is_long_enough = symbols.stops - symbols.starts >= window_size
    valid_starts = symbols.starts[is_long_enough]
    valid_stops = symbols.stops[is_long_enough] - window_size + 1
    if not len(valid_starts):
        return Pieces(valid_starts, valid_starts, valid_starts)
    run_starts, minimisers = [], []
    for block_start in range(0, n_windows, _BLOCK_SIZE):
        # Overlap the previous block by one window to detect runs that continue across the boundary.
        overlap = min(block_start, 1)
        minima = _sliding_minimum(
            symbols.grams,
            block_start - overlap,
            min(block_start + _BLOCK_SIZE, n_windows),
            grams_per_window,
        )
        change_points = np.flatnonzero(changes(minima))[overlap:]
        run_starts.append(change_points + block_start - overlap)
        minimisers.append((minima[change_points] & _POSITION_MASK).view(np.int64))
    run_starts = np.concatenate(run_starts)
    minimisers = np.concatenate(minimisers)
    boundaries = np.sort(np.concatenate([run_starts, valid_starts, valid_stops]))
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    is_within_text = np.searchsorted(valid_starts, starts, "right") > np.searchsorted(
        valid_stops, starts, "right"
    )
    runs = Pieces(
        starts, counts, minimisers[np.searchsorted(run_starts, starts, "right") - 1]
    )
    return runs.where(is_within_text & (counts > 0))


def split(
    symbols: SymbolSequence, pieces: Pieces, window_size: int, stride: int
) -> tuple[Pieces, np.ndarray]:
    """Split pieces every ``stride`` symbols, counting back from the minimiser. Return the parts and their keys."""
    last_windows = pieces.firsts + pieces.counts - 1
    min_steps = (pieces.minimisers - last_windows) // stride
    max_steps = (pieces.minimisers - pieces.firsts) // stride
    parent_idx = np.repeat(np.arange(len(last_windows)), max_steps - min_steps + 1)
    key_starts = pieces.minimisers[parent_idx] - stride * concat_ranges(
        min_steps, max_steps - min_steps + 1
    )
    starts = np.maximum(pieces.firsts[parent_idx], key_starts - stride + 1)
    parts = Pieces(
        starts,
        np.minimum(last_windows[parent_idx], key_starts) - starts + 1,
        pieces.minimisers[parent_idx],
    )
    return parts, fingerprint_ranges(
        symbols, key_starts, key_starts + window_size - stride + 1
    )


def fingerprint_ranges(
    symbols: SymbolSequence, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a signed 64-bit hash of each range of symbols."""
    data = symbols.codes.tobytes()
    item_size = symbols.codes.itemsize
    spans = map(slice, (starts * item_size).tolist(), (stops * item_size).tolist())
    return np.fromiter(
        map(xxh3_64_intdigest, map(data.__getitem__, spans)), np.uint64, len(starts)
    ).view(np.int64)


def _sliding_minimum(
    grams: np.ndarray, start: int, stop: int, grams_per_window: int
) -> np.ndarray:
    """Return the minimum (n-gram hash, position) of each window from ``start`` to ``stop``, packed into a uint64."""
    gram_stop = stop + grams_per_window - 1
    minima = (grams[start:gram_stop] * GOLDEN_RATIO & ~_POSITION_MASK) | np.arange(
        start, gram_stop, dtype=np.uint64
    )
    covered = 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima
