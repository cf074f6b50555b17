"""Shared NumPy and Arrow helpers that operators run on executors."""

import numpy as np
import pyarrow as pa

# Odd constants from the SplitMix64 generator, used as multipliers.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += hashes[shift : shift + n_ngrams]
    return ngram_hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find(sorted_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_hashes``, or -1. A bitmap prefilter skips the search for most misses."""
    indices = np.full(len(values), -1)
    bitmap = np.zeros(2**18, bool)
    bitmap[sorted_hashes.view(np.uint64) >> 46] = True
    candidates = np.flatnonzero(bitmap[(values.view(np.uint64) >> 46).view(np.int64)])
    nearest = np.minimum(
        np.searchsorted(sorted_hashes, values[candidates]), len(sorted_hashes) - 1
    )
    indices[candidates] = np.where(
        sorted_hashes[nearest] == values[candidates], nearest, -1
    )
    return indices


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integers, using a plain sort when key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to fixed-size binary values so that Arrow can sort them."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a compressed Arrow IPC stream that can be stored as a single binary value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, boundaries: np.ndarray = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, sorted by start. Spans that only touch at a boundary are not merged."""
    order = stable_argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] + np.isin(starts[1:], boundaries) > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]
