"""A bitmap filter for the Jaccard join that prunes blocks where a set cannot match, with no false negatives.

A sketch is a bitmap in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020). Shared shingles cancel
out, so the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
This holds regardless of shingle frequency, e.g. for templated pages, where prefix filtering is ineffective.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Minimum number of sketch bits for each shingle by which two matching sets may differ.
BITS_PER_DIFFERENCE = 5

PROBE_SCHEMA = "block BIGINT, row BIGINT, weight BIGINT, label BIGINT, overlap BIGINT"

_NO_PARTNER = np.iinfo(np.int64).max


def build_sketch(shingles: np.ndarray, threshold: Fraction) -> bytes:
    """Build the sketch of a set of hashes. Its length is a power of two, so it can be XOR-folded to a shorter one."""
    max_differences = 2 * len(shingles) * (1 - threshold) / (1 + threshold)
    n_bits = (
        1 << max(math.ceil(BITS_PER_DIFFERENCE * max_differences) - 1, 63).bit_length()
    )
    return np.packbits(
        np.bincount(shingles.view(np.int64) >> 16 & n_bits - 1, minlength=n_bits) & 1
    ).tobytes()


def screen(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``PROBE_SCHEMA`` rows for probes that may match, with the ``overlap`` their smallest candidate requires.

    Each input row holds a list of ``sets``. A ``block``'s first row lists its members, and any later rows list probes.
    """
    current_block = members = None
    for batch in batches:
        for block, sets in zip(batch["block"].to_pylist(), batch["sets"]):
            if block != current_block:
                current_block, members = block, _Sets(sets.values)
                continue
            probes = _Sets(sets.values)
            overlaps = probes.least_overlaps(members, threshold)
            if len(candidate_indices := np.flatnonzero(overlaps != _NO_PARTNER)):
                probe_columns = {
                    name: sets.values.field(name).take(candidate_indices)
                    for name in ("row", "weight", "label")
                }
                yield pa.record_batch(
                    {
                        "block": np.full(len(candidate_indices), current_block),
                        **probe_columns,
                        "overlap": overlaps[candidate_indices],
                    }
                )


class _Sets:
    """Up to one block of shingle sets, grouped by sketch length."""

    def __init__(self, sets: pa.StructArray):
        self.rows, self.labels, self.sizes = (
            sets.field(name).to_numpy() for name in ("row", "label", "n_shingles")
        )
        self._sketches, self.folded = sets.field("sketch"), cache(self._folded)
        n_words = pc.binary_length(self._sketches).to_numpy() // 8
        self.groups = {
            length: np.flatnonzero(n_words == length)
            for length in set(n_words.tolist())
        }

    def least_overlaps(self, others: "_Sets", threshold: Fraction) -> np.ndarray:
        """Return each set's minimum required overlap with any of ``others`` that passes the bitmap filter."""
        numerator, denominator = threshold.as_integer_ratio()
        size_sums = self.sizes[:, None] + others.sizes
        required_overlap = -(-numerator * size_sums // (numerator + denominator))
        is_candidate = (self.labels[:, None] != others.labels) & (
            self.rows[:, None] != others.rows
        )
        is_candidate &= required_overlap <= np.minimum(
            self.sizes[:, None], others.sizes
        )
        for length, indices in self.groups.items():
            for other_length, other_indices in others.groups.items():
                if is_candidate[pairs := np.ix_(indices, other_indices)].any():
                    min_length = min(length, other_length)
                    word_pairs = zip(
                        self.folded(length, min_length),
                        others.folded(other_length, min_length),
                    )
                    hamming_distances = sum(
                        (
                            np.bitwise_count(left[:, None] ^ right)
                            for left, right in word_pairs
                        ),
                        np.int32(0),
                    )
                    is_candidate[pairs] &= (
                        hamming_distances <= (size_sums - 2 * required_overlap)[pairs]
                    )
        return np.where(is_candidate, required_overlap, _NO_PARTNER).min(axis=1)

    def _folded(self, length: int, target_length: int) -> np.ndarray:
        """XOR-fold a group's sketches to ``target_length`` 64-bit words, returning one row per word."""
        words = np.frombuffer(
            b"".join(self._sketches.take(self.groups[length]).to_pylist()), np.uint64
        )
        return np.bitwise_xor.reduce(
            words.reshape(-1, length // target_length, target_length), axis=1
        ).T.copy()
