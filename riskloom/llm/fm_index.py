"""FM-index over a sequence of word codes (Ferragina and Manzini, 2000), with vectorized phrase search."""

import numpy as np

from riskloom.llm.arrays import changes, counts_to_offsets, stable_argsort

SUFFIX_SAMPLE_INTERVAL = 8


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).view(np.int64)

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Wavelet tree for symbol rank queries. Each level is a single bit vector, with all left children first."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for shift in range((n_symbols - 1).bit_length()):
            is_right = (symbols >> shift & 1).astype(bool)
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        # Levels start from the least significant bit, so the leaves end up sorted by symbol.
        self.smaller = counts_to_offsets(np.bincount(symbols, minlength=n_symbols))

    def ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position."""
        for shift, level in enumerate(self._levels):
            positions = self._descend(level, positions, symbols >> shift & 1)
        return positions - self.smaller[symbols]

    def sorted_places(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to its index after a stable sort: its symbol's rank plus the number of smaller symbols."""
        for level in self._levels:
            positions = self._descend(level, positions, level.bits(positions))
        return positions

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        n_ones = level.ranks(positions)
        return np.where(is_right, level.zeros + n_ones, positions - n_ones)


class FmIndex:
    """FM-index over ``symbols``, whose values lie in ``[1, n_symbols)``. Rows correspond to the sorted suffixes."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._transform = WaveletTree(symbols[suffix_array - 1], n_symbols)
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, stops: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[stop - length : stop]``; return its first row and count."""
        bounds = self._transform.smaller[symbols[stops - 1] + [[0], [1]]]
        active = np.flatnonzero((bounds[0] < bounds[1]) & (lengths > 1))
        n_matched = 1
        while len(active):
            n_matched += 1
            next_symbols = symbols[stops[active] - n_matched]
            new_bounds = self._transform.smaller[next_symbols] + self._transform.ranks(
                next_symbols, bounds.take(active, axis=1)
            )
            bounds[:, active] = new_bounds
            active = active[
                (new_bounds[0] < new_bounds[1]) & (lengths[active] > n_matched)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.bits(rows) == 1
            positions[active[is_sampled]] = (
                self._samples[self._sampled.ranks(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_places(rows[~is_sampled])
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The input must end in a unique 0."""
    last = len(symbols) - 1
    base = max(len(symbols), int(symbols.max()) + 1)
    order = np.arange(last + 1)
    tied = np.arange(last + 1)
    ranks = symbols.astype(np.int64)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks[np.minimum(suffixes + step, last)]
        key_order = stable_argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = changes(keys[key_order])
        order[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_group_start
        )
        tied = tied.compress(~(is_group_start & np.roll(is_group_start, -1)))
        step = 2 * step
    return order
