"""T-occurrence search over one block of sets using DivideSkip (Li, Lu and Lu, 2008).

An indexed set (a member) shares ``T`` elements with a query if it appears in ``T`` of the query's posting
lists. The lists are divided into long and short ones. A heap merges the short lists, skipping members that
cannot appear in enough of them, and the remaining candidates are looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np

from riskloom.llm.arrays import changes

# Cost of merging relative to probing, taken from the paper. Determines the number of long lists.
MERGE_COST = 0.0085
PROBES_PER_BATCH = 2**18


class InvertedIndex:
    """Inverted index over non-empty sets of hashes. ``groups`` holds each member's group ID, in ascending order."""

    def __init__(self, sets: Sequence[np.ndarray], groups: np.ndarray):
        self.sizes = np.array([len(elements) for elements in sets])
        self._group_stops = np.searchsorted(groups, groups, "right")
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        is_list_start = changes(elements[order])
        self._elements = elements[order[is_list_start]]
        self._offsets = np.append(np.flatnonzero(is_list_start), len(order))
        self._members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        # Flatten all posting lists into one sorted array so that binary searches can be vectorized.
        self._postings = (np.cumsum(is_list_start) - 1) * len(sets) + self._members

    def similar(
        self, query: np.ndarray, threshold: Fraction, min_overlap: int, excluded: range
    ) -> Iterator[tuple[int, int]]:
        """Yield (member, overlap) for the first member of each group whose Jaccard similarity meets the threshold.

        The search does not look for members in ``excluded`` or those sharing fewer than ``min_overlap`` elements.
        """
        indices = np.minimum(
            np.searchsorted(self._elements, query), len(self._elements) - 1
        )
        list_ids = indices[self._elements[indices] == query]
        if len(list_ids) < min_overlap:
            return
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        list_ids = list_ids[np.argsort(-lengths, kind="stable")]
        n_long = min(
            int(min_overlap / (MERGE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long_lists = np.sort(list_ids[:n_long])
        short_lists = list_ids[n_long:]
        bounds = list(
            zip(
                self._offsets[short_lists].tolist(),
                self._offsets[short_lists + 1].tolist(),
            )
        )
        merger = MergeSkip(
            memoryview(self._members), bounds, min_overlap - n_long, excluded
        )
        batch_size = 1
        while candidates := list(islice(merger, batch_size)):
            members, overlaps = np.array(candidates).T
            overlaps = overlaps + self._probe(long_lists, members)
            union_sizes = len(query) + self.sizes[members] - overlaps
            is_similar = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            members = members[is_similar]
            overlaps = overlaps[is_similar]
            is_first_in_group = changes(self._group_stops[members])
            yield from zip(
                members[is_first_in_group].tolist(),
                overlaps[is_first_in_group].tolist(),
            )
            if len(members):
                merger.skip_to(int(self._group_stops[members[-1]]))
            batch_size = min(2 * batch_size, PROBES_PER_BATCH // (n_long + 1) + 1)

    def _probe(self, list_ids: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each member."""
        probe_keys = list_ids[:, None] * len(self.sizes) + members
        indices = np.minimum(
            np.searchsorted(self._postings, probe_keys), len(self._postings) - 1
        )
        return np.count_nonzero(self._postings[indices] == probe_keys, axis=0)


class MergeSkip:
    """Iterator of (member, count) for members in at least ``min_count`` posting lists, skipping ``excluded``.

    Each posting list is a sorted slice of ``members``, given by a (start, stop) pair in ``bounds``.
    """

    def __init__(
        self,
        members: Sequence[int],
        bounds: Sequence[tuple[int, int]],
        min_count: int,
        excluded: range,
    ):
        self._members = members
        self._needed = min_count
        self._unwanted = excluded
        self._heap = [(members[start], start, stop) for start, stop in bounds]
        heapq.heapify(self._heap)

    def __iter__(self) -> "MergeSkip":
        return self

    def __next__(self) -> tuple[int, int]:
        heap = self._heap
        while len(heap) >= self._needed:
            member, popped = heap[0][0], []
            if member in self._unwanted:
                self.skip_to(self._unwanted.stop)
                continue
            while heap and heap[0][0] == member:
                popped.append(heapq.heappop(heap))
            if len(popped) >= self._needed:
                self._advance(popped, member + 1)
                return member, len(popped)
            # Members smaller than the head of the next list appear in too few lists and can be skipped.
            while len(popped) < self._needed - 1:
                popped.append(heapq.heappop(heap))
            self._advance(popped, heap[0][0])
        raise StopIteration

    def skip_to(self, member: int) -> None:
        """Advance all cursors past the members smaller than ``member``."""
        while self._heap and self._heap[0][0] < member:
            self._advance([heapq.heappop(self._heap)], member)

    def _advance(self, cursors: list[tuple[int, int, int]], member: int) -> None:
        for _, position, stop in cursors:
            if (position := bisect_left(self._members, member, position, stop)) < stop:
                heapq.heappush(self._heap, (self._members[position], position, stop))
