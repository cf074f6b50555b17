"""Numerical routines for level-wise tree growth: row and feature sampling, histograms and split selection.

Rows are encoded as ``codes``, one per feature, each ``bin * n_classes + class``. Finding a split only
requires a node's histogram of codes, and histograms are additive across blocks of rows. All sampling
is based on a hash of the row key or node path, so a tree does not depend on how the work is partitioned,
and pruning a deep tree gives exactly the tree that stricter limits would have produced.
"""

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np

from riskloom.forest.trees import LEAF

# The depth used for "unlimited", and the maximum depth at which node ids fit in 64 bits.
MAX_DEPTH = 30
_MAX_ADDRESSABLE_DEPTH = 62

# Sentinel ``held_out`` value for trees that train on all rows.
NO_FOLD = -1

# Minimum gain for a split, so that floating-point error alone cannot cause one.
_MIN_GAIN = 1e-12

# Random samples are drawn by using the top bits of a hash as an index into a lookup table.
_DRAW_BITS = 14
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS,
).astype(np.uint8)

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


class Settings(NamedTuple):
    """Random forest hyperparameters. A ``max_depth`` of 0 means unlimited."""

    n_trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    min_split_rows: int = 2

    @property
    def depth_limit(self) -> int:
        return min(self.max_depth or MAX_DEPTH, _MAX_ADDRESSABLE_DEPTH)


class TreeBundle(NamedTuple):
    """A group of trees that share hyperparameters and train on all rows outside the ``held_out`` fold."""

    tree_ids: range
    settings: Settings
    held_out: int = NO_FOLD


class TrainingLayout:
    """Metadata shared by all trees of a training set: bins per feature, number of classes and random seed."""

    def __init__(self, n_bins: np.ndarray, n_classes: int, seed: int):
        self.n_bins = n_bins
        self.n_classes = n_classes
        self.seed = seed
        self.code_type = np.min_scalar_type(int(n_bins.max()) * n_classes - 1)

    @cached_property
    def feature_draws(self) -> np.ndarray:
        """Precomputed random subsets of candidate features, one subset per column.

        The subset size is the square root of the feature count. Constant features cannot be split and are excluded.
        """
        non_constant = np.flatnonzero(self.n_bins >= min(2, self.n_bins.max()))
        permutations = np.random.default_rng(self.seed).permuted(
            np.tile(non_constant, (2**_DRAW_BITS, 1)), axis=1
        )
        return permutations[:, : math.ceil(math.sqrt(len(self.n_bins)))].T.copy()

    def candidates(self, path_hashes: np.ndarray) -> np.ndarray:
        """Look up each node's candidate split features by its path hash, returning one column per node."""
        return self.feature_draws.take(_top_bits(path_hashes), axis=1)


class Splits(NamedTuple):
    """For each node: the split feature (or ``LEAF``), the highest code routed left, and both children's class counts."""

    feature: np.ndarray
    threshold: np.ndarray
    counts: np.ndarray


def bootstrap_counts(keys: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
    """Return each row's Poisson(1) count in each tree's bootstrap sample, indexed by tree and row."""
    bits = _mix_top_bits(
        keys.view(np.uint64) + (mix(tree_ids) + _SPLITMIX_INCREMENT)[:, None]
    )
    bits >>= 64 - _DRAW_BITS
    return _POISSON_QUANTILES.take(bits.view(np.int64), mode="clip")


def build_histogram(
    codes: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
    weights: np.ndarray,
    candidates: np.ndarray,
    layout: TrainingLayout,
) -> np.ndarray:
    """Build a weighted histogram of codes for each node's candidate features, concatenated in ``candidates`` order."""
    flat_codes = codes.ravel()
    row_offsets = row_idx * codes.shape[1]
    histograms = []
    for features in candidates:
        lengths = layout.n_bins.take(features) * layout.n_classes
        histogram_idx = (lengths.cumsum() - lengths).take(node_idx) + flat_codes.take(
            row_offsets + features.take(node_idx)
        )
        histograms.append(np.bincount(histogram_idx, weights, lengths.sum()))
    return np.concatenate(histograms)


def find_best_splits(
    histogram: np.ndarray,
    candidates: np.ndarray,
    layout: TrainingLayout,
    min_rows: np.ndarray,
) -> Splits:
    """Find each node's valid split with the largest Gini impurity decrease, if any. Ties go to the first split.

    ``min_rows`` has one column per node, holding the minimum rows per leaf and the minimum rows required to split.
    """
    min_leaf_rows, min_split_rows = min_rows
    n_nodes = candidates.shape[1]
    n_classes = layout.n_classes
    n_bins = layout.n_bins.take(candidates.ravel())

    # Each non-empty bin is a possible split point for one node's candidate feature.
    bin_counts = histogram.reshape(-1, n_classes)
    split_points = np.flatnonzero(sum(bin_counts.T) > 0)
    candidate_idx = np.arange(candidates.size).repeat(n_bins).take(split_points)
    node_idx = np.tile(np.arange(n_nodes), len(candidates)).take(candidate_idx)
    left, right, totals = _cumulative_split_counts(
        bin_counts.take(split_points, axis=0), candidate_idx, candidates.size
    )
    parent = totals[:, :n_nodes]

    (n_left, left_purity), (n_right, right_purity), (n_rows, parent_purity) = map(
        _size_and_purity, (left, right, parent)
    )
    purity = np.where(
        np.minimum(n_left, n_right) >= min_leaf_rows.take(node_idx),
        left_purity + right_purity,
        -1,
    )
    best_purity = np.where(
        n_rows >= min_split_rows, parent_purity * (1 + _MIN_GAIN), np.inf
    )
    np.maximum.at(best_purity, node_idx, purity)
    best_idx = np.flatnonzero(purity == best_purity.take(node_idx))
    split_nodes, first_idx = np.unique(node_idx[best_idx], return_index=True)
    selected_idx = best_idx[first_idx]

    splits = Splits(
        np.full(n_nodes, LEAF),
        np.zeros(n_nodes, layout.code_type),
        np.zeros((n_nodes, 2, n_classes), int),
    )
    last_left_bin = (
        split_points[selected_idx]
        - (n_bins.cumsum() - n_bins)[candidate_idx[selected_idx]]
    )
    splits.feature[split_nodes] = candidates.ravel()[candidate_idx[selected_idx]]
    splits.threshold[split_nodes] = (last_left_bin + 1) * n_classes - 1
    splits.counts[split_nodes, 1] = right[:, selected_idx].T
    splits.counts[:, 0] = parent.T - splits.counts[:, 1]
    return splits


def enable_malloc_reuse() -> None:
    """Allocate and free one large array so that glibc reuses memory for NumPy temporaries instead of remapping it."""
    np.empty(2**25 - 2**16, np.uint8)


def _cumulative_split_counts(
    counts: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return inclusive prefix sums, exclusive suffix sums and totals of class counts per contiguous group, as columns."""
    prefix_sums = np.zeros((counts.shape[1], len(counts) + 1))
    prefix_sums[:, 1:] = counts.T.astype(np.int64, order="C").cumsum(axis=1)
    boundary_sums = prefix_sums.take(
        np.bincount(group_ids + 1, minlength=n_groups + 1).cumsum(), axis=1
    )
    start_sums = boundary_sums.take(group_ids, axis=1)
    end_sums = boundary_sums.take(group_ids + 1, axis=1)
    return (
        prefix_sums[:, 1:] - start_sums,
        end_sums - prefix_sums[:, 1:],
        np.diff(boundary_sums),
    )


def _size_and_purity(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and ``row count * (1 - Gini impurity)`` for each column of class counts."""
    size = counts.sum(axis=0)
    return size, np.einsum("ij,ij->j", counts, counts) / np.maximum(size, 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash the values with one step of the SplitMix64 generator."""
    bits = _mix_top_bits(values.astype(np.uint64, copy=False) + _SPLITMIX_INCREMENT)
    return bits ^ (bits >> 31)


def _mix_top_bits(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, skipping the last xorshift, which does not affect the top bits."""
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    return bits


def _top_bits(bits: np.ndarray) -> np.ndarray:
    return (bits >> (64 - _DRAW_BITS)).view(np.int64)
