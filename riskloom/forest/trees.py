"""Forest representations: flat arrays for use inside tasks, and a table with one row per tree for storage."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1

# (row, tree) pairs traversed per batch: large enough to amortise NumPy call overhead, small enough to fit in cache.
_TRAVERSAL_BATCH_SIZE = 2**14


@dataclass
class Forest:
    """The nodes of all trees as flat arrays. A row goes to the left child if its value is at most the threshold.

    Missing values go to the right child. A leaf has the feature ``LEAF`` and points to itself as both children.
    """

    tree_ids: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, trees: pa.Table, features: Sequence[str]) -> "Forest":
        """Build a forest from a table of ``tree_id`` and ``nodes``, where child indices are local to each tree."""
        trees = trees.sort_by("tree_id")
        node_counts = pc.list_value_length(trees["nodes"]).to_numpy().astype(np.int64)
        roots = node_counts.cumsum() - node_counts
        nodes = trees["nodes"].combine_chunks().flatten()
        is_leaf = nodes.field("left_child").is_null().to_numpy(zero_copy_only=False)
        feature = (
            pc.index_in(nodes.field("feature"), pa.array(features))
            .fill_null(LEAF)
            .to_numpy()
        )
        if (feature[~is_leaf] == LEAF).any():
            raise ValueError(f"the trees split on features other than {list(features)}")
        local_children = np.column_stack(
            [nodes.field(side).fill_null(0) for side in ("left_child", "right_child")]
        )
        return cls(
            trees["tree_id"].to_numpy(),
            roots,
            np.where(is_leaf, LEAF, feature).astype(np.int64),
            nodes.field("threshold").to_numpy(zero_copy_only=False),
            np.where(
                is_leaf[:, None],
                np.arange(len(nodes))[:, None],
                local_children + roots.repeat(node_counts)[:, None],
            ),
            nodes.field("class_counts").flatten().to_numpy().reshape(len(nodes), -1),
        )

    def to_arrow(self, features: Sequence[str]) -> pa.RecordBatch:
        """Serialise to the format read by ``from_arrow``, dropping trees whose bootstrap sample was empty."""
        order = np.argsort(self.tree_no, kind="stable")
        offsets = np.concatenate([[0], np.bincount(self.tree_no).cumsum()]).astype(
            np.int32
        )
        local_index = (np.argsort(order) - offsets[self.tree_no]).astype(np.int32)
        is_leaf = self.feature[order] == LEAF
        fields = {
            "feature": pa.array(features).take(
                pa.array(self.feature[order], mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold[order], pa.float64(), mask=is_leaf),
            "left_child": pa.array(local_index[self.children[order, 0]], mask=is_leaf),
            "right_child": pa.array(local_index[self.children[order, 1]], mask=is_leaf),
            "class_counts": to_list_array(self.counts[order]),
        }
        nodes = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )
        return pa.record_batch({"tree_id": self.tree_ids, "nodes": nodes}).filter(
            self.sizes[self.roots] > 0
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of training rows that reached each node."""
        return self.counts.sum(axis=1)

    @cached_property
    def shares(self) -> np.ndarray:
        """The class proportions of the training rows at each node."""
        return self.counts / np.maximum(self.sizes, 1)[:, None]

    @cached_property
    def forks_by_depth(self) -> list[np.ndarray]:
        """The split (non-leaf) nodes grouped by depth, starting at the roots."""
        levels, nodes = [], self.roots
        while len(split_nodes := nodes[self.feature[nodes] != LEAF]):
            levels.append(split_nodes)
            nodes = self.children[split_nodes].ravel()
        return levels

    @cached_property
    def tree_no(self) -> np.ndarray:
        """The index in ``roots`` of each node's tree."""
        tree_indices = np.zeros(len(self.feature), np.int64)
        tree_indices[self.roots] = np.arange(len(self.roots))
        for split_nodes in self.forks_by_depth:
            tree_indices[self.children[split_nodes]] = tree_indices[split_nodes, None]
        return tree_indices

    def leaves(
        self, values: np.ndarray, roots: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf index reached by each row of ``values``."""
        roots = self.roots if roots is None else roots
        flat_values = values.ravel()
        children = self.children.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        trees_per_batch = max(1, _TRAVERSAL_BATCH_SIZE // max(1, len(values)))
        for start in range(0, len(roots), trees_per_batch):
            node = roots[start : start + trees_per_batch, None].repeat(
                len(values), axis=1
            )
            for _ in self.forks_by_depth:
                goes_left = flat_values.take(
                    row_offsets + self.feature.take(node)
                ) <= self.threshold.take(node)
                node = children.take(node + node + ~goes_left)
            yield from node

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Return soft votes of shape (rows, classes): the leaf class proportions summed over all trees."""
        return sum(self.shares.take(leaves, axis=0) for leaves in self.leaves(values))

    def impurity_shares(self, n_features: int) -> np.ndarray:
        """Return each feature's row-weighted Gini impurity decrease, normalised per tree and summed over all trees."""
        impurity = self.sizes * (1 - (self.shares**2).sum(axis=1))
        split_nodes = np.flatnonzero(self.feature != LEAF)
        decrease = np.maximum(
            impurity[split_nodes] - impurity[self.children[split_nodes]].sum(axis=1), 0
        )
        tree_total = np.bincount(self.tree_no[split_nodes], decrease)[
            self.tree_no[split_nodes]
        ]
        return np.bincount(
            self.feature[split_nodes],
            decrease / np.where(tree_total > 0, tree_total, 1),
            n_features,
        ).astype(float)


def to_list_array(
    matrix: np.ndarray | pa.Array, width: int | None = None
) -> pa.ListArray:
    """Convert a matrix, or a flat Arrow array with ``width`` values per row, to an Arrow list array."""
    if width is None:
        matrix, width = matrix.ravel(), matrix.shape[1]
    return pa.ListArray.from_arrays(
        np.arange(0, len(matrix) + 1, width, dtype=np.int32), matrix
    )


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists of doubles to a matrix. Nulls become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )
