"""Distributed connected components for graphs too large for one machine, including high-degree nodes.

Nodes are hash-partitioned. In each iteration, every partition finds the components of its incident edges
and replaces them with two-level stars: each node points to the component's smallest node in the same
partition, and only that node points to the component's overall minimum. This bounds a node's degree by the
partition size plus the number of partitions (Park et al., 2016). Iteration stops when no edge changes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.runtime import materialize, get_shuffle_partitions

NODES_PER_PARTITION = 2**19


def connected_components(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Return (node, root) for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has BIGINT columns ``node`` and ``neighbour``. High-degree nodes should go in ``neighbour``.
    ``n_nodes`` is an upper bound on the node count. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    n_partitions = max(
        math.ceil(n_nodes / NODES_PER_PARTITION),
        get_shuffle_partitions(edges.sparkSession),
    )

    def run_iteration(edges: DataFrame, target_partitions: str) -> DataFrame:
        partition_exprs = (
            f"pmod(xxhash64({endpoint}), {n_partitions}) AS {endpoint}_part"
            for endpoint in ("node", "neighbour")
        )
        partitioned_df = edges.selectExpr(
            "node", "neighbour", *partition_exprs
        ).selectExpr("*", f"{target_partitions} AS part")
        schema = "node BIGINT, neighbour BIGINT, root BIGINT, at_home BOOLEAN, changed BOOLEAN"
        return partitioned_df.groupBy("part").applyInArrow(_contract_to_stars, schema)

    stars_df = run_iteration(edges.where("node != neighbour"), "node_part")
    while True:
        stars_df = materialize(
            run_iteration(
                stars_df, "explode(array_distinct(array(node_part, neighbour_part)))"
            )
        )
        if not stars_df.where("changed").count():
            return stars_df.where("at_home").select("node", "root")


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(n_nodes)`` to the smallest node in its component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [edges["node"].to_numpy(), edges["neighbour"].to_numpy()]
    )
    nodes, first_indices, endpoint_ids = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    partitions = np.concatenate(
        [edges["node_part"].to_numpy(), edges["neighbour_part"].to_numpy()]
    )[first_indices]
    left, right = endpoint_ids.reshape(2, -1)
    roots = find_component_roots(len(nodes), left, right)
    local_ids = np.arange(len(nodes))
    _, group_mins, group_ids = np.unique(
        partitions * len(nodes) + roots, return_index=True, return_inverse=True
    )
    parents = np.where(group_mins[group_ids] == local_ids, roots, group_mins[group_ids])
    stars = {
        "node": nodes,
        "neighbour": nodes[parents],
        "root": nodes[roots],
        "at_home": partitions == edges["part"][0].as_py(),
        "changed": np.full(len(nodes), not np.array_equal(parents[left], right)),
    }
    return pa.table(stars).filter(roots != local_ids)
