"""Exact Shapley values for a forest's predicted probability.

The value of a feature subset is the forest's output when splits on all other features follow both
children, weighted by training row count. For a given leaf and each feature on its path, let
``follows`` indicate whether the row satisfies that feature's split conditions and ``cover`` be the
fraction of training rows that do. The feature's Shapley value for that leaf is then

    leaf value * (follows - cover) * integral over t from 0 to 1 of the other features' factors,

where a factor is ``cover + t * (follows - cover)``. The integrand is a polynomial, so Gauss-Legendre
quadrature is exact with a few points, and a single tree traversal handles all leaves. Based on
Yu et al., "Linear TreeShap" (NeurIPS 2022).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.forest.classifier import Classifier, Explainer
from riskloom.forest.trees import LEAF, Forest, to_list_array, to_matrix
from riskloom.frames import with_columns

# Impacts below this magnitude are floating-point error and are reported as 0.
IMPACT_TOLERANCE = 1e-12

_ROWS_PER_BATCH = 2048


class _PathCondition(NamedTuple):
    """One feature's accumulated split conditions on the current path. ``credit`` is ``(follows - cover) / factor``."""

    follows: np.ndarray | bool = True
    cover: float = 1.0
    factor: np.ndarray | float = 1.0
    credit: np.ndarray | float = 0.0


def make_shapley_explainer(classifier: Classifier) -> Explainer:
    """Return an explainer that adds ``impacts``: each feature's Shapley value for the predicted class.

    The impacts sum to the predicted probability minus the class's base value.
    """
    n_trees = classifier.n_trees

    def compute_bundle_impacts(forest: Forest, rows: pa.RecordBatch) -> np.ndarray:
        impacts = compute_shapley_values(
            forest, to_matrix(rows["values"]), rows["class_no"].to_numpy()
        )
        return impacts * (len(forest.roots) / n_trees)

    def finalise_impacts(sums: np.ndarray, _: pa.RecordBatch) -> pa.ListArray:
        return to_list_array(np.where(np.abs(sums) < IMPACT_TOLERANCE, 0, sums))

    def explain(rows: DataFrame) -> DataFrame:
        return classifier.sum_over_trees(
            rows,
            "impacts ARRAY<DOUBLE>",
            len(classifier.features),
            compute_bundle_impacts,
            finalise_impacts,
        )

    return explain


def with_feature_values(rows: DataFrame) -> DataFrame:
    """Add the forest's encoded input values as ``feature_values``. Can be used as an explainer."""
    return with_columns(rows, feature_values="values")


def compute_shapley_values(
    forest: Forest, values: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return Shapley values of shape (rows, features) for the probability of each row's class."""
    n_batches = math.ceil(len(values) / _ROWS_PER_BATCH)
    batches = zip(np.array_split(values, n_batches), np.array_split(classes, n_batches))
    return np.vstack([_compute_impacts(forest, *batch) for batch in batches])


def _compute_impacts(
    forest: Forest, values: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    degree = min(len(forest.forks_by_depth), values.shape[1])
    points, weights = np.polynomial.legendre.leggauss(max(1, math.ceil(degree / 2)))
    t = (points[:, None] + 1) / 2
    integrands = np.zeros((values.shape[1], len(t), len(values)))
    walker = _TreeWalker(forest, values.T.copy(), classes, t, integrands)
    for root in forest.roots:
        walker.walk(root, np.ones((len(t), len(values))), {})
    return sum(
        weight / 2 * integrands[:, i] for i, weight in enumerate(weights)
    ).T / len(forest.roots)


class _TreeWalker(NamedTuple):
    """Traverses trees for a batch of rows, accumulating ``integrands`` at the quadrature points ``t``.

    A recursive closure would create a reference cycle, keeping these arrays, the record batch and the
    forest alive until the next garbage collection, which array operations rarely trigger.
    """

    forest: Forest
    columns: np.ndarray
    classes: np.ndarray
    t: np.ndarray
    integrands: np.ndarray

    def walk(
        self, node: int, factors: np.ndarray, path: dict[int, _PathCondition]
    ) -> np.ndarray:
        """Return the sum, over the leaves under ``node``, of the leaf value times all factors on the leaf's path."""
        forest, columns, classes, t, integrands = self
        feature = forest.feature[node]
        if feature == LEAF:
            return factors * forest.shares[node].take(classes)
        previous = path.get(feature, _PathCondition())
        other_factors = factors / previous.factor if feature in path else factors
        goes_left = columns[feature] <= forest.threshold[node]
        child_sums = []
        for child, child_mask in zip(forest.children[node], (goes_left, ~goes_left)):
            follows = previous.follows & child_mask
            cover = previous.cover * forest.sizes[child] / forest.sizes[node]
            delta = follows - cover
            factor = cover + t * delta
            condition = _PathCondition(follows, cover, factor, delta / factor)
            child_sum = self.walk(
                child, other_factors * factor, path | {feature: condition}
            )
            # If the path already split on this feature, subtract the earlier contribution to avoid double counting.
            integrands[feature] += child_sum * (
                condition.credit - previous.credit
                if feature in path
                else condition.credit
            )
            child_sums.append(child_sum)
        return child_sums[0] + child_sums[1]
