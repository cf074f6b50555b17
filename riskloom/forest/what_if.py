"""What-if analysis: score each row with one feature changed at a time, for every candidate value of that feature.

The modified rows (scenarios) are materialised only inside a task, a few thousand at a time. Their votes are
summed across tree bundles like any other votes, and the task outputs only the best change for each class.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.forest.classifier import TIE_TOLERANCE, Classifier, Explainer
from riskloom.forest.trees import Forest, to_list_array, to_matrix

# Changes within this tolerance of the highest probability count as tied for best.
PROBABILITY_TOLERANCE = 1e-12

_SCENARIOS_PER_BATCH = 2**13
_WHAT_IF_SCHEMA = (
    "what_if ARRAY<STRUCT<n_flips: INT, best_probability: DOUBLE, change_no: INT>>"
)


class FeatureChange(NamedTuple):
    """An alternative ``value`` for a feature, as a number or category code, and the ``answer`` it represents."""

    feature: str
    value: float
    answer: str


def make_what_if_explainer(
    classifier: Classifier, changes: Sequence[FeatureChange]
) -> Explainer:
    """Return an explainer that adds ``what_if``, with one entry per class. Changes equal to the current value are ignored.

    ``n_flips`` is the number of changes under which the class is predicted, ``best_probability`` is its highest
    probability under any change, and ``change_no`` is the index of the first change that achieves it.
    """
    feature_indices = np.array(
        [classifier.features.index(change.feature) for change in changes]
    )
    new_values = np.array([change.value for change in changes], float)
    n_trees = classifier.n_trees

    def compute_votes(forest: Forest, batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch["values"])
        chunk_votes = []
        for chunk in np.array_split(
            values,
            min(len(values) * len(changes) // _SCENARIOS_PER_BATCH + 1, len(values)),
        ):
            scenarios = chunk[:, None].repeat(len(changes), axis=1)
            scenarios[:, np.arange(len(changes)), feature_indices] = new_values
            chunk_votes.append(
                forest.votes(scenarios.reshape(-1, values.shape[1])).reshape(
                    len(chunk), -1
                )
            )
        return np.vstack(chunk_votes)

    def summarise(vote_sums: np.ndarray, batch: pa.RecordBatch) -> pa.ListArray:
        probabilities = vote_sums.reshape(len(batch), len(changes), -1) / n_trees
        return _summarize_outcomes(
            probabilities, to_matrix(batch["values"])[:, feature_indices] != new_values
        )

    def explain(df: DataFrame) -> DataFrame:
        return classifier.sum_over_trees(
            df,
            _WHAT_IF_SCHEMA,
            len(changes) * len(classifier.classes),
            compute_votes,
            summarise,
        )

    return explain


def _summarize_outcomes(
    probabilities: np.ndarray, is_changed: np.ndarray
) -> pa.ListArray:
    """Reduce probabilities of shape (rows, changes, classes) to a list of per-class outcomes for each row."""
    n_classes = probabilities.shape[2]
    is_changed = is_changed[:, :, None]
    predicted = (
        probabilities >= probabilities.max(axis=2, keepdims=True) - TIE_TOLERANCE
    ).argmax(axis=2, keepdims=True)
    masked_probabilities = np.where(is_changed, probabilities, -1)
    best = masked_probabilities.max(axis=1)
    fields = {
        "n_flips": ((predicted == np.arange(n_classes)) & is_changed).sum(
            axis=1, dtype=np.int32
        ),
        "best_probability": best,
        "change_no": (masked_probabilities >= best[:, None] - PROBABILITY_TOLERANCE)
        .argmax(axis=1)
        .astype(np.int32),
    }
    return to_list_array(
        pa.StructArray.from_arrays(
            [array.ravel() for array in fields.values()], list(fields)
        ),
        n_classes,
    )
