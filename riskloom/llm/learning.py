"""Shared utilities for the text classifiers: bounded sampling of labelled texts and logistic calibration."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.frames import aggregate, with_columns
from riskloom.llm.texts import NON_WHITE_SPACE_TABLE, WordIndex, annotate
from riskloom.operators.quality import require_columns
from riskloom.runtime import materialize

FAMILY_SHINGLE_WORDS = 5
RIDGE_PENALTY = 0.05


class LogisticModel(NamedTuple):
    """A logistic regression model over a few features, each clipped to the range seen during training."""

    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(
            (np.clip(features, self.lows, self.highs) * self.weights).sum(axis=1)
            + self.intercept
        )


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit a ridge logistic regression with damped Newton steps.

    The result is independent of row order. Empty input yields a model that always predicts 0.5.
    """
    if not len(labels):
        return LogisticModel(*np.zeros((3, features.shape[1])), 0.0)
    order = np.lexsort([*features.T, labels])
    features, labels = features[order], labels[order]
    means = features.mean(axis=0)
    stds = np.maximum(features.std(axis=0), 1e-6)
    design = np.column_stack([np.ones(len(labels)), (features - means) / stds])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probs = _sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    coefficients = weights[1:] / stds
    return LogisticModel(
        features.min(axis=0),
        features.max(axis=0),
        coefficients,
        weights[0] - coefficients @ means,
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return (text, label, family) for at most ``max_rows`` labelled documents, sampled uniformly by id hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, conflicting labels and labels
    with no matching document are dropped. Near-duplicates usually share a ``family``, the MinHash of their
    shingles. The sample is deduplicated by family and label so that heavily duplicated texts do not dominate.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    require_columns(labels, ["doc_id", "label"], "the labels")
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_labels = aggregate(
        valid_labels, ["doc_id"], "min(label) AS label", "max(label) AS highest"
    ).where("label = highest")
    # Downsample first so that the input to the final sort and limit stays proportional to the sample size.
    fraction = 2 * (max_rows + 50) / max(consistent_labels.count(), 1)
    downsampled = with_columns(
        consistent_labels, draw=f"pmod(xxhash64(doc_id, {seed}), {2**52}) / {2**52}"
    ).where(f"draw < {fraction}")
    sampled_labels = (
        downsampled.orderBy("draw", "doc_id").limit(max_rows).select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    numbered = with_columns(
        texts, place="row_number() OVER (PARTITION BY doc_id ORDER BY text)"
    )
    sample = materialize(
        annotate(
            numbered.where("place = 1"), "family BIGINT", lambda: _compute_family_keys
        )
    )
    representative_ids = aggregate(
        sample, ["family", "label"], "min(doc_id) AS chosen_id"
    ).select("chosen_id")
    return sample.join(
        broadcast(materialize(representative_ids)), expr("doc_id = chosen_id")
    ).select("text", "label", "family")


def _compute_family_keys(texts: pa.Array) -> dict:
    sets = WordIndex(texts, NON_WHITE_SPACE_TABLE, fold_case=True).shingle_sets(
        FAMILY_SHINGLE_WORDS
    )
    return {
        "family": np.array(
            [shingles[0] if len(shingles) else 0 for shingles in sets], np.uint64
        ).view(np.int64)
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
