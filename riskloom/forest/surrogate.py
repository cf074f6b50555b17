"""Local linear surrogate models (LIME) for a forest, based on Ribeiro et al., "Why Should I Trust You?" (KDD 2016).

Synthetic questionnaires are sampled from the quartile bins of the training data and scored by the
forest. A request is explained by regressing those scores on whether each feature falls in the same
bin as the request's. The samples do not depend on the request, so they are scored once, and requests
with the same bins and class share one small weighted regression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.forest.blocks import feature_array
from riskloom.forest.classifier import Classifier, Explainer
from riskloom.forest.trees import to_list_array, to_matrix
from riskloom.frames import aggregate
from riskloom.functions.sql import array_of, transform_columns, literal, total
from riskloom.operators.encoding import CategoryCodes
from riskloom.operators.quality import enforce_quality_checks, require_columns
from riskloom.operators.quantiles import QUARTILES, Distributions
from riskloom.runtime import map_batches
from riskloom.vocabulary import SEED

NUM_SAMPLES = 5000
NUM_REFIT_FEATURES = 10
NUM_TOP_FEATURES = 5
RIDGE_PENALTY = 1.0

# Width of the Gaussian kernel over bin mismatches, as a multiple of the square root of the feature count.
KERNEL_WIDTH = 0.75

# Limits memory use: each request in a batch needs several (n_features, n_features) matrices.
REQUESTS_AT_ONCE = 1024

_REGRESSIONS_PER_BATCH = 4
_SURROGATE_SCHEMA = (
    "surrogate ARRAY<STRUCT<feature: STRING, bin_no: INT, weight: DOUBLE, bin_condition: STRING, "
    "bin_above: DOUBLE, bin_up_to: DOUBLE>>"
)


class BackgroundDistribution(NamedTuple):
    """Each feature's distinct quartile cut points, and a DataFrame of statistics for the non-empty bins."""

    cuts: list[list[float]]
    bins: DataFrame


def background(
    encoded_df: DataFrame, features: Sequence[str]
) -> BackgroundDistribution:
    """Compute quartile bin statistics, ignoring nulls. A value's bin index is the number of cuts strictly below it."""
    quantiles = (
        Distributions.of_columns(encoded_df, features)
        .quantiles([0, *QUARTILES, 1])
        .values()
    )
    cuts = [sorted(set(quartiles) - {None}) for _, *quartiles, _ in quantiles]
    bin_edges = [
        (minimum, *feature_cuts, maximum)
        for (minimum, *_, maximum), feature_cuts in zip(quantiles, cuts)
    ]
    edges_expr = transform_columns(
        transform_columns(f"double({literal(edge)})" for edge in edges)
        for edges in bin_edges
    )

    values_df = encoded_df.selectExpr(
        f"posexplode({feature_array(features)}) AS (i, value)"
    )
    bin_expr = total(
        f"IF(value > get({edges_expr}[i], {cut_index + 1}), 1, 0)"
        for cut_index in range(len(QUARTILES))
    )
    bins_df = aggregate(
        values_df.where("value IS NOT NULL"),
        ["i", f"{bin_expr} AS bin_no"],
        "count(*) AS n_rows",
        "avg(value) AS bin_mean",
        "IF(min(value) < max(value), stddev_pop(value), 0) AS bin_std",
    )
    return BackgroundDistribution(
        cuts,
        bins_df.selectExpr(
            f"{array_of(features)}[i] AS feature",
            "bin_no",
            f"{edges_expr}[i][bin_no] AS bin_low",
            f"{edges_expr}[i][bin_no + 1] AS bin_high",
            "n_rows",
            "n_rows / sum(n_rows) OVER (PARTITION BY i) AS row_share",
            "bin_mean",
            "bin_std",
        ),
    )


def make_surrogate_explainer(
    classifier: Classifier,
    training_df: DataFrame,
    top_k: int = NUM_TOP_FEATURES,
    samples: int = NUM_SAMPLES,
    seed: int = SEED,
) -> Explainer:
    """Return an explainer that adds ``surrogate``: the ``top_k`` features, with their weights and the request's bins."""
    features = classifier.features
    require_columns(training_df, features, "the background rows")
    cuts, bins_df = background(classifier.codes.apply(training_df), features)
    bins_pdf = bins_df.toArrow().to_pandas().sort_values("bin_no")
    feature_bins = [
        bins_pdf[bins_pdf.feature == name]
        .drop(columns="feature")
        .to_records(index=False)
        for name in features
    ]
    enforce_quality_checks(
        "the background rows",
        every_feature_has_values=sum(len(bins) == 0 for bins in feature_bins),
    )

    rng = np.random.default_rng(seed)
    sampled_bins = [
        bins[rng.choice(len(bins), samples, p=bins.row_share)] for bins in feature_bins
    ]
    values = [_sample_truncated_normal(bins, rng) for bins in sampled_bins]
    samples_df = bins_df.sparkSession.createDataFrame(
        pa.table([np.arange(samples), *values], ["sample_no", *features])
    )
    scored_df = replace(classifier, codes=CategoryCodes({})).predict(
        samples_df, ["sample_no"]
    )
    probabilities = to_matrix(
        scored_df.toArrow().sort_by("sample_no")["probabilities"].combine_chunks()
    )
    surrogate = _Surrogate(
        features,
        cuts,
        np.array([bins.bin_no for bins in sampled_bins], np.int8),
        probabilities,
        top_k,
    )

    def explain(df: DataFrame) -> DataFrame:
        schema = StructType(
            [*df.schema.toNullable(), *StructType.fromDDL(_SURROGATE_SCHEMA)]
        )
        return map_batches(df, surrogate.explain, schema)

    return explain


def bin_conditions(feature: str, cuts: Sequence[float]) -> list[str]:
    """Return a readable condition for each of a feature's bins, such as ``25.00 < age <= 34.00``."""
    inner_conditions = (
        f"{low:z.2f} < {feature} <= {high:z.2f}" for low, high in pairwise(cuts)
    )
    return [
        f"{feature} <= {cuts[0]:z.2f}",
        *inner_conditions,
        f"{feature} > {cuts[-1]:z.2f}",
    ]


class _Surrogate(NamedTuple):
    """Fits local surrogate models from the synthetic samples' per-feature bins and predicted probabilities."""

    features: Sequence[str]
    cuts: list[list[float]]
    drawn_bins: np.ndarray
    probabilities: np.ndarray
    listed: int

    def explain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conditions = pa.array(map(bin_conditions, self.features, self.cuts))
        lower, upper = np.array(
            [
                bounds
                for cuts in self.cuts
                for bounds in pairwise([-np.inf, *cuts, np.inf])
            ]
        ).T
        for batch in (
            b[i : i + REQUESTS_AT_ONCE]
            for b in batches
            for i in range(0, len(b), REQUESTS_AT_ONCE)
        ):
            request_bins = [
                np.searchsorted(*pair)
                for pair in zip(self.cuts, to_matrix(batch["values"]).T)
            ]
            cases, row_to_case = np.unique(
                np.column_stack([*request_bins, batch["class_no"]]),
                axis=0,
                return_inverse=True,
            )
            moments = self._moments(cases[:, :-1], cases[:, -1])
            all_features = np.tile(np.arange(len(self.features)), (len(cases), 1))
            candidates, _ = _fit_top_features(moments, all_features, NUM_REFIT_FEATURES)
            top_features, weights = _fit_top_features(moments, candidates, self.listed)
            bin_no = (
                np.take_along_axis(cases, top_features, axis=1).astype(np.int32).ravel()
            )
            flat_bin_index = (
                conditions.offsets.to_numpy()[top_features.ravel()] + bin_no
            )
            fields = {
                "feature": pa.array(self.features).take(top_features.ravel()),
                "bin_no": bin_no,
                "weight": weights.ravel(),
                "bin_condition": conditions.flatten().take(flat_bin_index),
                "bin_above": lower[flat_bin_index],
                "bin_up_to": upper[flat_bin_index],
            }
            explanations = to_list_array(
                pa.StructArray.from_arrays(fields.values(), list(fields)),
                top_features.shape[1],
            )
            yield batch.append_column(
                "surrogate", explanations.take(row_to_case.ravel())
            )

    def _moments(self, request_bins: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return each case's weighted, centred cross-products of the same-bin indicators and the probability (last)."""
        (n_features, n_samples), n_bins = self.drawn_bins.shape, len(QUARTILES) + 1
        one_hot_bins = (self.drawn_bins[:, None] == np.arange(n_bins)[:, None]).reshape(
            -1, n_samples
        )
        centred = (self.probabilities - self.probabilities.mean(axis=0)).T
        all_terms = np.vstack([one_hot_bins, centred, np.ones(n_samples)]).astype(
            np.float32, order="C"
        )
        indicator_indices = request_bins + n_bins * np.arange(n_features)
        term_indices = np.column_stack(
            [indicator_indices, len(one_hot_bins) + classes, np.full(len(classes), -1)]
        )
        products = np.empty((len(term_indices), n_features + 2, n_features + 2))
        for start in range(0, len(term_indices), _REGRESSIONS_PER_BATCH):
            terms = all_terms.take(
                term_indices[start : start + _REGRESSIONS_PER_BATCH], axis=0
            )
            n_mismatches = n_features - terms[:, :n_features].sum(axis=1, keepdims=True)
            terms *= np.exp(-n_mismatches / (4 * KERNEL_WIDTH**2 * n_features))
            products[start : start + len(terms)] = terms @ terms.mT
        sums = products[:, -1:, :-1]
        weights = products[:, -1:, -1:]
        return products[:, :-1, :-1] - sums.mT * sums / weights


def _fit_top_features(
    moments: np.ndarray, features: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each case's ridge regression on its ``features``; return the ``top_k`` by absolute weight and their weights."""
    case_index = np.arange(len(moments))[:, None, None]
    rows = features[:, :, None]
    columns = features[:, None, :]
    penalised_gram = moments[case_index, rows, columns] + RIDGE_PENALTY * np.eye(
        features.shape[1]
    )
    weights = np.linalg.solve(penalised_gram, moments[case_index, rows, -1])[:, :, 0]
    order = np.argsort(-np.abs(weights), axis=1, kind="stable")[:, :top_k]
    return np.take_along_axis(features, order, axis=1), np.take_along_axis(
        weights, order, axis=1
    )


def _sample_truncated_normal(bins: np.recarray, rng: np.random.Generator) -> np.ndarray:
    """Sample one value per bin from a normal with the bin's mean and standard deviation, rejecting values outside it."""
    values = bins.bin_mean.clip(bins.bin_low, bins.bin_high)
    pending = bins.bin_std > 0
    while pending.any():
        values[pending] = rng.normal(bins.bin_mean[pending], bins.bin_std[pending])
        pending = (values < bins.bin_low) | (values > bins.bin_high)
    return values
