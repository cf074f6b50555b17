"""Tests for random forest training, tuning and scoring against brute-force references and Spark ML."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from riskloom.forest import blocks, growth
from riskloom.forest.growth import TrainingLayout, Settings
from riskloom.forest.shapley import make_shapley_explainer
from riskloom.forest.store import load_category_codes, save_category_codes
from riskloom.forest.surrogate import make_surrogate_explainer
from riskloom.forest.trees import LEAF, Forest
from riskloom.frames import create_local_df
from riskloom.operators import encoding
from riskloom.operators.encoding import CategoryCodes
from riskloom.runtime import materialize

FEATURES = ("smooth", "rating", "gappy", "noise", "constant")
CLASSES = ("a", "b", "c")
SETTINGS = Settings(n_trees=12, max_depth=4, min_leaf_rows=3, min_split_rows=20)


def make_rows(n, seed):
    rng = np.random.default_rng(seed)
    continuous = rng.normal(size=n)
    rating = rng.integers(1, 8, n).astype(float)
    nullable = rng.random(n)
    is_missing = rng.random(n) < 0.2
    signal = continuous + 0.5 * (rating - 4) + 1.5 * is_missing + rng.normal(0, 0.3, n)
    features = [
        continuous,
        rating,
        pa.array(nullable, mask=is_missing),
        rng.random(n),
        np.ones(n),
    ]
    labels = np.array(CLASSES)[np.digitize(signal, [-0.5, 1])]
    return pa.table(
        {
            "id": np.arange(n),
            **dict(zip(FEATURES, features)),
            "label": labels,
            "fold_no": np.arange(n) % 2,
        }
    )


def iter_decision_path(nodes, row):
    node = nodes[0]
    while node["feature"]:
        yield node
        value = row[node["feature"]]
        node = nodes[
            node[
                (
                    "left_child"
                    if value is not None and value <= node["threshold"]
                    else "right_child"
                )
            ]
        ]
    yield node


def leaf_class_probabilities(tree, row):
    *_, leaf = iter_decision_path(tree["nodes"], row)
    return np.array(leaf["class_counts"]) / sum(leaf["class_counts"])


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(spark.createDataFrame(make_rows(900, 1)).repartition(5))


@pytest.fixture(scope="module")
def sampled(rows):
    """Return the rows sorted by id and their bootstrap sample counts for each tree."""
    keyed_table = (
        rows.selectExpr("*", f"{blocks.bootstrap_key(['id'], 42)} AS key")
        .toArrow()
        .sort_by("id")
    )
    return keyed_table.to_pylist(), growth.bootstrap_counts(
        keyed_table["key"].to_numpy(), np.arange(SETTINGS.n_trees)
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    layout = TrainingLayout(np.array([1, 2, 9, 30]), 3, seed)
    min_rows = np.array([[4] * 9, [15] * 9])
    bins = rng.integers(0, layout.n_bins, (80, 4))
    labels = rng.integers(0, 3, 80)
    node_ids = rng.integers(0, 8, 80)
    weights = rng.integers(1, 3, 80)
    codes = (bins * 3 + labels[:, None]).astype(layout.code_type)
    candidates = layout.feature_draws[:, :9]
    histogram = growth.build_histogram(
        codes, np.arange(80), node_ids, weights.astype(float), candidates, layout
    )
    splits = growth.find_best_splits(histogram, candidates, layout, min_rows)

    def class_counts(mask):
        return np.bincount(labels[mask], weights[mask], 3)

    def weighted_gini(*children):
        return sum(
            child.sum() - (child**2).sum() / max(child.sum(), 1) for child in children
        )

    for node_id, features in enumerate(candidates.T):
        in_node = node_ids == node_id
        all_splits = [
            (
                class_counts(in_node & (bins[:, feature] <= threshold)),
                class_counts(in_node & (bins[:, feature] > threshold)),
            )
            for feature, threshold in product(features, range(30))
        ]
        valid_splits = [
            split
            for split in all_splits
            if min(map(sum, split)) >= 4 and class_counts(in_node).sum() >= 15
        ]
        assert weighted_gini(*splits.counts[node_id]) == pytest.approx(
            min(weighted_gini(*s) for s in [*valid_splits, [class_counts(in_node)]])
        )
        if splits.feature[node_id] != LEAF:
            goes_left = codes[:, splits.feature[node_id]] <= splits.threshold[node_id]
            assert list(splits.counts[node_id, 0]) == list(
                class_counts(in_node & goes_left)
            )


def test_bootstrap_samples_are_poisson_and_independent():
    counts = growth.bootstrap_counts(np.arange(20_000), np.arange(20))
    assert (counts.mean(), counts.var(), np.mean(counts == 0)) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(counts) - np.eye(20)).max() < 0.03


@pytest.mark.parametrize("most_inline", [256, 2])
def test_category_codes_use_code_point_order_whether_inlined_or_joined(
    spark, tmp_path, monkeypatch, most_inline
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", most_inline)
    answers = ["b", "B", None, " b", "\uffff", "\U0001f600", "it's", "never seen"]
    df = create_local_df(
        spark,
        [(i, text, "x") for i, text in enumerate(answers)],
        "id INT, many STRING, one STRING",
    )
    save_category_codes(
        spark, CategoryCodes.learn(df.where("id < 7"), ["many", "one"]), str(tmp_path)
    )
    codes = load_category_codes(spark, str(tmp_path))
    assert (codes.categories["many"] is None) == (most_inline == 2)
    assert sorted(codes.apply(df).collect()) == [
        (i, code, 0) for i, code in enumerate([3, 1, 2, 0, 5, 6, 4, -1])
    ]
