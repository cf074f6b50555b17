"""Tests that scoring and explaining a large forest avoid materialization and keep memory usage bounded."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riskloom.forest import classifier, shapley, surrogate
from riskloom.forest.classifier import Classifier
from tests.support import to_arrow_table, plan_of


@pytest.fixture(scope="module")
def stumps(spark):
    """Return four decision stumps, where tree i predicts the second class if x > i."""
    split_node = {
        "feature": "x",
        "left_child": 1,
        "right_child": 2,
        "class_counts": [1, 1],
    }
    leaves = [{"class_counts": [1, 0]}, {"class_counts": [0, 1]}]
    trees = [
        {"tree_id": i, "nodes": [split_node | {"threshold": i}, *leaves]}
        for i in range(4)
    ]
    return spark.createDataFrame(to_arrow_table("forest_trees", trees)).coalesce(1)


@pytest.mark.parametrize("has_shelf", [True, False])
def test_rows_are_materialized_between_bundles_only_without_shared_storage(
    spark, stumps, monkeypatch, has_shelf
):
    materialized_dfs = []
    materialize = classifier.materialize
    monkeypatch.setattr(
        classifier,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    monkeypatch.setattr(classifier, "NODES_PER_BUNDLE", 6)
    monkeypatch.setattr(classifier, "HELD_BYTES", 30_000)
    if not has_shelf:
        monkeypatch.setattr(classifier, "new_shelf", lambda _: None)
    input_df = spark.range(1500, numPartitions=1).selectExpr("id", "id % 5 AS x")
    scored_df = (
        Classifier.of_trees(stumps, ["x"], ["a", "b"])
        .predict(input_df, ["id"])
        .selectExpr("id", "probabilities[1]")
    )
    assert sorted(scored_df.collect()) == [(i, i % 5 / 4) for i in range(1500)]
    assert len(materialized_dfs) == (0 if has_shelf else 1)


def test_wide_sums_are_finalized_in_bounded_batches(spark, stumps):
    width = classifier.MAX_SUMS_PER_BATCH // 10
    summed_df = Classifier.of_trees(stumps, ["x"], ["a", "b"]).sum_over_trees(
        spark.range(25, numPartitions=1),
        "n_held BIGINT",
        width,
        lambda _, rows: np.ones((len(rows), width)),
        lambda sums, rows: pa.repeat(len(sums), len(rows)),
    )
    assert summed_df.collect() == [(i, 10 if i < 20 else 5) for i in range(25)]


def test_surrogate_weights_are_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(0)
    sampled_bins = rng.integers(0, 2, (3, 200), np.int8)
    probabilities = rng.random((200, 2))
    explainer = surrogate._Surrogate(
        ["x", "y", "z"], [[0.5]] * 3, sampled_bins, probabilities, 2
    )
    requests = pa.record_batch(
        {"values": rng.random((25, 3)).tolist(), "class_no": rng.integers(0, 2, 25)}
    )
    (expected,) = explainer.explain([requests])
    monkeypatch.setattr(surrogate, "REQUESTS_AT_ONCE", 10)
    batches = list(explainer.explain([requests]))
    assert (
        list(map(len, batches)) == [10, 10, 5]
        and pa.concat_batches(batches) == expected
    )


def test_shapley_values_free_intermediate_arrays_without_garbage_collection(stumps):
    forest = classifier.Forest.from_arrow(stumps.toArrow(), ["x"])
    values = np.arange(50_000.0)[:, None] % 5
    classes = np.ones(50_000, int)
    shapley.compute_shapley_values(forest, values[:1], classes[:1])
    gc.disable()
    tracemalloc.start()
    try:
        impacts = shapley.compute_shapley_values(forest, values, classes)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert np.allclose(impacts, values / 4 - 0.5)
    assert retained_bytes < 1.1 * impacts.nbytes


def test_fused_scoring_and_explanation_matches_separate_stages(spark, stumps):
    model = Classifier.of_trees(stumps, ["x", "y"], ["a", "b"])
    input_df = spark.range(1500, numPartitions=1).selectExpr(
        "id", "id % 5 AS x", "id % 3 AS y"
    )
    shapley_explainer = shapley.make_shapley_explainer(model)
    surrogate_explainer = surrogate.make_surrogate_explainer(
        model, input_df, samples=200
    )
    fused_df = model.predict(input_df, ["id"], [shapley_explainer, surrogate_explainer])
    unfused_df = model.predict(
        input_df,
        ["id"],
        [
            classifier.materialize,
            shapley_explainer,
            classifier.materialize,
            surrogate_explainer,
        ],
    )
    actual = sorted(fused_df.collect())
    assert actual == sorted(unfused_df.collect())
    assert [row.predicted_level for row in actual] == list("aaabb") * 300
    assert [row.impacts for row in actual] == [
        [abs(i % 5 / 4 - 0.5), 0] for i in range(1500)
    ]
    assert plan_of(fused_df).count(") MapInArrow") == 1


def test_feature_importances_are_computed_one_tree_at_a_time(stumps, monkeypatch):
    model = Classifier.of_trees(stumps, ["x", "y"], ["a", "b"])
    impurity_shares = classifier.Forest.impurity_shares

    def single_tree_impurity_shares(forest, n_features):
        assert len(forest.roots) == 1
        return impurity_shares(forest, n_features)

    monkeypatch.setattr(
        classifier.Forest, "impurity_shares", single_tree_impurity_shares
    )
    assert model.importances() == [("x", 1, 1), ("y", 0, 2)]
