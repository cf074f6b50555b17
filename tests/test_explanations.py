"""Tests for request validation, and for model explanations against brute-force reference implementations."""

import json
import math
import re
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom.errors import MissingInputError
from riskloom.forest import shapley
from riskloom.forest.growth import Settings
from riskloom.forest.trees import Forest
from riskloom.plans import explanations, explanations_sql, scoring, scoring_sql
from riskloom.sources import questionnaires
from riskloom.vocabulary import ANSWERS, INVESTOR_CLASSES, NUMERIC_ANSWERS
from tests.samples import questionnaire, request
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    read_input,
    read_json_records,
    run_sql,
    write_tables,
)

SPLIT_FEATURES = ("age", "gold", "ppf", "equity_market", "gender", "objective")


def random_tree(rng, depth):
    """Generate a random tree that often splits on the same feature several times along a path."""
    nodes = []

    def add_node(remaining_depth):
        nodes.append(node := {"feature": None})
        node_index = len(nodes) - 1
        if remaining_depth == 0 or (node_index and rng.random() < 0.2):
            node["class_counts"] = (rng.integers(0, 30, 3) + [0, 0, 1]).tolist()
        else:
            feature = str(rng.choice(SPLIT_FEATURES))
            low, high = {"age": (20, 60), "gender": (-1, 1), "objective": (-1, 2)}.get(
                feature, (1, 7)
            )
            left = add_node(remaining_depth - 1)
            right = add_node(remaining_depth - 1)
            node.update(feature=feature, threshold=float(rng.integers(low, high)))
            node.update(left_child=left, right_child=right)
            node["class_counts"] = np.add(
                nodes[left]["class_counts"], nodes[right]["class_counts"]
            ).tolist()
        return node_index

    add_node(depth)
    return nodes


def coalition_value(nodes, values, coalition, node_index=0):
    """Return the tree's class probabilities given only the features in ``coalition``.

    Splits on other features are weighted by child sample counts. Feature values may be arrays of samples.
    """
    node = nodes[node_index]
    n_samples = sum(node["class_counts"])
    if node["feature"] is None:
        return np.array(node["class_counts"]) / n_samples
    if node["feature"] in coalition:
        left_weight = np.asarray(values[node["feature"]] <= node["threshold"], float)[
            ..., None
        ]
    else:
        left_weight = sum(nodes[node["left_child"]]["class_counts"]) / n_samples
    left, right = (
        coalition_value(nodes, values, coalition, node[side])
        for side in ("left_child", "right_child")
    )
    return left_weight * left + (1 - left_weight) * right


def brute_force_shapley(trees, values):
    subsets = [
        frozenset(subset)
        for size in range(len(SPLIT_FEATURES) + 1)
        for subset in combinations(SPLIT_FEATURES, size)
    ]
    subset_values = {
        subset: np.mean(
            [coalition_value(tree, values, subset) for tree in trees], axis=0
        )
        for subset in subsets
    }
    impacts = {name: np.zeros(3) for name in ANSWERS}
    for subset in subsets:
        for name in set(SPLIT_FEATURES) - subset:
            inverse_weight = len(SPLIT_FEATURES) * math.comb(
                len(SPLIT_FEATURES) - 1, len(subset)
            )
            impacts[name] += (
                subset_values[subset | {name}] - subset_values[subset]
            ) / inverse_weight
    return subset_values[subsets[0]], subset_values[subsets[-1]], impacts


@pytest.fixture(scope="module")
def trees():
    rng = np.random.default_rng(7)
    return [random_tree(rng, depth) for depth in (0, 1, 3, 5, 7)]


@pytest.fixture(scope="module")
def data_dir(spark, small_dir, trees, tmp_path_factory):
    shared_tables = (
        "form_fields",
        "labeled_investors",
        "profile_rules",
        "sector_stocks",
    )
    return write_tables(
        tmp_path_factory.mktemp("explained"),
        forest_trees=[
            {"tree_id": 90 - i, "nodes": nodes} for i, nodes in enumerate(trees)
        ],
        scoring_requests=[
            *read_input(small_dir, "scoring_requests").to_pylist()[:20],
            *(
                request(questionnaire(age=age, gender=" male", gold=4))
                for age in (-7, 1e9, 1e9)
            ),
            request("{"),
        ],
        **{name: read_input(small_dir, name) for name in shared_tables},
    )


@pytest.fixture(scope="module")
def requests(data_dir):
    """Return the encoded answers of each valid request, keyed by request ID."""
    choices = {
        field["feature"]: sorted(field["choices"])
        for field in read_input(data_dir, "form_fields").to_pylist()
    }

    def encode(name, answer):
        if name in NUMERIC_ANSWERS:
            return float(answer)
        return choices[name].index(answer) if answer in choices[name] else -1

    valid = run_sql(
        data_dir, f"FROM ({scoring_sql.VALIDATED_REQUESTS}) WHERE verdict = 'valid'"
    ).to_pylist()
    return {
        row["request_id"]: {
            name: encode(name, x) for name, x in json.loads(row["body"]).items()
        }
        for row in valid
    }


@pytest.fixture(scope="module")
def waterfall(spark, data_dir):
    return (
        explanations.shapley_waterfall(spark, data_dir)
        .toPandas()
        .sort_values("step_no")
    )


@pytest.fixture(scope="module")
def top_features(spark, data_dir):
    return (
        explanations.shapley_top_features(spark, data_dir)
        .toPandas()
        .sort_values("feature_rank")
    )


@pytest.fixture(scope="module")
def surrogates(spark, data_dir):
    return (
        explanations.surrogate_top_features(spark, data_dir)
        .toPandas()
        .sort_values("feature_rank")
    )


@pytest.fixture(scope="module")
def captions(data_dir):
    fields = read_input(data_dir, "form_fields").to_pylist()
    return {
        field["feature"]: field["caption"] or field["feature"].replace("_", " ").title()
        for field in fields
    }


def listed(top_features, request_id, direction):
    return top_features[
        (top_features.request_id == request_id) & (top_features.direction == direction)
    ]


def test_payload_must_be_single_strict_json_object(spark):
    valid = questionnaire()
    # The payloads are corrupted on purpose.
    malformed = [
        valid + "]",
        valid + valid,
        f"{valid},{valid}",
        valid + ",0]",
        valid[:-1] + ",}",
        valid.replace('"', "'"),
    ]
    malformed += [valid.replace("31", number) for number in ("NaN", "Infinity", "031")]
    expected = dict.fromkeys(malformed, "not_object") | {
        f" \n{valid}\t": "valid",
        valid.replace('"age"', '"\\u0061ge"'): "valid",
        valid.replace("31", "1e999"): "not_numeric",
    }
    requests_df = spark.createDataFrame(
        to_arrow_table("scoring_requests", map(request, expected))
    )
    assert (
        dict(
            questionnaires.validate(requests_df).select("payload", "verdict").collect()
        )
        == expected
    )


def test_invalid_requests_are_quarantined_and_answer_case_is_normalized(
    spark, data_dir, requests, tmp_path
):
    predictions = scoring.investor_risk_predict(spark, data_dir, str(tmp_path))
    assert {row.request_id for row in predictions.collect()} == requests.keys()
    rejected = (
        pq.read_table(tmp_path / "refused_requests").to_pandas().set_index("request_id")
    )
    all_ids = set(read_input(data_dir, "scoring_requests")["request_id"].to_pylist())
    assert set(rejected.index) == all_ids - requests.keys()
    assert list(rejected[rejected.payload == "{"].verdict) == ["not_object"]
    normalized = questionnaires.extract_valid_answers(
        scoring.load_validated_requests(spark, data_dir), tidy=True
    )
    assert normalized.where("age = -7").first().gender == "Male"


@pytest.mark.parametrize("missing", ["forest_trees", "form_fields"])
def test_scoring_raises_when_model_table_is_missing(
    spark, small_dir, tmp_path, missing
):
    names = {"forest_trees", "form_fields", "scoring_requests"} - {missing}
    with pytest.raises(MissingInputError, match=missing):
        scoring.investor_risk_predict(
            spark,
            write_tables(tmp_path, **{n: read_input(small_dir, n) for n in names}),
        )


def test_waterfall_matches_brute_force_shapley_values(waterfall, trees, requests):
    assert set(waterfall.request_id) == requests.keys()
    for request_id, steps in waterfall.groupby("request_id"):
        base, probabilities, impacts = brute_force_shapley(trees, requests[request_id])
        predicted = probabilities.argmax()
        assert set(steps.risk_level) == {INVESTOR_CLASSES[predicted]} and list(
            steps.step_no
        ) == list(range(1, 25))
        assert list(steps.feature) == sorted(
            ANSWERS, key=lambda name: (-abs(impacts[name][predicted].round(12)), name)
        )
        assert list(steps.feature_value) == [
            requests[request_id][name] for name in steps.feature
        ]
        np.testing.assert_allclose(
            steps.impact,
            [impacts[name][predicted] for name in steps.feature],
            atol=1e-12,
        )
        np.testing.assert_allclose(steps.base_value, base[predicted])
        np.testing.assert_allclose(
            steps.running_value, base[predicted] + steps.impact.cumsum()
        )
        assert steps.running_value.iloc[-1] == pytest.approx(
            probabilities[predicted], abs=1e-12
        )


def test_shapley_values_are_additive_and_independent_of_batching(small_dir):
    forest = Forest.from_arrow(read_input(small_dir, "forest_trees"), ANSWERS)
    rng = np.random.default_rng(8)
    values = rng.integers(-1, 8, (50, 24)).astype(float)
    classes = rng.integers(0, 3, 50)
    impacts = shapley.compute_shapley_values(forest, values, classes)
    baseline_deltas = forest.votes(values) / len(forest.roots) - forest.shares[
        forest.roots
    ].mean(axis=0)
    np.testing.assert_allclose(
        impacts.sum(axis=1), baseline_deltas[np.arange(50), classes], atol=1e-12
    )
    assert np.array_equal(
        impacts[17:18],
        shapley.compute_shapley_values(forest, values[17:18], classes[17:18]),
    )


def test_top_features_match_largest_positive_and_negative_impacts(
    top_features, waterfall
):
    for request_id, steps in waterfall.groupby("request_id"):
        for direction, expected in (
            ("positive", steps[steps.impact > 0]),
            ("negative", steps[steps.impact < 0]),
        ):
            actual = listed(top_features, request_id, direction)
            assert list(actual.feature) == list(expected.feature[:5])
            assert list(actual.feature_rank) == list(range(1, len(actual) + 1))
            assert list(actual.impact) == pytest.approx(
                list(expected.impact[:5].round(4))
            )


def test_global_importance_averages_waterfall_impacts(spark, data_dir, waterfall):
    ranked = (
        explanations.shapley_global_importance(spark, data_dir)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert set(ranked.risk_level) == {"All", *waterfall.risk_level}
    for level, actual in ranked.groupby("risk_level"):
        impacts = (
            waterfall[(waterfall.risk_level == level) | (level == "All")]
            .groupby("feature")
            .impact
        )
        expected = impacts.agg(
            n_requests="size",
            mean_impact="mean",
            mean_abs_impact=lambda x: x.abs().mean(),
        )
        expected = expected.sort_values(
            "mean_abs_impact", ascending=False, kind="stable"
        )
        pd.testing.assert_frame_equal(
            actual.set_index("feature")[expected.columns], expected
        )


def test_sentences_list_risk_level_then_positive_then_negative_reasons(
    spark, data_dir, top_features, captions
):
    for row in explanations.explanation_sentences(spark, data_dir).collect():
        for reasons, direction in (
            (row.reasons_for, "positive"),
            (row.reasons_against, "negative"),
        ):
            assert reasons == [
                captions[name]
                for name in listed(top_features, row.request_id, direction).feature[:3]
            ]
        positions = [
            row.explanation.index(text)
            for text in (row.risk_level, *row.reasons_for, *row.reasons_against)
        ]
        assert positions == sorted(positions)


def test_surrogate_weights_approximate_large_sample_reference(
    data_dir, surrogates, trees, requests
):
    n = 40_000
    rng = np.random.default_rng(9)
    std_normal = NormalDist()
    bins = run_sql(data_dir, explanations_sql.SURROGATE_BACKGROUND_BINS).to_pandas()
    sampled_bins, sampled_values, edges = {}, {}, {}
    for name, feature_bins in bins.groupby("feature"):
        samples = feature_bins.sample(
            n, replace=True, weights="row_share", random_state=rng
        )
        sampled_bins[name] = samples.bin_no.to_numpy()
        edges[name] = np.unique(
            [*feature_bins.bin_low[feature_bins.bin_no > 0], *feature_bins.bin_high]
        )
        if name in SPLIT_FEATURES:
            scale = samples.bin_std.clip(lower=1e-300)
            low, high = (
                ((samples[bound] - samples.bin_mean) / scale).map(std_normal.cdf)
                for bound in ("bin_low", "bin_high")
            )
            z_scores = [
                std_normal.inv_cdf(p)
                for p in rng.uniform(low, high).clip(1e-12, 1 - 1e-12)
            ]
            sampled_values[name] = (
                samples.bin_mean + samples.bin_std * z_scores
            ).to_numpy()
    probabilities = sum(
        coalition_value(tree, sampled_values, SPLIT_FEATURES) for tree in trees
    ) / len(trees)

    def fit_ridge(features, target, sample_weight):
        design = np.column_stack([features, np.ones(n)])
        penalty = np.diag([1.0] * features.shape[1] + [0.0])
        return np.linalg.solve(
            design.T * sample_weight @ design + penalty,
            design.T * sample_weight @ target,
        )[:-1]

    errors = []
    for request_id, actual in surrogates.groupby("request_id"):
        request_bins = {
            name: np.sum(edges[name] < min(value, edges[name][-1]))
            for name, value in requests[request_id].items()
        }
        same_bin = np.column_stack(
            [sampled_bins[name] == request_bins[name] for name in ANSWERS]
        )
        sample_weight = np.exp(-(~same_bin).sum(axis=1) / 27)
        expected = fit_ridge(
            same_bin,
            probabilities[:, INVESTOR_CLASSES.index(actual.risk_level.iloc[0])],
            sample_weight,
        )
        expected = pd.Series(expected, ANSWERS)
        assert (
            list(actual.feature_rank) == [1, 2, 3, 4, 5]
            and actual.weight.abs().is_monotonic_decreasing
        )
        assert list(actual.bin_no) == [request_bins[name] for name in actual.feature]
        assert (
            expected.drop(actual.feature).abs().max()
            < expected[actual.feature].abs().min() + 0.01
        )
        errors += list(actual.weight - expected[actual.feature].to_numpy())
    assert len(errors) == 5 * len(requests) and np.abs(errors).max() < 0.01


def test_agreement_compares_shapley_and_surrogate_top_features(
    spark, data_dir, waterfall, surrogates, requests
):
    rows = explanations.explainer_agreement(spark, data_dir).collect()
    assert len(rows) == len(requests)
    for row in rows:
        assert row.shapley_features == list(
            waterfall[waterfall.request_id == row.request_id].feature[:5]
        )
        assert row.surrogate_features == list(
            surrogates[surrogates.request_id == row.request_id].feature
        )
        assert row.n_shared == len(
            set(row.shapley_features) & set(row.surrogate_features)
        )
        assert row.same_top == (row.shapley_features[0] == row.surrogate_features[0])


def test_surrogate_sentences_match_weight_sign(spark, data_dir, surrogates, captions):
    sentences = (
        explanations.surrogate_sentences(spark, data_dir).toPandas().merge(surrogates)
    )
    assert len(sentences) == len(surrogates)
    for row in sentences[sentences.weight != 0].itertuples():
        assert captions[row.feature] in row.sentence and ("raised" in row.sentence) == (
            row.weight > 0
        )


def test_assessment_combines_prediction_portfolio_and_explanations(
    spark, data_dir, top_features, captions, tmp_path
):
    assessments = explanations.investor_assessment(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    predictions = run_sql(data_dir, scoring_sql.INVESTOR_RISK_PREDICT).drop_columns(
        "investor_id"
    )
    assert_same_rows(assessments.select(predictions.column_names), predictions)
    rules = {
        rule["risk_level"]: rule
        for rule in read_input(data_dir, "profile_rules").to_pylist()
    }
    payloads = {
        row["request_id"]: row["payload"]
        for row in read_input(data_dir, "scoring_requests").to_pylist()
    }
    for row in assessments.to_pandas().itertuples():
        rule, answers = rules[row.risk_level], json.loads(payloads[row.request_id])
        assert {"asset": "Stocks", "pct": row.stocks_pct} in rule["asset_allocation"]
        assert (
            row.top_caption
            == captions[
                listed(top_features, row.request_id, "positive").feature.iloc[0]
            ]
        )
        phrases = (
            row.risk_level,
            answers["objective"],
            answers["avenue"],
            rule["investment_horizon"],
            row.top_caption,
        )
        assert all(
            phrase in row.summary
            for phrase in (
                *phrases,
                f"{row.stocks_pct}%",
                f"{row.confidence * 100:.1f}%",
            )
        )

    records = read_json_records(tmp_path / "assessments")
    assert len(records) + pq.read_table(tmp_path / "refused_requests").num_rows == len(
        payloads
    )
    assert records[0].keys() == {
        "request_id",
        "prediction",
        "portfolio",
        "shapley",
        "surrogate",
        "summary",
    }
    assert all(
        entry["feature"] in entry["bin_condition"] for entry in records[0]["surrogate"]
    )


def test_bin_conditions_match_feature_value_and_only_listed_choices(
    spark, data_dir, surrogates, requests, tmp_path
):
    def satisfies(condition, value):
        number_pattern = r"(-?\d+\.\d\d)"
        lower, upper, last_bin_lower = re.fullmatch(
            rf"(?:{number_pattern} < )?\w+ (?:<= {number_pattern}|> {number_pattern})",
            condition,
        ).groups()
        return float(lower or last_bin_lower or "-inf") < value <= float(upper or "inf")

    actual = explanations.surrogate_conditions(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    choices = {
        field["feature"]: sorted(field["choices"])
        for field in read_input(data_dir, "form_fields").to_pylist()
    }
    assert len(actual) == 10 * len(requests) and len(actual.merge(surrogates)) == len(
        surrogates
    )
    for row in actual.itertuples():
        assert row.feature_value == requests[row.request_id][row.feature]
        assert satisfies(row.bin_condition, row.feature_value)
        encoded_choices = enumerate(choices[row.feature])
        assert list(row.bin_choices) == [
            text for code, text in encoded_choices if satisfies(row.bin_condition, code)
        ]
    records = read_json_records(tmp_path / "surrogate_conditions")
    assert [len(record["conditions"]) for record in records] == [5] * len(requests)


def test_retrained_forest_is_fully_explained_and_reused_without_refitting(
    spark, data_dir, tmp_path
):
    rescored = explanations.investor_retrain_rescore(
        spark, data_dir, str(tmp_path), settings=Settings(8, 0)
    ).toArrow()
    previous_predictions = run_sql(data_dir, scoring_sql.INVESTOR_RISK_PREDICT)
    previous_levels = {
        row["request_id"]: row["risk_level"] for row in previous_predictions.to_pylist()
    }
    assert {
        row["request_id"]: row["previous_level"] for row in rescored.to_pylist()
    } == previous_levels
    for row in rescored.to_pylist():
        assert row["changed"] == (row["risk_level"] != row["previous_level"]) and len(
            row["impacts"]
        ) == len(ANSWERS)
        assert row["base_value"] + sum(row["impacts"]) == pytest.approx(
            row["confidence"], abs=1e-9
        )
    rerun_df = explanations.investor_retrain_rescore(
        spark, data_dir, model_dir=f"{tmp_path}/investor_model"
    )
    assert_same_rows(rerun_df, rescored)
