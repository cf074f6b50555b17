"""Tests for the advice track record and what-if analysis, using hand-computed and brute-force results."""

from datetime import UTC, datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from riskloom.frames import create_local_df
from riskloom.operators.periods import build_validity_periods
from riskloom.plans import portfolios, scoring
from riskloom.vocabulary import ANSWERS, INVESTOR_CLASSES, RATINGS
from tests.samples import SAMPLE_ANSWERS, bar, prediction, questionnaire, request
from tests.support import assert_same_rows, read_input, write_tables


def test_validity_periods_are_merged_across_range_partitions(spark):
    rng = np.random.default_rng(0)
    values = {
        1: "a" * 300 + "".join(rng.choice(list("ab"), 200)) + "c" * 300,
        2: "c",
        3: "ccab",
    }
    rows = [
        (key, n // 3, n, value)
        for key, sequence in values.items()
        for n, value in enumerate(sequence)
    ]
    events = create_local_df(
        spark, rows, "key INT, time INT, id INT, value STRING"
    ).repartition(3)
    expected = []
    for key in values:
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[3]
            )
        ]
        end_times = [*(run[0][1] for run in runs[1:]), None]
        expected += [
            (key, n + 1, run[0][3], len(run), run[0][1], end_times[n])
            for n, run in enumerate(runs)
        ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            sorted(
                build_validity_periods(events, "key", "time", "id", "value").collect()
            )
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("stocks", [["A", "B", "UNPRICED"], []])
def test_advice_is_valued_at_last_close_before_period_boundaries(
    spark, small_dir, tmp_path, stocks
):
    def make_advice(level, day):
        return prediction(
            level, predicted_at=datetime(2025, 7, 1, 23, tzinfo=UTC) + timedelta(day)
        )

    rules = [
        rule | {"recommended_sectors": ["Tools"]}
        for rule in read_input(small_dir, "profile_rules").to_pylist()
    ]
    log = [
        make_advice("Moderate", 0),
        make_advice("Aggressive", 1),
        make_advice(" aggressive", 2),
        make_advice("Moderate", 6),
    ]
    data_dir = write_tables(
        tmp_path,
        prediction_log=[
            *log,
            log[1],
            make_advice("Bold", 2),
            make_advice("Conservative", 6),
        ],
        profile_rules=rules,
        sector_stocks=[{"sector": "Tools", "stocks": stocks}],
        price_bars=[
            bar("A", 0, 10.0),
            bar("A", 1, 20.0),
            bar("A", 6, 60.0),
            bar("B", 5, 8.0),
            bar("B", 9, 4.0),
        ],
    )
    actual = (
        portfolios.advice_track_record(spark, data_dir).orderBy("period_no").collect()
    )
    assert [(row.risk_level[0], row.n_predictions) for row in actual] == [
        ("M", 1),
        ("A", 2),
        ("M", 1),
        ("C", 1),
    ]
    expected = (
        [(0, None), (1, 2.0), (2, 1.0), (2, (3 + 0.5) / 2)]
        if stocks
        else [(0, None)] * 4
    )
    assert [(row.n_priced, row.growth) for row in actual] == expected


def test_what_if_matches_brute_force_scoring_of_single_answer_changes(
    spark, small_dir, tmp_path
):
    model = {
        name: read_input(small_dir, name) for name in ("forest_trees", "form_fields")
    }
    choices = {
        field["feature"]: sorted(field["choices"])
        for field in model["form_fields"].to_pylist()
    }
    trees = model["forest_trees"]["nodes"].to_pylist()

    def predict_proba(answers):
        codes = {
            name: opts.index(answers[name]) if answers[name] in opts else -1
            for name, opts in choices.items()
            if opts
        }
        values, tree_probs = answers | codes, []
        for nodes in trees:
            node = nodes[0]
            while node["feature"]:
                node = nodes[
                    node[
                        (
                            "left_child"
                            if values[node["feature"]] <= node["threshold"]
                            else "right_child"
                        )
                    ]
                ]
            tree_probs.append(
                np.array(node["class_counts"]) / sum(node["class_counts"])
            )
        return np.mean(tree_probs, axis=0)

    overrides = [
        {},
        {"age": 17.5, "gold": 9, "source": "internet"},
        dict.fromkeys(RATINGS, 1),
        {"equity_market": 7.0},
    ]
    requests = [request(questionnaire(**override)) for override in overrides]
    expected = []
    for req, answers in zip(
        requests, (SAMPLE_ANSWERS | override for override in overrides)
    ):
        candidates = {
            name: choices[name] or (range(1, 8) if name in RATINGS else range(18, 71))
            for name in ANSWERS
        }
        changes = [
            (name, new)
            for name in ANSWERS
            for new in candidates[name]
            if new != answers[name]
        ]
        base_probs = predict_proba(answers)
        new_probs = np.array(
            [predict_proba(answers | {name: new}) for name, new in changes]
        )
        for target in {0, 1, 2} - {base_probs.argmax()}:
            best_prob = new_probs[:, target].max()
            n_flips = np.count_nonzero(new_probs.argmax(axis=1) == target)
            name, new = changes[np.argmax(new_probs[:, target] >= best_prob - 1e-12)]
            levels = INVESTOR_CLASSES[target], INVESTOR_CLASSES[base_probs.argmax()]
            expected.append(
                (
                    req["request_id"],
                    *levels,
                    base_probs[target],
                    n_flips,
                    best_prob,
                    name,
                    str(new),
                )
            )
    data_dir = write_tables(
        tmp_path, **model, scoring_requests=[*requests, requests[0], request("{}")]
    )
    actual = scoring.investor_what_if(spark, data_dir)
    assert_same_rows(
        actual, create_local_df(spark, expected, actual.schema.toNullable().toDDL())
    )
