"""Tests for quantiles, row numbers, splits, sketches and classification metrics against brute-force references."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from riskloom.frames import create_local_df
from riskloom.operators import profiling, quantiles, risk_rules
from riskloom.operators.quantiles import Distributions
from riskloom.operators.ranking import with_row_number
from riskloom.operators.sampling import stratified_split
from riskloom.plans import (
    investor_labels,
    model_metrics,
    model_metrics_sql,
    prices,
    prices_sql,
    survey_exploration,
)
from tests.support import read_input, run_sql


def assert_within_rank_error(values, estimate, fraction):
    assert np.sum(values < estimate) <= (fraction + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (fraction - 0.001) * len(values) - 1


def test_describe_is_exact_for_skewed_distributions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_PARTS", 16)
    rng = np.random.default_rng(1)
    columns = {
        "wide": rng.standard_cauchy(5000) * 1e6,
        "crowded": 1 + rng.random(5000) * 1e-9,
        "a third alike": np.where(rng.random(5000) < 1 / 3, 0.5, rng.random(5000)),
        "gappy": np.where(rng.random(5000) < 0.5, np.nan, rng.integers(-3, 4, 5000)),
        "constant": np.full(5000, 0.1),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    for name, n_values, n_missing, mean, stddev, *quantile_values in profiling.describe(
        df, list(columns)
    ).collect():
        values = columns[name][~np.isnan(columns[name])]
        assert (n_values, n_missing) == (len(values), 5000 - len(values))
        assert quantile_values == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-15, abs=0
        )
        assert (mean, stddev) == pytest.approx(
            (values.mean(), values.std(ddof=1)), rel=1e-6
        )


def test_describe_returns_null_statistics_for_too_few_values(spark):
    df = create_local_df(spark, [(None, 7.0), (None, None)], "none DOUBLE, one DOUBLE")
    all_null_stats, single_value_stats = profiling.describe(
        df, ["none", "one"]
    ).collect()
    assert tuple(all_null_stats) == ("none", 0, 2, *[None] * 7)
    assert tuple(single_value_stats) == ("one", 1, 1, 7.0, None, *[7.0] * 5)


def test_rank_lookup_preserves_bigint_precision(spark):
    df = spark.range(100).selectExpr("'all' AS part", f"{2**62} + id AS ticket")
    actual = Distributions.by_group(df, "part", ["all"], "ticket").at_ranks(
        {"all": [0, 41, 99]}
    )
    assert actual == {("all", rank): 2**62 + rank for rank in (0, 41, 99)}


@pytest.mark.parametrize(
    ("scores", "cuts", "sizes"),
    [
        (
            [0.1, 0.2, 0.3, 0.4],
            (0.2, 0.3),
            {"Conservative": 2, "Moderate": 1, "Aggressive": 1},
        ),
        ([1.0, 1.0, 2.0, 3.0], (1.0, 1.98), {"Conservative": 2, "Aggressive": 2}),
        ([5.0, None], (5.0, 5.0), {"Conservative": 1, None: 1}),
    ],
)
def test_terciles_fall_back_to_percentiles_on_duplicate_cut_points(
    spark, scores, cuts, sizes
):
    df = create_local_df(spark, [(score,) for score in scores], "score DOUBLE")
    assert risk_rules.tercile_cuts(df, "score") == cuts
    labelled_df = risk_rules.with_risk_levels(df, "score", cuts)
    assert Counter(row.investor_risk_level for row in labelled_df.collect()) == sizes


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "array('a', 'a', 'a', NULL, 'b')[id % 5] AS part", "id % 7 AS score"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = with_row_number(df, "part", [desc("score"), "id"], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    matches = numbered_df.selectExpr(
        "place = row_number() OVER (PARTITION BY part ORDER BY score DESC, id)"
    ).collect()
    assert matches == [(True,)] * 3000


def test_stratified_splits_and_folds_are_exact_random_and_reproducible(spark):
    class_sizes = {"big": 1503, "small": 496, "single": 1, "absent": 0}
    df = spark.range(2000).selectExpr(
        "id", "IF(id < 1503, 'big', IF(id < 1999, 'small', 'single')) AS label"
    )

    def collect_split(input_df, seed):
        return sorted(
            stratified_split(
                input_df, "label", list(class_sizes), ["id"], Fraction(1, 5), 5, seed
            ).collect()
        )

    rows = collect_split(df, 42)
    counts = Counter((row.label, row.fold_no) for row in rows)
    for label, size in class_sizes.items():
        assert abs(counts[label, None] - size / 5) <= 0.5
        assert np.ptp([counts[label, fold_no] for fold_no in range(5)]) <= 1
    assert all((row.data_split == "test") == (row.fold_no is None) for row in rows)
    assert (
        abs(
            np.corrcoef(
                [row.id for row in rows], [row.data_split == "test" for row in rows]
            )[0, 1]
        )
        < 0.08
    )
    assert rows == collect_split(df.orderBy(desc("id")).repartition(5), 42)
    assert rows != collect_split(df, 43)


def test_approx_quartiles_are_within_rank_error(spark, medium_dir):
    features = run_sql(medium_dir, prices_sql.PRICE_FEATURES)
    profile = prices.approx_feature_quartiles(spark, medium_dir).collect()
    assert len(profile) == 13
    for name, n_values, min_value, *quartiles, max_value in profile:
        values = features[name].to_numpy()
        assert (n_values, min_value, max_value) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for fraction, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_within_rank_error(values, estimate, fraction)


def test_approx_terciles_are_within_rank_error(spark, medium_dir):
    labels = investor_labels.approx_tercile_labels(spark, medium_dir).toPandas()
    (lower,), (upper,) = labels.lower_cut.unique(), labels.upper_cut.unique()
    assert_within_rank_error(labels.rule_score, lower, 1 / 3)
    assert_within_rank_error(labels.rule_score, upper, 2 / 3)
    expected = np.array(["Conservative", "Moderate", "Aggressive"])[
        np.searchsorted([lower, upper], labels.rule_score)
    ]
    assert list(labels.investor_risk_level) == list(expected)


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    profile = survey_exploration.approx_distinct_profile(spark, medium_dir).collect()
    assert len(profile) == 35
    for row in profile:
        column = read_input(medium_dir, row.table_name)[row.column_name]
        values = column.to_pandas().dropna()
        assert (row.n_rows, row.n_values) == (len(column), len(values))
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        assert row.is_category == (
            column.type == pa.string() and row.approx_distinct <= len(column) / 2
        )


def test_binned_auc_is_close_to_exact_auc(spark, medium_dir):
    rows = run_sql(medium_dir, model_metrics_sql.ROC_AUC_ONE_VS_REST).to_pylist()
    exact = {
        (
            row["model_name"],
            row["class_name"],
            row["n_positive"],
            row["n_negative"],
        ): row["auc"]
        for row in rows
    }
    estimates = {
        row[:4]: row.auc
        for row in model_metrics.approx_roc_auc(spark, medium_dir).collect()
    }
    assert estimates == pytest.approx(exact, abs=0.002)
