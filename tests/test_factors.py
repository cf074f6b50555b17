"""Tests for the low-rank correlation approximation against the exact correlation matrix."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from riskloom.frames import create_local_df
from riskloom.operators.factors import (
    compute_factor_loadings,
    with_implied_correlations,
)
from riskloom.plans.inputs_sql import CLEAN_BARS
from riskloom.plans.price_exploration import price_correlation_factors
from tests.support import run_sql

PAIR_SCHEMA = "stock_a STRING, stock_b STRING"


def make_bars_df(spark, price_histories):
    rows = [
        (str(stock), date(2025, 1, 1) + timedelta(day), float(price))
        for stock, prices in enumerate(price_histories)
        for day, price in enumerate(prices)
    ]
    return create_local_df(
        spark, rows, "stock STRING, trade_date DATE, adj_close DOUBLE"
    )


def test_factors_match_top_eigenvalues_and_correlations_are_within_error_bounds(spark):
    random_walks = 100 + np.random.default_rng(0).standard_normal((400, 120)).cumsum(
        axis=1
    )
    exact = np.corrcoef(random_walks)
    loadings = compute_factor_loadings(make_bars_df(spark, random_walks), n_factors=6)
    explained_variance = (
        np.array([row.loadings for row in loadings.collect()]) ** 2
    ).sum(axis=0)
    assert explained_variance == pytest.approx(
        np.linalg.eigvalsh(exact)[::-1][:6], rel=1e-4
    )

    pairs = with_implied_correlations(
        create_local_df(spark, combinations(map(str, range(60)), 2), PAIR_SCHEMA),
        loadings,
    ).collect()
    errors = [
        abs(pair.correlation - exact[int(pair.stock_a), int(pair.stock_b)])
        for pair in pairs
    ]
    assert len(pairs) == 1770 and np.mean(errors) < 0.03
    assert all(error <= pair.max_error for error, pair in zip(errors, pairs))


def test_handles_constant_single_infinite_and_huge_prices_and_empty_input(spark):
    bars = make_bars_df(
        spark,
        [[1, 2, 3], [3e300, 2e300, 1e300], [0.1] * 3, [7], [1, np.inf, 2], [0, 0]],
    )
    loadings = compute_factor_loadings(bars)
    assert sorted(row.stock for row in loadings.collect() if row.loadings is None) == [
        "2",
        "3",
        "4",
        "5",
    ]
    pairs = create_local_df(
        spark, [("0", "1"), ("0", "2"), ("0", "absent")], PAIR_SCHEMA
    )
    actual = {
        pair.stock_b: pair[-2:]
        for pair in with_implied_correlations(pairs, loadings).collect()
    }
    assert actual == {
        "1": pytest.approx((-1, 0), abs=1e-9),
        "2": (None, None),
        "absent": (None, None),
    }
    assert compute_factor_loadings(bars.limit(0)).collect() == []


def test_job_imputes_missing_prices_with_mean(spark, small_dir):
    wide = (
        run_sql(small_dir, CLEAN_BARS)
        .to_pandas()
        .pivot(index="trade_date", columns="stock", values="adj_close")
    )
    stocks = price_correlation_factors(spark, small_dir).collect()
    assert {row.stock: row.n_dates for row in stocks} == wide.count().to_dict()
    names, _, loadings, unexplained = map(
        np.array, zip(*(row for row in stocks if row.loadings))
    )
    assert set(names) == set(wide.columns[(wide.nunique() > 1) & ~np.isinf(wide).any()])
    exact = wide[names].fillna(wide[names].mean()).corr().to_numpy()
    assert (
        abs(loadings @ loadings.T - exact)
        <= np.sqrt(np.outer(unexplained, unexplained)) + 1e-9
    ).all()
