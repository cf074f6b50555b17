"""Tests comparing the sketch-based correlated peer search with exact all-pairs correlation."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.correlation import build_price_series
from riskloom.operators.peers import correlated_peers, assign_candidate_blocks

N_STOCKS, N_DAYS, BLOCK = 1200, 360, 48


@pytest.fixture(scope="module")
def prices():
    """Return day-by-stock prices driven by market and sector factors, with late listings, delistings and halts."""
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(0, 0.012, (N_DAYS, 30))[
        :, rng.integers(0, 30, N_STOCKS)
    ]
    log_returns = (
        rng.normal(0, 0.006, (N_DAYS, 1))
        + sector_returns
        + rng.normal(0, 0.01, (N_DAYS, N_STOCKS))
    )
    day = np.arange(N_DAYS)[:, None]
    event_day = rng.integers(0, N_DAYS, N_STOCKS)
    event_type = rng.integers(0, 12, N_STOCKS)
    is_inactive = (
        (event_type == 0) & (day < event_day)
        | (event_type == 1) & (day > event_day)
        | (event_type == 2) & (abs(day - event_day) < 15)
    )
    return pd.DataFrame(100 * np.exp(log_returns.cumsum(axis=0))).mask(
        is_inactive | (rng.random(log_returns.shape) < 0.02)
    )


@pytest.fixture(scope="module")
def bars(spark, prices):
    df = spark.createDataFrame(
        prices.stack().rename_axis(["day", "number"]).rename("adj_close").reset_index()
    )
    return df.selectExpr(
        "number",
        "string(number) AS stock",
        "date_from_unix_date(day) AS trade_date",
        "adj_close",
    )


def test_peers_reach_90_percent_recall_within_tolerance_and_correlations_are_exact(
    prices, bars
):
    exact_corr = prices.corr(min_periods=30).mask(np.eye(N_STOCKS, dtype=bool))
    top_corr = {stock: exact_corr[stock].nlargest(5).dropna() for stock in exact_corr}
    peers_pdf = (
        correlated_peers(bars, block_stocks=BLOCK)
        .toPandas()
        .astype({"stock": int, "peer": int})
    )
    np.testing.assert_allclose(
        peers_pdf.correlation,
        exact_corr.to_numpy()[peers_pdf.stock, peers_pdf.peer],
        atol=1e-9,
    )
    within_tolerance = (
        peers_pdf.correlation
        >= peers_pdf.stock.map(lambda stock: top_corr[stock].min()) - 0.02
    )
    assert not peers_pdf.duplicated(["stock", "peer"]).any()
    assert within_tolerance.sum() / sum(map(len, top_corr.values())) >= 0.9


def test_candidate_pairs_scale_linearly_with_stock_count(bars):
    def count_pairs(n_stocks):
        block_sizes_df = (
            assign_candidate_blocks(
                build_price_series(bars.where(f"number < {n_stocks}")), 30, BLOCK
            )
            .groupBy("view", "block")
            .count()
        )
        return block_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]

    assert count_pairs(N_STOCKS) < 2.2 * count_pairs(N_STOCKS // 2)
