"""Approximate nearest-neighbor search for each stock's most correlated peers, linear in the number of stocks.

A view is a date range. A stock's prices within a view are sketched by the signs of random projections
(locality-sensitive hashing). The view's stocks are sorted by sketch and split into equal-sized blocks,
so a frequent sketch spans several blocks instead of causing skew. Exact correlations are computed only
for stocks in the same block. Two stocks are correlated over their shared dates, so in addition to the
full calendar, each stock is assigned to views of several lengths at both ends of its own history.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.operators.correlation import (
    PAIRS_SCHEMA,
    CorrelationTile,
    pairwise_pearson,
    build_price_grid,
    build_price_series,
)
from riskloom.operators.ranking import with_row_number
from riskloom.vocabulary import SEED

BLOCK_STOCKS = 256
N_FULL_VIEWS = 6
SKETCH_BITS = 40


def correlated_peers(
    bars: DataFrame,
    n_peers: int = 5,
    min_dates: int = 30,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Return each stock's top ``n_peers`` among the candidates that share at least ``min_dates`` dates with it.

    The reported correlations are exact. Larger blocks improve recall at a higher cost.
    """
    series = build_price_series(bars)

    def find_top_peers_in_block(stocks: pa.Table) -> pa.Table:
        stocks = stocks.sort_by("stock")
        prices = build_price_grid(stocks)
        tile = CorrelationTile(
            stocks["stock"],
            stocks["stock"],
            *pairwise_pearson(prices, prices),
            on_diagonal=True,
        )
        is_eligible = (
            (tile.n_dates >= min_dates)
            & ~np.isnan(tile.correlation)
            & ~np.eye(len(stocks), dtype=bool)
        )
        order = np.argsort(
            np.where(is_eligible, -tile.correlation, np.inf), axis=1, kind="stable"
        )
        is_top_peer = np.zeros_like(is_eligible)
        np.put_along_axis(is_top_peer, order[:, :n_peers], True, axis=1)
        return tile.pairs(is_top_peer & is_eligible)

    blocks = (
        assign_candidate_blocks(series, min_dates, block_stocks)
        .join(series, "stock")
        .groupBy("view", "block")
    )
    candidates = blocks.applyInArrow(find_top_peers_in_block, PAIRS_SCHEMA).repartition(
        "stock"
    )
    deduplicated = (
        candidates.groupBy("stock", "peer", "n_dates")
        .max("correlation")
        .toDF(*candidates.columns)
    )
    rank_expr = "row_number() OVER (PARTITION BY stock ORDER BY correlation DESC, peer) AS peer_rank"
    return deduplicated.selectExpr(
        "stock", "peer", rank_expr, "n_dates", "correlation"
    ).where(f"peer_rank <= {n_peers}")


def assign_candidate_blocks(
    series: DataFrame, min_dates: int, block_stocks: int
) -> DataFrame:
    """Return (stock, view, block) rows for the stocks from ``build_price_series`` with at least ``min_dates`` dates."""
    eligible_series = series.where(f"size(days) >= {min_dates}")
    first_day, span = eligible_series.selectExpr(
        "min(days[0])", "max(element_at(days, -1)) - min(days[0]) + 1"
    ).first()

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hyperplanes = lru_cache(_random_hyperplanes)
        for batch in batches:
            rows = [
                (
                    stock,
                    view,
                    _compute_sign_sketch(
                        prices.values.to_numpy()[view_slice],
                        get_hyperplanes(view, length)[offsets],
                    ),
                )
                for stock, days, prices in zip(
                    batch["stock"].to_pylist(), batch["days"], batch["prices"]
                )
                for view, length, view_slice, offsets in _iter_views(
                    days.values.to_numpy() - first_day, span, min_dates
                )
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["stock", "view", "sketch"]
            )

    sketches = eligible_series.mapInArrow(
        compute_sketches, "stock STRING, view BIGINT, sketch BIGINT"
    )
    numbered = with_row_number(sketches, "view", ["sketch", "stock"], "place")
    return numbered.selectExpr(
        "stock", "view", f"(place - 1) DIV {block_stocks} AS block"
    )


def _iter_views(
    days: np.ndarray, span: int, min_dates: int
) -> Iterator[tuple[int, int, slice, np.ndarray]]:
    """Yield a stock's views as (view ID, length, slice of ``days`` in the view, offsets of those days in the view)."""
    for view in range(N_FULL_VIEWS):
        yield view, span, slice(None), days
    length = span
    while (length := length // 2) >= max(min_dates, 2):
        # Views of the same length overlap by half, and the first and last align with the calendar boundaries.
        starts = np.linspace(0, span - length, 2 * (span // length) - 1).astype(int)
        for start in {
            int(starts[np.abs(starts - target).argmin()])
            for target in (days[0], days[-1] + 1 - length)
        }:
            view_slice = slice(*np.searchsorted(days, [start, start + length]))
            if view_slice.stop - view_slice.start >= 2:
                yield length * span + start + N_FULL_VIEWS, length, view_slice, days[
                    view_slice
                ] - start


def _random_hyperplanes(view: int, length: int) -> np.ndarray:
    return np.random.default_rng([SEED, view]).standard_normal((length, SKETCH_BITS))


def _compute_sign_sketch(prices: np.ndarray, hyperplanes: np.ndarray) -> int:
    """Return the projection signs as an integer, decoded as a Gray code so that adjacent values differ in one sign."""
    bits = np.logical_xor.accumulate((prices - prices.mean()) @ hyperplanes > 0)
    return int.from_bytes(np.packbits(bits).tobytes())
