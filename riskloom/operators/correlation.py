"""Pearson correlations between stocks and between columns, using pairwise-complete observations.

A self-join of prices on date would shuffle one row per pair and day. Instead, stocks are hash-partitioned
into blocks, and a task multiplies the price matrices of two blocks to produce one tile of the result.
Each block is stored once for all its tiles, so only the result grows quadratically with the number of stocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.functions.sql import array_of, quoted, explode_rows
from riskloom.runtime import materialize
from riskloom.sources.shelf import SharedArrowStore, new_shelf

BLOCK_STOCKS = 512
TILES_PER_TASK = 32
PAIRS_SCHEMA = "stock STRING, peer STRING, n_dates BIGINT, correlation DOUBLE"

# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_MIN_RELIABLE_VARIANCE = 1e-5


class CorrelationTile(NamedTuple):
    """Shared date counts and correlations (NaN if undefined) of ``left`` (row) and ``right`` (column) stocks."""

    left: pa.ChunkedArray
    right: pa.ChunkedArray
    n_dates: np.ndarray
    correlation: np.ndarray
    on_diagonal: bool

    def pairs(self, mask: np.ndarray) -> pa.Table:
        rows, columns = np.nonzero(mask)
        return pa.table(
            {
                "stock": self.left.take(rows),
                "peer": self.right.take(columns),
                "n_dates": self.n_dates[mask].astype(np.int64),
                "correlation": pa.array(self.correlation[mask], from_pandas=True),
            }
        )


def compute_price_correlations(
    bars: DataFrame, block_stocks: int = BLOCK_STOCKS
) -> DataFrame:
    """Correlate ``adj_close`` for each pair of stocks with shared dates; null if either is constant on those dates."""

    def select_overlapping_pairs(tile: CorrelationTile) -> pa.Table:
        overlapping = tile.n_dates > 0
        return tile.pairs(np.triu(overlapping, 1) if tile.on_diagonal else overlapping)

    return _map_tiles(bars, select_overlapping_pairs, block_stocks).selectExpr(
        "least(stock, peer) AS stock_a",
        "greatest(stock, peer) AS stock_b",
        "n_dates",
        "correlation",
    )


def compute_column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix of numeric columns in long format; null where a column is constant."""
    pairs = list(combinations_with_replacement(columns, 2))
    pair_values = df.selectExpr(
        explode_rows(
            {"pair_no": str(pair_no), "a": quoted(a), "b": quoted(b)}
            for pair_no, (a, b) in enumerate(pairs)
        )
    )
    placeholder_rows = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    pearson_expr = "try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))"
    correlations = aggregate(
        pair_values.where("a IS NOT NULL AND b IS NOT NULL").union(placeholder_rows),
        ["pair_no"],
        "count(a) AS n_pairs",
        f"IF(min(a) < max(a) AND min(b) < max(b), {pearson_expr}, NULL) AS correlation",
    )
    a, b = (f"{array_of(names)}[pair_no]" for names in zip(*pairs))
    symmetric_pairs = f"array(named_struct('column_a', {a}, 'column_b', {b}), named_struct('column_a', {b}, 'column_b', {a}))"
    return correlations.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "n_pairs", "correlation"
    )


def build_price_series(bars: DataFrame) -> DataFrame:
    """Materialize one row per stock, with ``days`` and ``prices`` arrays sorted by date."""
    sorted_bars_expr = "sort_array(collect_list(struct(unix_date(trade_date) AS day, adj_close))) AS bars"
    histories = aggregate(bars, ["stock"], sorted_bars_expr)
    return materialize(
        histories.selectExpr("stock", "bars.day AS days", "bars.adj_close AS prices")
    )


def _map_tiles(
    bars: DataFrame,
    select_pairs: Callable[[CorrelationTile], pa.Table],
    block_stocks: int,
) -> DataFrame:
    series = build_price_series(bars)
    n_blocks = max(2, math.ceil(series.count() / block_stocks))
    if n_blocks > 2 and (store := new_shelf(bars.sparkSession)):
        return _map_tiles_via_storage(series, select_pairs, n_blocks, store)
    return _map_tiles_via_shuffle(series, select_pairs, n_blocks)


def _map_tiles_via_storage(
    series: DataFrame,
    select_pairs: Callable[[CorrelationTile], pa.Table],
    n_blocks: int,
    store: SharedArrowStore,
) -> DataFrame:
    """Write each block to shared storage once, then compute each tile by reading its two blocks."""

    def write_block(stocks: pa.Table) -> pa.Table:
        store.put(stocks["block"][0].as_py(), stocks.sort_by("stock"))
        return stocks.select(["block"])[:1]

    spark = series.sparkSession
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    bucketed = with_columns(series, block=f"pmod(xxhash64(stock), {n_blocks})")
    block_ids = sorted(
        block
        for (block,) in bucketed.groupBy("block")
        .applyInArrow(write_block, "block BIGINT")
        .collect()
    )

    def correlate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_no in (
            tile_no for batch in batches for tile_no in batch["id"].to_pylist()
        ):
            right_idx = (math.isqrt(8 * tile_no + 1) - 1) // 2
            left_idx = tile_no - right_idx * (right_idx + 1) // 2
            blocks = [
                store.get(block_ids[idx]) for idx in sorted({left_idx, right_idx})
            ]
            prices = build_price_grid(pa.concat_tables(blocks))
            left = blocks[0]["stock"]
            right = blocks[-1]["stock"]
            stats = pairwise_pearson(prices[: len(left)], prices[-len(right) :])
            yield from select_pairs(
                CorrelationTile(left, right, *stats, left_idx == right_idx)
            ).to_batches()

    n_tiles = len(block_ids) * (len(block_ids) + 1) // 2
    n_partitions = max(
        min(n_tiles, 4 * parallelism), math.ceil(n_tiles / TILES_PER_TASK)
    )
    return spark.range(n_tiles, numPartitions=n_partitions).mapInArrow(
        correlate_tiles, PAIRS_SCHEMA
    )


def _map_tiles_via_shuffle(
    series: DataFrame,
    select_pairs: Callable[[CorrelationTile], pa.Table],
    n_blocks: int,
) -> DataFrame:
    """Replicate each block to its tiles with a shuffle. This is faster for two blocks and needs no shared storage."""
    replicated = with_columns(
        series,
        block=f"pmod(xxhash64(stock), {n_blocks})",
        other=f"explode(sequence(0L, {n_blocks - 1}))",
    )
    tiled = with_columns(
        replicated,
        first_block="least(block, other)",
        second_block="greatest(block, other)",
    )
    tile_key = ("first_block", "second_block")

    def correlate_tile(stocks: pa.Table) -> pa.Table:
        stocks = stocks.sort_by("stock")
        is_left, is_right = (
            stocks["block"].to_numpy() == stocks[side].to_numpy() for side in tile_key
        )
        prices = build_price_grid(stocks)
        names = stocks["stock"]
        n_dates, correlation = pairwise_pearson(prices[is_left], prices[is_right])
        return select_pairs(
            CorrelationTile(
                names.filter(is_left),
                names.filter(is_right),
                n_dates,
                correlation,
                bool((is_left & is_right).any()),
            )
        )

    n_tiles = n_blocks * (n_blocks + 1) // 2
    n_partitions = min(n_tiles, 4 * series.sparkSession.sparkContext.defaultParallelism)
    return (
        tiled.repartition(n_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(correlate_tile, PAIRS_SCHEMA)
    )


def build_price_grid(stocks: pa.Table) -> np.ndarray:
    """Build a stock-by-date price matrix with NaN for missing bars. Dates that no two stocks share are omitted."""
    days = stocks["days"].combine_chunks()
    prices = stocks["prices"].combine_chunks().flatten().to_numpy()
    _, date_idx, date_counts = np.unique(
        days.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    column_idx = np.cumsum(date_counts > 1) - 1
    is_shared = date_counts[date_idx] > 1
    grid = np.full((len(stocks), column_idx[-1] + 1), np.nan)
    grid[
        days.value_parent_indices().to_numpy()[is_shared],
        column_idx[date_idx[is_shared]],
    ] = prices[is_shared]
    return grid


def pairwise_pearson(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared date count and correlation of each left row with each right row, using six matrix products."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = _center_rows(left), _center_rows(right)
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y.T - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)

    undefined = (n < 2) | (sum_sq_x == 0) | (sum_sq_y == 0)
    reliable = (sq_dev_x > _MIN_RELIABLE_VARIANCE * sum_sq_x) & (
        sq_dev_y > _MIN_RELIABLE_VARIANCE * sum_sq_y
    )
    correlation[undefined] = np.nan
    for row, unstable in enumerate(~reliable & ~undefined):
        if unstable.any():
            correlation[row, unstable] = _stable_pearson(left[row], right[unstable])
    return n, np.clip(correlation, -1, 1)


def _stable_pearson(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate one series with several others, centering each pair on its shared dates for numerical stability."""
    x = _center_rows(np.where(np.isnan(others), np.nan, series))
    y = _center_rows(np.where(np.isnan(series), np.nan, others))
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _center_rows(prices: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and fill missing values with 0. A constant row becomes exactly 0."""
    has_price = ~np.isnan(prices)
    shifted = np.where(
        has_price,
        prices - np.fmin.reduce(prices, axis=1, keepdims=True, initial=np.inf),
        0,
    )
    mean = shifted.sum(axis=1, keepdims=True) / np.maximum(
        has_price.sum(axis=1, keepdims=True), 1
    )
    return np.where(has_price, shifted - mean, 0)
