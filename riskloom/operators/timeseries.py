"""Per-stock time series features: returns, trend and volatility.

All operators expect one row per stock and date with a positive ``adj_close``, and require one shuffle
by stock. Each stock has at most one row per calendar day, which limits partition skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.frames import with_columns
from riskloom.vocabulary import BAR_KEY, PRICE_VALUES

# Window lengths in bars.
SMA_WINDOWS = (20, 50)
EMA_SPANS = (12, 26)
VOLATILITY_WINDOW = 30

INDICATORS = (
    "daily_return",
    "log_return",
    *(f"sma_{window}" for window in SMA_WINDOWS),
    *(f"ema_{span}" for span in EMA_SPANS),
    "rolling_volatility",
)
WINDOWED_INDICATORS = (
    *(f"sma_{window}" for window in SMA_WINDOWS),
    "rolling_volatility",
)
CALENDAR_FEATURES = {
    "trade_month": "month(trade_date)",
    "trade_quarter": "quarter(trade_date)",
    "day_of_week": "weekday(trade_date)",
}
PRICE_FEATURES = (*PRICE_VALUES, *INDICATORS, *CALENDAR_FEATURES)

# The first bar at which every window is full.
WARM_UP_BARS = max(*SMA_WINDOWS, VOLATILITY_WINDOW + 1)
IS_WARMED_UP = f"bar_no >= {WARM_UP_BARS}"

# State needed to resume the computation, in addition to the prices in the lookback windows.
STATE_COLUMNS = ("bar_no", *(f"ema_{span}" for span in EMA_SPANS))

STOCK_DATE_WINDOW = "PARTITION BY stock ORDER BY trade_date"


def with_returns(bars: DataFrame) -> DataFrame:
    """Add a 1-based ``bar_no`` and the return since the stock's previous bar."""
    return with_columns(
        bars,
        bar_no=f"row_number() OVER ({STOCK_DATE_WINDOW})",
        daily_return=f"try_divide(adj_close, lag(adj_close) OVER ({STOCK_DATE_WINDOW})) - 1",
    )


def rolling(agg_func: str, value_expr: str, window: int) -> str:
    """Build a SQL aggregate over the stock's last ``window`` values. It is null unless all of them are present."""
    window_spec = f"({STOCK_DATE_WINDOW} ROWS {window - 1} PRECEDING)"
    return f"IF(count({value_expr}) OVER {window_spec} = {window}, {agg_func}({value_expr}) OVER {window_spec}, NULL)"


def cumulative_returns(bars: DataFrame) -> DataFrame:
    """Compute the daily return and the growth factor since the stock's first bar. Both are null on the first bar."""
    growth_expr = f"IF(bar_no > 1, try_divide(adj_close, first(adj_close) OVER ({STOCK_DATE_WINDOW} ROWS UNBOUNDED PRECEDING)), NULL)"
    return with_returns(bars).selectExpr(
        *BAR_KEY, "daily_return", f"{growth_expr} AS cumulative_return"
    )


def with_max_drawdown(bars: DataFrame) -> DataFrame:
    """Add ``max_drawdown_pct``, the stock's largest peak-to-trough decline within the given bars."""
    drawdowns_df = with_columns(
        bars,
        fall=f"1 - adj_close / max(adj_close) OVER ({STOCK_DATE_WINDOW} ROWS UNBOUNDED PRECEDING)",
    )
    return with_columns(
        drawdowns_df, max_drawdown_pct="max(fall) OVER (PARTITION BY stock) * 100"
    ).drop("fall")


def with_indicators(bars: DataFrame, in_place: bool = False) -> DataFrame:
    """Add ``bar_no`` and all ``INDICATORS``. An indicator is null until its window is full.

    EMAs are recursive and cannot be expressed as window functions, so the sorted bars are processed
    with ``mapInArrow``. The other indicators are computed in the same pass, because a sliding frame
    would re-aggregate the whole window for every row. Each stock's output is contiguous and sorted by date.

    To resume partway through a stock's history, provide a ``resumed`` struct column with the ``STATE_COLUMNS``
    at its first input bar. Bar numbers and EMAs continue from that state, while rolling windows warm up again.

    With ``in_place``, input that is already partitioned by stock keeps its partitioning.
    """

    def add_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_stock(batches):
            bar_no = _compute_bar_numbers(batch["stock"])
            initial_bar_no, *initial_emas = _get_initial_state(batch)
            indicator_arrays = compute_indicator_arrays(
                batch["adj_close"].to_numpy(), bar_no, initial_emas
            )
            columns = [
                *batch.columns,
                bar_no + initial_bar_no - 1,
                *(pa.array(values, from_pandas=True) for values in indicator_arrays),
            ]
            yield pa.record_batch(columns, [*batch.schema.names, "bar_no", *INDICATORS])

    if in_place:
        # The window makes Spark co-locate each stock's rows, shuffling only if they are not already partitioned by stock.
        partitioned_df = with_columns(
            bars, _place=f"row_number() OVER ({STOCK_DATE_WINDOW})"
        )
    else:
        partitioned_df = bars.repartition("stock")
    schema = ", ".join(
        [
            partitioned_df.schema.toDDL(),
            "bar_no BIGINT",
            *(f"{name} DOUBLE" for name in INDICATORS),
        ]
    )
    return (
        partitioned_df.sortWithinPartitions(*BAR_KEY)
        .mapInArrow(add_indicators, schema)
        .drop("_place")
    )


def price_features(bars: DataFrame, in_place: bool = False) -> DataFrame:
    """Return stock, date and ``PRICE_FEATURES`` after the warm-up, sorted by stock and date within partitions. Monday is day 0."""
    calendar_exprs = (f"{expr} AS {name}" for name, expr in CALENDAR_FEATURES.items())
    warmed_up_df = with_indicators(
        bars.selectExpr(*BAR_KEY, *PRICE_VALUES), in_place
    ).where(IS_WARMED_UP)
    return warmed_up_df.selectExpr("* EXCEPT (bar_no)", *calendar_exprs)


def _get_initial_state(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the initial ``STATE_COLUMNS`` from ``resumed``, defaulting to bar 1 with the EMAs seeded from its price."""
    state = [pa.repeat(1, len(batch)), *[batch["adj_close"]] * len(EMA_SPANS)]
    if "resumed" in batch.schema.names:
        state = [
            pc.coalesce(pc.struct_field(batch["resumed"], name), default)
            for name, default in zip(STATE_COLUMNS, state)
        ]
    return [column.to_numpy() for column in state]


def smoothing(span: int) -> float:
    """Return the EMA smoothing factor (alpha), the weight of the latest price."""
    return 2 / (span + 1)


def _rebatch_by_stock(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no stock is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_stock_offset = combined["stock"].index(combined["stock"][-1]).as_py()
        if last_stock_offset:
            yield combined[:last_stock_offset]
        pending = [combined[last_stock_offset:]]
    yield from pending


def _compute_bar_numbers(stocks: pa.Array) -> np.ndarray:
    run_ends = pc.run_end_encode(stocks).run_ends.to_numpy()
    run_lengths = np.diff(run_ends, prepend=0)
    return np.arange(1, len(stocks) + 1) - (run_ends - run_lengths).repeat(run_lengths)


def compute_indicator_arrays(
    prices: np.ndarray, bar_no: np.ndarray, initial_emas: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute ``INDICATORS`` over concatenated price series, with NaN where a window would cross a stock boundary."""

    def rolling_mean(window: int, values: np.ndarray) -> np.ndarray:
        return np.where(
            bar_no >= window,
            np.convolve(values, np.ones(window))[: len(values)] / window,
            np.nan,
        )

    price_ratios = np.where(bar_no > 1, prices / np.roll(prices, 1), np.nan)
    returns = price_ratios - 1
    mean_return = rolling_mean(VOLATILITY_WINDOW, returns)
    sum_of_squares = sum(
        (np.roll(returns, lag) - mean_return) ** 2 for lag in range(VOLATILITY_WINDOW)
    )
    return [
        returns,
        np.log(price_ratios),
        *(rolling_mean(window, prices) for window in SMA_WINDOWS),
        *(
            _compute_ema(prices, bar_no, *ema_args)
            for ema_args in zip(map(smoothing, EMA_SPANS), initial_emas)
        ),
        np.sqrt(sum_of_squares / (VOLATILITY_WINDOW - 1)),
    ]


def _compute_ema(
    prices: np.ndarray, bar_no: np.ndarray, alpha: float, initial_ema: np.ndarray
) -> np.ndarray:
    """Compute ``ema = alpha * price + (1 - alpha) * ema`` per stock from ``initial_ema``, using a doubling prefix scan."""
    ema = np.where(bar_no == 1, initial_ema, alpha * prices)
    offset = 1
    while offset < bar_no.max():
        ema[offset:] += np.where(
            bar_no[offset:] > offset, (1 - alpha) ** offset * ema[:-offset], 0
        )
        offset *= 2
    return ema
