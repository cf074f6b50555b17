"""Aligns prices to a common trading calendar, made up of every date on which any stock has a bar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.frames import aggregate, with_columns
from riskloom.operators.ranking import with_row_number
from riskloom.operators.timeseries import STOCK_DATE_WINDOW, VOLATILITY_WINDOW, rolling
from riskloom.vocabulary import BAR_KEY


def build_trading_calendar(bars_df: DataFrame) -> DataFrame:
    """Return each trading date with its zero-based ``day_no`` and the calendar length ``n_days``.

    The result has one row per date regardless of the number of stocks, so it carries a broadcast hint.
    """
    days_df = bars_df.selectExpr("sort_array(collect_set(trade_date)) AS days")
    return broadcast(
        days_df.selectExpr(
            "size(days) AS n_days", "posexplode(days) AS (day_no, trade_date)"
        )
    )


def compute_aligned_returns(bars_df: DataFrame) -> DataFrame:
    """Compute raw and forward-filled returns per stock and trading date, starting from each stock's first bar.

    ``daily_return`` is null during and immediately after a gap. ``filled_return`` forward-fills the last
    price, so it is 0 during the gap and reflects the full price change on the day trading resumes.
    """
    calendar_df = build_trading_calendar(bars_df)
    changes_df = with_columns(
        _with_price_changes(bars_df, calendar_df),
        next_day=f"coalesce(lead(day_no) OVER ({STOCK_DATE_WINDOW}), n_days)",
    )
    daily_df = changes_df.selectExpr(
        "stock",
        "adj_close",
        "move",
        "is_next_day",
        "posexplode(sequence(day_no, next_day - 1)) AS (days_idle, day_no)",
    )
    return daily_df.join(calendar_df, "day_no").selectExpr(
        *BAR_KEY,
        "IF(days_idle = 0, adj_close, NULL) AS adj_close",
        "IF(days_idle = 0 AND is_next_day, move, NULL) AS daily_return",
        "IF(days_idle = 0, move, 0D) AS filled_return",
    )


def compute_aligned_volatility(
    bars_df: DataFrame, window: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Compute each bar's standard deviation of returns over the last ``window`` trading dates; null if any is missing."""
    returns_df = with_columns(
        _with_price_changes(bars_df, build_trading_calendar(bars_df)),
        daily_return="IF(is_next_day, move, NULL)",
    )
    return returns_df.selectExpr(
        *BAR_KEY,
        f"{rolling('stddev_samp', 'daily_return', window)} AS rolling_volatility",
    )


def assign_stock_slots(bars_df: DataFrame) -> DataFrame:
    """Assign each stock a zero-based ``slot`` index, ordered by name."""
    stocks_df = with_columns(bars_df.select("stock").distinct(), everyone="0")
    return with_row_number(stocks_df, "everyone", ["stock"], "place").selectExpr(
        "int(place - 1) AS slot", "stock"
    )


def price_matrix(bars_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Pivot prices to one row per date, with an ``adj_closes`` array indexed by stock slot (null where missing).

    Row width grows with the number of stocks; prefer ``build_price_tiles`` when there are very many.
    """
    return _pivot_to_dense_arrays(
        bars_df.join(slots_df, "stock"), ["trade_date"], str(slots_df.count())
    )


def build_price_tiles(
    bars_df: DataFrame, slots_df: DataFrame, stocks_per_band: int
) -> DataFrame:
    """Split each ``price_matrix`` row into tiles of ``stocks_per_band`` slots, numbered by ``band``. Omits empty tiles."""
    band_slots_df = slots_df.selectExpr(
        "stock",
        f"int(slot DIV {stocks_per_band}) AS band",
        f"slot % {stocks_per_band} AS slot",
    )
    width_expr = (
        f"least({stocks_per_band}, {slots_df.count()} - band * {stocks_per_band})"
    )
    return _pivot_to_dense_arrays(
        bars_df.join(band_slots_df, "stock"), ["band", "trade_date"], width_expr
    )


def _pivot_to_dense_arrays(
    prices_df: DataFrame, group_keys: list[str], width_expr: str
) -> DataFrame:
    grouped_df = aggregate(
        prices_df,
        group_keys,
        "sort_array(collect_list(struct(slot, adj_close))) AS cells",
    )
    gap_before = "cell.slot - coalesce(get(cells, i - 1).slot, -1) - 1"
    padded_prices = f"flatten(transform(cells, (cell, i) -> array_append({_null_array_expr(gap_before)}, cell.adj_close)))"
    trailing_gap = f"{width_expr} - element_at(cells, -1).slot - 1"
    return grouped_df.selectExpr(
        *group_keys,
        "bigint(size(cells)) AS n_priced",
        f"concat({padded_prices}, {_null_array_expr(trailing_gap)}) AS adj_closes",
    )


def _with_price_changes(bars_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    return with_columns(
        bars_df.join(calendar_df, "trade_date"),
        move=f"try_divide(adj_close, lag(adj_close) OVER ({STOCK_DATE_WINDOW})) - 1",
        is_next_day=f"lag(day_no) OVER ({STOCK_DATE_WINDOW}) = day_no - 1",
    )


def _null_array_expr(length_expr: str) -> str:
    return f"array_repeat(double(NULL), {length_expr})"
