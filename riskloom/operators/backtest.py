"""Backtest of monthly buy lists: point-in-time selection at each month end, held until the next."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.frames import aggregate, with_columns
from riskloom.operators.stock_metrics import SCORE_EXPR, get_earliest_risk_levels
from riskloom.operators.timeseries import STOCK_DATE_WINDOW, IS_WARMED_UP
from riskloom.runtime import materialize
from riskloom.vocabulary import TRADING_DAYS_PER_YEAR

_BUY_LIST_KEY = ["buy_date", "risk_level"]


def build_monthly_buy_lists(
    returns: DataFrame, labels: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` stocks per risk level at every month end but the last, with their one-month forward returns.

    A stock is eligible if it has a risk level, a score and a bar on that date. ``list_return_pct`` is the mean
    return of the list, and ``level_return_pct`` is the mean return of all eligible stocks of that risk level.
    """
    month_end_bars = materialize(_get_month_end_bars(returns))
    buy_dates = aggregate(
        month_end_bars, ["trunc(trade_date, 'MM')"], "max(trade_date) AS buy_date"
    )
    # The unpartitioned window is safe: there is one row per month, regardless of the number of stocks.
    periods = buy_dates.selectExpr(
        "buy_date", "lead(buy_date) OVER (ORDER BY buy_date) AS sell_date"
    ).dropna()
    scorable_bars = month_end_bars.where("annual_volatility_pct IS NOT NULL")
    buy_date_bars = scorable_bars.join(
        broadcast(periods), expr("trade_date = buy_date")
    )
    candidates = with_columns(
        buy_date_bars.join(
            get_earliest_risk_levels(labels, "min(labeled_on) AS known_from"), "stock"
        ).where("known_from <= buy_date"),
        score=SCORE_EXPR,
        realised_return_pct="IF(next.trade_date <= sell_date, (next.adj_close / adj_close - 1) * 100, 0D)",
    )
    list_window = f"PARTITION BY {', '.join(_BUY_LIST_KEY)}"
    ranked = with_columns(
        candidates,
        stock_rank=f"row_number() OVER ({list_window} ORDER BY score DESC, stock)",
    )
    level_returns = aggregate(
        candidates, _BUY_LIST_KEY, "avg(realised_return_pct) AS level_return_pct"
    )
    top_stocks = ranked.where(f"stock_rank <= {top_n}").join(
        level_returns, _BUY_LIST_KEY
    )
    return top_stocks.selectExpr(
        "buy_date",
        "sell_date",
        "risk_level",
        "stock_rank",
        "stock",
        "score",
        "annual_return_pct",
        "realised_return_pct",
        f"avg(realised_return_pct) OVER ({list_window}) AS list_return_pct",
        "level_return_pct",
    )


def _get_month_end_bars(returns: DataFrame) -> DataFrame:
    """Return each stock's last bar per month, with expanding-window metrics and its ``next`` month-end bar."""
    returns_over_window = f"(IF({IS_WARMED_UP}, daily_return, NULL)) OVER ({STOCK_DATE_WINDOW} ROWS UNBOUNDED PRECEDING)"
    running_metrics = returns.selectExpr(
        "stock",
        "trade_date",
        "adj_close",
        f"avg{returns_over_window} * {TRADING_DAYS_PER_YEAR} * 100 AS annual_return_pct",
        f"stddev_samp{returns_over_window} * sqrt({TRADING_DAYS_PER_YEAR}) * 100 AS annual_volatility_pct",
        f"lead(trade_date) OVER ({STOCK_DATE_WINDOW}) <= last_day(trade_date) AS month_goes_on",
    )
    next_bar_expr = f"lead(struct(trade_date, adj_close)) OVER ({STOCK_DATE_WINDOW})"
    return with_columns(
        running_metrics.where("month_goes_on IS NOT TRUE"), next=next_bar_expr
    )
