"""Validity periods (runs of an unchanged value) and the growth of a stock basket over each period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.functions.numbers import utc_date
from riskloom.functions.sql import literal, is_in
from riskloom.runtime import broadcast_if_small, materialize

# Sentinel epoch day for an open-ended period; later than any real date.
_OPEN_END_SENTINEL = 2**31 - 1


def build_validity_periods(
    events: DataFrame, key_col: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive events with the same value into one validity period.

    Periods have a 1-based ``period_no``, ``n_events``, ``valid_from`` and ``valid_to``. Each ends when the next
    begins, and the last is open-ended. The four input columns must be non-null.

    Events are range-partitioned so that a skewed key is spread across tasks. Runs are detected within each
    partition, and only per-partition summaries are combined to number the runs and merge those split by a boundary.
    """
    repartitioned = events.select(
        key_col, time_col, tiebreak_col, value_col
    ).repartitionByRange(key_col, time_col, tiebreak_col)
    with_partition_id = materialize(
        with_columns(repartitioned, range_no="spark_partition_id()")
    )
    partition_by = f"PARTITION BY {key_col}, range_no"
    event_window = f"OVER ({partition_by} ORDER BY {time_col}, {tiebreak_col})"
    numbered = with_columns(
        with_partition_id,
        place=f"row_number() {event_window}",
        before=f"lag({value_col}) {event_window}",
        n_places=f"count(*) OVER ({partition_by})",
    )
    runs = with_columns(
        numbered.where(f"NOT before <=> {value_col}"),
        run_no=f"row_number() {event_window}",
        n_events=f"coalesce(lead(place) {event_window}, n_places + 1) - place",
        valid_to=f"lead({time_col}) {event_window}",
    )

    boundary_aggs = (
        f"min_by({value_col}, run_no) AS opening",
        f"max_by({value_col}, run_no) AS closing",
        f"min({time_col}) AS begins",
    )
    range_window = f"OVER (PARTITION BY {key_col} ORDER BY range_no)"
    summaries = with_columns(
        aggregate(runs, [key_col, "range_no"], "count(*) AS n_runs", *boundary_aggs),
        n_new=f"n_runs - int(lag(closing) {range_window} <=> opening)",
        next_begins=f"lead(begins) {range_window}",
    )
    offsets = summaries.selectExpr(
        key_col,
        "range_no",
        f"sum(n_new) {range_window} - n_runs AS shift",
        "next_begins",
    )
    return aggregate(
        runs.join(offsets, [key_col, "range_no"]),
        [key_col, "shift + run_no AS period_no", value_col],
        "sum(n_events) AS n_events",
        f"min({time_col}) AS valid_from",
        "max_by(coalesce(valid_to, next_begins), range_no) AS valid_to",
    )


def with_basket_growth(
    periods: DataFrame,
    basket_col: str,
    stocks_by_basket: Mapping[str, Sequence[str]],
    bars: DataFrame,
) -> DataFrame:
    """Add the ``growth`` factor of each period's equal-weighted basket from ``valid_from`` to ``valid_to``.

    A stock's price at a timestamp is its last adjusted close before that UTC day; open-ended periods use the
    latest close. ``n_priced`` counts the stocks that have a starting price. If there are none, ``growth`` is null.
    """
    all_stocks = sorted(
        {stock for stocks in stocks_by_basket.values() for stock in stocks}
    )
    day_exprs = (
        f"coalesce(unix_date({utc_date(name)}), {_OPEN_END_SENTINEL})"
        for name in ("valid_from", "valid_to")
    )
    dated_periods = materialize(
        with_columns(periods, **dict(zip(("_bought_on", "_sold_on"), day_exprs)))
    )
    lookup_days = dated_periods.selectExpr(
        "explode(array(_bought_on, _sold_on)) AS day"
    ).distinct()
    prices = broadcast_if_small(_get_prior_closes(lookup_days, all_stocks, bars))
    with_start_prices = dated_periods.join(
        prices.toDF("_bought_on", "_paid"), "_bought_on"
    )
    with_prices = with_start_prices.join(prices.toDF("_sold_on", "_got"), "_sold_on")

    def growth_factors_expr(stocks: Sequence[str]) -> str:
        return f"array({', '.join(f'_got[{i}] / _paid[{i}]' for i in map(all_stocks.index, stocks))})"

    branches = " ".join(
        f"WHEN {basket_col} = {literal(name)} THEN {growth_factors_expr(stocks)}"
        for name, stocks in stocks_by_basket.items()
    )
    non_null_factors = (
        f"array_compact(CASE {branches} WHEN true THEN array(double(NULL)) END)"
    )
    growth_expr = "try_divide(aggregate(_factors, 0D, (total, factor) -> total + factor), size(_factors)) AS growth"
    return with_columns(with_prices, _factors=non_null_factors).selectExpr(
        *periods.columns, "size(_factors) AS n_priced", growth_expr
    )


def _get_prior_closes(
    days: DataFrame, stocks: Sequence[str], bars: DataFrame
) -> DataFrame:
    """Return the last adjusted closes before each ``day`` for a small list of stocks.

    The window uses a single partition, whose size is bounded by the number of calendar days.
    """
    close_exprs = (
        f"max(IF(stock = {literal(stock)}, adj_close, NULL))" for stock in stocks
    )
    stock_bars = bars.where(is_in("stock", stocks))
    daily_closes = aggregate(
        stock_bars,
        ["unix_date(trade_date) AS day"],
        f"array({', '.join(close_exprs)}) AS closes",
    )
    running_window = "OVER (PARTITION BY true ORDER BY day, closes IS NOT NULL ROWS UNBOUNDED PRECEDING)"
    forward_filled = ", ".join(
        f"last(closes[{i}], true) {running_window}" for i in range(len(stocks))
    )
    calendar = with_columns(
        daily_closes.unionByName(days, allowMissingColumns=True),
        prices=f"array({forward_filled})",
    )
    return calendar.where("closes IS NULL").select("day", "prices")
