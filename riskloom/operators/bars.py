"""Cleaning and validation of the daily price feed.

The feed may contain any number of duplicates of a stock or a bar. Every operator here first aggregates
a skewed stock's rows by date, before the shuffle. This bounds each stock's row count by the number of
calendar dates, which makes the per-stock windows of the other operators safe.
"""

from pyspark.sql import DataFrame

from riskloom.frames import aggregate
from riskloom.functions.numbers import is_finite
from riskloom.functions.sql import total
from riskloom.operators.quality import build_check_report, is_missing_expr
from riskloom.runtime import broadcast_if_small
from riskloom.vocabulary import BAR_KEY, PRICE_VALUES

IS_COMPLETE = (
    f"({' AND '.join(['trade_date IS NOT NULL', *map(is_finite, PRICE_VALUES)])})"
)

# Skew threshold: a stock with more rows than this is too large for one task until it is deduplicated.
CROWDED_ROWS = 2**16


def deduplicate_bars(bars: DataFrame, *extra_aggs: str) -> DataFrame:
    """Keep the bar with the lowest ``bar_id`` per stock and date, and compute any extra aggregates."""
    value_aggs = (
        f"min_by({column}, bar_id) AS {column}"
        for column in PRICE_VALUES
        if column in bars.columns
    )
    return aggregate(bars, BAR_KEY, "min(bar_id) AS bar_id", *value_aggs, *extra_aggs)


def clean_bars(feed: DataFrame) -> DataFrame:
    """Keep the first bar with six finite values per stock and date. Zero and negative values are retained."""
    return deduplicate_bars(feed.where(IS_COMPLETE))


def range_partition_by_stock(feed: DataFrame) -> DataFrame:
    """Range-partition the complete bars by stock, deduplicating skewed stocks first.

    ``clean_bars``, per-stock windows and a sorted write then need no further shuffle.
    """
    complete_bars = feed.where(IS_COMPLETE).select(*BAR_KEY, "bar_id", *PRICE_VALUES)
    row_counts = aggregate(feed, ["stock"], "count(*) AS n")
    skewed_stocks = broadcast_if_small(
        row_counts.where(f"n > {CROWDED_ROWS}").select("stock")
    )
    deduplicated = deduplicate_bars(
        complete_bars.join(skewed_stocks, "stock", "left_semi")
    )
    return (
        complete_bars.join(skewed_stocks, "stock", "left_anti")
        .unionByName(deduplicated)
        .repartitionByRange("stock")
    )


def filter_incomplete_bars(feed: DataFrame) -> DataFrame:
    """Return the rows with a missing date or a missing or non-finite value."""
    return feed.where(f"{IS_COMPLETE} IS NOT TRUE")


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a positive adjusted close, which is required to compute returns."""
    return bars.where("adj_close > 0")


def summarize_history_coverage(feed: DataFrame) -> DataFrame:
    """Return each stock's input, dropped and output row counts, and its date range after cleaning."""
    daily_counts = aggregate(
        feed, ["stock", f"IF({IS_COMPLETE}, trade_date, NULL) AS day"], "count(*) AS n"
    )
    return aggregate(
        daily_counts,
        ["stock"],
        "sum(n) AS rows_in",
        "sum(IF(day IS NULL, n, 0)) AS missing_dropped",
        "sum(IF(day IS NULL, 0, n - 1)) AS duplicates_dropped",
        "count(day) AS rows_out",
        "min(day) AS first_date",
        "max(day) AS last_date",
    )


def run_feed_checks(feed: DataFrame) -> DataFrame:
    """Run six data quality checks on the raw feed in one scan, covering emptiness, missing values and duplicates."""
    columns = ("trade_date", *PRICE_VALUES)
    row_counts = aggregate(feed, feed.columns, "count(*) AS n")
    key_counts = aggregate(
        row_counts,
        BAR_KEY,
        "sum(n) AS n_rows",
        "count(*) AS n_different",
        *(
            f"sum(IF({is_missing_expr(feed, name)}, n, 0)) AS no_{name}"
            for name in columns
        ),
    )
    count_cols = ["n_rows", "n_different", *(f"no_{name}" for name in columns)]
    totals = key_counts.selectExpr(
        "count(*) AS n_keys",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
    )
    return build_check_report(
        totals,
        {
            "not_empty": "int(n_rows = 0)",
            "no_missing_values": total(f"no_{name}" for name in PRICE_VALUES),
            "valid_dates": "no_trade_date",
            "no_duplicate_keys": "n_rows - n_keys",
            "no_duplicate_rows": "n_rows - n_different",
            "no_empty_columns": total(f"int(no_{name} = n_rows)" for name in columns),
        },
    )
