"""Per-stock metrics: return, volatility, score and reviewed risk level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.frames import aggregate, create_local_df, with_columns
from riskloom.functions.sql import literal
from riskloom.operators.groups import with_group_totals
from riskloom.operators.quality import build_check_report
from riskloom.operators.ranking import with_row_number
from riskloom.vocabulary import STOCK_LEVELS, TRADING_DAYS_PER_YEAR

UNLABELED = "Unlabeled"

# Replaces a volatility of 0 to avoid division by zero in the score.
VOLATILITY_EPSILON = 1e-9
SCORE_EXPR = f"annual_return_pct / IF(annual_volatility_pct = 0, {literal(VOLATILITY_EPSILON)}, annual_volatility_pct)"

_ANNUAL_RETURN = f"avg(daily_return) * {TRADING_DAYS_PER_YEAR}"
_ANNUAL_VOLATILITY = f"stddev_samp(daily_return) * sqrt({TRADING_DAYS_PER_YEAR})"


def compute_stock_metrics(returns: DataFrame, *attribute_cols: str) -> DataFrame:
    """Compute metrics for each stock with at least two rows, keeping any per-stock ``attribute_cols``.

    ``total_return_pct`` spans the whole period, whereas ``annual_return_pct`` annualises the mean
    daily return. ``score`` is that annual return per unit of annual volatility.
    """
    metrics = aggregate(
        returns,
        ["stock", *attribute_cols],
        "count(*) AS n_rows",
        "(max_by(adj_close, trade_date) / min_by(adj_close, trade_date) - 1) * 100 AS total_return_pct",
        f"{_ANNUAL_RETURN} * 100 AS annual_return_pct",
        f"{_ANNUAL_VOLATILITY} * 100 AS annual_volatility_pct",
        "max(trade_date) AS latest_date",
        "max_by(close_price, trade_date) AS latest_close",
        "max_by(adj_close, trade_date) AS latest_adj_close",
    )
    return with_columns(metrics.where("n_rows >= 2"), score=SCORE_EXPR)


def compute_risk_return_points(returns: DataFrame) -> DataFrame:
    """Return each stock's annualised mean return and volatility, as fractions."""
    return aggregate(
        returns,
        ["stock"],
        "count(daily_return) AS n_returns",
        f"{_ANNUAL_RETURN} AS annual_return",
        f"{_ANNUAL_VOLATILITY} AS annual_volatility",
    )


def get_earliest_risk_levels(labels: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return each labelled stock's earliest ``risk_level``, breaking same-day ties alphabetically.

    Any ``extra_aggs`` are computed over the stock's reviews with a non-null level.
    """
    reviews = labels.where("risk_level IS NOT NULL")
    return aggregate(
        reviews,
        ["stock"],
        "min(struct(labeled_on, risk_level)).risk_level AS risk_level",
        *extra_aggs,
    )


def with_stock_risk_levels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the stock's ``risk_level`` to each row, or null if it is unlabelled. No rows are dropped or duplicated."""
    return df.join(get_earliest_risk_levels(labels), "stock", "left")


def with_level_ranks(metrics: DataFrame) -> DataFrame:
    """Add ``level_rank``: each stock's rank within its level by descending score, or null if it has no level."""
    ranked = with_row_number(metrics, "risk_level", [desc("score"), "stock"], "place")
    return ranked.selectExpr(
        *metrics.columns, "IF(risk_level IS NULL, NULL, int(place)) AS level_rank"
    )


def group_stocks_by_level(stocks: DataFrame) -> DataFrame:
    """Return the row count, stock count and sorted stock list for every level, including ``Unlabeled``.

    ``stocks`` must have the columns stock, risk_level and n_rows.
    """
    all_levels = create_local_df(
        stocks.sparkSession,
        [(level, None, 0) for level in (*STOCK_LEVELS, UNLABELED)],
        "risk_level STRING, stock STRING, n_rows BIGINT",
    )
    stock_levels = stocks.selectExpr(
        f"coalesce(risk_level, '{UNLABELED}') AS risk_level", "stock", "n_rows"
    )
    return aggregate(
        stock_levels.union(all_levels),
        ["risk_level"],
        "sum(n_rows) AS n_rows",
        "count(stock) AS n_stocks",
        "sort_array(collect_list(stock)) AS stocks",
    )


def build_level_roster(stocks: DataFrame) -> DataFrame:
    """Return one row per stock with its 1-based alphabetical ``position`` in its level and the level's totals.

    Unlike ``group_stocks_by_level``, this never collects a whole level in one task and omits empty levels.
    """
    stock_levels = stocks.selectExpr(
        f"coalesce(risk_level, '{UNLABELED}') AS risk_level", "stock", "n_rows"
    )
    numbered = with_row_number(stock_levels, "risk_level", ["stock"], "position")
    return with_group_totals(
        numbered,
        "risk_level",
        "stock",
        level_stocks=("sum", "1"),
        level_rows=("sum", "n_rows"),
    )


def run_label_checks(labels: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Run five checks that the labels are complete, consistent and cover the price feed. Each table is scanned once."""
    reviews = aggregate(
        labels,
        ["stock", "labeled_on"],
        "count(*) - count(risk_level) AS n_missing",
        "count(*) - 1 AS n_repeats",
        "collect_set(risk_level) AS levels",
    )
    bar_counts = aggregate(price_feed, ["stock"], "count(*) AS n_bars")
    distinct_levels_expr = "array_distinct(flatten(collect_set(levels))) AS levels"
    stock_stats = aggregate(
        reviews.unionByName(bar_counts, allowMissingColumns=True),
        ["stock"],
        "count(labeled_on) > 0 AS reviewed",
        distinct_levels_expr,
        *(f"sum({name}) AS {name}" for name in ("n_missing", "n_repeats", "n_bars")),
    )
    totals = stock_stats.selectExpr(
        "sum(n_missing) AS n_missing",
        "sum(n_repeats) AS n_repeats",
        "count_if(reviewed AND size(levels) != 1) AS n_undecided",
        "sum(IF(size(levels) = 0, n_bars, 0)) AS n_unlabeled_bars",
        distinct_levels_expr,
    )
    return build_check_report(
        totals,
        {
            "no_missing_label": "n_missing",
            "one_label_per_stock": "n_undecided",
            "three_labels": f"{len(STOCK_LEVELS)} - size(levels)",
            "no_duplicate_keys": "n_repeats",
            "all_bars_labeled": "n_unlabeled_bars",
        },
    )
