"""Exploratory price analysis jobs that produce chart data for trends, returns, volatility and correlation."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import (
    alignment,
    bars,
    correlation,
    distributions,
    profiling,
    stock_metrics,
    timeseries,
)
from riskloom.operators.factors import N_FACTORS, compute_factor_loadings
from riskloom.operators.peers import BLOCK_STOCKS, correlated_peers
from riskloom.plans import inputs
from riskloom.runtime import materialize, resolve_output_dir
from riskloom.sources.price_matrix import STOCKS_PER_BAND, PriceMatrix
from riskloom.sources.sinks import write_sections, write_table
from riskloom.vocabulary import BAR_KEY, PRICE_VALUES

RETURN_BINS = 50


def stock_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each stock's cleaned prices and volume."""
    return profiling.describe_small_groups(
        inputs.clean_bars(spark, data_dir), "stock", PRICE_VALUES
    )


def aligned_price_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot adjusted closes to wide format, with one row per date and one array index per stock.

    Writes the matrix to ``price_matrix/`` and the index-to-stock mapping to ``price_matrix_slots/``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    prices_df = materialize(
        inputs.clean_bars(spark, data_dir).selectExpr(*BAR_KEY, "adj_close")
    )
    slots_df = write_table(
        alignment.assign_stock_slots(prices_df), f"{base_dir}/price_matrix_slots"
    )
    return write_table(
        alignment.price_matrix(prices_df, slots_df), f"{base_dir}/price_matrix"
    )


def price_matrix_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    band_stocks: int = STOCKS_PER_BAND,
) -> DataFrame:
    """Pivot adjusted closes for any number of stocks to a tiled matrix, with one row per date and band of stocks.

    Writes the matrix to ``tiled_price_matrix/``. Use ``PriceMatrix.load`` to read selected stocks as columns.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/tiled_price_matrix"
    return PriceMatrix.build(
        inputs.clean_bars(spark, data_dir), path, band_stocks
    ).tiles


def aligned_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align daily returns across stocks, with one row per stock for every trading date since it listed.

    ``daily_return`` is null if the current or previous bar is missing, whereas ``filled_return`` uses
    forward-filled prices.
    """
    return alignment.compute_aligned_returns(inputs.load_priced_bars(spark, data_dir))


def aligned_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling volatility over a window of 30 trading dates.

    The window must contain all 30 returns, so a gap in trading produces nulls.
    """
    return alignment.compute_aligned_volatility(
        inputs.load_priced_bars(spark, data_dir)
    )


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative returns as a multiple of each stock's first price, so all series share a baseline."""
    return timeseries.cumulative_returns(inputs.load_priced_bars(spark, data_dir))


def price_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of adjusted closes over each stock pair's overlapping dates."""
    return correlation.compute_price_correlations(inputs.clean_bars(spark, data_dir))


def price_correlation_factors(
    spark: SparkSession, data_dir: str, *, n_factors: int = N_FACTORS
) -> DataFrame:
    """Compute factor loadings whose dot products approximate the correlation between stocks with the same dates.

    The error is bounded by the square root of the product of the two stocks' ``unexplained`` values. Missing prices
    are imputed with the stock's mean, so results differ from ``price_correlation_matrix`` when the dates differ.
    """
    return compute_factor_loadings(inputs.clean_bars(spark, data_dir), n_factors)


def approx_correlated_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    peers: int = 5,
    min_dates: int = 30,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Find each stock's most correlated peers using an approximate search.

    Peers must share at least ``min_dates`` dates. Each stock is compared with a fixed number of blocks of
    ``block_stocks`` similar stocks, so a peer may be missed, but the reported correlations are exact.
    """
    return correlated_peers(
        inputs.clean_bars(spark, data_dir), peers, min_dates, block_stocks
    )


def return_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = RETURN_BINS
) -> DataFrame:
    """Compute a histogram of each stock's daily returns, with equal-width bins from its minimum to its maximum."""
    return _compute_return_histogram(inputs.load_returns(spark, data_dir), bins)


def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each stock's daily returns: quartiles, whiskers and outlier count."""
    return _compute_return_box_statistics(inputs.load_returns(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns more than 1.5 IQR below the stock's first quartile or above its third."""
    return _find_return_outliers(inputs.load_returns(spark, data_dir))


def risk_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualised mean return and volatility over its full history, for a risk-return chart."""
    return stock_metrics.compute_risk_return_points(
        inputs.load_returns(spark, data_dir)
    )


def stock_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price exploration report to ``stock_exploration/``, one table per chart, cleaning the feed only once.

    Returns a manifest with the row count of each section.
    """
    clean_df = materialize(inputs.clean_bars(spark, data_dir).drop("bar_id"))
    priced_df = bars.filter_priced_bars(clean_df).selectExpr(*BAR_KEY, "adj_close")
    returns_df = timeseries.with_returns(priced_df)
    sections = {
        "price_summary": lambda: profiling.describe(clean_df, PRICE_VALUES),
        "price_trends": lambda: clean_df.selectExpr(
            *BAR_KEY, "close_price", "adj_close", "volume"
        ),
        "daily_returns": lambda: alignment.compute_aligned_returns(priced_df),
        "cumulative_returns": lambda: timeseries.cumulative_returns(priced_df),
        "rolling_volatility": lambda: alignment.compute_aligned_volatility(priced_df),
        "correlated_peers": lambda: correlated_peers(clean_df),
        "return_histograms": lambda: _compute_return_histogram(returns_df, RETURN_BINS),
        "return_box_statistics": lambda: _compute_return_box_statistics(returns_df),
        "return_outliers": lambda: _find_return_outliers(returns_df),
        "risk_against_return": lambda: stock_metrics.compute_risk_return_points(
            returns_df
        ),
    }
    return write_sections(
        spark, sections, f"{resolve_output_dir(spark, output_dir)}/stock_exploration"
    )


def _compute_return_histogram(returns_df: DataFrame, bins: int) -> DataFrame:
    histogram_df = distributions.compute_small_group_histogram(
        returns_df, "stock", "daily_return", bins
    )
    return histogram_df.withColumnRenamed("n", "n_returns")


def _compute_return_box_statistics(returns_df: DataFrame) -> DataFrame:
    return distributions.compute_box_statistics(
        returns_df, "stock", "daily_return"
    ).withColumnRenamed("n", "n_returns")


def _find_return_outliers(returns_df: DataFrame) -> DataFrame:
    return distributions.find_outliers(
        returns_df.selectExpr(*BAR_KEY, "daily_return"), "stock", "daily_return"
    )


JOBS = (
    stock_price_summary,
    aligned_price_matrix,
    price_matrix_tiles,
    aligned_daily_returns,
    aligned_rolling_volatility,
    cumulative_returns,
    price_correlation_matrix,
    price_correlation_factors,
    approx_correlated_peers,
    return_histogram,
    return_box_stats,
    return_outliers,
    risk_return_points,
    stock_exploration_report,
)
