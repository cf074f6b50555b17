"""Tests that price jobs avoid unnecessary shuffles and data transfer."""

from datetime import timedelta

from riskloom.operators import bars, correlation, timeseries
from riskloom.sources import stock_folders
from tests.samples import NOON, bar, history, walk
from tests.support import to_arrow_table, assert_same_rows, plan_of


def make_price_feed(spark, stocks, n_bars, *extra_rows):
    rows = [
        row
        for seed, stock in enumerate(stocks)
        for row in history(stock, walk(n_bars, seed))
    ]
    return spark.createDataFrame(to_arrow_table("price_bars", [*rows, *extra_rows]))


def test_tiled_correlation_does_not_shuffle_blocks_per_tile(spark):
    prices_df = make_price_feed(spark, "ABCDEFG", 6)
    tiled_df = correlation.compute_price_correlations(prices_df, block_stocks=2)
    assert "Exchange" not in plan_of(tiled_df)
    assert_same_rows(tiled_df, correlation.compute_price_correlations(prices_df))


def test_cleaning_features_and_sorting_share_one_shuffle_except_for_skewed_stocks(
    spark, monkeypatch
):
    monkeypatch.setattr(bars, "CROWDED_ROWS", 60)
    revised_bars = [
        bar("B", 50, 7.0 + i, bar_id=-i - 1, received_at=NOON + timedelta(days=i))
        for i in range(20)
    ]
    feed_df = make_price_feed(
        spark, "DBCA", 52, *revised_bars, bar("C", 51, 3.0, bar_id=-99)
    )
    partitioned_df = bars.range_partition_by_stock(feed_df)
    assert partitioned_df.count() == 4 * 52 + 1
    features_df = timeseries.price_features(
        bars.clean_bars(partitioned_df), in_place=True
    )
    assert plan_of(features_df).count(") Exchange") == plan_of(partitioned_df).count(
        ") Exchange"
    )
    actual = features_df.toArrow()
    assert actual == actual.sort_by(
        [("stock", "ascending"), ("trade_date", "ascending")]
    )
    assert_same_rows(actual, timeseries.price_features(bars.clean_bars(feed_df)))


def test_stock_files_are_read_and_parsed_in_one_operator(spark, tmp_path):
    prices_df = make_price_feed(spark, "AB", 3).select(
        "stock", "trade_date", "adj_close"
    )
    output_dir = str(tmp_path / "files")
    listing_df = stock_folders.save_stock_files(prices_df, output_dir)
    loaded_df = stock_folders.load_stock_files(
        listing_df, output_dir, prices_df.drop("stock").schema
    )
    assert "content#" not in plan_of(loaded_df)
    assert_same_rows(loaded_df.drop("read_error"), prices_df)
