"""Tests for the tiled price matrix, using hand-computed values and round trips."""

from datetime import date

import pytest

from riskloom.errors import MissingInputError
from riskloom.frames import create_local_df
from riskloom.sources.price_matrix import PriceMatrix
from tests.support import plan_of

SCHEMA = "stock STRING, trade_date DATE, adj_close DOUBLE"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
BARS = [
    ("A", MONDAY, 1.0),
    ("A", TUESDAY, 2.0),
    ("B.X", TUESDAY, 3.0),
    ("C", WEDNESDAY, 4.0),
    ("M&M", MONDAY, 5.0),
    ("Z", WEDNESDAY, 6.0),
]


@pytest.fixture(scope="module")
def matrix(spark, tmp_path_factory):
    return PriceMatrix.build(
        create_local_df(spark, BARS, SCHEMA),
        f"{tmp_path_factory.mktemp('tiled')}/matrix",
        2,
    )


def test_tiles_match_band_width_and_contain_all_prices(matrix):
    assert sorted(matrix.tiles.collect()) == [
        (0, MONDAY, 1, [1, None]),
        (0, TUESDAY, 2, [2, 3]),
        (1, MONDAY, 1, [None, 5]),
        (1, WEDNESDAY, 1, [4, None]),
        (2, WEDNESDAY, 1, [6]),
    ]
    assert sorted(matrix.bars().collect()) == BARS


def test_columns_pivots_selected_stocks_and_pushes_down_band_filter(matrix):
    wide_df = matrix.columns(["M&M", "B.X"])
    assert wide_df.columns == ["trade_date", "M&M", "B.X"]
    assert sorted(wide_df.collect()) == [(MONDAY, 5, None), (TUESDAY, None, 3)]
    assert "PushedFilters: [In(band, [0,1])]" in plan_of(wide_df)
    with pytest.raises(MissingInputError, match="ABSENT"):
        matrix.columns(["A", "ABSENT"])


def test_build_accepts_empty_input_and_overwrites_existing_matrix(spark, tmp_path):
    bars_df = create_local_df(spark, BARS, SCHEMA)
    path = f"{tmp_path}/matrix"
    with pytest.raises(MissingInputError):
        PriceMatrix.load(spark, path)
    assert PriceMatrix.build(bars_df.limit(0), path, 2).bars().collect() == []
    PriceMatrix.build(bars_df, path, 3)
    assert sorted(PriceMatrix.load(spark, path).bars().collect()) == BARS
