"""Tests for sparse crosstabs and association statistics, using hand-computed results."""

import math

import pytest

from riskloom.frames import create_local_df
from riskloom.operators.association import (
    compute_association_statistics,
    build_sparse_crosstabs,
)


def test_statistics_include_empty_cells_omitted_from_sparse_crosstab(spark):
    pairs = [("a", "x")] * 4 + [("b", "x")] + [("b", "y")] * 5 + [("a", None)]
    df = create_local_df(spark, pairs, "kind STRING, goal STRING").selectExpr(
        "*", "'k' AS same", "string(NULL) AS blank"
    )
    cells = build_sparse_crosstabs(df, ["kind", "same", "blank"], "goal")
    actual = {
        (row.value, row.outcome): (row.n, row.expected, row.residual)
        for row in cells.collect()
    }
    residual = 2 / math.sqrt(0.6)
    assert actual == {
        ("a", "x"): pytest.approx((4, 2, residual)),
        ("b", "x"): pytest.approx((1, 3, -residual)),
        ("b", "y"): pytest.approx((5, 3, residual)),
        ("k", "x"): (5, 5, None),
        ("k", "y"): (5, 5, None),
    }
    kind_stats, constant_stats = sorted(compute_association_statistics(cells).collect())
    assert (
        kind_stats.n_rows,
        kind_stats.n_filled_cells,
        kind_stats.degrees_of_freedom,
    ) == (10, 3, 1)
    assert (kind_stats.chi_square, kind_stats.cramers_v) == pytest.approx(
        (4 / 2 + 4 / 2 + 4 / 3 + 4 / 3, math.sqrt(2 / 3))
    )
    assert (
        constant_stats.chi_square,
        constant_stats.mutual_information,
        constant_stats.cramers_v,
    ) == (0, 0, None)


def test_unique_string_columns_produce_one_cell_per_row(spark):
    df = spark.range(2**15).selectExpr("string(id) AS remark", "string(-id) AS goal")
    [stats] = compute_association_statistics(
        build_sparse_crosstabs(df, ["remark"], "goal")
    ).collect()
    assert (stats.n_filled_cells, stats.degrees_of_freedom) == (2**15, (2**15 - 1) ** 2)
    assert (stats.cramers_v, stats.mutual_information) == pytest.approx((1, 15))
    assert (
        compute_association_statistics(
            build_sparse_crosstabs(df.limit(0), ["remark"], "goal")
        ).collect()
        == []
    )
