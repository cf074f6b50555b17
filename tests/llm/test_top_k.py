"""Tests that compare exact top-k search with a brute-force reference."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from riskloom.llm import top_k
from riskloom.llm.top_k import quantize, top_k_inner_products
from tests.llm.support import table

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


@pytest.mark.parametrize("block_cells", [top_k.BLOCK_CELLS, 1000])
def test_neighbours_match_brute_force_with_many_ties(spark, monkeypatch, block_cells):
    monkeypatch.setattr(top_k, "BLOCK_CELLS", block_cells)
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 40))
    vectors[::3], vectors[5] = vectors[0], 0
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    expected = []
    for query_id in range(0, 300, 5):
        scores = [
            hit
            for hit in enumerate((vectors @ vectors[query_id]).tolist())
            if hit[0] != query_id
        ]
        expected += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(sorted(scores, key=lambda hit: -hit[1])[:5], 1)
        ]
    assert (
        sorted(
            map(
                tuple,
                top_k_inner_products(
                    vectors_df.where("vec_id % 5 = 0"), vectors_df
                ).collect(),
            )
        )
        == expected
    )


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, None),
        (4, [9, None]),
        (None, [9, 9]),
    ]
    vectors_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "'x' AS score", "'y' AS across"
    )
    actual = top_k_inner_products(
        vectors_df.where("vec_id != 1 AND vec_id != 2"), vectors_df
    ).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 0)]
    assert top_k_inner_products(vectors_df, vectors_df.limit(0)).count() == 0
    assert top_k_inner_products(vectors_df.limit(0), vectors_df).count() == 0


def test_ranks_large_magnitude_and_high_dimensional_vectors_exactly(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (60, 40)).tolist()
    vectors[1][3], vectors[2][39], vectors[3] = (
        256 * 10**7,
        -(2**55),
        vectors[3] + [7] * 300_000,
    )
    vectors[4], vectors[5] = [*vectors[2][:39], 1 - 2**55], [
        *vectors[2][:39],
        -1 - 2**55,
    ]
    vectors_df = table(spark, enumerate(vectors), SCHEMA)
    expected = []
    for query_id in (1, 3, *range(6, 30)):
        scores = [
            (vec_id, sum(map(int.__mul__, vectors[query_id], vector)))
            for vec_id, vector in enumerate(vectors)
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(sorted(scores, key=lambda hit: -hit[1])[:2], 1)
        ]
    actual_df = top_k_inner_products(
        vectors_df.where("vec_id IN (1, 3) OR vec_id BETWEEN 6 AND 29"), vectors_df, k=2
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_raises_on_score_overflow(spark):
    vectors_df = table(spark, [(0, [2**40]), (1, [2**40])], SCHEMA)
    with pytest.raises(SparkRuntimeException, match="too large"):
        top_k_inner_products(vectors_df, vectors_df).collect()


def test_quantize_rounds_down_and_returns_null_for_null_or_non_finite_values(spark):
    rows = [[0.5, -0.001, 0.999], [1.0, None], [float("nan")], [float("-inf")], None]
    vectors_df = table(
        spark, enumerate(rows), "vec_id BIGINT, embedding ARRAY<FLOAT>"
    ).orderBy("vec_id")
    assert [row[0] for row in vectors_df.select(quantize("embedding")).collect()] == [
        [128, -1, 255],
        *[None] * 4,
    ]
