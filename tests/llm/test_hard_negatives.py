"""Tests for Hilbert-ordered blocks, zone maps and hard negative mining against brute-force references."""

from itertools import product

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from riskloom.llm import hard_negatives, vector_blocks
from riskloom.llm.hard_negatives import ScoreWindowSearch, mine_hard_negatives
from riskloom.llm.hilbert import compute_hilbert_indices
from riskloom.llm.products import OVERFLOW_SENTINEL, inner_products, product_bounds
from riskloom.llm.vector_blocks import VectorBlocks, unpack_block
from tests.llm.support import table
from tests.support import plan_of

SCHEMA = "vec_id BIGINT, label INT, vector ARRAY<BIGINT>"


def reference_triplets(rows, anchor_ids, k=5, least=80, most=100):
    valid_rows = {
        (i, label, tuple(vector))
        for i, label, vector in rows
        if None not in (i, label, vector, *(vector or ()))
    }
    triplets = []
    for anchor_id, anchor_label, anchor in (
        row for row in valid_rows if row[0] in anchor_ids
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), i, label)
            for i, label, vector in valid_rows
        )
        for positive_score, positive_id in [
            (-sort_key, i)
            for sort_key, i, label in ranked
            if label == anchor_label and i != anchor_id
        ][:k]:
            candidates = [
                (i, -sort_key) for sort_key, i, label in ranked if label != anchor_label
            ]
            negatives = [
                (i, score)
                for i, score in candidates
                if least * positive_score <= 100 * score <= most * positive_score
            ][:k]
            triplets += [
                (anchor_id, positive_id, rank, i, positive_score, score)
                for rank, (i, score) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def collect_hard_negatives(spark, path, rows, anchor_ids, block_rows=256, **options):
    vectors = table(spark, rows, SCHEMA).selectExpr(
        "*", "'x' AS score", "'y' AS width", "1 AS part", "2 AS floors"
    )
    anchors = vectors[vectors.vec_id.isin(anchor_ids)]
    blocks = VectorBlocks.build(vectors, str(path), block_rows)
    return sorted(map(tuple, mine_hard_negatives(anchors, blocks, **options).collect()))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)), np.uint16)
    ordered_cells = cells[
        np.lexsort(compute_hilbert_indices(cells, bits).T[::-1])
    ].astype(int)
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("scale", [3, 2**28, 2**40])
def test_inner_products_are_exact_and_within_bounds(scale):
    left, right = np.random.default_rng(scale).integers(-scale, scale, (2, 30, 7))
    expected = (left.astype(object) @ right.T.astype(object)).clip(
        -OVERFLOW_SENTINEL, OVERFLOW_SENTINEL
    )
    assert inner_products(left, right).tolist() == expected.tolist()
    lower_bounds, upper_bounds = product_bounds(left, right, right)
    assert (lower_bounds <= expected).all() and (expected <= upper_bounds).all()


@pytest.mark.parametrize("small_tiles", [False, True])
def test_negatives_match_brute_force_with_many_ties(
    spark, tmp_path, monkeypatch, small_tiles
):
    if small_tiles:
        monkeypatch.setattr(vector_blocks, "SEGMENT_CELLS", 300)
        monkeypatch.setattr(hard_negatives, "BATCH_CELLS", 1500)
        monkeypatch.setattr(hard_negatives, "SHELF_CELLS", 2000)
        monkeypatch.setattr(hard_negatives, "BLOCKS_AT_ONCE", 2)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (600, 5))
    labels = rng.integers(0, 4, 600)
    vectors[::3], vectors[10], labels[20], labels[30:33] = vectors[0], 0, 7, 8
    rows = list(zip(range(600), labels.tolist(), vectors.tolist()))
    anchor_ids = list(range(0, 600, 10))
    assert collect_hard_negatives(
        spark, tmp_path, rows, anchor_ids, 7 if small_tiles else 256
    ) == reference_triplets(rows, anchor_ids)


def test_handles_null_ragged_large_and_duplicate_vectors(spark, tmp_path):
    rows = [
        (0, 1, [2, 1]),
        (0, 1, [2, 1]),
        (0, 2, [1]),
        (1, 1, [5]),
        (1, 1, [5]),
        (2, 2, [4, 1]),
        (2, 2, [4, 1]),
    ]
    rows += [
        (3, 1, []),
        (4, 2, [0, 0, 9]),
        (5, 1, [-1, -1]),
        (6, 2, [-1, -1]),
        (7, 2, [3, 2] + [1] * 100_000),
    ]
    rows += [
        (8, 1, [3 * 10**17 + 1, 1]),
        (9, 2, [3 * 10**17, 2]),
        (10, 2, [2**62, 2**62]),
    ]
    rows += [(11, None, [5, 0]), (12, 2, None), (13, 2, [5, None]), (None, 2, [5, 0])]
    expected = reference_triplets(rows, [0, 3, 4, 11, 12, 13], least=50, most=120)
    assert len(expected) > 10
    assert (
        collect_hard_negatives(
            spark,
            tmp_path,
            rows,
            [0, 3, 4, 11, 12, 13],
            min_percent=50,
            max_percent=120,
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, 1, [1])]], ids=["no rows", "no anchors"])
def test_empty_input_returns_no_rows(spark, tmp_path, rows):
    assert collect_hard_negatives(spark, tmp_path, rows, [0]) == []


def test_score_overflow_raises(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="too large"):
        collect_hard_negatives(spark, tmp_path, [(0, 1, [2**40]), (1, 1, [2**40])], [0])


def test_zone_maps_match_block_bounds_and_prune_most_blocks(spark, tmp_path):
    points = np.random.default_rng(1).integers(-1000, 1000, (4000, 2))
    rows = [(vec_id, vec_id % 3, point) for vec_id, point in enumerate(points.tolist())]
    VectorBlocks.build(table(spark, rows, SCHEMA), str(tmp_path), block_rows=16)
    blocks = VectorBlocks.load(spark, str(tmp_path))
    stored_blocks = blocks.table.toArrow()
    seen_ids = []
    for block_index, zone_map in enumerate(
        stored_blocks.select(["lows", "highs"]).to_pylist()
    ):
        ids, _, vectors = unpack_block(stored_blocks, block_index)
        assert np.array_equal(vectors, points[ids])
        assert (zone_map["lows"], zone_map["highs"]) == (
            vectors.min(axis=0).tolist(),
            vectors.max(axis=0).tolist(),
        )
        seen_ids += ids.tolist()
    assert sorted(seen_ids) == list(range(4000)) and "cells" not in plan_of(
        blocks.zone_maps()
    )

    base_schema = "anchor_id LONG, variant LONG, label LONG, batch LONG, vector ARRAY<LONG>, floors ARRAY<LONG>"
    anchor = table(
        spark,
        [(0, 0, 0, 0, [3, 4], [4000], [5000])],
        f"{base_schema}, ceilings ARRAY<LONG>",
    )
    planned_reads = ScoreWindowSearch(blocks, anchor).visits(anchor, same_label=False)
    assert (
        0 < sum(row.n_reads for row in planned_reads.collect()) < len(stored_blocks) / 5
    )
    selected_blocks = blocks.read(
        planned_reads.selectExpr("part", "segment", "explode(block_nos) AS block_no")
    )
    assert "PartitionFilters: [" in plan_of(selected_blocks)
    assert selected_blocks.select("part").distinct().count() < len(
        set(stored_blocks["part"].to_pylist())
    )
