"""Exact hard negative mining: find rows of a different label that score just below one of an anchor's positives.

Each anchor queries the top-k rows within one or more score windows. The zone map of a stored block
(``riskloom.llm.vector_blocks``) bounds the anchor's scores in that block, so the first stage reads only
zone maps and selects the blocks that each anchor's windows require. The second stage cogroups anchor batches
with the selected blocks of each segment. During the scan, a window's lower bound rises to its current k-th best
score, which prunes further blocks. The pruning rate depends on how clustered the vectors are.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.llm.arrays import changes, serialize_table
from riskloom.llm.products import (
    OVERFLOW_SENTINEL,
    to_padded_matrix,
    checked_score,
    inner_products,
    product_bounds,
)
from riskloom.llm.vector_blocks import (
    VectorBlocks,
    partition_by_space_filling_curve,
    unpack_block,
    filter_valid_vectors,
)
from riskloom.runtime import run_concurrently, materialize

# Approximate anchor and zone map components per task, and the number of blocks whose score bounds are computed at once.
BATCH_CELLS = 2**19
SHELF_CELLS = 2**19
BLOCKS_AT_ONCE = 64

_ANCHOR_KEYS = ("anchor_id", "variant")
_TILE_KEYS = ("batch", "part", "segment")
_BLOCK_REQUEST_SCHEMA = "batch BIGINT, part INT, segment INT, block_nos ARRAY<INT>, n_reads BIGINT, anchors BINARY"
_RESULT_COLUMNS = ("anchor_id", "variant", "window_no", "vec_id", "score")

# An anchor costs its vector width plus a fixed overhead for its score windows and their top-k rows.
_ROW_COST_EXPR = "width + 64"


def mine_hard_negatives(
    anchors: DataFrame,
    blocks: VectorBlocks,
    *,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
) -> DataFrame:
    """Mine hard negatives for ``anchors``, a DataFrame of (vec_id, label, vector).

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are integer inner products, ranked in descending order with ties broken by the smaller id. An anchor's
    positives are its top ``n_positives`` rows with the same label and a different id. Each positive is paired with
    the top ``n_negatives`` rows of other labels that score from ``min_percent`` to ``max_percent`` of its score.
    Positives with no such rows are omitted, which is always the case when the positive's score is negative.

    Rows with a null id, label, vector or component are dropped, and extra columns are ignored. Shorter vectors
    are zero-padded. Duplicate rows count once, and distinct anchors that share an id are searched separately.
    The result is empty if there are no anchors or no candidates. The job fails if a positive's score overflows 64 bits.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent < max_percent:
        raise ValueError(
            "ask for at least one positive and one negative, and for percentages that rise from 0 or more"
        )
    # Anchors that are close on a space-filling curve read the same blocks, so batch them together.
    batches = partition_by_space_filling_curve(
        filter_valid_vectors(anchors, "the anchors").distinct(),
        BATCH_CELLS,
        _ROW_COST_EXPR,
    )
    key_exprs = (
        "vec_id AS anchor_id",
        "xxhash64(label, vector) AS variant",
        "bigint(spark_partition_id()) AS batch",
    )
    anchors = materialize(batches.selectExpr(*key_exprs, "label", "vector"))
    search = ScoreWindowSearch(blocks, anchors)

    unbounded_windows = with_columns(
        anchors,
        floors=f"array(-{OVERFLOW_SENTINEL}L)",
        ceilings=f"array({OVERFLOW_SENTINEL}L)",
    )
    positives_agg = f"sort_array(collect_list(struct(rank, vec_id, {checked_score('score')} AS score))) AS positives"
    positives = materialize(
        aggregate(
            search.best(unbounded_windows, n_positives, same_label=True),
            _ANCHOR_KEYS,
            positives_agg,
        )
    )

    def build_bounds_expr(rounding: str, percent: int) -> str:
        bound = f"{rounding}(CAST(score AS DECIMAL(19, 0)) * {percent} * 0.01BD)"
        return f"transform(positives.score, score -> bigint(greatest(least({bound}, {OVERFLOW_SENTINEL - 1}L), -{OVERFLOW_SENTINEL}L)))"

    queries = anchors.join(positives, list(_ANCHOR_KEYS))
    windows = with_columns(
        queries,
        floors=build_bounds_expr("ceil", min_percent),
        ceilings=build_bounds_expr("floor", max_percent),
    )
    negatives = search.best(windows, n_negatives, same_label=False).join(
        positives, list(_ANCHOR_KEYS)
    )
    return negatives.selectExpr(
        "anchor_id",
        "positives[window_no].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[window_no].score AS positive_score",
        "score AS negative_score",
    )


class ScoreWindowSearch:
    """Top-k search over vector blocks. Anchors need a ``batch`` column; score windows span ``floors`` to ``ceilings``."""

    def __init__(self, blocks: VectorBlocks, anchors: DataFrame):
        (zone_map_cost,), (self._last_batch,) = run_concurrently(
            anchors.sparkSession,
            blocks.zone_maps().selectExpr(f"coalesce(sum({_ROW_COST_EXPR}), 1)").first,
            anchors.selectExpr("coalesce(max(batch), 0)").first,
        )
        self._blocks = blocks
        self._n_shelves = math.ceil(zone_map_cost / SHELF_CELLS)

    def visits(self, windows: DataFrame, same_label: bool) -> DataFrame:
        """Return block requests per batch and segment: ``block_nos``, the ``anchors`` that read them and total ``n_reads``."""
        all_shards_expr = f"explode(sequence(0L, {self._n_shelves - 1})) AS shelf"
        queries = windows.selectExpr(
            *_ANCHOR_KEYS,
            "label",
            "vector",
            "floors",
            "ceilings",
            "batch",
            all_shards_expr,
        )
        zone_maps = self._blocks.zone_maps().selectExpr(
            "*",
            f"explode(sequence(0L, {self._last_batch})) AS batch",
            f"pmod(xxhash64(part, segment), {self._n_shelves}) AS shelf",
        )
        cogrouped = queries.groupBy("batch", "shelf").cogroup(
            zone_maps.groupBy("batch", "shelf")
        )
        return materialize(
            cogrouped.applyInArrow(
                lambda batch, maps: _select_blocks(batch, maps, same_label),
                _BLOCK_REQUEST_SCHEMA,
            )
        )

    def best(self, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return (anchor_id, variant, window_no, vec_id, score, rank) for the top ``k`` rows of each score window."""
        requests = self.visits(windows, same_label)
        selected = self._blocks.read(
            requests.selectExpr(*_TILE_KEYS, "explode(block_nos) AS block_no")
        )
        # Both sides derive from the block requests, so re-alias them with toDF to avoid ambiguous column references.
        tiles = (
            requests.toDF(*requests.columns)
            .groupBy(*_TILE_KEYS)
            .cogroup(selected.toDF(*selected.columns).groupBy(*_TILE_KEYS))
        )
        schema = ", ".join(f"{name} BIGINT" for name in _RESULT_COLUMNS)
        hits = tiles.applyInArrow(
            lambda request, blocks: _scan_blocks(request, blocks, k, same_label), schema
        )
        rank_expr = "dense_rank() OVER (PARTITION BY anchor_id, variant, window_no ORDER BY score DESC, vec_id)"
        return with_columns(hits, rank=rank_expr).where(f"rank <= {k}").distinct()


class _Anchors:
    """A group of anchors with the same vector width. Anchors with fewer score windows are padded with empty ones."""

    def __init__(self, rows: pa.Table, same_label: bool):
        self.rows, self._same_label = rows, same_label
        self._ids = rows["anchor_id"].to_numpy()
        self._labels = rows["label"].to_numpy()
        self._vectors, self._floors, self._ceilings = (
            to_padded_matrix(rows[name]) for name in ("vector", "floors", "ceilings")
        )
        n_windows = rows["floors"].combine_chunks().value_lengths().to_numpy()
        self._floors[np.arange(self._floors.shape[1]) >= n_windows[:, None]] = (
            OVERFLOW_SENTINEL
        )

    @classmethod
    def by_width(cls, rows: pa.Table, same_label: bool) -> list["_Anchors"]:
        widths = rows["vector"].combine_chunks().value_lengths().to_numpy()
        return [
            cls(rows.filter(widths == width), same_label) for width in np.unique(widths)
        ]

    def must_read(self, zone_maps: pa.Table) -> np.ndarray:
        """Return an (anchor, block) mask of blocks that may hold a row with an eligible label in any score window."""
        min_scores, max_scores = product_bounds(
            self._vectors,
            to_padded_matrix(zone_maps["lows"]),
            to_padded_matrix(zone_maps["highs"]),
        )
        overlaps = np.zeros(min_scores.shape, bool)
        for floor, ceiling in zip(
            self._floors.T[:, :, None], self._ceilings.T[:, :, None]
        ):
            overlaps |= (
                (floor <= ceiling) & (floor <= max_scores) & (min_scores <= ceiling)
            )
        low = zone_maps["least_label"].to_numpy()
        high = zone_maps["most_label"].to_numpy()
        label = self._labels[:, None]
        return overlaps & (
            (low <= label) & (label <= high)
            if self._same_label
            else (low != label) | (high != label)
        )

    def best(self, blocks: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` rows of each window, pruning hits and raising the lower bounds as hits accumulate."""
        hits = np.empty((3, 0), np.int64)
        for block_idx in range(len(blocks)):
            if len(
                active_anchors := np.flatnonzero(
                    self.must_read(blocks.slice(block_idx, 1))
                )
            ):
                hits = np.hstack(
                    [hits, self._hits(active_anchors, *unpack_block(blocks, block_idx))]
                )
            if hits.shape[1] > 2 * k * self._floors.size:
                hits = self._cut_down(hits, k)
        windows, ids, scores = self._cut_down(hits, k)
        anchor_idx, window_nos = np.divmod(windows, self._floors.shape[1])
        return pa.table(
            [
                *self.rows.select(_ANCHOR_KEYS).take(anchor_idx).columns,
                window_nos,
                ids,
                scores,
            ],
            list(_RESULT_COLUMNS),
        )

    def _hits(
        self,
        active_anchors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
    ) -> np.ndarray:
        """Return the window index, id and score of each eligible block row within an active anchor's score window."""
        scores = inner_products(self._vectors[active_anchors], vectors)
        floors = self._floors
        ceilings = self._ceilings
        active_idx, row = np.nonzero(
            scores >= floors[active_anchors].min(axis=1, keepdims=True)
        )
        anchor = active_anchors[active_idx]
        score = scores[active_idx, row]
        label_matches = self._labels[anchor] == labels[row]
        is_eligible = (
            label_matches & (self._ids[anchor] != ids[row])
            if self._same_label
            else ~label_matches
        )
        anchor = anchor[is_eligible]
        row = row[is_eligible]
        score = score[is_eligible]
        hit, window_no = np.nonzero(
            (floors[anchor] <= score[:, None]) & (score[:, None] <= ceilings[anchor])
        )
        return np.stack(
            [anchor[hit] * floors.shape[1] + window_no, ids[row[hit]], score[hit]]
        )

    def _cut_down(self, hits: np.ndarray, k: int) -> np.ndarray:
        windows, ids, scores = hits
        hits = hits[:, np.lexsort([ids, -scores, windows])]
        windows, _, scores = hits = hits[
            :, np.any([changes(column) for column in hits], axis=0)
        ]
        ranks = np.arange(1, len(windows) + 1) - np.searchsorted(windows, windows)
        self._floors.put(windows[ranks == k], scores[ranks == k])
        return hits[:, ranks <= k]


def _select_blocks(batch: pa.Table, zone_maps: pa.Table, same_label: bool) -> pa.Table:
    groups = _Anchors.by_width(batch, same_label)
    requests = []
    segments = zone_maps.select(_TILE_KEYS).append_column(
        "place", [np.arange(len(zone_maps))]
    )
    for tile in (
        segments.group_by(_TILE_KEYS, use_threads=False)
        .aggregate([("place", "list")])
        .to_pylist()
    ):
        tile_maps = zone_maps.take(tile.pop("place_list"))
        chunks = [
            tile_maps.slice(offset, BLOCKS_AT_ONCE)
            for offset in range(0, len(tile_maps), BLOCKS_AT_ONCE)
        ]
        read_masks = [
            np.hstack([group.must_read(chunk) for chunk in chunks]) for group in groups
        ]
        n_reads = sum(
            (mask.sum(axis=0) for mask in read_masks),
            np.zeros(len(tile_maps), np.int64),
        )
        if n_reads.any():
            anchor_rows = pa.concat_tables(
                group.rows.filter(mask.any(axis=1))
                for group, mask in zip(groups, read_masks)
            )
            block_nos = tile_maps["block_no"].to_numpy()[n_reads > 0]
            requests.append(
                tile
                | {
                    "block_nos": block_nos,
                    "n_reads": n_reads.sum(),
                    "anchors": serialize_table(anchor_rows),
                }
            )
    request_fields = {
        "block_nos": pa.list_(pa.int32()),
        "n_reads": pa.int64(),
        "anchors": pa.binary(),
    }
    return pa.Table.from_pylist(
        requests,
        pa.schema([*zone_maps.select(_TILE_KEYS).schema, *request_fields.items()]),
    )


def _scan_blocks(
    request: pa.Table, blocks: pa.Table, k: int, same_label: bool
) -> pa.Table:
    anchor_rows = pa.ipc.open_stream(request["anchors"][0].as_buffer()).read_all()
    return pa.concat_tables(
        group.best(blocks, k) for group in _Anchors.by_width(anchor_rows, same_label)
    )
