"""Exact top-k inner product search using columnar branch-and-bound (de Vries et al., 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile of bounded
size. A tile stores its candidates in columnar layout and accumulates each query's scores one band of
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the two
residual norms, so candidates that cannot reach the k-th best score are pruned after each band.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.frames import with_columns
from riskloom.functions.sql import literal
from riskloom.llm.products import (
    ROUNDING_TOLERANCE,
    to_padded_matrix,
    checked_score,
    inner_products,
)
from riskloom.operators.quality import require_columns

BAND_DIMENSIONS = 16
BLOCK_CELLS = 2**20


def quantize(column: str, scale: float = 256) -> Column:
    """Quantize a vector to ``floor(scale * x)``. Returns null if it is null or has a null or non-finite component."""
    all_finite = (
        f"forall({column}, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return expr(
        f"IF({all_finite}, transform({column}, x -> floor({literal(float(scale))} * double(x))), NULL)"
    )


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates by inner product, or all if fewer.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the
    smaller ``vec_id``, and a query never matches its own id. Rows with a null id, vector or component are
    dropped. Missing components of a shorter vector count as zeros, and a long vector does not force others to be
    padded. Duplicate candidates count separately, duplicate queries are deduplicated, and distinct queries that
    share an id are ranked separately. Empty input produces empty output. Vectors may be of any size; the job
    fails only if a returned score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(
        queries, "the queries"
    ).distinct(), _filter_valid_vectors(candidates, "the candidates")
    cell_count_expr = f"coalesce(sum(size(vector) + {BAND_DIMENSIONS}), 0)"
    query_cells, candidate_cells = (
        df.selectExpr(cell_count_expr).first()[0] for df in (queries, candidates)
    )
    query_blocks = max(math.ceil(query_cells / BLOCK_CELLS), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = math.ceil(
        max(candidate_cells / BLOCK_CELLS, parallelism / query_blocks)
    )

    def hash_to_block(n_blocks: int) -> str:
        return f"int(pmod(xxhash64(vec_id, vector), {n_blocks}))"

    def replicate_to_blocks(n_blocks: int) -> str:
        return f"explode(sequence(0, {n_blocks - 1}))"

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_rows = list(
            zip(
                query_table["vec_id"].to_pylist(),
                query_table["variant"].to_pylist(),
                query_table["vector"],
            )
        )
        hits = []
        band_counts = -(
            -pc.list_value_length(candidate_table["vector"]).to_numpy()
            // BAND_DIMENSIONS
        )
        for n_bands in np.unique(band_counts).tolist():
            group = candidate_table.filter(band_counts == n_bands)
            block = VerticalBlock(
                group["vec_id"].to_numpy(),
                to_padded_matrix(group["vector"], n_bands * BAND_DIMENSIONS),
            )
            for query_id, variant, query in query_rows:
                hits += [
                    (query_id, variant, *hit)
                    for hit in block.search(query.values.to_numpy(), k, query_id)
                ]
        return pa.table(
            list(np.array(hits, np.int64).reshape(-1, 4).T),
            ["query_id", "variant", "vec_id", "score"],
        )

    tiled_queries = with_columns(
        queries,
        variant="xxhash64(vector)",
        across=hash_to_block(query_blocks),
        down=replicate_to_blocks(candidate_blocks),
    )
    tiled_candidates = with_columns(
        candidates,
        across=replicate_to_blocks(query_blocks),
        down=hash_to_block(candidate_blocks),
    )
    tiles = tiled_queries.groupBy("across", "down").cogroup(
        tiled_candidates.groupBy("across", "down")
    )
    hits_df = tiles.applyInArrow(
        search_tile, "query_id BIGINT, variant BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id, variant ORDER BY score DESC, vec_id) AS rank"
    ranked_df = hits_df.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )
    return ranked_df.withColumn("score", expr(checked_score("score")))


class VerticalBlock:
    """Candidate vectors in (band, dimension, candidate) layout, with each candidate's squared norm per band.

    Bounds are doubles with a margin well above their rounding error, so ties are never pruned. Returned scores are exact.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        shape = (vectors.shape[1] // BAND_DIMENSIONS, BAND_DIMENSIONS, len(ids))
        self._ids = ids
        self._vectors = vectors
        self._bands = vectors.T.astype(float, order="C").reshape(shape)
        self._masses = np.square(self._bands).sum(axis=1)
        self._total_masses = self._masses.sum(axis=0) * (1 + ROUNDING_TOLERANCE)
        self._margins = ROUNDING_TOLERANCE * np.sqrt(self._total_masses)

    def search(self, query: np.ndarray, k: int, query_id: int) -> list[tuple[int, int]]:
        """Return (id, score) for the top ``k`` candidates, excluding ``query_id``, in descending score order."""
        active, approx_scores = self.survivors(query, k, query_id)
        if len(active) > k:
            margins = self._margins[active] * np.linalg.norm(query)
            active = active[
                approx_scores + margins >= np.partition(approx_scores - margins, -k)[-k]
            ]
        (scores,) = inner_products(query[None], self._vectors[active])
        top_k = np.lexsort([self._ids[active], -scores])[:k]
        return list(zip(self._ids[active[top_k]].tolist(), scores[top_k].tolist()))

    def survivors(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned candidates' indices and scores as doubles, scanning bands by descending query norm."""
        query_bands = np.zeros(self._bands.shape[:2])
        query_bands.flat[: len(query)] = query[: query_bands.size]
        query_sq_norms = np.square(query_bands).sum(axis=1)
        query_norm = np.linalg.norm(query_bands)
        band_order = np.argsort(-query_sq_norms)
        query_residual_sq_norms = np.append(
            np.cumsum(query_sq_norms[band_order[:0:-1]])[::-1], 0
        )
        active = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(active))
        residual_sq_norms = self._total_masses[active]
        threshold = -np.inf
        for band, query_residual_sq_norm in zip(
            band_order[: np.count_nonzero(query_sq_norms)], query_residual_sq_norms
        ):
            scores += query_bands[band] @ self._bands[band].take(active, axis=1)
            residual_sq_norms = residual_sq_norms - self._masses[band, active]
            if len(active) > k and query_residual_sq_norm:
                current_top_k = active[np.argpartition(scores, -k)[-k:]]
                full_scores = np.einsum(
                    "bd,bdc->c", query_bands, self._bands[:, :, current_top_k]
                )
                threshold = max(
                    threshold,
                    (full_scores - self._margins[current_top_k] * query_norm).min(),
                )
                upper_bounds = (
                    scores
                    + np.sqrt(residual_sq_norms * query_residual_sq_norm)
                    + self._margins[active] * query_norm
                )
                unpruned = np.flatnonzero(upper_bounds >= threshold)
                active = active[unpruned]
                scores = scores[unpruned]
                residual_sq_norms = residual_sq_norms[unpruned]
        return active, scores


def _filter_valid_vectors(df: DataFrame, input_name: str) -> DataFrame:
    require_columns(df, ["vec_id", "vector"], input_name)
    # The generator blocks predicate pushdown, so Catalyst does not recompute the vector for the filter.
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "explode(array(CAST(vector AS ARRAY<BIGINT>))) AS vector",
    )
    return typed_df.where(
        "vec_id IS NOT NULL AND NOT array_contains(transform(vector, x -> x IS NULL), true)"
    )
