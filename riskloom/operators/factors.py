"""Low-rank factorization of the stock correlation matrix, storing a few loadings per stock instead of every pair.

A stock's prices, centered and scaled to unit norm, form a vector indexed by date, and the dot product of
two such vectors is their correlation. The factors are the principal directions of these vectors. They are
computed by subspace iteration (Halko, Martinsson and Tropp, 2011), in passes that do not shuffle the price
series. Only the factors are transferred, and their size depends only on the number of dates.

A missing price is imputed with its stock's mean, so two stocks with the same dates have their ordinary correlation.
If their histories differ substantially, the estimate can be far from their correlation over the shared dates alone.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, collect_at_most, no_rows
from riskloom.operators.correlation import build_price_series
from riskloom.vocabulary import SEED

N_FACTORS = 16
N_POWER_ITERATIONS = 4

# Extra basis vectors used during the iteration, so that the leading factors converge faster.
N_OVERSAMPLES = 8

# Maximum size of the broadcast factor matrix, and the approximate number of prices a task densifies at a time.
MAX_FACTOR_CELLS = 2**23
PRICES_PER_BATCH = 2**20

LOADINGS_SCHEMA = (
    "stock STRING, n_dates BIGINT, loadings ARRAY<DOUBLE>, unexplained DOUBLE"
)


def compute_factor_loadings(
    bars: DataFrame, n_factors: int = N_FACTORS, n_iterations: int = N_POWER_ITERATIONS
) -> DataFrame:
    """Compute each stock's ``loadings`` (largest factor first) and ``unexplained`` variance ratio from clean bars.

    Both are null for a stock whose price is constant or not finite. There are at most as many factors as dates.
    More iterations give slightly better factors; the error bound of ``with_implied_correlations`` holds regardless.
    """
    if min(n_factors, n_iterations) < 1:
        raise ValueError("ask for at least one factor and one pass")
    series = build_price_series(bars)
    subspace_dim = n_factors + N_OVERSAMPLES
    dates = series.selectExpr("explode(days)").distinct()
    calendar = np.sort(
        [
            day
            for (day,) in collect_at_most(
                dates, MAX_FACTOR_CELLS // subspace_dim, "the trading calendar"
            )
        ]
    )
    if not len(calendar):
        return no_rows(bars.sparkSession, LOADINGS_SCHEMA)

    subspace = np.random.default_rng(SEED).standard_normal(
        (len(calendar), min(subspace_dim, len(calendar)))
    )
    for _ in range(n_iterations):
        basis = np.linalg.qr(subspace).Q
        subspace = _apply_gram_matrix(series, calendar, basis)
    factors = (
        basis @ np.linalg.eigh(basis.T @ subspace).eigenvectors[:, ::-1][:, :n_factors]
    )
    # Eigenvector signs are arbitrary, so make each factor's largest-magnitude entry positive.
    factors *= np.sign(
        np.take_along_axis(
            factors, np.abs(factors).argmax(axis=0, keepdims=True), axis=0
        )
    )
    return _project_onto_factors(series, calendar, factors)


def with_implied_correlations(pairs: DataFrame, loadings: DataFrame) -> DataFrame:
    """Add the ``correlation`` implied by the loadings, and its ``max_error``, to each ``stock_a``, ``stock_b`` pair.

    The bound is guaranteed: by Cauchy-Schwarz, the two residuals contribute at most the product of their
    norms. Both columns are null if either stock has no loadings.
    """
    joined = pairs
    for side in ("a", "b"):
        side_loadings = loadings.selectExpr(
            f"stock AS stock_{side}", f"struct(loadings, unexplained) AS _{side}"
        )
        joined = joined.join(side_loadings, f"stock_{side}", "left")
    dot_product = "aggregate(zip_with(_a.loadings, _b.loadings, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    error_bound = "sqrt(_a.unexplained * _b.unexplained)"
    return joined.selectExpr(
        "*", f"{dot_product} AS correlation", f"{error_bound} AS max_error"
    ).drop("_a", "_b")


def _apply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where the rows of ``X`` are the stocks' unit vectors."""
    broadcast_vars = series.sparkSession.sparkContext.broadcast((calendar, basis))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        days, basis_matrix = broadcast_vars.value
        partial_sum = np.zeros(basis_matrix.shape)
        for _, vectors in _iter_unit_vectors(batches, days):
            partial_sum += vectors.T @ (vectors @ basis_matrix)
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "term": partial_sum.ravel()}
        )

    sums = aggregate(
        series.mapInArrow(sum_partition, "cell BIGINT, term DOUBLE"),
        ["cell"],
        "sum(term) AS total",
    ).toArrow()
    return sums.sort_by("cell")["total"].to_numpy().reshape(basis.shape)


def _project_onto_factors(
    series: DataFrame, calendar: np.ndarray, factors: np.ndarray
) -> DataFrame:
    broadcast_vars = series.sparkSession.sparkContext.broadcast((calendar, factors))

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        days, factor_matrix = broadcast_vars.value
        for stocks, vectors in _iter_unit_vectors(batches, days):
            loadings = vectors @ factor_matrix
            is_zero_vector = ~vectors.any(axis=1)
            yield pa.record_batch(
                {
                    "stock": stocks["stock"],
                    "n_dates": stocks["days"].value_lengths().cast(pa.int64()),
                    "loadings": pa.array(
                        list(loadings), pa.list_(pa.float64()), mask=is_zero_vector
                    ),
                    "unexplained": pa.array(
                        np.maximum(1 - (loadings**2).sum(axis=1), 0),
                        mask=is_zero_vector,
                    ),
                }
            )

    return series.mapInArrow(project_partition, LOADINGS_SCHEMA)


def _iter_unit_vectors(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of stocks with their centered unit vectors over ``days``; all 0 for constant or non-finite prices."""
    chunk_size = PRICES_PER_BATCH // len(days) + 1
    for stocks in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        row_indices = np.arange(len(stocks)).repeat(
            stocks["days"].value_lengths().to_numpy()
        )
        prices = np.full((len(stocks), len(days)), np.nan)
        prices[row_indices, days.searchsorted(stocks["days"].flatten())] = stocks[
            "prices"
        ].flatten()
        with np.errstate(invalid="ignore", divide="ignore"):
            # Scale to [-1, 1] so that squares cannot overflow and a constant price equals its mean exactly.
            prices /= np.fmax.reduce(np.abs(prices), axis=1, keepdims=True)
            means = np.nansum(prices, axis=1, keepdims=True) / np.isfinite(prices).sum(
                axis=1, keepdims=True
            )
            centered = np.nan_to_num(prices - means)
            vectors = np.nan_to_num(
                centered / np.linalg.norm(centered, axis=1, keepdims=True)
            )
        yield stocks, vectors
